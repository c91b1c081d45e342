"""Recognise licences by their sentences.

Sentences are normalised and mapped to identifiers of known licence sentences.  Ordered rules then name
the licence of a sequence of identifiers; a sentence that a rule has used is not used again.  A licence that
is only mentioned counts for nothing: a sentence must grant it, or be the title of its full text, and what a
full text says about other licences or about its own use belongs to that text.

Each rule goes through the identifiers once and never back, so long files of notices take time in proportion
to their length.  Only built-in functions are used, so Spark does all of it inside the JVM.
"""
from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickweave.llm.quality_rules import let

#: What may stand between two words of a notice, also in a comment of several lines.
GAP = r"[\s#*/-]+"
#: A sentence that may be about a licence.
ABOUT = rf"(?i)licen[cs]e|copyright|warrant|permission|redistribut|rights{GAP}reserved|public{GAP}domain|liable|endorse{GAP}or{GAP}promote|spdx|cc0|end{GAP}of{GAP}terms{GAP}and|how{GAP}to{GAP}apply{GAP}these|all{GAP}there{GAP}is{GAP}to{GAP}it"
#: Sentences end at closing marks, and before lines that open a notice.  "v. 2.0", "; either version 2" and
#: "; or (at your option)" go on, and so do lines that only begin with a word of a notice.
BREAK = (
    rf"(?<=[.!?;:])(?<!\b[Vv][.])[\x20\x09-\x0D]++(?![\s#*/-]*(?i:either{GAP}version|or[\s#*/,(-]+at{GAP}your{GAP}option))|"
    r"[\x0A\x0D]+(?=[\x20\x09#*/-]*(?i:licensed|released(?!\s+into)|"
    rf"distributed under(?!{GAP}the{GAP}license{GAP}is)|available under|this (?:work|program|software|file|library|project)(?!{GAP}for{GAP}any)|"
    rf"copyright(?!{GAP}(?:notice|holder|owner|and{GAP}related))|\(c\)|©|permission(?={GAP}(?:is|to)\b)|redistribution|the software is|all rights|spdx|unless required|you may|see the))|\n[\x20\x09\x0C\x0D]*\n"
)

#: Full texts by their titles, normalised.
TITLES = (
    ("GPL-1.0", "gnu general public license version 1 february 1989"),
    ("GPL-2.0", "gnu general public license version 2 june 1991"),
    ("GPL-3.0", "gnu general public license version 3 29 june 2007"),
    ("LGPL-2.0", "gnu library general public license version 2 june 1991"),
    ("LGPL-2.1", "gnu lesser general public license version 2.1 february 1999"),
    ("LGPL-3.0", "gnu lesser general public license version 3 29 june 2007"),
    ("AGPL-3.0", "gnu affero general public license version 3 19 november 2007"),
    ("GFDL-1.2", "gnu free documentation license version 1.2 november 2002"),
    ("GFDL-1.3", "gnu free documentation license version 1.3 3 november 2008"),
    ("Apache-2.0", "apache license version 2.0 january 2004"),
    ("MPL-1.1", "mozilla public license version 1.1"),
    ("MPL-2.0", "mozilla public license version 2.0"),
    ("Artistic-1.0", "the artistic license"),
    ("CC0-1.0", "cc0 1.0 universal"),
)
#: What turns the name of a licence into a grant of it.
GRANT = r".*(?<!\bnot )\b(licensed|released|distributed|available|published|provided|covered|dedicated|modify it) under (the )?(terms (and conditions )?of )?(the )?"

#: Known sentences as (identifier, pattern of the normalised sentence: lower case, words and versions only).
SENTENCES = (
    *((f"text-{name}", f"{title.replace('.', '[.]')}( http .*)?") for name, title in TITLES),
    ("terms-end", "end of terms and conditions"),
    ("appendix", r"(appendix |addendum )?how to (apply these terms to|use this license for) your .*"),
    ("text-end", r"that s all there is to it|.*\buse the gnu (lesser|library) general public license instead of this license|.*\bto permit their use in free software|.*\bis incompatible with secondary licenses as defined by .*"),
    ("copyright", r"(copyright|c) .*|.* copyright \d{4}.*"),
    ("reserved", r"(copyright .* )?all rights reserved"),
    ("mit-name", GRANT + r"(mit|expat)( license)?"),
    ("mit-grant", r"permission is hereby granted free of charge to any person obtaining a copy .*"),
    ("mit-notice", r"the above copyright notice and this permission notice shall be included in all copies .*"),
    ("as-is", r"(the|this) software is provided as is .*"),
    ("no-liability", r"in no event shall .* be liable .*"),
    ("isc-grant", r"permission to use copy modify and or distribute this software for any purpose .*"),
    ("bsd-name-3", GRANT + r"(3 clause bsd|bsd 3 clause|new bsd|modified bsd)( license)?"),
    ("bsd-name-2", GRANT + r"(2 clause bsd|bsd 2 clause|simplified bsd)( license)?"),
    ("bsd-grant", r"redistribution and use in source and binary forms with or without modification are permitted .*"),
    ("bsd-source", r"(\d |\* )?redistributions of source code must retain the above copyright notice .*"),
    ("bsd-binary", r"(\d |\* )?redistributions in binary form must reproduce the above copyright notice .*"),
    ("bsd-endorse", r"(\d |\* )?neither the name of .* may be used to endorse or promote products.*"),
    ("apache-2", r".*\blicensed under (the )?apache license( version)? 2(\.0)?( .*)?"),
    ("apache-2", r".*\b(released|distributed|available) under (the )?apache license( version)? 2(\.0)?"),
    ("apache-obtain", r"you may obtain a copy of the license at.*"),
    ("apache-basis", r"unless required by applicable law or agreed to in writing .*"),
    *(
        (f"{name}{later}", rf"{GRANT}gnu {kind}general public license( as published by the free software foundation)?( either)?( version| v)? ?{version}{more}.*")
        for later, more in (("-or-later", r"\b.*\bor( at your option)?( any)? later\b"), ("", ""))
        for name, kind, version in (("agpl-3", "affero ", "3"), ("lgpl-3", "lesser ", "3"), ("lgpl-2.1", "lesser ", r"2\.1"), ("gpl-3", "", "3"), ("gpl-2", "", "2"))
    ),
    ("mpl-2", r".*\bsubject to the terms of the mozilla public license( version| v)? ?2(\.0)?.*"),
    ("cc-by-nc", r".*\b(cc by nc|creative commons attribution non ?commercial)( international)?( license)?( \d\.\d)?( international)?( license)?"),
    ("cc-by-sa", r".*\b(cc by sa|creative commons attribution share ?alike)( international)?( license)?( \d\.\d)?( international)?( license)?"),
    ("cc-by", r".*\b(cc by|creative commons attribution)( international)?( license)?( \d\.\d)?( international)?( license)?"),
    ("cc0", GRANT + r"(creative commons )?(cc0|zero)\b.*|.*\bwaived all copyright and related or neighboring rights.*"),
    ("unlicense", r"this is free and unencumbered software released into the public domain"),
)

#: Licence and the identifiers that make it, in this order; other sentences may stand between them.  Longer rules come first.
RULES = (
    ("BSD-3-Clause", "bsd-grant bsd-source bsd-binary bsd-endorse"),
    ("BSD-2-Clause", "bsd-grant bsd-source bsd-binary"),
    ("MIT", "mit-name mit-grant mit-notice as-is"),
    ("MIT", "mit-grant mit-notice as-is"),
    ("Apache-2.0", "apache-2 apache-obtain apache-basis"),
    ("ISC", "isc-grant as-is"),
    ("AGPL-3.0-or-later", "agpl-3-or-later"), ("LGPL-3.0-or-later", "lgpl-3-or-later"), ("LGPL-2.1-or-later", "lgpl-2.1-or-later"),
    ("GPL-3.0-or-later", "gpl-3-or-later"), ("GPL-2.0-or-later", "gpl-2-or-later"),
    ("Apache-2.0", "apache-2"), ("MIT", "mit-name"), ("BSD-3-Clause", "bsd-name-3"), ("BSD-2-Clause", "bsd-name-2"),
    ("AGPL-3.0", "agpl-3"), ("LGPL-3.0", "lgpl-3"), ("LGPL-2.1", "lgpl-2.1"), ("GPL-3.0", "gpl-3"), ("GPL-2.0", "gpl-2"), ("MPL-2.0", "mpl-2"),
    ("CC-BY-NC", "cc-by-nc"), ("CC-BY-SA", "cc-by-sa"), ("CC-BY", "cc-by"), ("CC0-1.0", "cc0"), ("Unlicense", "unlicense"),
    ("All-rights-reserved", "reserved"),
)


def normalised(sentence: Column) -> Column:
    """Lower case, with one space between words and version numbers and nothing else."""
    plain = F.regexp_replace(F.lower(sentence), r"[^\p{L}\p{N}.]+|\.(?![0-9])|(?<![0-9])\.", " ")
    return F.trim(F.regexp_replace(plain, " +", " "))


def identifier(sentence: Column) -> Column:
    """The identifier of a normalised sentence, or ``unknown``."""
    name = F.lit("unknown")
    for known, pattern in reversed(SENTENCES):
        name = F.when(sentence.rlike(f"^(?:{pattern})$"), known).otherwise(name)
    return name


#: Notices that no full text contains, so one of them ends a text whose last sentence is missing.
_FOREIGN = "text-|mit-grant |bsd-grant |isc-grant "
_INSIDE = rf"(?:(?!{_FOREIGN}|terms-end |text-end )\S++ )*+(?:terms-end |text-end )?+"
#: A full text from its title to its end, with its advice on how to use it.
_FULL_TEXT = rf"(?<!\S)text-(\S++) {_INSIDE}(?:appendix {_INSIDE})?+"
#: Reserved rights say nothing where a licence follows at once.
_RESERVED = r"(?<!\S)reserved (?=(?:copyright |reserved )*+(?!unknown )\S)"


def _rule(names: list[str]) -> str:
    """Identifiers in order, with what stands between them in groups.  A new first one begins another notice."""
    between = "".join(rf"((?:(?!{re.escape(names[0])} |{re.escape(name)} )\S++ )*+){re.escape(name)} " for name in names[1:])
    return rf"(?<!\S){re.escape(names[0])} {between}"


def licences(identifiers: Column) -> Column:
    """Licences that the rules find in a sequence of identifiers, in the order of the text.

    A rule puts the name of its licence, marked by ``=``, in place of the identifiers that it uses.
    """
    left = F.concat(F.array_join(identifiers, " "), F.lit(" "))
    left = F.regexp_replace(F.regexp_replace(left, _FULL_TEXT, "=$1 "), _RESERVED, "")
    for licence, names in RULES:
        names = names.split()
        left = F.regexp_replace(left, _rule(names), f"={licence} " + "".join(f"${k}" for k in range(1, len(names))))
    return F.array_distinct(F.transform(F.filter(F.split(left, " "), lambda x: x.startswith("=")), lambda x: F.substring(x, 2, 99)))


def find_licences(documents: DataFrame, text: str = "text", into: str = "licence") -> DataFrame:
    """Documents with a struct column ``into``: ``sentences``, the identifiers in order, and ``licences``.

    A sentence about licences that is not known is ``unknown``; it stands between others and names no
    licence.  Null and empty texts have neither.  A column that is already called ``into`` is replaced.
    """
    about = F.filter(F.split(F.col(text), BREAK), lambda x: x.rlike(ABOUT))
    sentences = F.transform(about, lambda x: let(normalised(x), identifier))
    # Most texts do not speak of licences at all.
    sentences = F.when(F.col(text).rlike(ABOUT), sentences).otherwise(F.array().cast("array<string>"))
    empty = F.array().cast("array<string>")
    return documents.withColumn(into, let(sentences, lambda s: F.struct(s.alias("sentences"), F.when(F.size(s) > 0, licences(s)).otherwise(empty).alias("licences"))))
