"""Main text of web pages, by scores in the tree of elements.

Every paragraph gives points for its length and commas to the elements around it, fewer the further
out they are.  Points of an element are discounted by the share of its text that is links.  The best
element is the article; elements beside it that score well are parts of it.  Menus, adverts and the
like are known by their tags and names, and lists of links by their link density.
"""
from __future__ import annotations

import re
from collections.abc import Iterator
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from clickweave.llm.words import chunks

HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
#: Elements that end a block of text where they begin and end.
BLOCKS = HEADINGS | set(
    "address article aside blockquote body caption center dd details dialog dir div dl dt fieldset figcaption figure footer form "
    "header hgroup hr html legend li main menu nav ol p pre search section summary table tbody td tfoot th thead tr ul".split())
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that end an open element of these tags, up to the nearest element of the second set.
ENDS = {
    "li": ({"li"}, {"ul", "ol", "menu"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}), "td": ({"td", "th"}, {"tr", "table"}),
    "th": ({"td", "th"}, {"tr", "table"}), "tr": ({"tr"}, {"table"}), "body": ({"head"}, set()), "option": ({"option"}, {"select"}),
}
#: Never article text.
DROPPED = set("head title script style noscript template iframe object svg math canvas audio video button select textarea datalist nav footer aside dialog menu search".split())
ROLES = set("navigation banner contentinfo complementary search dialog alertdialog alert menu menubar toolbar form".split())
#: Words that name such parts in class names and ids.
NAMES = set(
    "ad ads adbox advert adverts advertisement advertising sponsor sponsored promo promotion banner cookie cookies consent gdpr notice notices notification "
    "alert popup modal overlay newsletter subscribe subscription signup login paywall nav navbar navigation menu breadcrumb breadcrumbs sidebar rail widget "
    "widgets footer masthead topbar toolbar pagination pager share sharing social related recommended recommendations trending copyright disclaimer hidden".split())
COMMENTS = set("comment comments disqus reply replies respond responses discussion".split())
#: A class name that begins so describes a layout, not a part of the page.
LAYOUT = set("has with no without is open".split())
ARTICLE = {"article", "main"}
CONTAINERS = set("ul ol dl div section table".split())

#: Elements that can be open at a time; those further in are taken as text of the last one.
DEPTH = 512
#: Points that an article element has from the start.
START = 25.0
#: Share of the best element's score that an element beside it needs.
BESIDE = 0.2
#: Share of links from which on a container is a list of links.
LINKS = 0.5

KEEP, HEADING_ONLY, UNLESS_ARTICLE, DROP = range(4)
EXTRACTED = T.StructType([T.StructField("text", T.StringType()), T.StructField("n_chars", T.LongType())])


def _named(attributes: dict[str, str | None]) -> int:
    """What the names of an element say about it."""
    if "hidden" in attributes or (attributes.get("aria-hidden") or "").lower() == "true" or re.search(r"display\s*:\s*none", attributes.get("style") or "", re.I):
        return DROP
    found = KEEP
    for name in f"{attributes.get('class') or ''} {attributes.get('id') or ''}".split():
        words = re.findall(r"[a-z]+", re.sub(r"(?<=[a-z])(?=[A-Z])", "-", name).lower())
        if words and words[0] not in LAYOUT:
            if COMMENTS.intersection(words):
                return DROP
            if NAMES.intersection(words):
                found = UNLESS_ARTICLE
    return UNLESS_ARTICLE if (attributes.get("role") or "").lower() in ROLES else found


class Page(HTMLParser):
    """The elements of a page and its blocks of text, with the ends that authors leave out."""

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.tags, self.parents, self.marks = ["html"], [-1], [KEEP]
        self.open = [0]
        self.blocks: list[tuple[int, str, int]] = []  #: element, text, characters in links
        self.parts: list[str] = []
        self.linked = self.links = self.articles = 0
        self.feed(html)
        if re.match("<($|[a-zA-Z/!?])", self.rawdata):  # a tag or comment that is cut off
            self.rawdata = ""
        self.close()
        self._end_block()

    def _end_block(self) -> None:
        text = " ".join("".join(self.parts).split())
        if text:
            at = next(e for e in reversed(self.open) if self.tags[e] in BLOCKS or self.marks[e])
            self.blocks.append((at, text, min(self.linked, len(text))))
        self.parts, self.linked = [], 0

    def _end(self, tags: set[str], within: set[str]) -> None:
        """End the innermost open element of these tags, if it is not outside of ``within``."""
        for k in range(len(self.open) - 1, 0, -1):
            tag = self.tags[self.open[k]]
            if tag in tags:
                ended = self.open[k:]
                if tag in BLOCKS or any(self.marks[e] for e in ended):
                    self._end_block()
                del self.open[k:]
                self.links -= sum(self.tags[e] == "a" for e in ended)
                self.articles -= sum(self.tags[e] in ARTICLE for e in ended)
                return
            if tag in within:
                return

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in BLOCKS:
            self._end({"p"}, BLOCKS - {"p"})
            self._end_block()
        if tag in ENDS:
            self._end(*ENDS[tag])
        if tag in VOID:
            self.parts.append(" " if tag == "br" else "")
            return
        if tag == "html":
            return
        inside = self.articles > 0
        if tag in DROPPED:
            mark = DROP
        elif tag == "header":
            mark = HEADING_ONLY if inside else UNLESS_ARTICLE
        else:
            mark = max(_named(dict(attrs)) if attrs else KEEP, UNLESS_ARTICLE if tag == "form" else KEEP)
        if tag == "body" or (tag in ARTICLE and mark == UNLESS_ARTICLE and not inside):
            mark = KEEP
        if mark and tag not in BLOCKS:
            self._end_block()
        if len(self.open) > DEPTH and (not mark or self.marks[self.open[-1]]):
            return
        self.tags.append(tag)
        self.parents.append(self.open[-1])
        self.marks.append(mark)
        self.open.append(len(self.tags) - 1)
        self.links += tag == "a"
        self.articles += tag in ARTICLE

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        # As browsers do: the slash means nothing in HTML.
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag: str) -> None:
        if tag in BLOCKS:
            self._end_block()
            self._end({tag}, {"table"} - {tag} if tag in ("p", "li") else set())
        else:
            self._end({tag}, BLOCKS)

    def handle_data(self, data: str) -> None:
        self.parts.append(data)
        if self.links > 0:
            self.linked += len(data)

    def text(self) -> str:
        """The blocks of the article, in page order."""
        tags, parents, marks = self.tags, self.parents, self.marks
        for k, tag in enumerate(tags):
            if tag in ARTICLE and not marks[k]:
                around, outside = parents[k], []
                while around > 0 and marks[around] in (KEEP, UNLESS_ARTICLE):
                    outside.append(around)
                    around = parents[around]
                if around <= 0:
                    for e in outside:
                        marks[e] = KEEP
        for k in range(1, len(tags)):  # an element comes after those around it
            marks[k] = max(marks[k], marks[parents[k]])
        left = [b for b in self.blocks if marks[b[0]] == KEEP or (marks[b[0]] == HEADING_ONLY and tags[b[0]] in HEADINGS)]

        points = [START if tag in ARTICLE and not mark else 0.0 for tag, mark in zip(tags, marks, strict=True)]
        length, links = [0] * len(tags), [0] * len(tags)
        for element, text, linked in left:
            given = (sum(map(text.count, ",،、，")) + min(len(text) / 100, 3)) * (1 - linked / len(text))
            length[element] += len(text)
            links[element] += linked
            around = parents[element] if parents[element] > 0 else element
            while around > 0:
                points[around] += given
                given, around = given / 2, parents[around]
        for k in range(len(tags) - 1, 0, -1):
            length[parents[k]] += length[k]
            links[parents[k]] += links[k]
        score = [p * (1 - k / n) if n else p for p, n, k in zip(points, length, links, strict=True)]
        best = max(range(len(tags)), key=score.__getitem__)
        around = best
        while around > 0:
            if tags[around] in ARTICLE:
                best = around
                if tags[around] == "article":
                    break
            around = parents[around]

        kept = [False] * len(tags)
        kept[best] = True
        for k in range(1, len(tags)):
            if k != best and parents[k] == parents[best] and not marks[k]:
                if tags[best] in ARTICLE:
                    kept[k] = tags[k] == tags[best] and score[k] - START >= BESIDE * (score[best] - START) > 0
                else:
                    kept[k] = score[k] >= BESIDE * score[best] > 0 or (tags[k] in HEADINGS | {"p", "pre", "blockquote"} and links[k] <= LINKS * length[k])
            elif kept[parents[k]] and k != best:
                kept[k] = not (tags[k] in CONTAINERS and links[k] > LINKS * length[k])
        return "\n\n".join(text for element, text, _ in left if kept[element])


def _extract(html: str, into: str, schema: pa.Schema):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches, html):
            texts = [Page(x).text() if x else "" for x in batch.column(html).to_pylist()]
            found = pa.StructArray.from_arrays([pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())], fields=list(schema.field(into).type))
            yield pa.RecordBatch.from_arrays([found if x.name == into else batch.column(x.name) for x in schema], schema=schema)

    return run


def extract_text(pages: DataFrame, html: str = "html", into: str = "extracted") -> DataFrame:
    """Pages with a struct column ``into``: the article's ``text`` and its length ``n_chars``.

    Blocks of text (headings, paragraphs, list items, table cells) are joined by an empty line.  In a
    block, white space becomes one space and character references are decoded.

    A null or empty page has an empty text, and so has one without an article.  Pages may be cut off
    anywhere and may be of any length.  Each row is taken by itself, so repeated rows give equal texts.
    A column that is already called ``into`` is replaced.
    """
    from pyspark.sql.pandas.types import to_arrow_schema

    pages = pages.drop(into)
    schema = T.StructType([*pages.schema.fields, T.StructField(into, EXTRACTED)])
    return pages.mapInArrow(_extract(html, into, to_arrow_schema(schema)), schema)
