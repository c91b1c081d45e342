"""Licences of well-known notices, whole and wrapped, and of texts that only speak of licences."""
import textwrap
from pathlib import Path

import pytest

from clickweave.llm.license_rules import RULES, find_licences

MIT = """Copyright (c) 2020 A. Person

Permission is hereby granted, free of charge, to any person obtaining
a copy of this software and associated documentation files, to deal in the Software.
The above copyright notice and this permission notice shall be
included in all copies or substantial portions of the Software.
THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND."""
BSD = """Redistribution and use in source and binary forms, with or without modification, are permitted provided that:
Redistributions of source code must retain the above copyright notice, this list of conditions.
Redistributions in binary form must reproduce the above copyright notice in the documentation."""


GNU = """This {0} is free software{1} you can redistribute it and/or modify it under the terms of the GNU {2}General Public License as published by the Free Software Foundation{3} either version {4} of the License, or (at your option) any later version.

This {0} is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE.  See the GNU {2}General Public License for more details.

You should have received a copy of the GNU {2}General Public License along with this {0}{5}"""
OLD = "; if not, write to the Free Software Foundation, Inc., 51 Franklin Street, Fifth Floor, Boston, MA 02110-1301 USA."
NEW = ".  If not, see <https://www.gnu.org/licenses/>."
ONLY = "This program is free software; you can redistribute it and/or modify it under the terms of the GNU {}General Public License version {} as published by the Free Software Foundation."
CREATIVE = "This work is licensed under the Creative Commons {} 4.0 International License. To view a copy of this license, visit http://creativecommons.org/licenses/."
BSD_2 = """Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer.

2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided with the distribution.
"""
BSD_3 = """
3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission.
"""
BSD_END = """
THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT DAMAGES."""
#: The notices that licences ask for.
OFFICIAL = {
    "GPL-2.0-or-later": GNU.format("program", ";", "", ";", "2", OLD),
    "GPL-3.0-or-later": GNU.format("program", ":", "", ",", "3", NEW),
    "AGPL-3.0-or-later": GNU.format("program", ":", "Affero ", ",", "3", NEW),
    "LGPL-2.1-or-later": GNU.format("library", ";", "Lesser ", ";", "2.1", OLD),
    "LGPL-3.0-or-later": GNU.format("library", ":", "Lesser ", ",", "3", NEW),
    "GPL-2.0": ONLY.format("", "2"), "GPL-3.0": ONLY.format("", "3"), "AGPL-3.0": ONLY.format("Affero ", "3"),
    "LGPL-2.1": ONLY.format("Lesser ", "2.1"), "LGPL-3.0": ONLY.format("Lesser ", "3"),
    "MPL-2.0": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/.",
    "Apache-2.0": """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License. You may obtain a copy of the License at

    http://www.apache.org/licenses/LICENSE-2.0

Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the specific language governing permissions and limitations under the License.""",
    "MIT": """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the "Software"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY.""",
    "ISC": """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies.

THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE.""",
    "BSD-2-Clause": BSD_2 + BSD_END, "BSD-3-Clause": BSD_2 + BSD_3 + BSD_END,
    "CC-BY": CREATIVE.format("Attribution"), "CC-BY-SA": CREATIVE.format("Attribution-ShareAlike"), "CC-BY-NC": CREATIVE.format("Attribution-NonCommercial"),
    "CC0-1.0": "To the extent possible under law, A. Person has waived all copyright and related or neighboring rights to This Work.",
    "Unlicense": "This is free and unencumbered software released into the public domain.\n\nAnyone is free to copy, modify, publish, use, compile, sell, or distribute this software.",
    "All-rights-reserved": "Copyright (c) 2020 A. Person. All rights reserved.",
}


def test_official_notices(spark):
    """Whole notices are found however their lines are broken, also in comments."""
    assert set(OFFICIAL) == {name for name, _ in RULES}
    wrap = lambda text, width, mark: "\n".join(mark + line for part in text.split("\n") for line in textwrap.wrap(part, width) or [""])
    cases = [(name, wrap(text, width, mark)) for name, text in OFFICIAL.items() for mark in ("", "# ", " * ") for width in (*range(40, 81, 4), 1000)]
    rows = find_licences(spark.createDataFrame(cases, "name string, text string")).collect()
    assert [(r["name"], r["text"]) for r in rows if r["licence"]["licences"] != [r["name"]]] == []


#: Full texts as Debian systems have them.
FULL_TEXTS = Path("/usr/share/common-licenses")


@pytest.mark.skipif(not FULL_TEXTS.is_dir(), reason="no folder of full licence texts")
def test_full_texts(spark):
    """A full text is its own licence, also before a notice of another one; what it mentions counts for nothing."""
    own = {"Apache-2.0": "Apache-2.0", "Artistic": "Artistic-1.0", "BSD": "BSD-3-Clause", "CC0-1.0": "CC0-1.0", "GFDL-1.2": "GFDL-1.2", "GFDL-1.3": "GFDL-1.3", "GPL-1": "GPL-1.0",
           "GPL-2": "GPL-2.0", "GPL-3": "GPL-3.0", "LGPL-2": "LGPL-2.0", "LGPL-2.1": "LGPL-2.1", "LGPL-3": "LGPL-3.0", "MPL-1.1": "MPL-1.1", "MPL-2.0": "MPL-2.0"}
    texts = [(own[p.name], p.read_text("utf-8", "replace")) for p in FULL_TEXTS.iterdir() if p.name in own]
    rows = find_licences(spark.createDataFrame([(name, end, text + end) for name, text in texts for end in ("", "\n\n" + MIT)], "name string, ending string, text string"))
    assert [(r["name"], r["licence"]["licences"]) for r in rows.collect() if r["licence"]["licences"] != [r["name"], "MIT"][:1 + bool(r["ending"])]] == []


def test_full_text_with_its_advice(spark):
    """A shortened text with the parts that a full one has; the notice after it is not part of it."""
    text = f"""GNU GENERAL PUBLIC LICENSE\r\nVersion 2, June 1991\r\n\r\nThis is also licensed under the GNU General Public License, version 3.

END OF TERMS AND CONDITIONS
\f
How to Apply These Terms to Your New Programs

{OFFICIAL["GPL-2.0-or-later"]}

If this is what you want to do, use the GNU Lesser General Public License instead of this License.

{OFFICIAL["LGPL-2.1-or-later"]}"""
    assert find_licences(spark.createDataFrame([(text,)], "text string")).first()["licence"]["licences"] == ["GPL-2.0", "LGPL-2.1-or-later"]


def test_many_notices(spark):
    """A long file of notices, also of ones that are never finished."""
    texts = [OFFICIAL["BSD-3-Clause"] * 3_000 + MIT, BSD_2.split("2.")[0] * 3_000, f"{MIT}\n{BSD}\n" * 1_500]
    rows = find_licences(spark.createDataFrame([(t,) for t in texts], "text string")).select("licence.licences").collect()
    assert [r[0] for r in rows] == [["BSD-3-Clause", "MIT"], [], ["MIT", "BSD-2-Clause"]]


def test_notices(spark):
    cases = [
        (None, []), ("", []), ("Nothing of the kind.", []), ("You need a fishing licence.", []),
        ("It can be combined with the GNU General Public License, version 2.", []), ("This is not licensed under the MIT License.", []), ("We compared CC0 with other licences.", []),
        ("Copyright 2020 A. Person. All rights reserved.\nReleased under the MIT License.", ["MIT"]),
        ("Some text without an end\nReleased under the MIT License.", ["MIT"]),
        ("Licensed under the Apache License, Version 2.0.", ["Apache-2.0"]),
        ("This work is licensed under the GNU General Public License, version 3.", ["GPL-3.0"]),
        ("Licensed under CC BY-NC 4.0.", ["CC-BY-NC"]), ("All rights reserved.", ["All-rights-reserved"]),
        (MIT, ["MIT"]), (BSD, ["BSD-2-Clause"]),
        (f"{BSD}\nNeither the name of the owner may be used to endorse or promote products.\n\n{MIT}", ["BSD-3-Clause", "MIT"]),
        ("Released under the MIT License. Licensed under CC BY-NC 4.0. Released under the MIT License.", ["MIT", "CC-BY-NC"]),
    ]
    rows = find_licences(spark.createDataFrame([(t, 1) for t, _ in cases], "text string, licence int")).collect()
    assert [r["licence"]["licences"] for r in rows] == [want for _, want in cases]


def test_no_rows(spark):
    assert find_licences(spark.createDataFrame([], "text string")).collect() == []
