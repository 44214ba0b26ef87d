"""Licences are found in headers and licence files as they are usually written."""

from __future__ import annotations

from tidemark.llm.licences import CUES, licence_templates, scan_licences

BSD = """/*
 * Copyright (c) 2019, Some Holder
 *
 * Redistribution and use in source and binary forms, with or without
 * modification, are permitted provided that the following conditions are met:
 *
 * 1. Redistributions of source code must retain the above copyright notice, this
 *    list of conditions and the following disclaimer.
 * 2. Redistributions in binary form must reproduce the above copyright notice,
 *    this list of conditions and the following disclaimer in the documentation
 *    and/or other materials provided with the distribution.
 * 3. Neither the name of the copyright holder nor the names of its
 *    contributors may be used to endorse or promote products derived from
 *    this software without specific prior written permission.
 *
 * THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS"
 * AND ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE
 * IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE
 * DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE
 * FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL
 * DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR
 * SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER
 * CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY,
 * OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE
 * OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE.
 */
int main() { return 0; }"""
BSD_START = "# Redistribution and use in source and binary forms, with or without\n# modification, are permitted provided that the following conditions are met:\nx = 1"
GPL = """# Foobar is free software: you can redistribute it and/or modify it under the
# terms of the GNU General Public License as published by the Free Software
# Foundation, either version 3 of the License, or (at your option) any later version.
#
# Foobar is distributed in the hope that it will be useful, but WITHOUT ANY
# WARRANTY; without even the implied warranty of MERCHANTABILITY or FITNESS FOR A
# PARTICULAR PURPOSE. See the GNU General Public License for more details.
#
# You should have received a copy of the GNU General Public License along with
# Foobar. If not, see <https://www.gnu.org/licenses/>.
import os"""
MPL = """/* This Source Code Form is subject to the terms of the Mozilla Public
 * License, v. 2.0. If a copy of the MPL was not distributed with this
 * file, You can obtain one at https://mozilla.org/MPL/2.0/. */
let x = 1;"""


def _licences(spark, rows):
    return {row.path: row.licence for row in scan_licences(spark.createDataFrame(rows, "path string, text string")).collect()}


def test_wrapped_headers_and_notices_inside_lines(spark):
    # Made-up files around the standard headers.
    filler = "some words that come before and after the notice in one long line " * 3
    rows = [("bsd.c", BSD), ("start.py", BSD_START), ("gpl.py", GPL), ("gpl2.py", GPL.replace("version 3", "version 2")), ("lesser.py", GPL.replace("GNU General", "GNU Lesser General")), ("mpl.js", MPL)]
    rows += [("inside.txt", f"{filler}Licensed under the Apache License, Version 2.0. {filler}"), ("short.txt", "released under MIT license"), ("twice.txt", f"{MPL}\n{MPL}")]
    rows += [("eclipse.txt", "Licensed under the Eclipse License, Version 2.0."), ("prose.txt", f"{filler} a fishing licence is needed under the law of the land {filler}"), ("sa.txt", "Licensed under CC BY-SA 4.0.")]
    assert _licences(spark, rows) == {
        "bsd.c": "BSD-3-Clause",
        "start.py": "BSD-3-Clause",
        "gpl.py": "GPL-3.0",
        "gpl2.py": "GPL-2.0",
        "lesser.py": "LGPL-3.0",
        "mpl.js": "MPL-2.0",
        "inside.txt": "Apache-2.0",
        "short.txt": "MIT",
        "twice.txt": "MPL-2.0",
        "eclipse.txt": None,
        "prose.txt": None,
        "sa.txt": None,
    }


def test_whole_licence_files_are_known_and_inherited(spark):
    templates = licence_templates()
    assert all(any(cue in text.lower() for cue in CUES) for _, text in templates)
    # Made-up folders, each with one template rewrapped between other words.
    rows = [(f"{k}/LICENSE", "Project of many people\n\n" + "\n".join(text.split()) + "\nend of file") for k, (_, text) in enumerate(templates)]
    rows += [(f"{k}/src/main.c", "int x;") for k in range(len(templates))]
    found = _licences(spark, rows)
    expected = {f"{k}/{name}": licence for k, (licence, _) in enumerate(templates) for name in ("LICENSE", "src/main.c")}
    assert found == expected
