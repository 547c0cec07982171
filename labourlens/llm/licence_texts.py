"""Licence texts and notices as published, by licence identifier.

Long texts lie in the folder ``full_licences``, one file per identifier.
"""

from importlib.resources import files

#: What follows is advice on using the licence, which copies often leave out.
END = "END OF TERMS AND CONDITIONS"

MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy
of this software and associated documentation files (the "Software"), to deal
in the Software without restriction, including without limitation the rights
to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
copies of the Software, and to permit persons to whom the Software is
furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all
copies or substantial portions of the Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR
IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY,
FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE
AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER
LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM,
OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE
SOFTWARE."""

ISC = """Permission to use, copy, modify, and/or distribute this software for any
purpose with or without fee is hereby granted, provided that the above
copyright notice and this permission notice appear in all copies.

THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH
REGARD TO THIS SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY
AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT,
INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM
LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE OR
OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR
PERFORMANCE OF THIS SOFTWARE."""

KNOWN = [
    ("MIT", "MIT License\n\n" + MIT),
    ("MIT", MIT),
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    ("ISC", "ISC License\n\n" + ISC),
    ("ISC", ISC),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", 'Licensed under the Apache License, Version 2.0 (the "License");'),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-3.0", "Licensed under the GNU General Public License, version 3."),
    ("GPL-2.0", "Licensed under the GNU General Public License, version 2."),
    ("LGPL-3.0", "Licensed under the GNU Lesser General Public License, version 3."),
    ("AGPL-3.0", "Licensed under the GNU Affero General Public License, version 3."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("CC0-1.0", "Licensed under CC0 1.0."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-ND-4.0", "Licensed under CC BY-ND 4.0."),
    ("CC-BY-NC-SA-4.0", "Licensed under CC BY-NC-SA 4.0."),
]

#: Titles that copies of these texts begin with.
TITLES = {"BSD-2-Clause": "BSD 2-Clause License", "BSD-3-Clause": "BSD 3-Clause License"}


def full_texts() -> list[tuple[str, str]]:
    """Entire texts of the long licences: as published, up to the end of their terms, and with a title."""
    found = []
    for file in sorted(files("labourlens.llm").joinpath("full_licences").iterdir(), key=lambda x: x.name):
        name, text = file.name.removesuffix(".txt"), file.read_text("utf-8")
        terms = text.partition(END)[0]
        found += [(name, text), (name, terms), (name, terms + END)] if END in text else [(name, text)]
        if name in TITLES:
            found.append((name, f"{TITLES[name]}\n\n{text}"))
    return found


#: Spellings that count as the same: pattern on lower-case text, and the spelling used.
EQUIVALENT = [
    (r"\blicenc(?=e|ing)", "licens"),
    (r"\bversion (?=\d)", "v"),
    (r"\bv\. ?(?=\d)", "v"),
    (r"\bsub-licen", "sublicen"),
    (r"\bnon-(?=commercial|infringement)", "non"),
    ("&", " and "),
    # Holders named within the BSD texts, and the numbers or bullets of their conditions.
    (r"neither the names? of[^.]{1,120}?nor\s+the\s+names", "neither the name of nor the names"),
    (r"provided by[^.]{1,120}?(?=\W+as\s+is\b)", "provided by"),
    (r"in\s+no\s+event\s+shall[^.]{1,120}?\sbe\s+liable", "in no event shall be liable"),
    (r"\b[1-4][.)]\s+(?=redistributions|neither)", ""),
]
