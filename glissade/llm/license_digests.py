"""Finding licences by digests of canonical text.

A licence text is the same licence whatever its case, punctuation, spacing, spelling and copyright holder. All of
these are taken out before hashing, so one join on digests finds every known licence that a document, or a line of
it, consists of.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from importlib import resources

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from glissade.llm.text import let

# Words that go on after "copyright" or "(c)" where a licence's own sentences are wrapped or numbered; years and holders do not.
_PROSE = (
    "also|and|are|disclaimer|doctrines|holders?|if|in|including|interest|is|laws?|license|licence|like|line|more|notices?|of|on|or|owners?|"
    "ownership|patent|permission|resulting|statement|the software|then|those|to|treaty"
)
_CLAUSE = "representations|the licenses|under|you"
COPYRIGHT_LINE = (
    rf"(?m)^[^\p{{L}}\n]*(?:copyright\b[^\p{{L}}\p{{N}}\n]*(?!(?:{_PROSE})\b)[\p{{L}}\p{{N}}]"
    rf"|\(c\)[^\p{{L}}\p{{N}}\n]*(?!(?:{_CLAUSE})\b)[\p{{L}}\p{{N}}]|©|all rights reserved\b)[^\n]*$"
)
# Spellings that licences use for one another: pattern and the form that both get.
SPELLINGS = (
    (r"\blicence(s|d)?\b", "license$1"),
    (r"\bsub-?licens", "sublicens"),
    (r"\bnon-?commercial", "noncommercial"),
    (r"\bcopyright owner\b", "copyright holder"),
    (r"\bversion (\d)", "v$1"),
    (r"&", " and "),
    (r"https?://(www\.)?", ""),
)

# Public licence texts and notices by SPDX identifier.
_DISCLAIMER = (
    'THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES, '
    "INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE "
    "DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, "
    "EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE, "
    "DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, "
    "OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE "
    "POSSIBILITY OF SUCH DAMAGE."
)
_BSD = (
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following "
    "conditions are met:\n1. Redistributions of source code must retain the above copyright notice, this list of conditions and the "
    "following disclaimer.\n2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the "
    "following disclaimer in the documentation and/or other materials provided with the distribution.\n"
)
_MIT = (
    "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files "
    '(the "Software"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, '
    "publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do "
    "so, subject to the following conditions:\nThe above copyright notice and this permission notice shall be included in all copies or "
    'substantial portions of the Software.\nTHE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, '
    "INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT "
    "SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT "
    "OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."
)
_ISC = (
    "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that "
    "the above copyright notice and this permission notice appear in all copies.\n"
)
_ISC_DISCLAIMER = (
    'THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL IMPLIED '
    "WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL "
    "DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER "
    "TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF THIS SOFTWARE."
)
_NOTICES = (
    ("MIT", _MIT),
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    ("MIT", "SPDX-License-Identifier: MIT"),
    ("BSD-2-Clause", _BSD + _DISCLAIMER),
    ("BSD-3-Clause", _BSD + "3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote "
     "products derived from this software without specific prior written permission.\n" + _DISCLAIMER),
    ("ISC", _ISC + _ISC_DISCLAIMER),
    ("0BSD", _ISC.split(", provided")[0] + ".\n" + _ISC_DISCLAIMER),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "SPDX-License-Identifier: Apache-2.0"),
    ("GPL-3.0-only", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-3.0-only", "SPDX-License-Identifier: GPL-3.0-only"),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
)
_HEADINGS = {
    "MIT": ("MIT License", "The MIT License", "The MIT License (MIT)", "MIT License (MIT)"),
    "BSD-2-Clause": ("BSD 2-Clause License", "The BSD 2-Clause License", "BSD 2-Clause \"Simplified\" License", "BSD License"),
    "BSD-3-Clause": (
        "BSD 3-Clause License", "The BSD 3-Clause License", "BSD 3-Clause \"New\" or \"Revised\" License", "New BSD License", "BSD License"
    ),
    "ISC": ("ISC License", "The ISC License", "ISC License (ISC)"),
    "0BSD": ("BSD Zero Clause License", "Zero-Clause BSD", "BSD 0-Clause License"),
}
_END = "END OF TERMS AND CONDITIONS"


def _known_licenses() -> Iterator[tuple[str, str]]:
    """Notices, short licences with and without heading and list numbers, and the full texts in ``licenses``.

    A full text is known with and without the advice on its use that follows its terms.
    """
    for name, text in _NOTICES:
        yield name, text
        if "\n" in text:
            for body in {text, re.sub(r"(?m)^\d\. ", "", text)}:
                yield name, body
                yield from ((name, f"{heading}\n{body}") for heading in _HEADINGS.get(name, ()))
    for file in sorted(resources.files(__package__).joinpath("licenses").iterdir(), key=lambda f: f.name):
        text = file.read_text("utf-8")
        terms, end, _ = text.partition(_END)
        yield from ((file.name.removesuffix(".txt"), t) for t in {text, terms, terms + end})


KNOWN_LICENSES: Sequence[tuple[str, str]] = tuple(_known_licenses())


def canonical(text: Column) -> Column:
    """The text in lower case without copyright lines and punctuation, in one spelling, with single spaces.

    Lines stay apart, so that each can be looked up as well.
    """
    text = F.regexp_replace(F.lower(F.coalesce(text, F.lit(""))), COPYRIGHT_LINE, "")
    for pattern, form in SPELLINGS:
        text = F.regexp_replace(text, pattern, form)
    return F.regexp_replace(text, r"[^\p{L}\p{N}\n]+", " ")


def digests(text: Column) -> Column:
    """(line, digest) of the whole text, as line 0, and of each line with a letter or digit, numbered from 1.

    Numbers count all lines that are left after copyright lines have been blanked. A text of one line is a whole text only.
    """
    clean = lambda x: F.trim(F.regexp_replace(x, r"\s+", " "))
    own = lambda x, i: F.struct(i.cast("int").alias("line"), F.sha2(clean(x), 256).alias("digest"), clean(x).alias("text"))

    def both(t: Column) -> Column:
        lines = F.filter(F.transform(F.split(t, "\n"), lambda x, i: own(x, i + 1)), lambda x: x["text"] != "")
        return let(lines, lambda x: F.concat(F.array(own(t, F.lit(0))), F.when(F.size(x) > 1, x).otherwise(F.slice(x, 1, 0))))

    every = F.filter(let(canonical(text), both), lambda x: x["text"] != "")
    return F.transform(every, lambda x: F.struct(x["line"].alias("line"), x["digest"].alias("digest")))


def find_licenses(docs: DataFrame, known: Sequence[tuple[str, str]] = KNOWN_LICENSES) -> DataFrame:
    """Every known licence that a document of a table (doc_id, text), or one of its lines, consists of.

    ``known`` holds (licence name, text). Returns doc_id, line (0 for the whole text, else the line's number),
    license and digest. Documents without a known licence give no row, nor do NULL, empty and blank texts; a NULL doc_id
    is kept; repeated rows are reported each. Other columns are ignored.
    """
    spark = docs.sparkSession
    table = spark.createDataFrame(list(known), "license string, license_text string").select(
        "license", F.get(digests(F.col("license_text")), F.lit(0))["digest"].alias("digest")
    ).groupBy("digest").agg(F.min("license").alias("license"))
    found = docs.select(F.col("doc_id").cast("long"), F.explode(digests(F.col("text").cast("string"))).alias("d"))
    return found.select("doc_id", "d.*").join(F.broadcast(table), "digest").select("doc_id", "line", "license", "digest")
