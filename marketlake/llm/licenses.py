"""Licence scan: documents that consist of, or carry, a known licence text."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_MIT_GRANT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without limitation the
rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit
persons to whom the Software is furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all copies or substantial portions of the
Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE
WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR
COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR
OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""

_ISC_GRANT = """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby
granted{}

THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL
IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT,
INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN
ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF
THIS SOFTWARE."""

_APACHE_NOTICE = """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
compliance with the License. You may obtain a copy of the License at

http://www.apache.org/licenses/LICENSE-2.0

Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an
"AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the specific
language governing permissions and limitations under the License."""

_BSD_GRANT = """Redistribution and use in source and binary forms, with or without modification, are permitted provided that
the following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following
disclaimer.

2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following
disclaimer in the documentation and/or other materials provided with the distribution.

{}THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES,
INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE
DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL,
SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES;
LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER IN
CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF THIS SOFTWARE,
EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."""

_BSD_THIRD = """3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote
products derived from this software without specific prior written permission.

"""

_ZLIB = """This software is provided 'as-is', without any express or implied warranty. In no event will the authors be held
liable for any damages arising from the use of this software.

Permission is granted to anyone to use this software for any purpose, including commercial applications, and to alter it
and redistribute it freely, subject to the following restrictions:

1. The origin of this software must not be misrepresented; you must not claim that you wrote the original software. If
you use this software in a product, an acknowledgment in the product documentation would be appreciated but is not
required.

2. Altered source versions must be plainly marked as such, and must not be misrepresented as being the original software.

3. This notice may not be removed or altered from any source distribution."""

# Licence texts and notices by SPDX identifier. Further ones are passed as a table.
KNOWN = (
    ("MIT", _MIT_GRANT),
    ("MIT", "MIT License\n\n" + _MIT_GRANT),
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    ("ISC", _ISC_GRANT.format(", provided that the above copyright notice and this permission notice appear in all copies.")),
    ("0BSD", _ISC_GRANT.format(".")),
    ("BSD-2-Clause", _BSD_GRANT.format("")),
    ("BSD-3-Clause", _BSD_GRANT.format(_BSD_THIRD)),
    ("Zlib", _ZLIB),
    ("Apache-2.0", _APACHE_NOTICE),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("GPL-3.0-only", "This work is licensed under the GNU General Public License, version 3."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
)

PARAGRAPH_END = r"\n\s*\n"
# Lines that name a copyright holder, not those of a licence that happen to start with the word.
COPYRIGHT_LINE = r"(?m)^[\s*#/]*(?:copyright\s*(?:\(c\)|©|:|by\b|[\[<{]|\d{4})|\(c\)|©|all rights reserved).*$"

# Spellings that licence texts use for the same word.
EQUIVALENT = (
    (r"\blicence", "license"),
    (r"\bsub[ -]licen[cs]e", "sublicense"),
    (r"\bnon[ -]infringement\b", "noninfringement"),
    (r"\bmerchantibility\b", "merchantability"),
    (r"\bfulfilment\b", "fulfillment"),
    (r"\borganisation", "organization"),
    (r"\bhttps\b", "http"),
    (r"&", " and "),
)


def canonical(text: Column) -> Column:
    """Lower case, without copyright lines, with one spelling per word and
    single spaces for everything but letters and digits."""
    text = F.regexp_replace(F.lower(text), COPYRIGHT_LINE, " ")
    for pattern, word in EQUIVALENT:
        text = F.regexp_replace(text, pattern, word)
    return F.trim(F.regexp_replace(text, r"[^\p{L}\p{N}]+", " "))


def paragraphs(text: Column) -> Column:
    """The canonical paragraphs that have a word."""
    return F.filter(F.transform(F.split(text, PARAGRAPH_END), canonical), lambda p: p != "")


def known_digests(texts: DataFrame) -> DataFrame:
    """``license_id`` and ``digest`` of the texts (``license_id``, ``text``)."""
    digests = texts.select("license_id", F.sha2(canonical(F.col("text")), 256).alias("digest"))
    return digests.groupBy("digest").agg(F.min("license_id").alias("license_id"))


def _marker_words(texts: DataFrame) -> str:
    """A pattern with the longest word of each known text that has only one
    spelling. Texts without any of these words need no closer look."""
    single = F.filter(F.split(canonical(F.col("text")), " "), lambda w: ~w.rlike("^(?:(?:sub)?licen|nonin|mercha|fulfil|organi|http|and$)"))
    longest = F.array_max(F.transform(single, lambda w: F.struct(F.length(w).alias("n"), w.alias("word"))))["word"]
    return "|".join(sorted({row.word or "" for row in texts.select(longest.alias("word")).distinct().collect()})) or "$^"


def scan_licenses(docs: DataFrame, texts: DataFrame | None = None) -> DataFrame:
    """Licences of documents: one row per ``doc_id``, ``license_id`` and
    ``part``, with the number of places ``n``.

    The whole text (``part`` = document), each line, and each run of as many
    paragraphs as a known text has (``part`` = paragraph) is compared with the
    known texts by the digest of its canonical form, so a match is a whole
    licence text or notice and never a mention of one. Null and empty texts
    match nothing; repeated rows count as further places.
    ``texts`` (``license_id``, ``text``) replaces the known texts.
    """
    spark = docs.sparkSession
    if texts is None:
        texts = spark.createDataFrame(KNOWN, "license_id string, text string")
    digests = known_digests(texts.where(F.trim(F.coalesce("text", F.lit(""))) != ""))
    lengths = [row.n for row in texts.select(F.size(paragraphs(F.col("text"))).alias("n")).distinct().collect() if row.n > 0]
    likely = F.lower("text").rlike(pattern := _marker_words(texts))
    part = lambda name, pieces: F.transform(pieces, lambda p: F.struct(F.lit(name).alias("part"), p.alias("piece")))
    pieces = F.concat(
        part("document", F.array("text")),
        F.when(F.col("text").contains("\n"), part("line", F.split("text", "\n"))).otherwise(F.array()),
    )
    docs = docs.where(likely).select("doc_id", "text")
    found = docs.select("doc_id", F.explode(pieces).alias("p")).select("doc_id", "p.*")
    found = found.where(F.lower("piece").rlike(pattern))
    found = found.select("doc_id", "part", F.sha2(canonical(F.col("piece")), 256).alias("digest"))

    def runs_of(n: int) -> Column:
        run = lambda at: F.sha2(F.array_join(F.slice("paragraphs", at + 1, n), " "), 256)
        starts = F.sequence(F.lit(0), F.size("paragraphs") - n)
        return F.when(F.size("paragraphs") >= n, F.transform(starts, run)).otherwise(F.array())

    split = docs.where(F.col("text").rlike(PARAGRAPH_END)).select("doc_id", F.explode(F.array(paragraphs(F.col("text")))).alias("paragraphs"))
    if lengths:
        found = found.unionByName(split.select("doc_id", F.lit("paragraph").alias("part"), F.explode(F.concat(*map(runs_of, lengths))).alias("digest")))
    return found.join(digests, "digest").groupBy("doc_id", "license_id", "part").agg(F.count("*").alias("n"))
