"""Licence scans: look up digests of whole normalised texts among known licences.

A document is looked up as a whole, by paragraph and by line, because a licence often
stands among other text.  Whole licences and file headers are also looked up wherever
their opening words stand, however their lines are broken.  Letter case, punctuation,
copyright lines, holders' names and equivalent spellings do not matter.  Only built-in
expressions run on the documents.
"""

from __future__ import annotations

import re
from importlib.resources import files

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_GRANT = """Permission is hereby granted, free of charge, to any person obtaining a copy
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

_ISC = """Permission to use, copy, modify, and/or distribute this software for any
purpose with or without fee is hereby granted, provided that the above
copyright notice and this permission notice appear in all copies.

THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES
WITH REGARD TO THIS SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF
MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR
ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES
WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN
ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF
OR IN CONNECTION WITH THE USE OR PERFORMANCE OF THIS SOFTWARE."""

_APACHE = """Licensed under the Apache License, Version 2.0 (the "License");
you may not use this file except in compliance with the License.
You may obtain a copy of the License at

    http://www.apache.org/licenses/LICENSE-2.0

Unless required by applicable law or agreed to in writing, software
distributed under the License is distributed on an "AS IS" BASIS,
WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied.
See the License for the specific language governing permissions and
limitations under the License."""



def _full_texts() -> list[tuple[str, str]]:
    """Licences of the folder ``license_texts``: whole, without the advice that follows the
    terms, and the terms without the title and the publisher's address."""
    found = []
    for file in sorted(files("visitpay.llm").joinpath("license_texts").iterdir(), key=lambda f: f.name):
        text = file.read_text("utf-8")
        ends = [m.end() for m in re.finditer("END OF TERMS AND CONDITIONS", text)]
        ends += [m.start() for m in re.finditer("END OF TERMS AND CONDITIONS", text)]
        for version in (text, *(text[:end] for end in ends)):
            found += [(file.name.removesuffix(".txt"), t)
                      for t in {version, re.split(r"\n +Preamble\n", version)[-1]}]
    return found


def _gnu_headers() -> list[tuple[str, str]]:
    """What file headers say of the GNU licences, from where their wording is fixed."""
    found = []
    for family, name, version in (("GPL", "", "2.0"), ("GPL", "", "3.0"), ("LGPL", "Library ", "2.0"),
                                  ("LGPL", "Lesser ", "2.1"), ("LGPL", "Lesser ", "3.0"),
                                  ("AGPL", "Affero ", "3.0")):
        number = version.removesuffix(".0")
        terms = f"redistribute it and/or modify it under the terms of the GNU {name}General Public License"
        by = "as published by the Free Software Foundation"
        found += [(f"{family}-{version}-or-later", f"{terms} {by}, either version {number}{of}, "
                   "or (at your option) any later version") for of in (" of the License", "")]
        found += [(f"{family}-{version}-only", f"{terms} {by}, version {number} of the License"),
                  (f"{family}-{version}-only", f"{terms} version {number} {by}"),
                  (f"{family}-{version}-only", f"{terms}, version {number}, {by}")]
    return found


# SPDX identifiers and the licence texts, opening paragraphs or usual notices that stand
# for them.
KNOWN = [
    ("MIT", "MIT License\n\n" + _GRANT), ("MIT", "The MIT License (MIT)\n\n" + _GRANT), ("MIT", _GRANT),
    ("MIT", _GRANT.split("\n\n")[0]), ("ISC", _ISC.split("\n\n")[0]),
    ("Apache-2.0", _APACHE.split("\n\n")[0]),
    ("MIT", "Released under the MIT License."), ("MIT", "Licensed under the MIT License."),
    ("MIT", "This project is licensed under the MIT License."),
    ("ISC", "ISC License\n\n" + _ISC), ("ISC", _ISC), ("ISC", "Licensed under the ISC License."),
    ("Apache-2.0", _APACHE), ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "Released under the Apache License, Version 2.0."),
    ("GPL-3.0-only", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-3.0-only", "Licensed under the GNU General Public License, version 3."),
    ("GPL-2.0-only", "Licensed under the GNU General Public License, version 2."),
    ("BSD-3-Clause", "Licensed under the BSD 3-Clause License."),
    ("BSD-2-Clause", "Licensed under the BSD 2-Clause License."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("CC0-1.0", "Released under CC0 1.0."), ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."), ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-NC-SA-4.0", "Licensed under CC BY-NC-SA 4.0."),
    *((i, f"SPDX-License-Identifier: {i}") for i in
      ("MIT", "ISC", "Apache-2.0", "GPL-2.0-only", "GPL-3.0-only", "BSD-2-Clause", "BSD-3-Clause",
       "MPL-2.0", "CC0-1.0", "CC-BY-4.0", "CC-BY-SA-4.0", "CC-BY-NC-4.0", "CC-BY-NC-SA-4.0")),
    *((i, f"{title}\n\n{text}") for i, text in _full_texts() if i.startswith("BSD")
      for title in (i.replace("-", " ", 1) + " License", f"The {i.replace('-', ' ', 1)} License")),
    *_full_texts(), *_gnu_headers(),
]

# Texts of so many words are also found in the middle of a paragraph, by their first words.
PASSAGE_WORDS, OPENING_WORDS = 15, 10

# What counts as one spelling; applied to lower-case text without punctuation.
SPELLINGS = [
    ("licence", "license"), (r"\bsub licens", "sublicens"), (r"\bnon ", "non"),
    (r"(\w{3})is(e|ed|es|ing|ation)\b", "$1iz$2"), (r"(\w{3})our", "$1or"), (r"\bwhilst\b", "while"),
    (r"\bcopyright owner", "copyright holder"), (r"\bhttps\b", "http"),
]

# The same for whole texts on one line: names of holders, list marks, and the sample header
# in the GNU licences' advice, which licenses nothing.
WORDINGS = [
    (r"\b(?:\d|[a-c]|i+) (redistributions (?:of source|in binary)|neither the name)", "$1"),
    (r"\bneither the names? of .{1,150}? n?or the names of (?:its|their|any|the) contributors",
     "neither the name of the copyright holder nor the names of its contributors"),
    (r"\bprovided by .{1,150}? as is and any", "provided by the copyright holders as is and any"),
    (r"\bin no event shall .{1,150}? be liable", "in no event shall the copyright holders be liable"),
    (r"\bidea of what it does this (?:program|library) is free software you can redistribute",
     "idea of what it does"),
    (r"\bfoundation (version [\d ]+(?:of the license )?or at your option)", "foundation either $1"),
]


def canonical(text: Column) -> Column:
    """Normalised text that keeps its line breaks."""
    text = F.lower(text)
    text = F.regexp_replace(text, r"(?m)^[^\p{L}\n]*(?:(?:copyright|\(c\)|©)[^\n]*(?:\(c\)|©|\d{4})[^\n]*"
                                  r"|all rights reserved[^\p{L}\n]*)$", "")
    text = F.regexp_replace(text, r"[^\p{L}\p{N}\n]+", " ")
    for pattern, spelling in SPELLINGS:
        text = F.regexp_replace(text, pattern, spelling)
    return F.regexp_replace(text, r"(?m)^ | $", "")


def _one_line(text: Column) -> Column:
    return F.trim(F.regexp_replace(text, r"\n+", " "))


def _whole(text: Column) -> Column:
    text = _one_line(text)
    for pattern, wording in WORDINGS:
        text = F.regexp_replace(text, pattern, wording)
    return text


def _passages(text: Column, known: list[str]) -> Column:
    """Parts of ``text`` that open like a known text, each as long as that text."""
    openings = {(" ".join(t.split(" ")[:OPENING_WORDS]), len(t)) for t in known
                if t.count(" ") + 1 >= PASSAGE_WORDS}
    if not openings:
        return F.array().cast("array<string>")
    table = F.array(*(F.struct(F.lit(o).alias("opening"), F.lit(n).alias("length"))
                      for o, n in sorted(openings)))
    return F.flatten(F.transform(
        F.filter(table, lambda o: F.contains(text, o["opening"])),
        lambda o: F.transform(F.slice(F.split(text, o["opening"]), 2, 1 << 30),
                              lambda rest: F.left(F.concat(o["opening"], rest), o["length"]))))


def scan_licenses(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  known: list[tuple[str, str]] | None = None) -> DataFrame:
    """Known licences in each document; a document without any has no row.

    Returns ``id_col``, ``license_id``, ``whole_text`` (the document is nothing but the
    licence) and ``places`` (paragraphs, lines and longer passages that are one).  Null and empty texts match
    nothing.  Rows that share an id are counted together.
    """
    spark = docs.sparkSession
    texts = (spark.createDataFrame(known or KNOWN, "license_id string, text string")
             .select("license_id", _whole(canonical(F.col("text"))).alias("text")).distinct().collect())
    digests = (spark.createDataFrame(texts, "license_id string, text string")
               .select("license_id", F.sha2("text", 256).alias("digest")))
    text = canonical(F.col("text"))
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).select("id", text.alias("text"))
    rows = rows.select("id", "text", _whole(F.col("text")).alias("whole"))

    def units(scope: str, parts: Column) -> Column:
        return F.transform(parts, lambda p: F.struct(F.lit(scope).alias("scope"), p.alias("text")))

    def split(pattern: str) -> Column:
        return F.transform(F.split("text", pattern), _one_line)

    found = rows.select("id", F.explode(F.concat(
        units("text", F.array("whole")), units("paragraph", split(r"\n\n+")), units("line", split(r"\n")),
        units("passage", _passages(F.col("whole"), [r["text"] for r in texts])))).alias("unit")).where("unit.text != ''")
    return (found.select("id", "unit.scope", F.sha2("unit.text", 256).alias("digest"))
            .join(F.broadcast(digests), "digest")
            .groupBy(F.col("id").alias(id_col), "license_id")
            .agg(F.max(F.col("scope") == "text").alias("whole_text"),
                 F.count_if(F.col("scope") != "text").alias("places")))
