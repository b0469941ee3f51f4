"""License scan: canonical digests of whole texts joined to the digests of known licenses."""

from __future__ import annotations

import re
from importlib.resources import files

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

#: Spellings that count as equal, as (pattern, replacement) over lower-case text.
EQUIVALENT_SPELLINGS = [
    ("licence", "license"), ("sub-license", "sublicense"), ("organisation", "organization"), ("favour", "favor"),
    ("non-commercial", "noncommercial"), ("per cent", "percent"), ("copyright owner", "copyright holder"),
    ("https://", "http://"), ("&", " and "),
]
#: Lines that name a copyright holder, which differ between copies of one license.
COPYRIGHT_LINE = r"(?m)^[^\p{L}\p{N}\n]*(?:copyright[ \t]+(?:\(c\)|©|[0-9<\[{])|\(c\)[ \t]|©|all rights reserved)[^\n]*$"

#: Titles that copies of short licenses have above the text.
TITLES = {
    "MIT": ["MIT License", "The MIT License", "The MIT License (MIT)"],
    "ISC": ["ISC License", "The ISC License", "ISC License (ISC)"],
    "BSD-2-Clause": ["The BSD 2-Clause License", "Simplified BSD License", "BSD License"],
    "BSD-3-Clause": ["The BSD 3-Clause License", "New BSD License", "BSD License"],
}
#: Short license texts and the notices that name a license in one line; longer texts are files of license_texts.
KNOWN_TEXTS = [
    ("MIT", """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without limitation the
rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit
persons to whom the Software is furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all copies or substantial portions of the
Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE
WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR
COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR
OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""),
    ("ISC", """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is
hereby granted, provided that the above copyright notice and this permission notice appear in all copies.

THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL
IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT,
INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN
ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF
THIS SOFTWARE."""),
    ("MIT", "Released under the MIT License."),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
]


def _usual_copies(license_id: str, text: str) -> set[str]:
    """A whole license text as it is found: with and without title, appendix and numbers of its conditions."""
    title, _, body = text.strip().partition("\n\n")
    bodies = {body} | {body[:end.end()] for end in re.finditer("END OF TERMS AND CONDITIONS", body)}
    if license_id.startswith("BSD"):
        bodies |= {re.sub(r"(?m)^\d\. ", "", x) for x in bodies}
    return bodies | {f"{t}\n\n{x}" for x in bodies for t in [title, *TITLES.get(license_id, [])]}


def known_licenses(spark: SparkSession) -> DataFrame:
    """The built-in table of license_id and text; add rows to look for more."""
    rows = KNOWN_TEXTS + [(name, f"{title}\n\n{text}") for name, text in KNOWN_TEXTS if "\n" in text for title in TITLES[name]]
    for file in files("starhouse.llm").joinpath("license_texts").iterdir():
        name = file.name.removesuffix(".txt").removesuffix(".regents")
        rows += [(name, copy) for copy in sorted(_usual_copies(name, file.read_text("utf-8")))]
    return spark.createDataFrame(rows, "license_id string, text string")


def canonical_text(text: Column) -> Column:
    """Lower case, without copyright lines and punctuation, one spelling; line ends stay."""
    text = F.lower(F.coalesce(text.cast("string"), F.lit("")))
    text = F.regexp_replace(text, COPYRIGHT_LINE, "")
    for spelling, usual in EQUIVALENT_SPELLINGS:
        text = F.replace(text, F.lit(spelling), F.lit(usual))
    return F.regexp_replace(text, r"[^\p{L}\p{N}\n]++", " ")


def _digest(text: Column) -> Column:
    return F.sha2(F.trim(F.regexp_replace(text, r"\s++", " ")), 256)


def find_licenses(docs: DataFrame, licenses: DataFrame) -> DataFrame:
    """Licenses that documents are or that a line of theirs names: doc_id, license_id, scope, occurrences.

    ``scope`` is ``text`` if the whole document has the canonical digest of a known
    text, ``line`` if one of its lines has, with the number of such lines.
    ``licenses`` has license_id and text; texts without a letter or digit are never
    known. Equal rows of ``docs`` (same doc_id) add up; a null doc_id is reported as
    null. Documents without a license have no row.
    """
    known = (licenses.select("license_id", canonical_text(licenses["text"]).alias("text")).filter(r"text rlike '[^ \n]'")
             .select("license_id", _digest(F.col("text")).alias("digest")).distinct())
    canonical = docs.select(F.col("doc_id").cast("long").alias("doc_id"), canonical_text(docs["text"]).alias("text"))
    lines = F.filter(F.transform(F.split("text", "\n"), lambda x: F.trim(x)), lambda x: x != "")
    units = F.concat(F.array(F.struct(F.lit("text").alias("scope"), _digest(F.col("text")).alias("digest"))),
                     F.transform(lines, lambda x: F.struct(F.lit("line").alias("scope"), F.sha2(x, 256).alias("digest"))))
    return (canonical.select("doc_id", F.explode(units).alias("unit")).select("doc_id", "unit.*")
            .join(known, "digest").groupBy("doc_id", "license_id", "scope").agg(F.count("*").alias("occurrences")))
