"""Licence scan: documents and lines that are known licence texts or notices.

Texts are brought to one form, without case, punctuation, copyright lines and
differences of spelling, and looked up whole by their digest. The cost is one
pass over the corpus and one join with a small table, however many licences
are known.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from importlib.resources import files
from itertools import product

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from curbside.llm.tables import read_table, stored

BROADCAST_ROWS = 1_000_000
# Spellings that licence texts use for the same word.
SPELLINGS = {
    "licence": "license", "licenced": "licensed", "sub license": "sublicense", "non commercial": "noncommercial",
    "copyright holder": "copyright owner", "organisation": "organization", "favour": "favor", "merchantibility": "merchantability",
    "v": "version", "ver": "version", "https": "http",
}
_GNU = {"GPL": ("GNU General Public License", "GNU GPL"), "LGPL": ("GNU Lesser General Public License", "GNU LGPL"),
        "AGPL": ("GNU Affero General Public License", "GNU AGPL"), "GFDL": ("GNU Free Documentation License", "GNU FDL")}
_CREATIVE_COMMONS = {
    "BY": "Attribution", "BY-SA": "Attribution-ShareAlike", "BY-ND": "Attribution-NoDerivatives", "BY-NC": "Attribution-NonCommercial",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike", "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}
# What licences are called in notices, by SPDX name.
LICENCE_NAMES = {
    "MIT": ["MIT", "Expat"],
    "ISC": ["ISC"],
    "Apache-2.0": ["Apache 2.0", "Apache 2", "Apache License, Version 2.0", "Apache License 2.0", "Apache Software License, Version 2.0", "ALv2"],
    "BSD-2-Clause": ["BSD 2-Clause", "2-Clause BSD", "Simplified BSD", "FreeBSD"],
    "BSD-3-Clause": ["BSD 3-Clause", "3-Clause BSD", "New BSD", "Modified BSD", "Revised BSD"],
    "MPL-1.1": ["MPL 1.1", "Mozilla Public License 1.1", "Mozilla Public License, version 1.1"],
    "MPL-2.0": ["MPL 2.0", "Mozilla Public License 2.0", "Mozilla Public License, version 2.0"],
    "CC0-1.0": ["CC0", "CC0 1.0", "CC0 1.0 Universal", "Creative Commons Zero", "Creative Commons CC0 1.0 Universal"],
    **{
        f"{short}-{number}": [
            f"{name}{mark}{number[: size]}{later}"
            for name, mark, size, later in product(
                (short, *_GNU[short]), (" ", " v", "v", ", version "), (3, 1) if number.endswith(".0") else (3,),
                ("", " only", " or later", " or any later version"),
            )
        ]
        for short, numbers in {"GPL": ("1.0", "2.0", "3.0"), "LGPL": ("2.0", "2.1", "3.0"), "AGPL": ("3.0",), "GFDL": ("1.2", "1.3")}.items()
        for number in numbers
    },
    **{
        f"CC-{short}-{number}": [
            f"CC {short} {number}", f"CC-{short} {number} International" if number == "4.0" else f"CC-{short} {number} Unported",
            f"Creative Commons {name} {number}", f"Creative Commons {name} {number} {'International' if number == '4.0' else 'Unported'}",
            f"Creative Commons {short} {number}",
        ]
        for (short, name), number in product(_CREATIVE_COMMONS.items(), ("3.0", "4.0"))
    },
}
# "This work is licensed under the terms of the ...", and shorter.
SUBJECTS = ["", *(f"this {x} is " for x in ("work", "software", "project", "program", "code", "file", "document", "text", "article", "content"))]
VERBS = ("licensed", "released", "distributed", "available", "published")
ARTICLES = ("", "the ", "a ", "the terms of the ")
# Ends of the terms, behind which some texts explain their use, and the notices proposed there.
END_OF_TERMS = "END OF TERMS AND CONDITIONS"
PROPOSED_NOTICE = re.compile(
    r"This (?:program|library) is free software.*?for more details\."
    r"|Licensed under the Apache License.*?limitations under the License\."
    r"|This Source Code Form is subject to.*?MPL/2\.0/\.",
    re.DOTALL,
)
# Further texts and notices, by SPDX name.
KNOWN_LICENCES = [
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("Apache-2.0", 'Licensed under the Apache License, Version 2.0 (the "License");'),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("MIT", """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
associated documentation files (the "Software"), to deal in the Software without restriction, including without
limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the
Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:
The above copyright notice and this permission notice shall be included in all copies or substantial portions of
the Software.
THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO
THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE
AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF
CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS
IN THE SOFTWARE."""),
    ("ISC", """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee
is hereby granted, provided that the above copyright notice and this permission notice appear in all copies.
THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING
ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL,
DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS,
WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE
USE OR PERFORMANCE OF THIS SOFTWARE."""),
]
COPYRIGHT_LINE = r"(?im)^[^\p{L}\n]*(?:copyright\b|\(c\)|©)[^\n]*[0-9]{4}[^\n]*$|^[^\p{L}\n]*all rights reserved[^\p{L}\n]*$"


def licence_digest(text: Column) -> Column:
    """Digest of a licence text in its common form; null when nothing is left."""
    plain = F.regexp_replace(F.lower(F.regexp_replace(text, COPYRIGHT_LINE, " ")), r"[^\p{L}\p{N}]+", " ")
    plain = F.concat(F.lit(" "), F.trim(plain), F.lit(" "))
    for spelling, usual in SPELLINGS.items():
        plain = F.replace(plain, F.lit(f" {spelling} "), F.lit(f" {usual} "))
    return F.when(F.length(F.trim(plain)) > 0, F.unhex(F.sha2(F.trim(plain), 256)))


def _full_texts() -> Iterator[tuple[str, str]]:
    """The shipped licence texts, with and without what stands around their terms."""
    for file in files(__package__).joinpath("licence_texts").iterdir():
        name, text = file.name.removesuffix(".txt"), file.read_text(encoding="utf-8")
        yield name, text
        if END_OF_TERMS in text:
            terms = text[: text.rindex(END_OF_TERMS)]
            yield from ((name, terms), (name, terms + END_OF_TERMS))
        if name.startswith("BSD"):  # its conditions are numbered or bulleted
            yield name, re.sub(r"(?m)^ *[0-9]\.", "", text)
        for notice in PROPOSED_NOTICE.findall(text):
            yield name, notice


def _notices(spark: SparkSession) -> DataFrame:
    """One-line notices in the usual wordings: each opening with each name."""
    openings = ["License: ", "SPDX-License-Identifier: ", *(f"{s}{verb} under {a}" for s, verb, a in product(SUBJECTS, VERBS, ARTICLES))]
    called = {
        (licence, name + end)
        for licence, names in LICENCE_NAMES.items()
        for name in (licence, *names)
        for end in ("", " license")
        if not end or "license" not in name.lower()
    }
    names = spark.createDataFrame(sorted(called), "licence string, name string")
    starts = spark.createDataFrame([(x,) for x in openings], "opening string")
    return names.crossJoin(F.broadcast(starts)).select("licence", F.concat("opening", "name").alias("text"))


def known_licences(spark: SparkSession) -> DataFrame:
    """(``licence``, ``text``) of the licences known without further tables."""
    return spark.createDataFrame([*KNOWN_LICENCES, *_full_texts()], "licence string, text string").unionByName(_notices(spark))


def licence_scan(
    docs: DataFrame, known: DataFrame, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """The known licences that each document is or names.

    ``known`` has the columns ``licence`` and ``text``. Returns per row of
    ``docs``: ``doc_id``; ``licence``, if the whole text is a known one, else
    null; and ``notices``, the sorted names of licences of which a line is the
    whole text, comma-joined, empty if none.

    Null and empty texts match nothing, nor do known texts without a letter or
    digit. A text known under several names goes by the first. Rows repeating
    an id share their notices; those without an id are told apart by their text. Empty tables are allowed on both sides; further
    columns are ignored.
    """
    names = known.select(licence_digest(F.col("text")).alias("digest"), F.col("licence").alias("name"))
    names = stored(names.where("digest is not null").groupBy("digest").agg(F.min("name").alias("name")), "licences")
    names = F.broadcast(names) if names.count() <= BROADCAST_ROWS else names
    texts = docs.select(F.col(id_column).alias("doc_id"), F.col(text_column).alias("text"))
    texts = texts.withColumn("unnamed", F.when(F.col("doc_id").isNull(), F.xxhash64("text")))
    lines = texts.select("doc_id", "unnamed", F.explode_outer(F.split("text", "\n")).alias("line"))
    notices = (
        lines.select("doc_id", "unnamed", licence_digest(F.col("line")).alias("digest")).join(names, "digest")
        .groupBy(F.col("doc_id").alias("id"), F.col("unnamed").alias("hash")).agg(F.array_join(F.array_sort(F.collect_set("name")), ",").alias("notices"))
    )
    return (
        texts.select("doc_id", "unnamed", licence_digest(F.col("text")).alias("digest")).join(names, "digest", "left")
        .join(notices, F.expr("doc_id <=> id AND unnamed <=> hash"), "left")
        .select("doc_id", F.col("name").alias("licence"), F.coalesce("notices", F.lit("")).alias("notices"))
    )


def document_licences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licences that the documents of the folder are or name."""
    return licence_scan(read_table(spark, data_dir, "documents"), known_licences(spark))
