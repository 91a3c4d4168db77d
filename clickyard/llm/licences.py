"""Recognise licence texts and notices by the digest of their canonical form.

Case, punctuation, white space, copyright notices and spellings that mean the
same don't count, nor how the lines are wrapped.  Whole texts, and single lines
as notices, are joined to the digests of known licences.
"""

from __future__ import annotations

import re
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Spellings with one meaning, as whole words.
EQUIVALENT = {
    "licence": "license", "licences": "licenses", "licenced": "licensed", "sub license": "sublicense",
    "non commercial": "noncommercial", "per cent": "percent", "organisation": "organization", "favour": "favor",
    "merchantibility": "merchantability", "copyright owner": "copyright holder", "v2": "version 2", "v3": "version 3",
    "version 2 0": "version 2", "version 3 0": "version 3", "http": "https",
}

#: Licences in full, one file each, named by their SPDX identifiers.
TEXTS = Path(__file__).with_name("licence_texts")

#: Titles that stand above some licences, or don't.
TITLES = {
    "MIT": ["The MIT License", "The MIT License (MIT)"],
    "ISC": ["ISC License", "The ISC License"],
    "BSD-2-Clause": ["BSD 2-Clause License", "The BSD 2-Clause License"],
    "BSD-3-Clause": ["BSD 3-Clause License", "The BSD 3-Clause License"],
}

#: Notices in common use, and short licences in full.
KNOWN = [
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "SPDX-License-Identifier: Apache-2.0"),
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    ("MIT", "SPDX-License-Identifier: MIT"),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-3.0", "SPDX-License-Identifier: GPL-3.0-only"),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2."),
    ("BSD-3-Clause", "SPDX-License-Identifier: BSD-3-Clause"),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC0-1.0", "Licensed under CC0 1.0."),
    ("MIT", """MIT License

Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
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
]


#: Lines that are copyright notices, in canonical form; running text can begin a line with "copyright" too.
NOTICE = r"(?m)^ *+(?:copyright +(?:c|year|yyyy|[12]\d{3}) |c +(?:year|[12]\d{3}) |all rights reserved *$)[^\n]*+$"
#: Where a BSD licence names its holder.
HOLDER = r"neither the names? of .{1,200}? nor the names? of"


def canonical(text: Column) -> Column:
    """The text's canonical form, line by line: words of letters and digits with single blanks between."""
    text = F.regexp_replace(F.replace(F.lower(text), F.lit("©"), F.lit(" c ")), r"[^\p{L}\p{N}\n]++", " ")
    text = F.concat(F.lit(" "), F.replace(text, F.lit("\n"), F.lit(" \n ")), F.lit(" "))
    return _same_spelling(text, EQUIVALENT)


def _same_spelling(text: Column, spellings) -> Column:
    for spelling in spellings:
        text = F.replace(text, F.lit(f" {spelling} "), F.lit(f" {EQUIVALENT[spelling]} "))
    return text


def _whole(form: Column) -> Column:
    """A canonical form as one line; only now do spellings meet that a line's end parted."""
    text = F.concat(F.lit(" "), F.trim(F.regexp_replace(form, r"\s+", " ")), F.lit(" "))
    return F.trim(F.regexp_replace(_same_spelling(text, [x for x in EQUIVALENT if " " in x]), HOLDER, "neither"))


def _wholes(form: Column) -> Column:
    """The whole text with its copyright notices and, if there are any, without them.

    Some licences hold notices of their own, which other wrapping can move into running text.
    """
    without = _whole(F.regexp_replace(form, NOTICE, ""))
    return F.when(form.rlike(NOTICE), F.array(_whole(form), without)).otherwise(F.array(_whole(form)))


def _digest(text: Column) -> Column:
    return F.when(text != "", F.sha2(text, 256))


def known_licences(spark: SparkSession) -> DataFrame:
    """(licence, text) of notices and of full texts, these also with other titles, without list numbers or appendix."""
    known = KNOWN + [(path.stem, path.read_text(encoding="utf-8")) for path in sorted(TEXTS.glob("*.txt"))]
    for name, text in list(known):
        terms, end, _ = text.partition("END OF TERMS AND CONDITIONS")
        if end:
            known += [(name, terms), (name, terms + end)]
        elif name in TITLES and len(text) > 500:
            text = text.removeprefix("MIT License\n")
            for body in (text, re.sub(r"(?m)^ *\d\. ", "", text)):
                known += [(name, f"{title}\n{body}") for title in ["", *TITLES[name]]]
    return spark.createDataFrame(known, "licence string, text string")


def find_licences(docs: DataFrame, known: DataFrame | None = None, id_: str = "doc_id", text: str = "text") -> DataFrame:
    """(id, licence, notices) of every document.

    ``licence`` is the one whose text the whole document is, or null; ``notices``
    are the licences that single lines name, each once, in alphabetical order.
    ``known`` has the columns licence and text.  Null and empty texts, and lines
    without words, match nothing.  Rows that share an id get the findings of all.
    """
    known = known_licences(docs.sparkSession) if known is None else known
    digests = (known.select("licence", F.explode(_wholes(canonical(F.col("text")))).alias("text"))
               .select("licence", _digest(F.col("text")).alias("digest"))
               .where("digest IS NOT NULL").groupBy("digest").agg(F.min("licence").alias("licence")))
    forms = docs.select(F.col(id_).alias("id"), F.inline(F.array(F.struct(canonical(F.coalesce(text, F.lit(""))).alias("form")))))
    wholes = F.transform(_wholes(F.col("form")), lambda x: F.struct(F.lit(True).alias("whole"), x.alias("part")))
    lines = F.transform(F.array_distinct(F.split("form", "\n")), lambda x: F.struct(F.lit(False).alias("whole"), F.trim(x).alias("part")))
    parts = forms.select("id", F.inline(F.concat(wholes, lines))).select("id", "whole", _digest(F.col("part")).alias("digest"))
    found = (parts.join(digests, "digest").groupBy("id")
             .agg(F.min(F.when(F.col("whole"), F.col("licence"))).alias("licence"),
                  F.array_sort(F.collect_set(F.when(~F.col("whole"), F.col("licence")))).alias("notices")))
    return (docs.select(F.col(id_).alias("id")).join(found, "id", "left")
            .select(F.col("id").alias(id_), "licence", F.coalesce("notices", F.array().cast("array<string>")).alias("notices")))
