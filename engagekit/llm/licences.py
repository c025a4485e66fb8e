"""Finding licence texts by canonical digests.

A text is brought to a canonical form: lower case, no copyright lines, one
spelling for equivalent words, letters and digits only, single blanks. Its
digest is then looked up among those of known licences. Looked up are runs of
whole lines that begin with the first words of a known text and are as long as
one, however they are wrapped or set apart, so that a licence file, a pasted
licence and a one-line notice are all found.

The known texts are a table of the caller's (licence, text); ``KNOWN`` has
common notices, headers and full texts.
"""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from engagekit.llm.text import read

_GRANT = """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is
hereby granted"""
_AS_IS = """THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING
ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT,
INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN
ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF
THIS SOFTWARE."""

_CONDITIONS = """Redistribution and use in source and binary forms, with or without modification, are permitted provided
that the following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following
disclaimer.

2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following
disclaimer in the documentation and/or other materials provided with the distribution."""
_NO_NAMES = """3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote
products derived from this software without specific prior written permission."""
_NO_WARRANTY = """THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED
WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE
ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL,
SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES;
LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER IN
CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF THIS
SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."""


def _full_texts() -> list[tuple[str, str]]:
    """The long licences, each with and without what follows its terms."""
    texts = [(p.stem, p.read_text("utf-8")) for p in sorted((Path(__file__).parent / "licence_texts").glob("*.txt"))]
    end = "END OF TERMS AND CONDITIONS"
    return texts + [(name, text[:text.index(end) + more]) for name, text in texts if end in text for more in (0, len(end))]


def _gnu_headers() -> list[tuple[str, str]]:
    return [(f"{name}-{version}{'' if '.' in version else '.0'}",
             f"This {work} is free software; you can redistribute it and/or modify it under the terms of the GNU {kind}General "
             f"Public License as published by the Free Software Foundation; either version {version} of the License, or (at "
             "your option) any later version.")
            for name, kind, versions in (("GPL", "", ("2", "3")), ("LGPL", "Lesser ", ("2.1", "3")), ("AGPL", "Affero ", ("3",)))
            for version in versions for work in ("program", "library", "file", "software")]


# Texts and notices by SPDX identifier.
KNOWN = [
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    ("MIT", "This project is licensed under the MIT License."),
    ("MIT", """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
associated documentation files (the "Software"), to deal in the Software without restriction, including without
limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software,
and to permit persons to whom the Software is furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all copies or substantial portions of the
Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE
WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR
COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR
OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""),
    ("ISC", f"""{_GRANT}, provided that the above copyright notice and this permission notice appear in all copies.

{_AS_IS}"""),
    ("0BSD", f"{_GRANT}.\n\n{_AS_IS}"),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0"""),
    ("BSD-2-Clause", f"{_CONDITIONS}\n\n{_NO_WARRANTY}"),
    ("BSD-3-Clause", f"{_CONDITIONS}\n\n{_NO_NAMES}\n\n{_NO_WARRANTY}"),
    ("MPL-2.0", """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was
not distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/."""),
    *_gnu_headers(),
    *_full_texts(),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-3.0", "Licensed under the GNU General Public License, version 3."),
    ("GPL-2.0", "Licensed under the GNU General Public License, version 2."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC0-1.0", "Released into the public domain under CC0 1.0."),
]

# Words that mean the same in a licence: (pattern, spelling used).
SPELLINGS = [
    (r"\blicen[cs]e", "license"),
    (r"\bhttps://", "http://"),
    (r"\band/or\b", "or"),
    (r"\bnon-?commercial\b", "noncommercial"),
    (r"\bnon-?infringement\b", "noninfringement"),
    (r"\bsub-?licen[cs]e", "sublicense"),
    (r"\bversion (?=\d)|\bv\.? ?(?=\d)", "version "),
    (r"\bneither the names? of [\s\S]{1,200}?\bcontributors\b", "neither the holder nor contributors"),
    (r"\b(?:copyright\s+(?:holder|owner)s?|regents|authors?)\s+(?:and|or)\s+contributors\b", "holder and contributors"),
    (r"(?m)^[^\p{L}\p{N}\n]*\d[.)] ", ""),  # numbers of a list
]
# A title at the beginning of a text or paragraph, with its version and address.
TITLE = (r"(?m)(?:\A\s*|(?<=\n)[^\S\n]*\n)[^\p{L}\p{N}\n]*(?:the )?(?:(?:mit|expat|x11|isc|apache|zlib|mozilla public|"
         r"gnu (?:lesser |library |affero )?general public|(?:(?:new|modified|simplified|revised|[0-4][- ]clause) ){0,4}0?bsd"
         r"(?:[- ][0-4][- ]clause)?) licen[cs]e)(?:[^\S\n]*\([^)\n]*\))?[^\p{L}\p{N}\n]*"
         r"(?:\s*version \d[\d.]*(?:, \w+(?: \d+)?(?: \d{4})?)?[^\S\n]*)?(?:\s*https?://\S+[^\S\n]*)?$")
COPYRIGHT_LINE = r"(?m)^[^\p{L}\n(©]*(?:copyright\b(?!,|\s+(?:notice|holder|owner|licen|law|interest|statement|disclaimer|treat|and |or |on |in |to |is |the ))|\(c\)(?! (?:you|if|the|to|any|an?|all|in) )|©|all rights reserved)[^\n]*$"


def canonical(text: Column) -> Column:
    """The canonical form of a text: words with one blank or, between lines, one line end."""
    text = F.regexp_replace(F.regexp_replace(F.lower(text), TITLE, "\n"), COPYRIGHT_LINE, "")
    for pattern, spelling in SPELLINGS:
        text = F.regexp_replace(text, pattern, spelling)
    text = F.regexp_replace(F.regexp_replace(text, r"[^\p{L}\p{N}\n]+", " "), r" ?\n[ \n]*", "\n")
    return F.trim(F.regexp_replace(text, r"\A\n|\n\z", ""))


def _digest(canonical_text: Column) -> Column:
    return F.sha2(F.translate(canonical_text, "\n", " "), 256)


def find_licences(docs: DataFrame, known: DataFrame) -> DataFrame:
    """The licences named in each document of ``docs`` (doc_id, text).

    ``known`` has licence and text. Returns doc_id, licences (sorted, each
    once) and whole_text (whether the document is nothing but a licence), one
    row per doc_id with a licence. NULL, empty and blank texts have none, nor
    do known texts without letters and digits count. Rows that repeat a
    doc_id are one document. An empty table gives an empty result.
    """
    texts = known.select("licence", canonical(F.col("text")).alias("text")).where("text != ''")
    digests = texts.select("licence", _digest(F.col("text")).alias("digest")).distinct()
    # a few words and a length of each known text
    forms = texts.select(F.substring_index(F.translate("text", "\n", " "), " ", 3).alias("start"),
                         F.length("text").alias("size")).distinct().collect()
    starts = "|".join(sorted({r.start.replace(" ", r"[ \n]") for r in forms})) or r"\z\A."
    sizes = sorted({r.size for r in forms}) or [0]
    begin = rf"(?m)^(?=(?:{starts})(?:[ \n]|\z))"
    text = (docs.where(F.col("text").isNotNull()).select("doc_id", canonical(F.col("text")).alias("text"))
            .where(F.col("text").rlike(begin)))
    cuts = text.withColumn("cuts", F.split("text", begin, -1)).withColumn("places", F.expr("""aggregate(cuts,
        named_struct('at', 1, 'all', cast(array() as array<int>)),
        (a, x) -> named_struct('at', a.at + length(x), 'all', concat(a.all, array(a.at))), a -> a.all)"""))
    # of the text from each place on, the runs that are as long as a known text and end with a line
    parts = cuts.withColumn("sizes", F.array(*map(F.lit, sizes))).select("doc_id", F.explode(F.expr(f"""array_distinct(flatten(
        transform(places, at -> flatten(transform(array(substr(text, at, {sizes[-1] + 1})), rest ->
            transform(filter(sizes, n -> n <= length(rest) and substr(rest, n + 1, 1) in ('', '\\n')), n -> named_struct(
                'whole', at = 1 and n = length(text), 'digest', sha2(translate(left(rest, n), '\\n', ' '), 256))))))))""")).alias("part"))
    return (parts.select("doc_id", "part.*").join(digests, "digest")
            .groupBy("doc_id").agg(F.sort_array(F.collect_set("licence")).alias("licences"),
                                   F.max("whole").alias("whole_text")))


def documents_with_licences(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document of the ``documents`` table that holds a common licence, with the licences."""
    return find_licences(read(spark, base_dir, "documents"), spark.createDataFrame(KNOWN, "licence string, text string"))
