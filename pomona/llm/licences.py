"""Licences of files by their text and their place.

A file's lines, its paragraphs and its whole text are compared with known
notices and licence texts by the cosine of their TF-IDF vectors, as sparse rows
joined on words. Version numbers of a notice must occur in the passage too. A
file has the licence of its closest passage. A licence file covers its
directory, and a file without a notice of its own inherits from the nearest
directory above it, found by a join on path prefixes. A passage that occurs in
many files is compared once.

Everything runs in DataFrame functions. Null text has no passages, a null path
has no directory, repeated rows get equal results, of equally close licences
the first by name is taken, and an empty table gives an empty result.
"""

from __future__ import annotations

import math
import re
from collections import Counter

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pomona.llm.rows import saved

_BSD = """Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following
conditions are met: Redistributions of source code must retain the above copyright notice, this list of conditions and the following
disclaimer. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following
disclaimer in the documentation and/or other materials provided with the distribution."""
_BSD_NAMES = """Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products
derived from this software without specific prior written permission."""
_BSD_WARRANTY = """This software is provided by the copyright holders and contributors "as is" and any express or implied warranties, including,
but not limited to, the implied warranties of merchantability and fitness for a particular purpose are disclaimed. In no event shall the
copyright holder or contributors be liable for any direct, indirect, incidental, special, exemplary, or consequential damages (including,
but not limited to, procurement of substitute goods or services; loss of use, data, or profits; or business interruption) however caused
and on any theory of liability, whether in contract, strict liability, or tort (including negligence or otherwise) arising in any way out
of the use of this software, even if advised of the possibility of such damage."""


def _gnu(name: str, version: str, date: str) -> list[str]:
    return [
        f"This work is licensed under the GNU {name}, version {version}.",
        f"GNU {name} Version {version}, {date}",
        f"""This program is free software: you can redistribute it and/or modify it under the terms of the GNU {name} as published by the
        Free Software Foundation, either version {version} of the License, or (at your option) any later version.""",
    ]


# Short notices, file headers and licence texts, by SPDX identifier.
NOTICES = {
    "AGPL-3.0": _gnu("Affero General Public License", "3", "19 November 2007"),
    "Apache-2.0": [
        "Licensed under the Apache License, Version 2.0.", "Apache License Version 2.0, January 2004",
        """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License.
        You may obtain a copy of the License at""",
    ],
    "BSD-2-Clause": ["BSD 2-Clause License", _BSD, f"{_BSD} {_BSD_WARRANTY}"],
    "BSD-3-Clause": [
        "BSD 3-Clause License", f"{_BSD} {_BSD_NAMES}", f"{_BSD} {_BSD_NAMES} {_BSD_WARRANTY}",
        "Use of this source code is governed by a BSD-style license that can be found in the LICENSE file.",
    ],
    "CC-BY-4.0": ["Licensed under CC BY 4.0.", "This work is licensed under a Creative Commons Attribution 4.0 International License."],
    "CC-BY-NC-4.0": ["Licensed under CC BY-NC 4.0.", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License."],
    "CC-BY-SA-4.0": ["Licensed under CC BY-SA 4.0.", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License."],
    "CC0-1.0": ["CC0 1.0 Universal public domain dedication license", "To the extent possible under law, the author has waived all copyright to this work."],
    "EPL-2.0": ["Eclipse Public License - v 2.0", "This program and the accompanying materials are made available under the terms of the Eclipse Public License 2.0."],
    "GPL-2.0": _gnu("General Public License", "2", "June 1991"),
    "GPL-3.0": _gnu("General Public License", "3", "29 June 2007"),
    "ISC": [
        "ISC License",
        """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided
        that the above copyright notice and this permission notice appear in all copies.""",
    ],
    "LGPL-2.1": _gnu("Lesser General Public License", "2.1", "February 1999"),
    "LGPL-3.0": _gnu("Lesser General Public License", "3", "29 June 2007"),
    "MIT": ["Released under the MIT License.", "The MIT License (MIT)", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software"],
    "MPL-2.0": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."],
    "proprietary": ["All rights reserved.", "Proprietary and confidential. Unauthorized copying is strictly prohibited."],
    "Unlicense": ["This is free and unencumbered software released into the public domain."],
}
COVERS = r"(?i)(^|/)((un)?licen[sc]e|copying|notice)[^/]*$|/$"
"""Paths of licence files, and of a directory's index page, whose notice covers the directory."""
CLOSE = 0.6
"""Least cosine at which a passage counts as a notice."""
VERSION = r"(?<![0-9.])[1-9](?:\.[1-9])?(?![0-9])"


def _listed(text: str) -> set[str]:
    return set(re.findall(r"[^\W_]+", text.lower()))


_SPREAD = Counter(w for texts in NOTICES.values() for text in texts for w in _listed(text))
_TOTAL = sum(map(len, NOTICES.values()))
RAREST = math.log(_TOTAL + 1) + 1
"""Weight of words that no notice has."""


def _weight(word: str) -> float:
    return math.log((_TOTAL + 1) / (_SPREAD[word] + 1)) + 1


def _words(passage: Column) -> Column:
    return F.array_distinct(F.filter(F.split(F.lower(passage), r"[^\p{L}\p{N}]+"), lambda w: w != ""))


def _passages(text: Column) -> Column:
    """The text's lines, its paragraphs (without marks of comments) and the whole text."""
    return F.array_distinct(F.transform(F.concat(F.split(text, "\n"), F.split(text, r"\n[\s/*#;-]*\n"), F.array(text)), F.trim))


def _may_match(passage: Column) -> Column:
    """False for passages that cannot be close to any notice: unknown words weigh most, and these have too many of them."""
    vocabulary = F.array(*(F.lit(w) for w in sorted(_SPREAD)))
    # With shares k and 1 - k of known and unknown words, the cosine is at most the root of k.
    return F.exists(F.array(_words(passage)), lambda w: (F.size(w) > 0) & (F.size(F.array_intersect(w, vocabulary)) >= CLOSE**2 * F.size(w)))


def classified(passages: DataFrame) -> DataFrame:
    """The closest licence of each distinct ``passage``: ``passage``, ``licence``, ``score``.

    A word counts once in a passage. Its weight follows from how many notices have it.
    """
    spark = passages.sparkSession
    rows = []
    for licence, texts in NOTICES.items():
        for notice, text in enumerate(texts):
            norm = math.sqrt(sum(_weight(w) ** 2 for w in _listed(text)))
            rows += [(licence, notice, sorted(set(re.findall(VERSION, text))), w, _weight(w) ** 2 / norm) for w in sorted(_listed(text))]
    notices = spark.createDataFrame(rows, "licence string, notice int, versions array<string>, word string, product double")
    near = passages.where(_may_match(F.col("passage"))).select("passage", _words(F.col("passage")).alias("words"))
    near = near.withColumn("known", F.array_intersect("words", F.array(*(F.lit(w) for w in sorted(_SPREAD)))))
    weights = spark.createDataFrame([(w, _weight(w) ** 2) for w in sorted(_SPREAD)], "word string, square double")
    words = near.select("passage", (F.size("words") - F.size("known")).alias("unknown"), F.explode("known").alias("word"))
    # The notices are a fixed list, so every task can hold them.
    norms = words.join(F.broadcast(weights), "word").groupBy("passage").agg(F.sqrt(F.sum("square") + F.first("unknown") * RAREST**2).alias("norm"))
    dots = words.join(F.broadcast(notices), "word").groupBy("passage", "licence", "notice", "versions").agg(F.sum("product").alias("dot"), F.count("word").alias("shared"))
    said = F.regexp_extract_all("passage", F.lit(VERSION), F.lit(0))
    scores = dots.join(norms, "passage").withColumn("score", F.round(F.col("dot") / F.col("norm"), 9))
    # One word alone is no notice: "mit" is also German.
    scores = scores.where((F.col("shared") > 1) & (F.col("score") >= CLOSE) & (F.size(F.array_except("versions", said)) == 0))
    best = scores.groupBy("passage").agg(F.min(F.struct((-F.col("score")).alias("far"), "licence")).alias("b"))
    return best.select("passage", "b.licence", (-F.col("b.far")).alias("score"))


def licensed(files: DataFrame) -> DataFrame:
    """Per row of ``path`` and ``text``: the licence, its ``score``, and the directory it is ``inherited_from``, if any.

    All other columns of ``files`` stay; they must not be named like the results.
    """
    rows = files.withColumn("__file", F.xxhash64("path", "text"))
    passages = files.where("text is not null").select(F.xxhash64("path", "text").alias("file"), "path", F.explode(F.filter(_passages(F.col("text")), _may_match)).alias("passage"))
    passages = saved(passages)
    found = passages.join(saved(classified(passages.select("passage").distinct())), "passage")
    own = saved(found.groupBy("file").agg(F.min(F.struct((-F.col("score")).alias("far"), "licence")).alias("own"), F.first("path").alias("at")))
    # A directory's licence is that of its closest covering file.
    covering = own.where(F.col("at").rlike(COVERS)).select(F.regexp_replace("at", "[^/]*$", "").alias("directory"), "own")
    covering = covering.groupBy("directory").agg(F.min("own").alias("covered"))
    rows = rows.join(own.select(F.col("file").alias("__file"), F.col("own").alias("__own")), "__file", "left")
    parts = F.split("path", "/")
    above = F.transform(F.sequence(F.lit(1), F.size(parts) - 1), lambda n: F.concat(F.array_join(F.slice(parts, 1, n), "/"), F.lit("/")))
    bare = files.select("path").where(F.col("path").contains("/")).distinct().select("path", F.explode(above).alias("directory"))
    nearest = bare.join(covering, "directory").groupBy("path").agg(F.max_by(F.struct("directory", "covered"), F.length("directory")).alias("__near")).withColumnRenamed("path", "__path")
    out = rows.join(nearest, F.col("path") == F.col("__path"), "left")
    inherits = F.col("__own").isNull()
    return out.select(
        *(rows[f"`{c}`"] for c in files.columns),
        F.coalesce("__own.licence", "__near.covered.licence").alias("licence"), (-F.coalesce("__own.far", "__near.covered.far")).alias("score"),
        F.when(inherits, F.col("__near.directory")).alias("inherited_from"),
    )


def page_files(pages: DataFrame) -> DataFrame:
    """Web pages as files: ``page_id``, ``path`` of host and path, and ``text`` with a line per element."""
    text = F.regexp_replace(F.regexp_replace("html", r"(?is)<(script|style)\b.*?</\1>", "\n"), r"<[^>]*+>", "\n")
    path = F.regexp_replace(F.regexp_replace("url", r"^[a-z]+://", ""), r"[?#].*$", "")
    return pages.select("page_id", path.alias("path"), text.alias("text"))


def document_files(docs: DataFrame) -> DataFrame:
    """Documents as files in a directory per source: ``doc_id``, ``path`` and ``text``."""
    return docs.select("doc_id", F.concat_ws("/", F.coalesce("source", F.lit("")), F.col("doc_id").cast("string")).alias("path"), "text")
