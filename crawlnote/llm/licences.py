"""Find licence notices in texts by MinHash over word windows, in Spark expressions only."""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crawlnote.sources.tables import read_table

# Notices that authors put into their texts, by SPDX identifier.  "BSD-style" stands
# for the sentence with which several licences open, "All-Rights-Reserved" for none.
# Words in square brackets tell a licence from others with nearly the same notice.
NOTICES = {
    "Apache-2.0": [
        "Licensed under the Apache License, Version 2.0.",
        "Licensed under the [Apache License, Version 2.0] (the \"License\"); you may not use this file except in compliance "
        "with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
    ],
    "MIT": [
        "Released under the MIT License.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        "documentation files (the \"Software\"), to [deal in the Software] without restriction",
        "Licensed under the MIT License.",
    ],
    "NCSA": ["Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
             "documentation files (the \"Software\"), to [deal with the Software] without restriction"],
    "ISC": [
        "Licensed under the ISC License.",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "[hereby granted, provided that] the above copyright notice and this permission notice appear in all copies.",
    ],
    "0BSD": ["Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
             "[hereby granted. THE SOFTWARE IS] PROVIDED \"AS IS\""],
    "MPL-2.0": [
        "Licensed under the Mozilla Public License, [version 2.0].",
        "This Source Code Form is subject to the terms of the Mozilla Public [License, v. 2.0]. If a copy of the MPL was not "
        "distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/.",
    ],
    "MPL-1.1": ["The contents of this file are subject to the [Mozilla Public] License [Version 1.1] (the \"License\"); you may not "
                "use this file except in compliance with the License. You may obtain a copy of the License at http://www.mozilla.org/MPL/"],
    "CC0-1.0": [
        "Licensed under CC0 1.0.",
        "To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work.",
        "This work is licensed under a Creative Commons [CC0 1.0] Universal License.",
        "This work is marked with [CC0 1.0] Universal.",
    ],
    "BSD-style": ["Redistribution and use in source and binary forms, with or without modification, are permitted provided "
                  "that the following conditions are met"],
    "All-Rights-Reserved": ["All rights reserved."],
}

_BINARY = ("Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following "
           "disclaimer in the documentation and/or other materials provided with the ")
_ENDORSE = "used to endorse or promote products derived from this software without specific prior written permission."
NOTICES |= {
    "BSD-2-Clause": [_BINARY + "[distribution. THIS SOFTWARE IS] PROVIDED BY"],
    "BSD-3-Clause": [
        _BINARY + "[distribution. 3. Neither] the name of the copyright holder nor the names of its contributors may be " + _ENDORSE,
        _BINARY + "[distribution. Neither] the name of the copyright holder nor the names of its contributors may be " + _ENDORSE,
        _BINARY + "[distribution. 3. The name] of the author may not be " + _ENDORSE,
    ],
    "BSD-4-Clause": ["All advertising materials mentioning features or use of this software must display the following "
                     "acknowledgement: This [product includes software developed by]"],
}

_GNU = {
    "GPL-2.0": ("General", "2"), "GPL-3.0": ("General", "3"), "LGPL-2.0": ("Library", "2"), "LGPL-2.1": ("Lesser", "2.1"),
    "LGPL-3.0": ("Lesser", "3"), "AGPL-3.0": ("Affero", "3"),
}
NOTICES |= {licence: [
    f"This work is licensed under the [GNU {kind}] {'' if kind == 'General' else 'General '}Public License, [version {version}].",
    f"This program is free software: you can redistribute it and/or modify it under the terms of the [GNU {kind}] "
    f"{'' if kind == 'General' else 'General '}Public License as published by the Free Software Foundation, either "
    f"[version {version} of] the License, or (at your option) any later version.",
] for licence, (kind, version) in _GNU.items()}

_CREATIVE_COMMONS = {
    "BY": "Attribution", "BY-SA": "Attribution-ShareAlike", "BY-NC": "Attribution-NonCommercial",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
}
_REACH = {"4.0": ("International", "NoDerivatives"), "3.0": ("Unported", "NoDerivs")}
NOTICES |= {f"CC-{kind}-{version}": [
    f"Licensed under CC {kind} {version}.",
    f"This work is licensed under a Creative Commons [{name} {version}] {reach} License.",
    f"Licensed under the Creative Commons [{name} {version}] {reach} License.",
] for version, (reach, whole) in _REACH.items() for kind, name in (_CREATIVE_COMMONS | {
    "BY-ND": f"Attribution-{whole}", "BY-NC-ND": f"Attribution-NonCommercial-{whole}"}).items()}
SHINGLE = 5
SIMILARITY = 0.8
BANDS = 8
PART = 1000  # words of a text that are searched at a time
# One signed 64-bit constant per band.  Each bit is set in four of the eight, another
# four for each of the first 35 bits, so any two of these bits take all four values.
_HALVES = [(0, *others) for others in combinations(range(1, BANDS), BANDS // 2 - 1)]
SEEDS = [sum(1 << 63 - bit for bit in range(64) if band in _HALVES[bit % len(_HALVES)]) for band in range(BANDS)]
SEEDS = [seed - 2**64 if seed >= 2**63 else seed for seed in SEEDS]


def words_of(text) -> Column:
    """Lower-case words; ASCII characters other than letters and digits part them."""
    return F.filter(F.split(F.lower(text), r"[\x00-\x2f\x3a-\x60\x7b-\x7f]+"), lambda word: word != "")


def shingle_hashes(words) -> Column:
    """A hash of each run of five words; texts with fewer words have none."""
    last = F.size(words) - SHINGLE
    runs = F.transform(F.sequence(F.lit(0), last), lambda i: F.xxhash64(*(F.get(words, i + k) for k in range(SHINGLE))))
    return F.when(last >= 0, runs).otherwise(F.array().cast("array<bigint>"))


def windows(rows: DataFrame, short: Sequence[int] = ()) -> DataFrame:
    """One row per word of the array ``words``, with its place ``at`` and the keys
    by which notices are found there.

    ``band0``, ``band1`` ... are the MinHash of the window of two neighbouring
    shingles (``hashes``), so of six words, that starts with the word.  Each band
    takes the smaller shingle hash under its own permutation (xor with a constant).
    The last window holds one shingle only, and the four words after its first have
    none.  For each length in ``short``, ``run1``, ``run2`` ... is the hash of as
    many words."""
    pairs = F.arrays_zip(F.col("words").alias("word"), F.col("hashes").alias("here"),
                         F.slice("hashes", 2, F.greatest(F.size("hashes"), F.lit(0))).alias("there"))
    here, there = F.col("_pair.here"), F.coalesce("_pair.there", "_pair.here")
    spread = rows.select("*", F.posexplode_outer(pairs).alias("at", "_pair")).filter("_pair IS NOT NULL")
    bands = {f"band{band}": F.least(here.bitwiseXOR(F.lit(seed)), there.bitwiseXOR(F.lit(seed))) for band, seed in enumerate(SEEDS)}
    runs = {f"run{n}": F.xxhash64(*(F.get("words", F.col("at") + k) for k in range(n))) for n in short}
    return spread.withColumns(bands | runs).drop("_pair")


def parts(texts: DataFrame, margin: int) -> DataFrame:
    """Cut the array ``words`` of long texts, so that what is kept for every place of a text
    doesn't grow with it.  Each part has ``PART`` words and up to ``margin`` more on either
    side; ``skipped`` is the number of words before it."""
    def cut(at: Column) -> Column:
        start = F.greatest(at - margin, F.lit(0))
        return F.struct(start.alias("skipped"), F.slice("words", start + 1, at - start + PART + margin).alias("words"))

    cuts = F.transform(F.sequence(F.lit(0), F.greatest(F.size("words") - 1, F.lit(0)), F.lit(PART)), cut)
    return texts.select("doc_id", "row", F.explode_outer(cuts).alias("part")).select("doc_id", "row", "part.*")


def telling(text: str, words: list[str], hashes: list[int]) -> list[list[int]]:
    """For each part of a notice in square brackets, the hashes of the shingles that hold it whole."""
    found = []
    for part in re.finditer(r"\[(.*?)\]", text):
        marked = re.findall(r"[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", part[1].lower())
        places = [i for i in range(len(words)) if words[i:i + len(marked)] == marked]
        found.append([value for i, value in enumerate(hashes) if any(i <= at <= i + SHINGLE - len(marked) for at in places)])
    return found


def scan(docs: DataFrame, notices: Mapping[str, list[str]] = NOTICES, similarity: float = SIMILARITY) -> DataFrame:
    """Which notices each document of ``docs`` (``doc_id, text``) contains.

    Windows of a text retrieve the notices that share a MinHash band with them.
    Which of two hashes is smaller in a band depends on the highest bit that
    differs.  Of the 8 bands one at least makes a hash smaller than any two others,
    unless they agree in their first 35 bits; so a window that holds a shingle of a
    notice always meets it.  Retrieved notices count if at least ``similarity`` of their
    shingles stand around that place, no further off than the notice is long, and
    the words that the notice has in square brackets (five at most in each pair)
    stand where they belong, give or take a quarter of its length.  Notices of
    fewer than five words count where all their words stand in a row.

    Returns ``doc_id, licence, notice`` (its number within the licence),
    ``containment`` and ``first_word``, the first word of the first place where
    the text agrees with it.  Null and empty texts contain nothing; repeated rows give
    repeated results; very long texts are searched in overlapping parts; other columns
    are ignored.
    """
    spark = docs.sparkSession
    rows = [(licence, n, text) for licence, texts in notices.items() for n, text in enumerate(texts)]
    known = (spark.createDataFrame(rows, "licence string, notice int, text string").withColumn("words", words_of("text"))
             .withColumn("hashes", shingle_hashes("words")))
    short = sorted({len(row["words"]) for row in known.select("words").collect()} & set(range(1, SHINGLE)))
    names = [f"band{band}" for band in range(BANDS)] + [f"run{n}" for n in short]
    own = windows(known, short).collect()  # a few rows per notice
    keys = {}
    for row in sorted(own, key=lambda row: -row["at"]):
        for by, name in enumerate(names):
            if row[name] is not None and (name.startswith("band") or (row["at"], name) == (0, f"run{len(row['words'])}")):
                keys[by, row[name], row["licence"], row["notice"]] = row["at"]
    wanted = [(row["licence"], row["notice"], row["hashes"], telling(row["text"], row["words"], row["hashes"])) for row in own if row["at"] == 0]
    wanted = spark.createDataFrame(wanted, "licence string, notice int, wanted array<long>, telling array<array<long>>")
    listed = [", ".join({f"{key[1]}L" for key in keys if key[0] == by}) for by in range(len(names))]
    met = F.expr(" OR ".join(f"{name} IN ({values})" for name, values in zip(names, listed) if values))
    keys = spark.createDataFrame([(*key, at) for key, at in keys.items()], "by int, key long, licence string, notice int, within int")

    texts = docs.select("doc_id", words_of("text").alias("words"), F.monotonically_increasing_id().alias("row"))
    hashed = parts(texts, 2 * max(row["at"] + SHINGLE for row in own)).withColumn("hashes", shingle_hashes("words"))
    hits = windows(hashed, short).filter(met).select("*", F.posexplode(F.array(*names)).alias("by", "key"))
    found = hits.join(F.broadcast(keys), ["by", "key"]).join(F.broadcast(wanted), ["licence", "notice"])
    length, start = F.size("wanted"), F.col("at") - F.col("within")

    def around(slack) -> Column:
        """The shingles from ``slack`` words before the place of the notice to as many after it."""
        first = F.greatest(start - slack, F.lit(0))
        return F.slice("hashes", first + 1, start + length + slack - first)

    inside = F.when(length == 0, 1.0).otherwise(F.size(F.array_intersect("wanted", around(length))) / F.size(F.array_distinct("wanted")))
    told = F.forall("telling", lambda some: F.arrays_overlap(some, around(F.floor(length / 4).cast("int") + 1)))
    first = F.col("at") + F.when((length > 0) & ~F.array_contains("wanted", F.get("hashes", F.col("at"))), 1).otherwise(0)
    first = first + F.col("skipped")
    return (found.filter(told).select("row", "doc_id", "licence", "notice", inside.alias("containment"), first.alias("first_word"))
            .filter(F.col("containment") >= similarity).groupBy("row", "doc_id", "licence", "notice")
            .agg(F.max("containment").alias("containment"), F.min("first_word").alias("first_word")).drop("row"))


def licence_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence notices in all documents."""
    return scan(read_table(spark, data_dir, "documents"))
