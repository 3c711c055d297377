"""Find license notices inside documents, with DataFrame functions alone.

Texts are sequences of five-word shingles, cut into overlapping windows of a
few widths. A template of fewer words is a single shingle of its own length,
and meets the texts' shingles of that length. A window's minima under 32 permutations are its bands, of one row
each; it is compared with the templates of its width that share a band. A
window at least holds a quarter as many shingles of a template that it
covers to 80% as both have together, so it misses all bands with a chance of
0.73^32, less than 1 in 20,000. A match then needs 80% of the template's
shingles, counted exactly.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vulnlake.llm.scratch import Scratch
from vulnlake.sources.tables import read_table

# Usual notices of common licenses, by their SPDX names.
TEMPLATES = [
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
            "documentation files (the \"Software\"), to deal in the Software without restriction, including without "
            "limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of "
            "the Software"),
    ("MIT", "SPDX-License-Identifier: MIT"),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-3.0", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU "
                "General Public License as published by the Free Software Foundation, either version 3 of the License"),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2."),
    ("GPL-2.0", "This program is free software; you can redistribute it and/or modify it under the terms of the GNU "
                "General Public License as published by the Free Software Foundation; either version 2 of the License"),
    ("LGPL-3.0", "This work is licensed under the GNU Lesser General Public License, version 3."),
    ("LGPL-3.0", "This library is free software: you can redistribute it and/or modify it under the terms of the GNU "
                 "Lesser General Public License as published by the Free Software Foundation, either version 3 of the License"),
    ("LGPL-2.1", "This work is licensed under the GNU Lesser General Public License, version 2.1."),
    ("LGPL-2.1", "This library is free software; you can redistribute it and/or modify it under the terms of the GNU "
                 "Lesser General Public License as published by the Free Software Foundation; either version 2.1 of the License"),
    ("AGPL-3.0", "This work is licensed under the GNU Affero General Public License, version 3."),
    ("AGPL-3.0", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU "
                 "Affero General Public License as published by the Free Software Foundation, either version 3 of the License"),
    ("BSD", "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
            "that the following conditions are met"),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    ("LicenseRef-All-Rights-Reserved", "All rights reserved."),
]

WORDS = 5
BANDS = 32
CONTAINED = 0.8


def shingles(words: Column, length: int) -> Column:
    """Hashes of all runs of ``length`` words, in order."""
    run = lambda i: F.xxhash64(*(F.get(words, i + j) for j in range(length)))
    return F.when(F.size(words) >= length, F.transform(F.sequence(F.lit(0), F.size(words) - length), run)).otherwise(
        F.array().cast("array<long>"))


def words_of(text: Column) -> Column:
    """Runs of letters and digits in lower case."""
    return F.filter(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), lambda word: word != "")


def minima(window: Column) -> list[Column]:
    """The shingle that comes first under each permutation (an XOR with a constant)."""
    def first(constant: Column) -> Column:
        return F.array_min(F.transform(window, lambda x: x.bitwiseXOR(constant))).bitwiseXOR(constant)

    return [first(F.lit((band * 0x9E3779B97F4A7C15 + 0x165667B19E3779F9) % (1 << 64) - (1 << 63))) for band in range(BANDS)]


def template_bands(templates: DataFrame) -> DataFrame:
    """Each template's shingles, their length in words, the template's width
    (the next power of two) and bands."""
    length = F.least(F.size("words"), F.lit(WORDS))
    own = F.coalesce(*(F.when(length == n, shingles(F.col("words"), n)) for n in range(1, WORDS + 1)))
    held = templates.select("license", length.alias("length"), F.array_distinct(own).alias("template")).where("size(template) > 0")
    width = F.pow(F.lit(2), F.ceil(F.log2(F.size("template")))).cast("int")
    return held.select("license", "length", "template", width.alias("width"), F.posexplode(F.array(*minima(F.col("template"))))
                       .alias("band", "value"))


def find_licenses(docs: DataFrame, templates: DataFrame) -> DataFrame:
    """Per document of ``docs`` (doc_id, text) and license found in it: doc_id,
    license, containment (the best share of a template's shingles) and
    first_word, where that window starts. Where notices of several licenses fit
    one place, those that fit less well are left out.

    ``templates`` has license and text; a template of fewer than five words
    matches only as a whole, one without words matches nothing. Null and empty
    texts have no license. Rows with the same doc_id give one result.
    """
    scratch = Scratch(docs.sparkSession, "licenses")
    bands = scratch.keep(template_bands(templates.select("license", words_of(F.col("text")).alias("words"))), "bands")
    widths = sorted(row["width"] for row in bands.select("width").distinct().collect())
    lengths = sorted(row["length"] for row in bands.select("length").distinct().collect())
    known = [row["value"] for row in bands.select("value").distinct().collect()]
    if not known:
        return docs.limit(0).select("doc_id", *(F.lit(None).cast(kind).alias(name) for name, kind in (
            ("license", "string"), ("containment", "double"), ("first_word", "int"))))

    # A window meets a template's band only if it holds that very shingle, so
    # texts and windows without one are done with. Exploding what a filter
    # leaves of an array computes it once, wherever the optimizer puts filters.
    meets = lambda column: F.arrays_overlap(column, F.array(*map(F.lit, known)))
    hashed = F.flatten(F.transform(F.array(words_of(F.col("text"))), lambda words: F.array(*(shingles(words, n) for n in lengths))))
    texts = scratch.keep(docs.select("doc_id", F.explode(F.filter(hashed, meets)).alias("all")), "texts")

    def windows(width: int) -> DataFrame:
        step = max(1, width // 2)
        cut = F.transform(F.sequence(F.lit(0), F.size("all") - 1, F.lit(step)), lambda start: F.struct(
            start.alias("first_word"), F.slice("all", start + 1, width + step - 1).alias("window")))
        return texts.select("doc_id", F.lit(width).alias("width"), F.explode(F.filter(cut, lambda w: meets(w["window"]))).alias("w"))

    cut = reduce(DataFrame.union, map(windows, widths)).select(
        "doc_id", "width", "w.*", F.posexplode(F.array(*minima(F.col("w.window")))).alias("band", "value"))
    share = F.size(F.array_intersect("template", "window")) / F.size("template")
    found = cut.join(bands, ["width", "band", "value"]).withColumn("containment", share).where(F.col("containment") >= CONTAINED)
    best = F.max(F.struct("containment", (-F.col("first_word")).alias("place"), "width")).alias("best")
    matches = scratch.keep(found.groupBy("doc_id", "license").agg(best).select(
        "doc_id", "license", "best.containment", (-F.col("best.place")).alias("first_word"), "best.width"), "matches")
    # Notices of related licenses resemble each other: in one place the best match counts.
    a, b = matches.alias("a"), matches.alias("b")
    near = F.abs(F.col("a.first_word") - F.col("b.first_word")) < F.greatest("a.width", "b.width")
    better = F.col("a.doc_id").eqNullSafe(F.col("b.doc_id")) & near & (F.col("b.containment") > F.col("a.containment"))
    return a.join(b, better, "left_anti").drop("width")


def license_scan_query(spark: SparkSession, base_dir: str) -> DataFrame:
    """License notices in all documents."""
    return find_licenses(read_table(spark, base_dir, "documents"), spark.createDataFrame(TEMPLATES, "license string, text string"))
