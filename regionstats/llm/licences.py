"""Licence notices in texts: MinHash retrieval and exact verification, in SQL functions only.

Texts are read in overlapping windows of shingles, runs of five words. Every shingle is
hashed once; the leading ``BAND_BITS`` bits of the hash name its band, and the smallest hash
in a band is the band's value. A template and a window that share a value are a candidate.
A shared shingle is hidden only where another one of the window or template has a smaller
hash in the same band: with ``WINDOW`` shingles and 2**20 bands, a template of a single
shingle is met with a probability of more than 0.9999, a longer one nearly always.
The share of the template's shingles that stand near the window then decides.

A template of fewer than five words is one shingle of its own length, looked for among the
runs of that length.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from regionstats.llm.tables import documents

SHINGLE, WINDOW, STEP, BAND_BITS, CONTAINMENT = 5, 64, 48, 20, 0.8
#: Wording of common licence notices by SPDX identifier, and of the notice that reserves all rights.
TEMPLATES = {
    "AGPL": ["licensed under the GNU Affero General Public License",
             "under the terms of the GNU Affero General Public License as published by the Free Software Foundation"],
    "All-Rights-Reserved": ["All rights reserved"],
    "Apache-2.0": ["Licensed under the Apache License, Version 2.0"],
    "BSD": ["Redistribution and use in source and binary forms, with or without modification, are permitted provided "
            "that the following conditions are met"],
    "CC-BY-4.0": ["Licensed under CC BY 4.0", "licensed under a Creative Commons Attribution 4.0 International License"],
    "CC-BY-NC-4.0": ["Licensed under CC BY-NC 4.0",
                     "licensed under a Creative Commons Attribution-NonCommercial 4.0 International License"],
    "CC-BY-NC-ND-4.0": ["Licensed under CC BY-NC-ND 4.0",
                        "licensed under a Creative Commons Attribution-NonCommercial-NoDerivatives 4.0 International License"],
    "CC-BY-NC-SA-4.0": ["Licensed under CC BY-NC-SA 4.0",
                        "licensed under a Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International License"],
    "CC-BY-ND-4.0": ["Licensed under CC BY-ND 4.0",
                     "licensed under a Creative Commons Attribution-NoDerivatives 4.0 International License"],
    "CC-BY-SA-4.0": ["Licensed under CC BY-SA 4.0",
                     "licensed under a Creative Commons Attribution-ShareAlike 4.0 International License"],
    "CC0-1.0": ["CC0 1.0", "Licensed under CC0", "Released under CC0",
                "has waived all copyright and related or neighboring rights to"],
    "GPL": ["licensed under the GNU General Public License",
            "under the terms of the GNU General Public License as published by the Free Software Foundation"],
    "ISC": ["Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
            "hereby granted"],
    "LGPL": ["licensed under the GNU Lesser General Public License",
             "under the terms of the GNU Lesser General Public License as published by the Free Software Foundation",
             "under the terms of the GNU Library General Public License as published by the Free Software Foundation"],
    "MIT": ["Released under the MIT License", "Licensed under the MIT License",
            "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
            "associated documentation files"],
    "MPL-2.0": ["subject to the terms of the Mozilla Public License, v. 2.0"],
    "Unlicense": ["Released under the Unlicense", "Licensed under the Unlicense",
                  "This is free and unencumbered software released into the public domain"],
}


def _words(text: Column) -> Column:
    return F.filter(F.split(F.lower(text), "[^a-z0-9]+"), lambda w: w != "")


def _once(value: Column) -> Column:
    """Compute ``value`` once for each row: the optimizer doesn't copy it into what uses it."""
    return F.explode(F.array(value))


def _shingles(words: Column, width: int = SHINGLE) -> Column:
    """Hashes of all runs of ``width`` words, by place; none in a shorter text."""
    return F.when(F.size(words) >= width, F.transform(
        F.sequence(F.lit(1), F.size(words) - (width - 1)),
        lambda i: F.xxhash64(*[F.get(words, i + (k - 1)) for k in range(width)]))).otherwise(F.array().cast("array<long>"))


def _band_values(rows: DataFrame, shingles: str) -> DataFrame:
    """``rows`` once for each band that has a shingle, with the smallest hash in it as ``least``."""
    hashes = rows.withColumn("_sorted", _once(F.sort_array(shingles))).select("*", F.posexplode("_sorted").alias("_at", "least"))
    before = F.get("_sorted", F.col("_at") - 1)
    smallest = (F.col("_at") == 0) | (F.shiftright(before, 64 - BAND_BITS) != F.shiftright("least", 64 - BAND_BITS))
    return hashes.filter(smallest).drop("_sorted", "_at")


def template_table(spark: SparkSession, templates: dict[str, list[str]]) -> DataFrame:
    """``(licence, template, width, wording)``: distinct shingles of each template and their number of words."""
    rows = F.array(*[F.struct(F.lit(name).alias("licence"), F.lit(i).alias("template"), F.lit(text).alias("text"))
                     for name, texts in sorted(templates.items()) for i, text in enumerate(texts)])
    words = F.col("words")
    wording = F.coalesce(*[F.when(F.size(words) >= width, _shingles(words, width)) for width in range(SHINGLE, 0, -1)])
    return (spark.range(1).select(F.inline(rows)).withColumn("words", _words(F.col("text"))).filter(F.size(words) > 0)
            .select("licence", "template", F.least(F.size(words), F.lit(SHINGLE)).alias("width"),
                    F.array_distinct(wording).alias("wording")))


def licence_notices(docs: DataFrame, templates: dict[str, list[str]] = TEMPLATES,
                    containment: float = CONTAINMENT) -> DataFrame:
    """``(doc_id, licence, notices, first_word, containment)``, a row for each licence that a document names.

    ``notices`` counts the templates found, ``first_word`` is the place of the earliest shingle (from 0)
    that a found notice shares with its template and ``containment`` the largest share of a template's
    shingles. Words are runs of ASCII letters and digits in lower case. Null and empty texts have no
    notice. Rows that repeat a ``doc_id`` are reported together.
    """
    known = template_table(docs.sparkSession, templates)
    sizes = known.agg(F.collect_set("width").alias("widths"), F.max(F.size("wording")).alias("longest")).first()
    if not sizes.widths:
        return known.select(F.lit(None).cast(docs.schema["doc_id"].dataType).alias("doc_id"), "licence", F.lit(0).cast("long").alias("notices"),
                            F.lit(0).alias("first_word"), F.lit(0.0).alias("containment"))
    margin = F.lit(sizes.longest)
    texts = (docs.select("doc_id", _once(_words(F.col("text"))).alias("words"))
             .select("doc_id", F.explode(F.array(*[_shingles(F.col("words"), w) for w in sorted(sizes.widths)])).alias("shingles"))
             .filter(F.size("shingles") > 0))
    # a window and as many shingles on either side as the longest template has
    windows = (texts.select("doc_id", "shingles", F.explode(F.sequence(F.lit(0), F.size("shingles") - 1, F.lit(STEP))).alias("start"))
               .withColumn("from", F.greatest(F.col("start") - margin, F.lit(0)))
               .select("doc_id", "start", "from", _once(F.slice("shingles", F.col("start") + 1, F.lit(WINDOW))).alias("inside"),
                       F.slice("shingles", F.col("from") + 1, margin * 2 + WINDOW).alias("around")))
    met = _band_values(windows, "inside").join(F.broadcast(_band_values(known, "wording")), "least")
    shared = met.select("doc_id", "licence", "template", "wording", "from", "around",
                        F.array_intersect("wording", "around").alias("shared"))
    share = F.size("shared") / F.size("wording")
    first = F.col("from") + F.array_min(F.transform("shared", lambda s: F.array_position("around", s))).cast("int") - 1
    return (shared.filter(share >= containment)
            .select("doc_id", "licence", "template", share.alias("share"), first.alias("first"))
            .groupBy("doc_id", "licence").agg(F.countDistinct("template").alias("notices"),
                                              F.min("first").alias("first_word"), F.max("share").alias("containment")))


def licence_notices_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licence notices in every document."""
    return licence_notices(documents(spark, tables_dir))
