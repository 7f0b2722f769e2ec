"""Licences of files: notices matched to templates, and inheritance from parent folders.

Licence files are compared as a whole, with the full texts of the licences and with short notices;
other files by each line, or passage of a long line, that speaks of a licence, with the notices only.  All become sparse
TF-IDF vectors, and the template with the highest cosine names the licence.  A file without a notice of its own has the licence of the nearest folder above
it that holds a licence file.
"""

from __future__ import annotations

from importlib import resources

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from waymark.operators.joins import join_checked
from waymark.session import work_path

# What notices call the licences, by SPDX identifier
NAMES = {
    "MIT": ["MIT License"],
    "Apache-2.0": ["Apache License, Version 2.0"],
    "GPL-2.0": ["GNU General Public License, version 2", "GPLv2"],
    "GPL-3.0": ["GNU General Public License, version 3", "GPLv3"],
    "LGPL-2.1": ["GNU Lesser General Public License, version 2.1", "LGPLv2.1"],
    "LGPL-3.0": ["GNU Lesser General Public License, version 3", "LGPLv3"],
    "CC-BY-4.0": ["CC BY 4.0", "Creative Commons Attribution 4.0 International License"],
    "CC-BY-SA-4.0": ["CC BY-SA 4.0", "Creative Commons Attribution-ShareAlike 4.0 International License"],
    "CC-BY-NC-4.0": ["CC BY-NC 4.0", "Creative Commons Attribution-NonCommercial 4.0 International License"],
    "CC0-1.0": ["CC0 1.0", "Creative Commons CC0 1.0 Universal"],
    "BSD-2-Clause": ["BSD 2-Clause License"],
    "BSD-3-Clause": ["BSD 3-Clause License"],
    "MPL-2.0": ["Mozilla Public License, v. 2.0"],
    "ISC": ["ISC License"],
    "OFL-1.1": ["SIL Open Font License, Version 1.1"],
    "NCSA": ["University of Illinois/NCSA Open Source License"],
    "Unicode-3.0": ["Unicode License V3"],
}
# Sentences by which licences ask to be named without their usual name
SENTENCES = {
    "MIT": ["Permission is hereby granted, free of charge, to any person obtaining a copy of this software"],
    "Apache-2.0": ["You may not use this file except in compliance with the License"],
    "GPL-3.0": ["This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License"],
    "BSD-3-Clause": ["Redistribution and use in source and binary forms, with or without modification, are permitted"],
    "MPL-2.0": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."],
}
TEMPLATES = {spdx: [*(f"{start} {name}" for name in names for start in ("Licensed under the", "This work is licensed under the")),
                    *(f"SPDX-License-Identifier: {spdx}{later}" for later in ("", "-only", "-or-later")), *SENTENCES.get(spdx, [])]
             for spdx, names in NAMES.items()}
NOTICE = r"(?i)\blicen[sc]ed?\b|\bcopyright\b|spdx|permission is hereby|redistribution and use"
LICENCE_FILE = r"(?i)(^|/)(licen[sc]e|copying)(\.[a-z]+)?$"
LONGEST_NOTICE = 400  # characters; a longer line holds more than a notice and is cut
LONGEST_SENTENCE = 200
STRETCHES = (12, 24)  # words, about as many as short and long notices have


def full_texts() -> dict[str, str]:
    """The whole text of each licence that ``licence_texts`` holds, by its SPDX name."""
    files = resources.files("waymark.llm").joinpath("licence_texts").iterdir()
    return {file.name.removesuffix(".txt"): file.read_text(encoding="utf-8") for file in files if file.name.endswith(".txt")}


def terms(text: Column) -> Column:
    return F.regexp_extract_all(F.lower(text), F.lit(r"[\p{L}\p{N}]+(?:[.-][\p{L}\p{N}]+)*"), F.lit(0))


def passages(line: Column) -> Column:
    """A line that can be one notice as it is, a longer one in sentences.  Long sentences become
    overlapping stretches of words, so that what surrounds a notice does not outweigh it."""
    word = r"(?:\S++\s*+)"
    stretches = [rf"(?=({word}{{1,{n}}}+)){word}{{1,{n // 4}}}+" for n in STRETCHES]
    cut = lambda x: F.concat(*[F.regexp_extract_all(x, F.lit(s), F.lit(1)) for s in stretches])
    sentences = F.transform(F.split(line, r"(?<=[.:;!?])\s+"),
                            lambda x: F.when(F.length(x) <= LONGEST_SENTENCE, F.array(x)).otherwise(cut(x)))
    return F.when(F.length(line) <= LONGEST_NOTICE, F.array(line)).otherwise(F.flatten(sentences))


def _vectors(texts: DataFrame) -> DataFrame:
    """(key, text) as (key, term, tf)."""
    return texts.select("key", F.explode(terms(F.col("text"))).alias("term")).groupBy("key", "term").agg(F.count(F.lit(1)).alias("tf"))


def match_templates(notices: DataFrame, templates: dict[str, list[str]]) -> DataFrame:
    """For each ``key`` of the distinct ``notices`` (key, text) the ``license`` with the highest cosine and
    that ``similarity``.

    Document frequencies are those of all distinct notices and the templates together."""
    spark = notices.sparkSession
    path = work_path(spark, "notices")
    _vectors(notices).write.parquet(path)
    found = spark.read.parquet(path)
    texts = [(f"{name}\n{i}", text) for name, notices in templates.items() for i, text in enumerate(notices)]
    known = _vectors(spark.createDataFrame(texts, "key string, text string"))
    frequency = found.select("term").unionByName(known.select("term")).groupBy("term").agg(F.count(F.lit(1)).alias("df"))
    total = found.select("key").distinct().count() + len(texts)
    idf = frequency.select("term", (F.log(F.lit(1.0 + total) / (F.col("df") + 1)) + 1).alias("idf"))

    weight = (F.col("tf") * F.col("idf")).alias("w")
    ours = join_checked(found, idf, "term").select("key", "term", weight)
    theirs = join_checked(known, idf, "term").select(F.col("key").alias("template"), "term", weight.alias("t"))
    theirs = theirs.withColumn("t", F.col("t") / F.sqrt(F.sum(F.col("t") ** 2).over(Window.partitionBy("template"))))
    lengths = ours.groupBy("key").agg(F.sqrt(F.sum(F.col("w") ** 2)).alias("length"))
    products = ours.join(F.broadcast(theirs), "term").groupBy("key", "template").agg(F.sum(F.col("w") * F.col("t")).alias("dot"))
    ranked = products.join(lengths, "key").select("key", F.substring_index("template", "\n", 1).alias("license"),
                                                 (F.col("dot") / F.col("length")).alias("similarity"))
    # equal cosines: the first name
    best = F.min(F.struct((-F.round("similarity", 9)).alias("order"), "license", "similarity"))
    return ranked.groupBy("key").agg(best.alias("best")).select("key", "best.license", "best.similarity")


def scan(files: DataFrame, templates: dict[str, list[str]] | None = None, at_least: float = 0.5) -> DataFrame:
    """path, license, similarity, ``found`` (``notice`` or ``folder``) and ``license_path`` (the folder it
    comes from) of every distinct path in ``files`` (path, text).

    Files with neither have nulls there.  Of several notices in a path, the closest to a template
    counts.  Null text has no notice; rows with a null path are left out."""
    spark = files.sparkSession
    named = files.where(F.col("path").isNotNull()).select("path", "text", F.col("path").rlike(LICENCE_FILE).alias("whole"))
    speaks = lambda x: x.rlike(NOTICE)
    lines = F.when(F.col("whole"), F.array("text")).otherwise(
        F.filter(F.flatten(F.transform(F.filter(F.split("text", "\n"), speaks), passages)), speaks))
    notices = named.select("path", "whole", F.explode(lines).alias("text")).where(F.col("text").isNotNull()).distinct()
    notices = notices.withColumn("key", F.sha2("text", 256))  # short beside a whole licence
    path = work_path(spark, "file_notices")
    notices.write.parquet(path)
    notices = spark.read.parquet(path)
    short = templates or TEMPLATES
    full = full_texts()
    long = {name: short.get(name, []) + ([full[name]] if name in full else []) for name in [*short, *(full.keys() - short.keys())]}
    matched = [match_templates(notices.where(F.col("whole") == whole).select("key", "text").dropDuplicates(["key"]), known)
               .withColumn("whole", F.lit(whole)) for whole, known in ((True, long), (False, short))]
    matched = matched[0].unionByName(matched[1]).where(F.col("similarity") >= at_least)
    best = F.min(F.struct((-F.round("similarity", 9)).alias("order"), "license", "similarity"))
    own = (join_checked(notices.select("path", "whole", "key"), matched, ["whole", "key"]).groupBy("path", "whole").agg(best.alias("own")))

    folder = F.regexp_replace("path", r"/?[^/]*$", "")
    holders = own.where("whole").groupBy(folder.alias("above")).agg(F.min("own").alias("given"))
    paths = named.select("path").distinct().withColumn("folder", folder)
    # folders are few beside files: each looks upwards once
    steps = F.split("folder", "/")
    above = F.transform(F.sequence(F.lit(0), F.size(steps)), lambda i: F.array_join(F.slice(steps, F.lit(1), i), "/"))
    upwards = paths.select("folder").distinct().select("folder", F.explode(F.array_distinct(above)).alias("above"))
    nearest = (join_checked(upwards, holders, "above").groupBy("folder")
               .agg(F.max_by(F.struct("above", "given"), F.length("above")).alias("near")))
    placed = join_checked(paths, nearest, "folder", "left").join(own.select("path", "own"), "path", "left")
    pick = F.coalesce("own", "near.given")
    return placed.select("path", pick["license"].alias("license"), pick["similarity"].alias("similarity"),
                         F.when(F.col("own").isNotNull(), "notice").when(F.col("near").isNotNull(), "folder").alias("found"),
                         F.when(F.col("own").isNull(), F.col("near.above")).alias("license_path"))
