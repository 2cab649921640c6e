"""Licences of files: notices compared with templates, then handed down from licence files through folders.

Sentences that speak of a licence are compared with known notices by the cosine of their TF-IDF
vectors, and so are windows of a notice's length within them, as a notice may be a small part of a
long line.  A file without a notice of its own gets the licence of the nearest folder above it
that holds a licence file.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from larkspur.session import scratch_dir

#: Notices of common licences, by SPDX identifier.
NOTICES = {
    "AGPL-3.0": ["you can redistribute it and/or modify it under the terms of the GNU Affero General Public License version 3",
                 "Licensed under the GNU Affero General Public License, version 3"],
    "Apache-2.0": ["Licensed under the Apache License, Version 2.0",
                   'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License'],
    "BSD-3-Clause": ["Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met",
                     "Licensed under the BSD 3-Clause License"],
    "CC-BY-4.0": ["Licensed under CC BY 4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License"],
    "CC-BY-NC-4.0": ["Licensed under CC BY-NC 4.0",
                     "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License"],
    "CC-BY-SA-4.0": ["Licensed under CC BY-SA 4.0",
                     "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License"],
    "GPL-2.0": ["Licensed under the GNU General Public License, version 2",
                "you can redistribute it and/or modify it under the terms of the GNU General Public License version 2"],
    "GPL-3.0": ["Licensed under the GNU General Public License, version 3",
                "you can redistribute it and/or modify it under the terms of the GNU General Public License version 3"],
    "LGPL-3.0": ["Licensed under the GNU Lesser General Public License, version 3",
                 "you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License version 3"],
    "MIT": ["Released under the MIT License",
            "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files, to deal in the Software without restriction"],
    "MPL-2.0": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"],
    "Unlicense": ["This is free and unencumbered software released into the public domain"],
}
#: Only sentences with one of these, or with a long word of a notice that has none, are compared; no blanks, as a line may end there.
CUE = r"(?i)licen[cs]|copyright|redistribut|permission|unencumbered"
#: Names of files that speak for their folder.
LICENSE_FILE = r"(?i)^(un)?licen[cs]e|^copying|^notice"
#: A hot folder's files are joined in so many parts.
PARTS = 64
#: Words of a text that are searched for windows at a time.
BLOCK = 256
#: What names a passage: its row, its number, and for a window its number within the block (else -1).
PASSAGE = ["at", "passage", "window"]


def _words(text: Column) -> Column:
    return F.regexp_extract_all(F.lower(text), F.lit(r"[\p{L}\p{N}]++(?:\.[0-9]++)*+"), F.lit(0))


def _running(text: Column) -> Column:
    """The text without line ends and comment marks."""
    return F.regexp_replace(text, r"\R[\s*#/;%-]*+", " ")


def _notice_words(notice: str) -> list[str]:
    return re.findall(r"[^\W_]+(?:\.[0-9]+)*", notice.lower())


def _cues(notices: dict[str, list[str]]) -> str:
    """The pattern of all cues: the usual ones, and the three longest words of each notice without any of them."""
    own = {word for texts in notices.values() for notice in texts if not re.search(CUE, notice)
           for word in sorted(set(_notice_words(notice)), key=lambda w: (-len(w), w))[:3]}
    return "|".join([CUE, *(f"(?iu:{re.escape(word)})" for word in sorted(own))])


def _passages(text: Column, cue: str) -> Column:
    """The words of each line, and of each sentence that may run over (commented) lines, that has a cue."""
    pieces = F.concat(F.split(text, r"\R"), F.split(_running(text), r"(?<=[.!?])\s++"))
    found = F.array_distinct(F.transform(F.filter(pieces, lambda p: p.rlike(cue)), _words))
    return F.when(text.rlike(cue), found).otherwise(F.array().cast("array<array<string>>"))


def _shapes(notices: dict[str, list[str]], cue: str) -> list[tuple[int, int]]:
    """For each notice the number of words before its first cue, and of all its words."""
    found = set()
    for notice in (n for texts in notices.values() for n in texts):
        words = _notice_words(notice)
        found.update([(i, len(words)) for i, word in enumerate(words) if re.search(cue, word)][:1])
    return sorted(found)


def _blocks(text: Column, shapes: list[tuple[int, int]], cue: str) -> Column:
    """The words of a text in blocks that have a cue, each with as many more on either side as windows need."""
    before, after = max((b for b, _ in shapes), default=0), max((n - b for b, n in shapes), default=0)
    words = F.concat(F.array_repeat(F.lit(""), before), _words(_running(text)))
    # bound to a variable, so that the words are found once and not for each block
    cut = F.flatten(F.transform(F.array(words), lambda w: F.transform(
        F.sequence(F.lit(1), F.greatest(F.size(w), F.lit(1)), F.lit(BLOCK)), lambda i: F.slice(w, i, before + BLOCK + after))))
    return F.when(text.rlike(cue), F.filter(cut, lambda b: F.exists(b, lambda w: w.rlike(cue)))).otherwise(
        F.array().cast("array<array<string>>"))


def _windows(block: Column, shapes: list[tuple[int, int]], cue: str) -> Column:
    """Around each cue of a block the words that each notice would take up if that were its first cue."""
    before = max((b for b, _ in shapes), default=0)
    cues = F.filter(F.sequence(F.lit(before), F.lit(before + BLOCK - 1)), lambda i: F.get(block, i).rlike(cue))
    laid = lambda i: F.array(*(F.slice(block, i - b + 1, n) for b, n in shapes))
    return F.flatten(F.transform(cues, laid)) if shapes else F.array().cast("array<array<string>>")


def _folder_licenses(files: DataFrame) -> DataFrame:
    """``folder, license, license_file``: what each folder gets from the nearest licence file in it or above it."""
    given = (files.where(F.try_element_at("parts", F.lit(-1)).rlike(LICENSE_FILE) & F.col("license").isNotNull())
             .groupBy(F.col("folder").alias("above"))
             .agg(F.min(F.struct((-F.col("score")).alias("order"), "license", "path")).alias("given")))
    folders = files.where("folder is not null").groupBy("folder").agg(F.first("parts").alias("parts"))
    above = folders.select("folder", F.explode(F.sequence(F.lit(0), F.size("parts") - 1)).alias("depth"), "parts").select(
        "folder", "depth", F.array_join(F.slice("parts", F.lit(1), F.col("depth")), "/").alias("above"))
    return (above.join(given, "above").groupBy("folder").agg(F.max_by("given", "depth").alias("given"))
            .select("folder", F.col("given.license").alias("folder_license"), F.col("given.path").alias("license_file")))


def find_licenses(files: DataFrame, carry: list[str], path: str = "path", text: str = "text",
                  notices: dict[str, list[str]] | None = None, least: float = 0.6) -> DataFrame:
    """The columns ``carry`` of each row as the struct ``row``, with ``license, score, license_file``.

    ``license`` names the notice most similar to a line, a sentence or a window of a notice's
    length around a cue, if the cosine is ``least`` or more (of equal ones the first by name); ``score`` is that cosine.  Without one
    it is handed down from ``license_file``, the nearest recognised licence file, and ``score``
    is null.  All are null if there is none.  A null or empty text has no notice; a file without
    a path inherits nothing.  Repeated rows are kept.

    Word weights come from all lines and sentences with a cue; words in no notice have the lowest weight, 1.
    """
    spark = files.sparkSession
    notices = NOTICES if notices is None else notices
    cue = _cues(notices)
    shapes = _shapes(notices, cue)
    parts = F.filter(F.split(F.col(path), "/"), lambda p: p != "")
    rows_path, words_path, weights_path, own_path = (
        scratch_dir(spark, name) for name in ("licence-rows", "licence-words", "licence-weights", "licences"))
    # written once, so the row numbers hold
    (files.select(F.struct(*carry).alias("row"), F.col(path).alias("path"), parts.alias("parts"),
                  _passages(F.coalesce(F.col(text), F.lit("")), cue).alias("passages"),
                  _blocks(F.coalesce(F.col(text), F.lit("")), shapes, cue).alias("blocks"))
     .select(F.monotonically_increasing_id().alias("at"), "*",
             F.when(F.size("parts") > 0, F.array_join(F.slice("parts", F.lit(1), F.size("parts") - 1), "/")).alias("folder"))
     .write.parquet(rows_path))
    rows = spark.read.parquet(rows_path)
    whole = rows.select("at", F.posexplode("passages").alias("passage", "words")).withColumn("window", F.lit(-1))
    windows = (rows.select("at", F.posexplode("blocks").alias("passage", "block"))
               .select("at", "passage", F.posexplode(_windows(F.col("block"), shapes, cue)).alias("window", "words")))
    (whole.unionByName(windows).select(*PASSAGE, F.explode("words").alias("word")).where("word != ''")
     .groupBy(*PASSAGE, "word").agg(F.count("*").alias("times")).write.parquet(words_path))
    words = spark.read.parquet(words_path)

    # these tables are as small as the notices given, so they are broadcast
    known = (spark.range(1, numPartitions=1).select(F.inline(F.array(*(
        F.struct(F.lit(name).alias("license"), F.lit(n).alias("notice"), F.lit(notice).alias("text"))
        for name, texts in notices.items() for n, notice in enumerate(texts)))))
             .select("license", "notice", F.explode(_words(F.col("text"))).alias("word"))
             .groupBy("license", "notice", "word").agg(F.count("*").alias("times")))
    passages = rows.agg(F.coalesce(F.sum(F.size("passages")), F.lit(0))).first()[0]
    vocabulary = known.select("word").distinct()
    seen = words.where("window < 0").join(F.broadcast(vocabulary), "word").groupBy("word").agg(F.count("*").alias("held"))
    (vocabulary.join(F.broadcast(seen), "word", "left")
     .select("word", (1 + F.log((F.lit(passages) + 1) / (F.coalesce("held", F.lit(0)) + 1))).alias("weight"))
     .write.parquet(weights_path))
    weights = spark.read.parquet(weights_path)
    vectors = known.join(F.broadcast(weights), "word").withColumn("part", F.col("times") * F.col("weight"))
    lengths = vectors.groupBy("license", "notice").agg(F.sqrt(F.sum(F.col("part") ** 2)).alias("length"))
    vectors = vectors.join(F.broadcast(lengths), ["license", "notice"]).groupBy("word").agg(
        F.collect_list(F.struct("license", "notice", (F.col("part") / F.col("length")).alias("share"))).alias("notices"))

    weighted = (words.join(F.broadcast(weights), "word", "left").join(F.broadcast(vectors), "word", "left")
                .withColumn("part", F.col("times") * F.coalesce("weight", F.lit(1.0))))
    sizes = weighted.groupBy(*PASSAGE).agg(F.sqrt(F.sum(F.col("part") ** 2)).alias("length"))
    products = (weighted.select(*PASSAGE, "part", F.explode("notices").alias("n"))
                .groupBy(*PASSAGE, "n.license", "n.notice").agg(F.sum(F.col("part") * F.col("n.share")).alias("product")))
    best = (products.join(sizes, PASSAGE).withColumn("score", F.round(F.col("product") / F.col("length"), 6))
            .where(F.col("score") >= least).groupBy("at")
            .agg(F.min(F.struct((-F.col("score")).alias("order"), "license")).alias("best")))
    (rows.drop("passages", "blocks").join(best, "at", "left")
     .select("at", "row", "path", "parts", "folder", F.col("best.license").alias("license"), (-F.col("best.order")).alias("score"))
     .write.parquet(own_path))
    own = spark.read.parquet(own_path)

    handed = _folder_licenses(own).withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(PARTS - 1))))
    return (own.withColumn("part", (F.col("at") % PARTS).cast("int")).join(handed, ["folder", "part"], "left").select(
        "row", F.coalesce("license", "folder_license").alias("license"), "score",
        F.when(F.col("license").isNull(), F.col("license_file")).alias("license_file")))
