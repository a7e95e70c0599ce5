"""Licence notices found by the Dice coefficient over word bigrams.

The words of a text are compared with licence texts, file headers and short
notices, whatever lines, comment marks or sentences they are spread over: for
each template, windows of its size slide over the text.  A bigram adds to the
windows from just after its last occurrence up to itself, so one running sum
gives what every window shares with the template.  Of matches at the same place
the one that shares most counts.

Short notices are also compared sentence by sentence, as a notice can be shorter
or wordier than its template.  A sentence is dropped early if its length alone
rules out a match: a Dice coefficient of ``least`` needs bigram counts whose
ratio is at least ``least / (2 - least)``.  The same bound says how many of a
template's bigrams a match can lack, and so which words it can't do without.
Everything is column expressions; the templates are part of the plan.
"""

from __future__ import annotations

import math
from collections import Counter
from functools import reduce
from importlib.resources import files
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

LEAST = 0.8

#: Short forms in which texts state their licence.
TEMPLATES = (
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License."),
    ("MIT", "Released under the MIT License."),
    ("MIT", "This project is licensed under the MIT License."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files."),
    ("BSD-3-Clause", "Released under the BSD 3-Clause License."),
    ("BSD-3-Clause", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met."),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-3.0", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation."),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2."),
    ("LGPL-2.1", "This library is licensed under the GNU Lesser General Public License, version 2.1."),
    ("LGPL-3.0", "This library is licensed under the GNU Lesser General Public License, version 3."),
    ("AGPL-3.0", "This program is licensed under the GNU Affero General Public License, version 3."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    ("CC0-1.0", "Released under CC0 1.0 Universal."),
)


def normalised_words(text: Column) -> Column:
    """Lower-case runs of letters and digits; a version number such as 2.0 stays one word."""
    kept = F.regexp_replace(F.lower(text), r"(?<=\d)\.(?=\d)", "_")
    return F.filter(F.split(kept, r"[^\p{L}\p{N}_]+"), lambda w: w != "")


def neighbours(words: Column) -> Column:
    """The pairs of neighbouring words, in order."""
    n = F.greatest(F.size(words) - 1, F.lit(0))
    return F.zip_with(F.slice(words, 1, n), F.slice(words, 2, n), lambda a, b: F.concat_ws(" ", a, b))


def bigrams(words: Column) -> Column:
    """The distinct pairs of neighbouring words."""
    return F.array_distinct(neighbours(words))


def licence_texts() -> list[tuple[str, str]]:
    """Licence and text of every full licence and file header, from the files beside this module."""
    found = sorted((f for f in files(__package__).joinpath("licence_texts").iterdir() if f.name.endswith(".txt")), key=lambda f: f.name)
    return [(f.name.removesuffix(".txt").removesuffix(".header"), f.read_text("utf-8")) for f in found]


def _templates(spark: SparkSession) -> DataFrame:
    rows = spark.createDataFrame(list(TEMPLATES), "licence string, template string")
    return rows.select("licence", bigrams(normalised_words(F.col("template"))).alias("wanted"))


def telling_words(wanted: list[str], least: float) -> set[str]:
    """Words of which every match of a template has one.

    A match lacks less than a certain number of the template's bigrams, so it
    has one of any that many; the ones with the longest words tell most.
    """
    must = len(wanted) - math.ceil(len(wanted) * least / (2 - least)) + 1
    longest = sorted((max(pair.split(), key=len) for pair in wanted), key=lambda w: (-len(w), w))
    return {w.replace("_", ".") for w in longest[:must]}


def _sentence_notices(docs: DataFrame, least: float) -> DataFrame:
    """Notices in sentences so much shorter or longer than the template that no window of its size matches.

    A sentence counts for the template it matches best; on a tie for both.
    """
    spark = docs.sparkSession
    templates = _templates(spark).collect()
    sizes = [len(t.wanted) for t in templates]
    ratio = least / (2 - least)
    shortest, longest = min(sizes) * ratio, max(sizes) / ratio
    words = sorted(set().union(*(telling_words(t.wanted, least) for t in templates)))
    told = lambda text: reduce(or_, [F.contains(F.lower(text), F.lit(w)) for w in words])
    sentences = docs.where(told(F.col("text"))).select("doc_id", F.explode(F.split("text", r"\n|(?<=[.;:!?])\s+(?=\p{Lu})")).alias("sentence"))
    # A sentence of n distinct bigrams has over n spaces or marks between its words.
    pairs = (sentences.where((F.length("sentence") > shortest * 2) & told(F.col("sentence")))
             .withColumn("words", normalised_words(F.col("sentence")))
             .where((F.size("words") - 1).between(shortest, longest * 2))
             .select("doc_id", bigrams(F.col("words")).alias("own"))
             .where(F.size("own").between(shortest, longest)))
    known = F.array(*[F.struct(F.lit(t.licence).alias("licence"), F.array(*map(F.lit, t.wanted)).alias("wanted")) for t in templates])
    dice = lambda t: 2.0 * F.size(F.array_intersect("own", t["wanted"])) / (F.size("own") + F.size(t["wanted"]))
    near = F.filter(known, lambda t: F.size("own").between(F.size(t["wanted"]) * ratio, F.size(t["wanted"]) / ratio))
    scored = F.filter(F.transform(near, lambda t: F.struct(dice(t).alias("dice"), t["licence"].alias("licence"), t["wanted"])), lambda s: s["dice"] >= least)
    matched = pairs.withColumn("scored", scored).where(F.size("scored") > 0).withColumn("best", F.array_max("scored")["dice"])
    best = F.array_distinct(F.filter("scored", lambda s: s["dice"] == F.col("best")))
    named = matched.select("doc_id", "own", F.explode(best).alias("of")).select("doc_id", "own", "of.*")
    size = F.size("wanted")
    held = F.exists(F.sequence(F.lit(1), F.greatest(F.size("own") - size, F.lit(0)) + 1),
                    lambda i: F.size(F.array_intersect(F.slice("own", i, size), F.col("wanted"))) >= size * least)
    return named.where(~held).select("doc_id", "licence", "dice")


def _needed_words(pairs: list[str], least: float) -> set[str]:
    """Few words of which every match of a template has one, short words left out where others do."""
    must = len(pairs) - math.ceil(len(pairs) * least / (2 - least)) + 1
    left, chosen = [set(p.split(" ")) for p in pairs], set()
    while len(pairs) - len(left) < must:
        counts = Counter(w for p in left for w in p)
        word = max(counts, key=lambda w: (len(w) >= 6, counts[w], w))
        chosen.add(word)
        left = [p for p in left if word not in p]
    return chosen


def _window_notices(docs: DataFrame, least: float) -> DataFrame:
    """Notices as windows of the size of their template, cut off where the text begins or ends."""
    spark = docs.sparkSession
    rows = [(k, *t) for k, t in enumerate([*TEMPLATES, *licence_texts()])]
    split = spark.createDataFrame(rows, "template int, licence string, text string").select(
        "template", "licence", neighbours(normalised_words(F.col("text"))).alias("grams")).collect()
    needed = sorted(set().union(*(_needed_words(t.grams, least) for t in split)))
    known = spark.createDataFrame([(t.template, t.licence, len(t.grams), gram, n) for t in split for gram, n in Counter(t.grams).items()],
                                  "template int, licence string, size int, gram string, times int")
    numbered = lambda pairs: F.transform(pairs, lambda g: F.struct(g.alias("gram"), F.size(pairs).alias("n")))
    # The words are bound to a name by transform, so that they are split once.
    grams = F.transform(F.array(normalised_words(F.col("text"))), lambda words: F.when(
        F.arrays_overlap(words, F.array(*map(F.lit, needed))), neighbours(words)))
    placed = docs.select("doc_id", F.posexplode(F.flatten(F.transform(grams, numbered))).alias("pos", "at")).select("doc_id", "pos", "at.*")
    # All that follows is within a document.
    own = (placed.join(F.broadcast(known.select("gram").distinct()), "gram", "left_semi").repartition("doc_id")
           .groupBy("doc_id", "n", "gram").agg(F.sort_array(F.collect_list("pos")).alias("places"))
           .join(F.broadcast(known), "gram"))
    match = Window.partitionBy("doc_id", "template")
    enough = own.withColumn("most", F.sum(F.least(F.size("places"), F.col("times"))).over(match)).where(F.col("most") >= F.col("size") * least / (2 - least))
    # A window starts after the occurrence that would be one too many, and reaches the place.
    steps = F.transform("places", lambda p, i: F.array(
        F.struct(F.greatest(p - F.col("size") + 1, F.get("places", i - F.col("times")) + 1).alias("start"), F.lit(1).alias("step")),
        F.struct((p + 1).alias("start"), F.lit(-1).alias("step"))))
    keys = ["doc_id", "template", "licence", "n", "size"]
    sums = enough.select(*keys, F.explode(F.flatten(steps)).alias("s")).groupBy(*keys, F.col("s.start").alias("start")).agg(F.sum("s.step").alias("step"))
    along = match.orderBy("start")
    shared = sums.withColumns({"shared": F.sum("step").over(along), "last": F.lead("start").over(along) - 1})
    length = lambda start: F.least(F.col("n"), start + F.col("size")) - F.greatest(F.lit(0), start)
    # Up to the next step the shared bigrams stay the same; the shorter window is the closer match.
    start = F.when(length(F.col("last")) < length(F.col("start")), F.col("last")).otherwise(F.col("start"))
    windows = shared.where("shared > 0").withColumn("start", start).withColumn("length", length(F.col("start")))
    windows = windows.withColumn("dice", 2.0 * F.col("shared") / (F.col("length") + F.col("size"))).where(F.col("dice") >= least)
    found = windows.groupBy("doc_id").agg(F.sort_array(F.collect_list(F.struct(
        (-F.col("shared")).alias("rank"), (-F.col("dice")).alias("far"), F.greatest(F.lit(0), F.col("start")).alias("start"), "length", "licence"))).alias("found"))
    common = lambda a, b: F.least(a["start"] + a["length"], b["start"] + b["length"]) - F.greatest(a["start"], b["start"])
    tie = lambda a, b: (a["rank"] == b["rank"]) & (a["far"] == b["far"]) & (a["start"] == b["start"]) & (a["licence"] != b["licence"])
    beaten = lambda kept, w: F.exists(kept, lambda k: (2 * common(k, w) > F.least(k["length"], w["length"])) & ~tie(k, w))
    kept = F.aggregate("found", F.slice("found", 1, 0), lambda kept, w: F.when(beaten(kept, w), kept).otherwise(F.concat(kept, F.array(w))))
    return found.select("doc_id", F.explode(kept).alias("w")).select("doc_id", "w.licence", (-F.col("w.far")).alias("dice"))


def licence_notices(docs: DataFrame, least: float = LEAST) -> DataFrame:
    """``doc_id, licence, dice, n_notices``: the licences that a text states, with the best match of each.

    Texts without a notice, empty and null ones included, give no row.
    """
    notices = _window_notices(docs, least).unionByName(_sentence_notices(docs, least))
    return notices.groupBy("doc_id", "licence").agg(F.max("dice").alias("dice"), F.count("*").alias("n_notices"))


def document_licences(spark: SparkSession, folder: str) -> DataFrame:
    """The licence notices in every document."""
    return licence_notices(spark.read.parquet(f"{folder}/documents.parquet"))
