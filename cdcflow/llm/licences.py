"""Licence statements, found by comparing text with licence templates.

A template matches a stretch of words when the Dice coefficient of their sets of
word pairs is high enough: twice the shared pairs over the sum of both counts.
Any match holds one of a template's longer pairs. Wherever one occurs, the words
around it are compared in stretches that begin and end near where the template
would, so a notice is found whatever stands before, after or between its lines.

Text is compared in lower case and without punctuation. Null, empty and
one-word texts match nothing. Equal rows get equal results.
"""

from __future__ import annotations

import math
import re
from functools import reduce
from itertools import pairwise
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
associated documentation files (the "Software"), to deal in the Software without restriction, including without
limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software,
and to permit persons to whom the Software is furnished to do so, subject to the following conditions:"""
BSD_CONDITIONS = """Redistribution and use in source and binary forms, with or without modification, are permitted
provided that the following conditions are met: 1. Redistributions of source code must retain the above copyright
notice, this list of conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the above
copyright notice, this list of conditions and the following disclaimer in the documentation and/or other materials
provided with the distribution."""
BSD_NAMES = """3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or
promote products derived from this software without specific prior written permission."""
BSD_WARRANTY = """This software is provided by the copyright holders and contributors "as is" and any express or implied
warranties, including, but not limited to, the implied warranties of merchantability and fitness for a particular purpose
are disclaimed."""


def gnu(name: str, version: str) -> list[str]:
    """The usual notices of a GNU licence: the file header, its opening words in full texts, and short ones."""
    return [f"This program is free software: you can redistribute it and/or modify it under the terms of the GNU {name} "
            f"as published by the Free Software Foundation, either version {version} of the License, or (at your option) "
            "any later version.",
            f"This program is free software; you can redistribute it and/or modify it under the terms of the GNU {name} "
            f"version {version} as published by the Free Software Foundation.",
            f"This work is licensed under the GNU {name}, version {version}.",
            f"Licensed under the GNU {name} v{version}.",
            f"Released under the GNU {name} version {version}.",
            f"GNU {name} Version {version}, {GNU_DATES[name, version]} Free Software Foundation, Inc."]


GNU_DATES = {("General Public License", "3"): "29 June 2007 Copyright (C) 2007",
             ("General Public License", "2"): "June 1991 Copyright (C) 1989, 1991",
             ("Lesser General Public License", "3"): "29 June 2007 Copyright (C) 2007",
             ("Affero General Public License", "3"): "19 November 2007 Copyright (C) 2007"}


def short(*names: str) -> list[str]:
    return [f"{verb} under {name}." for name in names for verb in ("Licensed", "Released")]


# Notices by which works name their licence, and the texts or opening words of the licences themselves.
TEMPLATES = {
    "Apache-2.0": [*short("the Apache License, Version 2.0", "the Apache 2.0 License"),
                   "Apache License Version 2.0, January 2004 http://www.apache.org/licenses/"],
    "MIT": [*short("the MIT License", "the terms of the MIT License"), MIT],
    "GPL-3.0": [*gnu("General Public License", "3"), *short("the GPLv3", "GPL-3.0")],
    "GPL-2.0": [*gnu("General Public License", "2"), *short("the GPLv2", "GPL-2.0")],
    "LGPL-3.0": gnu("Lesser General Public License", "3"),
    "AGPL-3.0": gnu("Affero General Public License", "3"),
    "MPL-2.0": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
                *short("the Mozilla Public License, version 2.0", "the MPL 2.0"),
                "Mozilla Public License Version 2.0 1. Definitions"],
    "BSD-3-Clause": [*short("the BSD 3-Clause License", "the 3-Clause BSD License"), " ".join([BSD_CONDITIONS, BSD_NAMES, BSD_WARRANTY])],
    "BSD-2-Clause": [*short("the BSD 2-Clause License", "the 2-Clause BSD License"), f"{BSD_CONDITIONS} {BSD_WARRANTY}"],
    "ISC": ["Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
            "hereby granted, provided that the above copyright notice and this permission notice appear in all copies.",
            *short("the ISC License")],
    **{f"CC-{kind}-4.0": [*short(f"CC {kind} 4.0", f"a Creative Commons {name} 4.0 International License"),
                          f"Creative Commons {name} 4.0 International Public License"]
       for kind, name in [("BY", "Attribution"), ("BY-SA", "Attribution-ShareAlike"), ("BY-NC", "Attribution-NonCommercial")]},
    "CC0-1.0": [*short("CC0 1.0 Universal", "CC0 1.0"), "Creative Commons Legal Code CC0 1.0 Universal"],
    "all-rights-reserved": ["All rights reserved."],
}


WORD = r"[\p{L}\p{N}]++"


def template_words(notice: str) -> list[str]:
    return re.findall(r"[^\W_]+", notice.lower())


def word_pairs(words: Column) -> Column:
    """The pairs of neighbours in an array of words."""
    rest = F.greatest(F.size(words) - 1, F.lit(0))
    return F.zip_with(F.slice(words, F.lit(1), rest), F.slice(words, F.lit(2), rest), lambda a, b: F.concat_ws(" ", a, b))


def find_licences(df: DataFrame, key: str = "doc_id", text: str = "text", templates: dict[str, list[str]] = TEMPLATES,
                  least: float = 0.8) -> DataFrame:
    """One row per key and licence: its best `similarity`, from `least` to 1, and the `notice` that has it,
    in lower case and without punctuation.

    Where stretches that match several licences overlap, the most similar counts.
    """
    # A coefficient of d needs sizes within a factor of d / (2 - d), and so that share of the template's pairs.
    ratio = least / (2 - least)
    known, places = [], {}
    for name, notices in templates.items():
        for notice in notices:
            listed = [f"{a} {b}" for a, b in pairwise(template_words(notice))]
            pairs = sorted(set(listed))
            # A match therefore holds at least one of any few pairs that exceed the rest; the longest are the rarest.
            for pair in sorted(pairs, key=len)[math.ceil(len(pairs) * ratio) - 1:]:
                places.setdefault(pair, []).extend((len(known), at) for at, p in enumerate(listed) if p == pair)
            known.append((name, pairs, len(listed)))
    sizes = {i: size for i, (_, _, size) in enumerate(known)}
    table = F.array(*[F.struct(F.lit(name).alias("licence"), F.lit(pairs).alias("pairs")) for name, pairs, _ in known])
    telling = F.create_map(*[c for pair, found in places.items() for c in (F.lit(pair), F.array(*[
        F.struct(F.lit(i).alias("template"), F.lit(at).alias("offset"), F.lit(sizes[i]).alias("size")) for i, at in found]))])

    # Most texts lack even the longer words of those pairs. (Exploding an array of one keeps the text, and later the
    # words, from being made anew at each use.)
    longer = sorted({max(pair.split(), key=len) for pair in places})
    texts = df.select(F.col(key).alias("_key"), F.monotonically_increasing_id().alias("_row"), F.col(text).alias("_text"))
    texts = texts.select("_key", "_row", F.explode(F.array(F.lower("_text"))).alias("_text"))
    texts = texts.where(reduce(or_, [F.contains("_text", F.lit(w)) for w in longer]))
    words = F.regexp_extract_all("_text", F.lit(WORD), F.lit(0))
    texts = texts.select("_key", "_row", F.explode(F.array(words)).alias("_words"))
    spots = F.filter(F.transform(word_pairs(F.col("_words")), lambda p, i: F.struct(p.alias("pair"), i.alias("at"))),
                     lambda s: s["pair"].isin(list(places)))
    texts = texts.select("_key", "_row", "_words", F.explode(F.array(spots)).alias("_spots")).where(F.size("_spots") > 0)

    # Where each template would begin, and the words from half its size before that to half its size after its end.
    begins = F.array_distinct(F.flatten(F.transform("_spots", lambda s: F.transform(
        F.element_at(telling, s["pair"]), lambda t: F.struct(
            t["template"].alias("template"), F.greatest(s["at"] - t["offset"] - t["size"] / 2, F.lit(0)).cast("int").alias("begin"),
            (s["at"] - t["offset"] + t["size"] * 1.5 + 2).cast("int").alias("end"))))))
    around = texts.select("_key", "_row", F.explode(F.transform(begins, lambda t: F.struct(
        t["template"].alias("template"), t["begin"].alias("begin"),
        F.slice(F.col("_words"), t["begin"] + 1, t["end"] - t["begin"]).alias("words")))).alias("_at"))
    around = around.select("_key", "_row", "_at.begin", "_at.words", F.get(table, F.col("_at.template")).alias("_of"))
    around = around.select("*", F.explode(F.array(word_pairs(F.col("words")))).alias("_pairs"))
    shared = F.size(F.array_intersect("_pairs", F.col("_of.pairs")))
    around = around.where(shared >= F.size("_of.pairs") * ratio)
    hits = F.filter(F.transform("_pairs", lambda p, i: F.when(F.array_contains(F.col("_of.pairs"), p), i)), F.isnotnull)
    around = around.select("*", F.explode(F.array(hits)).alias("_hits"))

    def similarity(first: Column, last: Column) -> Column:
        part = F.slice(F.col("_pairs"), first + 1, last - first + 1)
        return 2 * F.size(F.array_intersect(part, F.col("_of.pairs"))) / (
            F.size(F.array_distinct(part)) + F.size("_of.pairs"))

    # The best stretch begins and ends with a shared pair. Each end is moved to where it is best for the other.
    best = around.withColumn("_first", F.element_at("_hits", 1)).withColumn("_last", F.element_at("_hits", -1))
    for _ in range(2):
        ends = F.filter("_hits", lambda i: i >= F.col("_first"))
        best = best.withColumn("_last", F.array_max(F.transform(ends, lambda i: F.struct(
            similarity(F.col("_first"), i).alias("s"), i.alias("i"))))["i"])
        starts = F.filter("_hits", lambda i: i <= F.col("_last"))
        best = best.withColumn("_best", F.explode(F.array(F.array_max(F.transform(starts, lambda i: F.struct(
            similarity(i, F.col("_last")).alias("s"), i.alias("i")))))))
        best = best.withColumn("_first", F.col("_best.i")).withColumn("similarity", F.col("_best.s")).drop("_best")
    found = best.where(F.col("similarity") >= least).select("_key", "_row", F.struct(
        "similarity", (F.col("_last") - F.col("_first")).alias("size"), F.col("_of.licence").alias("licence"),
        (F.col("begin") + F.col("_first")).alias("begin"), (F.col("begin") + F.col("_last") + 1).alias("end"),
        F.array_join(F.slice("words", F.col("_first") + 1, F.col("_last") - F.col("_first") + 2), " ").alias("notice")).alias("m"))

    matches = found.groupBy("_row").agg(F.first("_key").alias("_key"), F.collect_set("m").alias("_all"))
    rank = lambda m: F.struct(m["similarity"], m["size"], m["licence"])
    kept = F.filter("_all", lambda m: ~F.exists("_all", lambda o: (o["licence"] != m["licence"]) & (
        o["begin"] <= m["end"]) & (m["begin"] <= o["end"]) & (rank(o) > rank(m))))
    return (matches.select(F.col("_key").alias(key), F.inline(kept)).groupBy(key, "licence")
            .agg(F.max("similarity").alias("similarity"), F.max_by("notice", F.struct("similarity", "notice")).alias("notice")))
