"""License notices in texts, found by the word sequences that they share with known notices.

Every run of five words of a text, across sentences and lines, is looked up among those of the notices
("shingles").  Around each shared one, a window of about the notice's own length is checked: it must hold
at least 80 % of the notice's shingles, and among them some with the license's name and version, which
is all that tells the notices of related licenses apart.  A lookup misses nothing, wherever a notice stands.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

CONTAINED = 0.8
WORDS = 5

#: Notices by license, as their publishers word them: short notices and opening paragraphs.
TEMPLATES = (
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:"),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License. You may obtain a copy of the License at"),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-3.0", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version."),
    ("GPL-2.0", "This program is free software; you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation; either version 2 of the License, or (at your option) any later version."),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2."),
    ("AGPL-3.0", "This work is licensed under the GNU Affero General Public License, version 3."),
    ("AGPL-3.0", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version."),
    ("LGPL-3.0", "This work is licensed under the GNU Lesser General Public License, version 3."),
    ("LGPL-3.0", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version."),
    ("LGPL-2.1", "This work is licensed under the GNU Lesser General Public License, version 2.1."),
    ("LGPL-2.1", "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation; either version 2.1 of the License, or (at your option) any later version."),
    ("BSD", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:"),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-NC-4.0", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License."),
)

#: Names and versions that tell related licenses apart.  Where a notice has one, the text must have it in the same place.
TELLING = (
    "apache license version 2", "gnu general public license", "gnu affero general public license", "gnu lesser general public license",
    "version 3", "version 2", "version 2 1", "mozilla public license", "v 2 0", "attribution 4 0", "attribution noncommercial 4 0",
    "by 4 0", "by sa 4 0", "by nc 4 0",
)


def _bound(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once."""
    return F.transform(F.array(value), body)[0]


def _words(text: Column) -> Column:
    return F.array_remove(F.split(text, r"[^\p{L}\p{N}]+"), "")


def _shingle(words: Column, start: Column) -> Column:
    return F.xxhash64(*[F.get(words, start + n) for n in range(WORDS)])


def _starts(words: Column) -> Column:
    """Where the runs of five words start; none for fewer words."""
    return F.when(F.size(words) >= WORDS, F.sequence(F.lit(0), F.size(words) - WORDS)).otherwise(F.array().cast("array<int>"))


def _template_shingles(spark: SparkSession, templates) -> DataFrame:
    """One row per template and distinct shingle: how many the template has, and bits for the telling names in both."""
    rows = spark.createDataFrame([(i, name, text) for i, (name, text) in enumerate(templates)], "template int, license string, notice string")

    def told(words: Column) -> Column:
        spaced = F.concat(F.lit(" "), F.array_join(words, " "), F.lit(" "))
        return sum((F.when(F.contains(spaced, F.lit(f" {name} ")), 1 << bit).otherwise(0) for bit, name in enumerate(TELLING)), F.lit(0))

    def shingles(own: Column) -> Column:
        return F.array_distinct(F.transform(_starts(own), lambda i: F.struct(_shingle(own, i).alias("shingle"), told(F.slice(own, i + 1, WORDS)).alias("told"))))

    split = rows.select("template", "license", _words(F.lower("notice")).alias("words"))
    split = split.select("template", "license", told(F.col("words")).alias("must_tell"), shingles(F.col("words")).alias("shingles"))
    return split.select("template", "license", "must_tell", F.size("shingles").alias("size"), F.inline("shingles"))


def find_licenses(docs: DataFrame, key: str = "doc_id", text: str = "text", templates=TEMPLATES) -> DataFrame:
    """Licenses whose notices occur in each row's whole text.

    ``templates`` are pairs of a license and a notice of five words or more; they are few and are sent to
    every task.  Returns one row per key and license: ``key``, ``license``, ``contained`` (the largest share
    of a notice's shingles in one place of the text) and ``notices`` (how many notices match).  Null texts
    count as empty; texts without a notice have no row; rows repeated under one key give one.
    """
    spark = docs.sparkSession
    rows = _template_shingles(spark, templates).collect()
    known = spark.createDataFrame(rows, "template int, license string, must_tell int, size int, shingle long, told int")
    wanted = list({row["shingle"] for row in rows})

    def shared(own: Column) -> Column:
        found = F.filter(_starts(own), lambda i: _shingle(own, i).isin(wanted))
        return F.transform(found, lambda i: F.struct(i.alias("start"), _shingle(own, i).alias("shingle")))

    content = F.coalesce(F.col(text), F.lit(""))
    # The outer form spares a filter on the shared shingles, which would look them up again.
    hits = docs.select(F.col(key).alias("key"), F.xxhash64(content).alias("row"), F.explode_outer(_bound(_words(F.lower(content)), shared)).alias("hit"))
    hits = hits.select("key", "row", "hit.start", "hit.shingle").join(F.broadcast(known), "shingle")
    # Starts are counted in lengths of the notice, with room for as many other words as may be missing.
    at = F.col("start") * CONTAINED / F.col("size")
    window = Window.partitionBy("key", "row", "template").orderBy(at).rangeBetween(0, 1)
    held = F.size(F.collect_set("shingle").over(window)) / F.col("size")
    told = F.bit_or("told").over(window) == F.col("must_tell")
    checked = hits.select("key", "license", "template", held.alias("contained"), told.alias("told")).where((F.col("contained") >= CONTAINED) & F.col("told"))
    return checked.groupBy(F.col("key").alias(key), "license").agg(F.max("contained").alias("contained"), F.countDistinct("template").alias("notices"))
