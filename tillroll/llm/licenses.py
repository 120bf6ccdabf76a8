"""Finds the licence of every file in a tree, in SQL functions only.

Stretches of words are compared with the wording of known licence notices, by the cosine of their
word counts weighted by rarity. A stretch begins where runs of three words agree with the notice and
is as long as the notice, so that text beside it doesn't count. A file without a notice of its own is
under the licence of the nearest directory above it that holds a licence file.
"""

from __future__ import annotations

import re
from importlib import resources

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.sources.storage import Scratch

#: Names and versions of the GNU licences.
_GNU = {
    "GPL": ("GNU General Public License", ["1", "2", "3"]),
    "LGPL": ("GNU Lesser General Public License", ["2.1", "3"]),
    "AGPL": ("GNU Affero General Public License", ["3"]),
}


def _notices() -> dict[str, list[str]]:
    """Licences with the wordings of their notices and headers, and their whole texts."""
    found = {
        "Apache-1.1": ["Apache License, Version 1.1", "Apache Software License, Version 1.1"],
        "Apache-2.0": [
            "Licensed under the Apache License, Version 2.0",
            "Apache License Version 2.0, January 2004",
            'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License. '
            "You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or agreed to in writing, "
            'software distributed under the License is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. '
            "See the License for the specific language governing permissions and limitations under the License.",
        ],
        "BSD-3-Clause": ["Redistribution and use in source and binary forms, with or without modification, are permitted"],
        "MIT": ["Released under the MIT License", "The MIT License", "Permission is hereby granted, free of charge, to any person obtaining a copy"],
        "MPL-1.1": ["The contents of this file are subject to the Mozilla Public License Version 1.1", "Mozilla Public License Version 1.1"],
        "MPL-2.0": [
            "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
            "Mozilla Public License Version 2.0",
            "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not distributed with this file, "
            "You can obtain one at https://mozilla.org/MPL/2.0/.",
        ],
        "LGPL-2.0": ["GNU Library General Public License, version 2", "GNU Library General Public License as published by the Free Software Foundation; either version 2"],
        # A header that names no version leaves the choice of any.
        "GPL-1.0-or-later": ["under the terms of the GNU General Public License as published by"],
        "LGPL-2.0-or-later": ["under the terms of the GNU Lesser General Public License as published by", "under the terms of the GNU Library General Public License as published by"],
        "Proprietary": ["All rights reserved"],
    }
    for short, (name, versions) in _GNU.items():
        for version in versions:
            full = version if "." in version else f"{version}.0"
            wordings = found.setdefault(f"{short}-{full}", [])
            for v in dict.fromkeys([version, full]):
                wordings += [f"This work is licensed under the {name}, version {v}", f"{name}, version {v}", f"{name} v{v}", f"{short} version {v}"]
                wordings += [f"licensed under {short}v{v}", f"licensed under the {short}v{v}"]
            program = "library" if short == "LGPL" else "program"
            start = f"This {program} is free software: you can redistribute it and/or modify it under the terms of the {name}"
            wordings += [
                f"{start} as published by the Free Software Foundation, either version {version} of the License, or (at your option) any later version",
                f"{start} version {version} as published by the Free Software Foundation",
            ]
    for short, long in {
        "BY": "Attribution",
        "BY-SA": "Attribution-ShareAlike",
        "BY-ND": "Attribution-NoDerivatives",
        "BY-NC": "Attribution-NonCommercial",
        "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
        "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
    }.items():
        for version in ("1.0", "2.0", "2.5", "3.0", "4.0"):
            found[f"CC-{short}-{version}"] = [f"Licensed under CC {short} {version}", f"CC {short} {version}", f"Creative Commons {long} {version}", f"Creative Commons {long} {version} International"]
    for file in sorted((resources.files("tillroll.llm") / "license_texts").iterdir(), key=lambda file: file.name):
        found.setdefault(file.name.removesuffix(".txt"), []).append(file.read_text(encoding="utf-8"))
    # The Affero licence is the general one by another name but for a section on network use.
    network = "modify the Program, your modified version must prominently offer all users interacting with it remotely through a computer network an opportunity to receive the Corresponding Source"
    affero = re.sub(r"(?i)GNU\s+General\s+Public", "GNU Affero General Public", found["GPL-3.0"][-1])
    found["AGPL-3.0"].append(f"{affero}\n{network}")
    for name in found:
        if name != "Proprietary":
            found[name] += [f"Licensed under {name}", f"Licensed under the {name} license"]
    return found


#: Licences and wordings of their notices, from single lines to whole texts.
NOTICES = _notices()
#: The declared licence of a file, a name or several with AND, OR or WITH.
DECLARED = r"(?i)SPDX-License-Identifier:[ \t]*([a-z0-9.+():-]+(?:[ \t]+(?:AND|OR|WITH)[ \t]+[a-z0-9.+():-]+)*)"
#: Words that tell licences apart; a short notice is only found with all of its own, and its numbers.
TELLING = "affero agpl apache artistic bsd cc cc0 gfdl gnu gpl isc lesser lgpl library mit mozilla mpl nc nd noncommercial noderivatives sa sharealike".split()
#: Every notice has one of these; texts without any are not searched.
SIGNS = r"(?i)licen[cs]|copyright|rights reserved|redistribut|permission|creative commons|(?<![a-z0-9])(gnu|a?l?gpl|apache|mozilla|cc)(?![a-z])"
#: Files that speak for their directory.
LICENSE_FILES = r"(?i)(^|/)(licen[cs]e|copying|unlicense)[^/]*$"
#: Least cosine of a stretch with a notice.
ALIKE = 0.7
#: Words of a notice from which on it is a text of its own, in which single words may differ.
LONG = 60

#: ASCII characters that end a word; a stop inside a word, as in a version number, doesn't.
_BREAK = r"\.?[\x00-\x2D/\x3A-\x40\x5B-\x60\x7B-\x7F]+"


def _words(text: Column) -> Column:
    return F.array_remove(F.split(F.rtrim(F.lower(text), F.lit(".")), _BREAK), "")


def _runs(texts: DataFrame, name: str) -> DataFrame:
    """Each run of three words in `words`, hashed, with its place."""
    words, size = F.col("words"), F.size("words")
    three = F.arrays_zip(words.alias("a"), F.slice(words, 2, size).alias("b"), F.slice(words, 3, size).alias("c"))
    runs = texts.select(name, F.posexplode(three).alias("at", "run")).where("run.c is not null")
    return runs.select(name, "at", F.xxhash64("run.a", "run.b", "run.c").alias("run"))


def _notices_of(files: DataFrame, notices: dict[str, list[str]], scratch: Scratch) -> DataFrame:
    """The notice that most of a text agrees with, as key (of the text), license and score."""
    # How rare a word is among all files, whether a notice has it or not.
    held = files.select(F.explode(F.array_distinct(_words(F.col("text")))).alias("word"))
    files_with = scratch.table(held.groupBy(F.xxhash64("word").alias("hash")).count())
    rarity = (F.log(F.lit(files.count() + 1) / (F.coalesce("count", F.lit(0)) + 1)) + 1).alias("rarity")
    weight = (1 + F.log("many")) * F.col("rarity")

    known = [(name, wording) for name, wordings in notices.items() for wording in wordings]
    table = pa.table({"notice": range(len(known)), "license": [n for n, _ in known], "text": [w for _, w in known]})
    known = scratch.table(files.sparkSession.createDataFrame(table).select("notice", "license", _words(F.col("text")).alias("words")))
    lengths = known.select("notice", "license", F.size("words").alias("length"))
    counts = known.select("notice", F.size("words").alias("length"), F.explode("words").alias("word")).groupBy("notice", "length", "word").agg(F.count("*").alias("many"))
    rare = scratch.table(counts.select("word", F.xxhash64("word").alias("hash")).distinct().join(files_with, "hash", "left").select("word", rarity))
    whole = F.sqrt(F.sum(weight * weight).over(Window.partitionBy("notice")))
    telling = (F.col("length") < LONG) & (F.col("word").isin(TELLING) | F.col("word").rlike("[0-9]"))
    weights = scratch.table(counts.join(rare, "word").select("notice", "word", (weight / whole).alias("share"), telling.cast("int").alias("telling")))
    needed = weights.groupBy("notice").agg(F.sum("telling").alias("needed"))

    # Where a notice may begin: runs of words that it has once, all at the same distance.
    texts = files.where(F.col("text").rlike(SIGNS)).select(F.sha2("text", 256).alias("key"), "text").dropDuplicates(["key"])
    texts = scratch.table(texts.select("key", _words(F.col("text")).alias("words")))
    once = _runs(known, "notice").groupBy("notice", "run").agg(F.min("at").alias("from"), F.count("*").alias("times")).where("times = 1")
    once = once.withColumn("runs", F.count("*").over(Window.partitionBy("notice")))
    starts = _runs(texts, "key").join(F.broadcast(once), "run").groupBy("key", "notice", (F.col("at") - F.col("from")).alias("start"))
    starts = starts.agg(F.count("*").alias("agree"), F.first("runs").alias("runs"))
    most = F.max("agree").over(Window.partitionBy("key", "notice"))
    starts = starts.withColumn("most", most).where("2 * agree >= most and 20 * agree >= runs").join(F.broadcast(lengths), "notice")

    # The words of each stretch. Those of notices are few, and common here: they are not shuffled.
    stretch = F.slice("words", F.greatest("start", F.lit(0)) + 1, F.col("length") + F.least("start", F.lit(0)))
    words = starts.join(texts, "key").select("key", "notice", "start", F.explode(stretch).alias("word"))
    words = scratch.table(words.groupBy("key", "notice", "start", "word").agg(F.count("*").alias("many")))
    other = words.join(F.broadcast(rare), "word", "left_anti").withColumn("hash", F.xxhash64("word")).join(files_with, "hash", "left")
    words = words.join(F.broadcast(rare), "word").select("key", "notice", "start", "word", weight.alias("weight"))
    words = words.union(other.select("key", "notice", "start", "word", "many", rarity).select("key", "notice", "start", "word", weight))
    found = words.join(F.broadcast(weights), ["notice", "word"], "left").groupBy("key", "notice", "start")
    found = found.agg(F.sum(F.col("weight") * F.col("share")).alias("shared"), F.sqrt(F.sum(F.col("weight") * F.col("weight"))).alias("size"), F.sum("telling").alias("told"))
    found = found.join(F.broadcast(needed), "notice").where((F.col("shared") >= ALIKE * F.col("size")) & (F.col("told") == F.col("needed")))

    # A whole header says more than a short notice inside it, so what is shared counts, not the cosine.
    score = F.least(F.round(F.col("shared") / F.col("size"), 9), F.lit(1.0)).alias("score")
    best = F.max_by(F.struct("license", score), F.struct(F.round("shared", 6), score, -F.col("notice")))
    return found.join(F.broadcast(lengths), "notice").groupBy("key").agg(best.alias("own"))


def scanned(files: DataFrame, notices: dict[str, list[str]] = NOTICES) -> DataFrame:
    """Adds the licence of each file.

    files: path, with / between directories, and text; all columns are kept, and columns named
    like new ones replaced. `license` is what the file declares as its SPDX identifier, else that of
    the notice that the text has most of, else that of the nearest directory at or above the file's
    that has a licence file; null if there is none of them. A licence file without a known notice is
    'unknown', and so are the files that inherit from it. `score` is the cosine of the notice, 1 if declared; `inherited_from` the directory, '' at the top,
    and null for a file's own notice. If a directory has several licence files, the best match
    counts, then the first name. A null text has no notice, and a null path no directory.
    Notices have at least three words and match SIGNS.
    """
    files = files.drop("license", "score", "inherited_from")
    with Scratch(files.sparkSession) as scratch:
        notice = scratch.result(_notices_of(files, notices, scratch))
    parent = lambda path: F.regexp_replace(path, "/?[^/]*$", "")
    # Texts that were not searched are spread by their paths.
    key = F.coalesce(F.when(F.col("text").rlike(SIGNS), F.sha2("text", 256)), F.col("path"))
    own = files.withColumn("_key", key).join(notice.select(F.col("key").alias("_key"), F.col("own").alias("_own")), "_key", "left")
    declared = F.regexp_extract("text", DECLARED, 1)
    own = own.withColumn("_own", F.when(declared != "", F.struct(declared.alias("license"), F.lit(1.0).alias("score"))).otherwise(F.col("_own")))
    # A licence file that nothing is like still speaks for its directory.
    unknown = F.when(F.col("path").rlike(LICENSE_FILES), F.struct(F.lit("unknown").alias("license"), F.lit(None).cast("double").alias("score")))
    own = own.withColumn("_own", F.coalesce("_own", unknown)).withColumn("_folder", parent(F.col("path")))

    # Only folders, not their files, are matched with the folders above them.
    official = own.where(F.col("path").rlike(LICENSE_FILES))
    official = official.groupBy(F.col("_folder").alias("above")).agg(F.min(F.struct(F.coalesce(-F.col("_own.score"), F.lit(0.0)), "path", "_own.license")).alias("best"))
    folders = files.select(parent(F.col("path")).alias("folder")).where("folder is not null").distinct()
    steps = F.split("folder", "/")
    above = F.transform(F.sequence(F.lit(0), F.size(steps)), lambda n: F.array_join(F.slice(steps, 1, n), "/"))
    above = folders.select("folder", F.explode(F.array_distinct(above)).alias("above")).join(official, "above")
    nearest = above.groupBy("folder").agg(F.max_by(F.struct("best.license", "above"), F.length("above")).alias("_given"))

    found = own.join(nearest.withColumnRenamed("folder", "_of"), F.col("_folder") == F.col("_of"), "left")
    return found.select(
        *files.columns,
        F.coalesce("_own.license", "_given.license").alias("license"),
        F.col("_own.score").alias("score"),
        F.when(F.col("_own").isNull(), F.col("_given.above")).alias("inherited_from"),
    )
