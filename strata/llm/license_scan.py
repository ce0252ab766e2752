"""Find the licence of every file: from a notice in it, or from its folder's licence file.

A notice of n words is compared with runs of n words of a file, by the cosine
of their TF-IDF vectors.  A run can only be similar enough if it has one of the
notice's heaviest words, so runs are laid only around those.  Line breaks and
what else stands in the file do not matter.  Equal texts are compared once.

Files without a notice take over the licence of the nearest folder above them
that has a licence file.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from pathlib import Path

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MIN_SIMILARITY = 0.6
LONG_TEXT = 60  # words; longer notices are looked up by few words, which stand in them once
LONG_SIMILARITY = 0.85  # for those, since any two long texts share many words
LICENSE_FILES = r"(?i)^(un)?licen[sc]e|^copying|^notice"

#: Words that tell one licence from another; a run must have those of a short notice, and its version numbers.
NAMES = set("affero agpl apache attribution bsd cc gnu gpl lesser lgpl library mit mozilla nc nd noncommercial noderivatives sa sharealike".split())

_GNU = {"GPL": "General", "LGPL": "Lesser General", "AGPL": "Affero General"}
_GNU_VERSIONS = [("GPL", "1.0"), ("GPL", "2.0"), ("GPL", "3.0"), ("LGPL", "2.1"), ("LGPL", "3.0"), ("AGPL", "3.0")]
_CREATIVE_COMMONS = {"NC": "NonCommercial", "SA": "ShareAlike", "ND": "NoDerivatives"}


def _gnu_notices(short: str, version: str) -> list[tuple[str, str]]:
    name, only, later = f"GNU {_GNU[short]} Public License", f"{short}-{version}-only", f"{short}-{version}-or-later"
    free = "is free software: you can redistribute it and/or modify it under the terms of the"
    published = "as published by the Free Software Foundation"
    return [
        (only, f"{name} Version {version}"),
        (only, f"This work is licensed under the {name}, version {version}."),
        (only, f"Licensed under the {short} version {version}"),
        (only, f"This program {free} {name} version {version} {published}."),
        (later, f"{name} version {version} or any later version"),
        (later, f"This program {free} {name} {published}, either version {version} of the License, or (at your option) any later version."),
    ]


def _creative_commons_notices(parts: str) -> list[tuple[str, str]]:
    terms = parts.split()
    short, long = "-".join(["BY", *terms]), "-".join(["Attribution", *(_CREATIVE_COMMONS[t] for t in terms)])
    return [
        (f"CC-{short}-4.0", f"Licensed under CC {short} 4.0."),
        (f"CC-{short}-4.0", f"Creative Commons {long} 4.0 International"),
    ]


def _license_texts() -> list[tuple[str, str]]:
    """The full texts beside this module, each named by its SPDX identifier."""
    texts = {f.stem: f.read_text("utf-8") for f in sorted((Path(__file__).parent / "licenses").glob("*.txt"))}
    # The Affero licence differs from the GPL in its name and in section 13, which is too short to matter here.
    affero = re.sub(r"(?i)GNU General Public", "GNU Affero General Public", texts["GPL-3.0-only"])
    return [*texts.items(), ("AGPL-3.0-only", affero)]


#: Licences by their SPDX identifier, each with a usual notice, header or its whole text.
NOTICES = [
    ("Apache-2.0", "Apache License Version 2.0"),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("BSD-3-Clause", "Use of this source code is governed by a BSD-style license that can be found in the LICENSE file."),
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    ("MPL-2.0", "Mozilla Public License Version 2.0"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("LGPL-2.0-only", "GNU Library General Public License Version 2"),
    *(notice for short, version in _GNU_VERSIONS for notice in _gnu_notices(short, version)),
    *(notice for parts in ("", "NC", "SA", "ND", "NC SA", "NC ND") for notice in _creative_commons_notices(parts)),
    *_license_texts(),
]

_WORD = r"[\p{L}\p{N}]+(?:\.\p{N}+)*"  # keeps version numbers whole


def _words(text: Column) -> Column:
    """Lower-case words; ``v2.0`` and ``GPLv2`` are read as ``version 2`` and ``gpl version 2``."""
    plain = F.regexp_replace(F.lower(text), r"(?<![\p{L}\p{N}])(l?a?gpl)?v\.? ?(?=\p{N})", "$1 version ")
    return F.regexp_extract_all(F.regexp_replace(plain, r"(?<=\p{N})\.0(?![\p{N}.]*\p{N})", ""), F.lit(f"({_WORD})"), F.lit(1))


def _frequency(n: int) -> float:
    """Of a word that occurs ``n`` times; grows slowly, or common words would make all long texts similar."""
    return 1 + math.log(n)


def _weights(files: DataFrame, notices: list[list[str]]) -> tuple[list[dict[str, float]], dict[str, float]]:
    """Each notice as a vector of length 1, and how much each of its words tells.

    A word tells more the fewer files have it; only the counts of the
    notices' words reach the driver.
    """
    terms = sorted({t for words in notices for t in words})
    known = files.sparkSession.createDataFrame([("",), *((t,) for t in terms)], "term string")
    # The file itself is counted under an empty word.
    held = files.select(F.explode(F.concat(F.array(F.lit("")), F.array_distinct(F.coalesce(_words(F.col("text")), F.array().cast("array<string>"))))).alias("term"))
    seen = dict(held.join(F.broadcast(known), "term").groupBy("term").count().collect())
    idf = {t: 1 + math.log((1 + seen.get("", 0)) / (1 + seen.get(t, 0))) for t in terms}
    vectors = []
    for words in notices:
        vector = {t: _frequency(n) * idf[t] for t, n in Counter(words).items()}
        length = math.sqrt(sum(w * w for w in vector.values()))
        vectors.append({t: w / length for t, w in vector.items()})
    return vectors, idf


def heaviest_words(vector: dict[str, float], similarity: float) -> set[str]:
    """Words of which a run needs at least one to reach ``similarity``: the others are too light together."""
    rest, needed = 1.0, set()
    for term, weight in sorted(vector.items(), key=lambda x: (-x[1], x[0])):
        if rest < similarity**2 - 1e-9:
            break
        needed.add(term)
        rest -= weight**2
    return needed


def _anchors(words: list[str], vector: dict[str, float], similarity: float) -> set[str]:
    """Words around which runs are compared with a notice."""
    if len(words) <= LONG_TEXT:
        return heaviest_words(vector, similarity)
    once = [t for t, n in Counter(words).items() if n == 1]
    return set(sorted(once, key=lambda t: (-vector[t], -len(t), t))[:5])


def licenses_in(files: DataFrame, notices: list[tuple[str, str]], similarity: float) -> DataFrame:
    """``digest, own``: for each text with a notice its SHA-256 and ``score, license`` of the best one.

    A longer notice tells more than a short one, so that a licence's text
    counts before the notices that stand in it.
    """
    spark = files.sparkSession
    split = spark.createDataFrame([(i, text) for i, (_, text) in enumerate(notices)], "i int, text string")
    words = [r[0] for r in split.orderBy("i").select(_words(F.col("text"))).collect()]
    vectors, idf = _weights(files, words)
    places: dict[str, list[str]] = {}
    for i, (run, vector) in enumerate(zip(words, vectors)):
        for term in _anchors(run, vector, similarity):
            places.setdefault(term, []).append(f"{i} {run.index(term)} {len(run)}")
    anchors = F.create_map(*(F.lit(x) for term, where in places.items() for x in (term, ",".join(where))))

    # Each step is a finished column, so that no lambda repeats the work of the one before.
    texts = files.select(F.sha2("text", 256).alias("digest"), _words(F.col("text")).alias("words"))
    texts = texts.where(F.arrays_overlap("words", F.lit(sorted(places)))).dropDuplicates(["digest"])
    hit = F.transform("words", lambda w, at: F.struct(at.alias("at"), F.try_element_at(anchors, w).alias("where")))
    hits = texts.select("digest", "words", F.filter(hit, lambda h: h["where"].isNotNull()).alias("hits"))

    def starts(h: Column) -> Column:
        def start(where: Column) -> Column:
            part = F.split(where, " ")
            first = F.greatest(h["at"] - part[1].cast("int"), F.lit(0))
            return F.struct(part[0].cast("int").alias("notice"), first.alias("first"), (first + part[2].cast("int") - 1).alias("last"))

        return F.transform(F.split(h["where"], ","), start)

    laid = hits.select("digest", "words", F.array_distinct(F.flatten(F.transform("hits", starts))).alias("runs"))
    run = lambda r: F.struct(
        r["notice"].alias("notice"),
        r["first"].alias("first"),
        F.transform(F.sequence(r["first"], F.least(r["last"], F.size("words") - 1)), lambda i: F.get("words", i)).alias("run"),
    )
    runs = laid.select("digest", F.transform("runs", run).alias("runs")).select("digest", F.explode("runs").alias("r")).select("digest", "r.*")

    needed = [{t for t in run if len(run) <= LONG_TEXT and (t in NAMES or t[0].isdigit())} for run in words]
    table = [(i, t, w, t in needed[i]) for i, v in enumerate(vectors) for t, w in v.items()]
    weights = spark.createDataFrame(table, "notice int, word string, weight double, needed boolean")
    worth = spark.createDataFrame(list(idf.items()), "word string, worth double")
    least = [similarity if len(run) <= LONG_TEXT else max(similarity, LONG_SIMILARITY) for run in words]
    names = [(i, name, math.log(1 + len(words[i])), least[i], len(needed[i])) for i, (name, _) in enumerate(notices)]
    named = spark.createDataFrame(names, "notice int, license string, telling double, least double, names int")
    value = (1 + F.log("n")) * F.coalesce("worth", F.lit(max(idf.values())))  # a word of no notice is taken to be rare
    scores = (
        runs.select("digest", "notice", "first", F.explode("run").alias("word"))
        .groupBy("digest", "notice", "first", "word").agg(F.count("*").alias("n"))
        .join(F.broadcast(worth), "word", "left")
        .join(F.broadcast(weights), ["notice", "word"], "left")
        .groupBy("digest", "notice", "first")
        .agg(
            (F.sum(value * F.coalesce("weight", F.lit(0.0))) / F.sqrt(F.sum(value * value))).alias("score"),
            F.count_if("needed").alias("found"),
        )
        .join(F.broadcast(named), "notice")
        .where((F.round("score", 9) >= F.col("least")) & (F.col("found") == F.col("names")))
    )
    best = F.max(F.struct(F.round(F.col("score") * F.col("telling"), 9), F.round("score", 9).alias("score"), "license"))
    return scores.groupBy("digest").agg(best.alias("best")).select("digest", F.struct("best.score", "best.license").alias("own"))


def scan_licenses(
    files: DataFrame, notices: list[tuple[str, str]] = NOTICES, similarity: float = MIN_SIMILARITY
) -> DataFrame:
    """``file_id, path, license, score, found_in`` of every row of ``files`` (``file_id, path, text``).

    ``found_in`` is the file's own path, or that of the licence file it takes
    its licence from; without a licence the last three columns are NULL.  Of
    several licence files in a folder the most similar counts.  Rows with a
    NULL path inherit nothing, and repeated rows each get a result.
    """
    folder = F.regexp_replace("path", "/?[^/]*$", "")
    placed = files.select("file_id", "path", folder.alias("folder"), F.sha2("text", 256).alias("digest"))
    scanned = placed.join(licenses_in(files, notices, similarity), "digest", "left")
    name = F.regexp_extract("path", "([^/]*)$", 1)
    licensed = (
        scanned.where(name.rlike(LICENSE_FILES) & F.col("own").isNotNull())
        .groupBy(F.col("folder").alias("above"))
        .agg(F.max(F.struct("own", "path")).alias("from"))
    )
    # Every folder looks up itself and all folders above it; the longest path with a licence file is the nearest.
    parts = F.split("folder", "/")
    above = F.transform(F.sequence(F.lit(0), F.size(parts)), lambda n: F.array_join(F.slice(parts, F.lit(1), n), "/"))
    nearest = (
        files.select(folder.alias("folder")).where("folder IS NOT NULL").distinct()
        .select("folder", F.explode(F.array_distinct(above)).alias("above"))
        .join(licensed, "above")
        .groupBy("folder")
        .agg(F.max(F.struct(F.length("above").alias("depth"), "from")).alias("nearest"))
        .select(F.col("folder").alias("of"), "nearest.from")
    )
    own = F.col("own").isNotNull()
    return scanned.join(nearest, F.col("folder") == F.col("of"), "left").select(
        "file_id",
        "path",
        F.when(own, F.col("own.license")).otherwise(F.col("from.own.license")).alias("license"),
        F.when(own, F.col("own.score")).otherwise(F.col("from.own.score")).alias("score"),
        F.when(own, F.col("path")).otherwise(F.col("from.path")).alias("found_in"),
    )
