"""Finding the licence of every file in a tree: from its own notice, or from the nearest licence file above it."""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict
from importlib import resources

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: The names of the licences, under their SPDX identifiers.
NAMES = {
    "AGPL-3.0": ["GNU Affero General Public License, version 3", "GNU AGPL v3", "AGPL-3.0"],
    "Apache-2.0": ["Apache License, Version 2.0", "Apache License 2.0", "Apache 2.0 License"],
    "BSD-2-Clause": ["BSD 2-Clause License", "BSD 2-Clause Simplified License"],
    "BSD-3-Clause": ["BSD 3-Clause License", "BSD 3-Clause New or Revised License"],
    "CC-BY-4.0": ["Creative Commons Attribution 4.0 International Public License", "Creative Commons Attribution 4.0 International License", "CC BY 4.0 License"],
    "CC-BY-NC-4.0": ["Creative Commons Attribution-NonCommercial 4.0 International Public License", "Creative Commons Attribution-NonCommercial 4.0 International License", "CC BY-NC 4.0 License"],
    "CC-BY-SA-4.0": ["Creative Commons Attribution-ShareAlike 4.0 International Public License", "Creative Commons Attribution-ShareAlike 4.0 International License", "CC BY-SA 4.0 License"],
    "GPL-1.0-or-later": ["GNU General Public License"],  # without a version, any may be chosen
    "GPL-2.0": ["GNU General Public License, version 2", "GNU General Public License, version 2, June 1991", "GNU GPL v2 License"],
    "GPL-3.0": ["GNU General Public License, version 3", "GNU General Public License, version 3, 29 June 2007", "GNU GPL v3 License"],
    "ISC": ["ISC License"],
    "LGPL-2.0-or-later": ["GNU Lesser General Public License"],
    "LGPL-2.1": ["GNU Lesser General Public License, version 2.1", "GNU LGPL v2.1 License"],
    "LGPL-3.0": ["GNU Lesser General Public License, version 3", "GNU LGPL v3 License"],
    "MIT": ["MIT License", "The MIT License (MIT)"],
    "MPL-2.0": ["Mozilla Public License, version 2.0", "Mozilla Public License, v. 2.0"],
}
_GNU = (
    "This {work} is free software: you can redistribute it and/or modify it under the terms of the GNU {name} "
    "as published by the Free Software Foundation, either version {version} of the License, or (at your option) any later version."
)
#: Other notices and headers by which works name their licence.
NOTICES = {
    "AGPL-3.0": ["This program is licensed under the GNU Affero General Public License, version 3", _GNU.format(work="program", name="Affero General Public License", version="3")],
    "Apache-2.0": [
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License.',
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License. '
        "You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
    ],
    "BSD-3-Clause": [
        "Use of this source code is governed by a BSD 3-Clause style license",
        "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission.",
    ],
    "CC-BY-4.0": ["Licensed under Creative Commons CC BY 4.0, Attribution"],
    "CC-BY-NC-4.0": ["Licensed under CC BY-NC 4.0"],
    "CC-BY-SA-4.0": ["Licensed under CC BY-SA 4.0"],
    "GPL-2.0": ["This work is licensed under the GNU General Public License, version 2", _GNU.format(work="program", name="General Public License", version="2")],
    "GPL-3.0": ["This work is licensed under the GNU General Public License, version 3", _GNU.format(work="program", name="General Public License", version="3")],
    "LGPL-2.1": [_GNU.format(work="library", name="Lesser General Public License", version="2.1")],
    "LGPL-3.0": ["This library is licensed under the GNU Lesser General Public License, version 3", _GNU.format(work="library", name="Lesser General Public License", version="3")],
    "MIT": [
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files, to deal in the Software "
        "without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, "
        "and to permit persons to whom the Software is furnished to do so, subject to the following conditions:"
    ],
    "MPL-2.0": [
        "Subject to the terms of the Mozilla Public License, v. 2.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. "
        "If a copy of the MPL was not distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/.",
    ],
}


def _templates() -> dict[str, list[str]]:
    """Names, notices, SPDX tags and, where ``license_texts`` has it, the full text of every licence."""
    templates = {}
    for license, names in NAMES.items():
        tags = [license, f"{license}-only", f"{license}-or-later"] if "GPL" in license and "-or-" not in license else [license]
        phrases = [phrase + name for name in names for phrase in ("", "Licensed under the ", "Released under the ")]
        templates[license] = [*phrases, *NOTICES.get(license, []), *(f"SPDX-License-Identifier: {tag}" for tag in tags)]
    for file in resources.files("snapdelta.llm").joinpath("license_texts").iterdir():
        templates[file.name.removesuffix(".txt")].append(file.read_text(encoding="utf-8"))
    # The Affero licence is the GPL by another name, with this section added.
    affero = templates["GPL-3.0"][-1].replace("GNU General", "GNU Affero General").replace("GNU GENERAL", "GNU AFFERO GENERAL")
    templates["AGPL-3.0"].append(
        affero + "Remote Network Interaction. If you modify the Program, your modified version must prominently offer all users interacting with it remotely "
        "through a computer network an opportunity to receive the Corresponding Source of your version from a network server at no charge."
    )
    return templates


TEMPLATES = _templates()
LEAST_SIMILARITY = 0.75
LICENSE_FILES = r"(?i)^(licen[cs]e|copying|unlicense)([.-][^/]*)?$"
#: Every notice holds one of these; nothing else is compared but whole licence files.
NOTICE = "licen[cs]e|spdx|written permission|CC BY"
TERMS = r"[a-z]+|\d+(?:\.\d+)*"


def _weights(templates: dict[str, list[str]]) -> tuple[dict[str, float], list[tuple[str, dict[str, float]]]]:
    """Inverse document frequencies of terms among the licences, and each template's licence and unit TF-IDF vector.

    A term's frequency counts by its logarithm, or long texts would all be alike by their articles.
    """
    terms = [(license, Counter(re.findall(TERMS, text.lower()))) for license, texts in templates.items() for text in texts]
    found_in = Counter(term for _, term in {(license, term) for license, own in terms for term in own})
    rarity = {term: 1 + math.log((1 + len(templates)) / (1 + n)) for term, n in found_in.items()}
    vectors = []
    for license, own in terms:
        weights = {term: (1 + math.log(n)) * rarity[term] for term, n in own.items()}
        length = math.sqrt(sum(weight**2 for weight in weights.values()))
        vectors.append((license, {term: weight / length for term, weight in weights.items()}))
    return rarity, vectors


def _is_license_file(path: Column) -> Column:
    return F.coalesce(F.element_at(F.split(path, "/"), -1).rlike(LICENSE_FILES), F.lit(False))


def _at_level(level: int, notices: Column) -> Column:
    return F.transform(notices, lambda notice: F.struct(F.lit(level).alias("level"), notice.alias("notice")))


def match_notices(files: DataFrame, templates: dict[str, list[str]] = TEMPLATES, least: float = LEAST_SIMILARITY) -> DataFrame:
    """``path``, ``license`` and ``similarity`` of the files whose text is or has a notice like a template.

    Licence files as a whole, and of all files the paragraphs, sentences and lines that
    mention a licence, are compared with every template by the cosine of their TF-IDF
    vectors. A whole file that matches comes first, as licences name each other, and
    a paragraph before its lines, which may lack the version; then the most similar pair counts, and on a tie the licence first in alphabetical order.
    """
    spark = files.sparkSession
    rarity, vectors = _weights(templates)
    within = defaultdict(list)
    for template, (license, own) in enumerate(vectors):
        for term, weight in own.items():
            within[term].append((template, license, weight))
    rows = [(term, rarity[term], within[term]) for term in rarity]
    known = spark.createDataFrame(rows, "term string, rarity double, within array<struct<template int, license string, weight double>>")
    paragraphs = F.split("text", r"\n[^\p{L}\p{N}\n]*\n")
    sentences = F.flatten(F.transform(paragraphs, lambda x: F.split(x, r"(?<=[.!?])\s+")))
    lines = F.split("text", r"\n|(?<=[.!?])\s+")
    whole = F.array(F.when(_is_license_file(F.col("path")), F.col("text")))
    smaller = [F.filter(x, lambda y: y.rlike(f"(?i){NOTICE}")) for x in (paragraphs, F.array_except(F.concat(sentences, lines), paragraphs))]
    parts = F.concat(*(_at_level(level, x) for level, x in enumerate([whole, *smaller])))
    mentioning = files.where(F.col("text").rlike(f"(?i){NOTICE}") | _is_license_file(F.col("path")))
    notices = mentioning.select("path", F.posexplode(parts).alias("nth", "part"))
    terms = notices.select("path", F.struct("part.level", "nth").alias("nth"), F.explode(F.regexp_extract_all(F.lower("part.notice"), F.lit(TERMS), F.lit(0))).alias("term"))
    counted = terms.groupBy("path", "nth", "term").agg(F.count("*").alias("n"))
    unseen = 1 + math.log(1 + len(templates))
    weighed = counted.join(F.broadcast(known), "term", "left")  # a row for each term of the templates
    weighed = weighed.withColumn("weight", (1 + F.log("n")) * F.coalesce("rarity", F.lit(unseen)))
    lengths = F.sqrt(F.sum(F.col("weight") * F.col("weight")))
    per_notice = weighed.groupBy("path", "nth").agg(
        lengths.alias("length"),
        F.flatten(F.collect_list(F.transform("within", lambda x: F.struct(x["template"].alias("template"), x["license"].alias("license"), (x["weight"] * F.col("weight")).alias("part"))))).alias("parts"),
    )
    scored = per_notice.select("path", "nth", "length", F.inline("parts")).groupBy("path", "nth", "template", "license", "length").agg(F.sum("part").alias("dot"))
    scored = scored.withColumn("similarity", F.round(F.col("dot") / F.col("length"), 6)).where(F.col("similarity") >= least)
    best = F.min(F.struct("nth.level", (-F.col("similarity")).alias("below"), "license"))
    return scored.groupBy("path").agg(best.alias("best")).select("path", "best.license", (-F.col("best.below")).alias("similarity"))


def _folder(path: Column) -> Column:
    """The folder of a path, ending in a slash; empty at the top."""
    return F.regexp_extract(path, "^(.*/)?", 0)


def scan_licenses(files: DataFrame, templates: dict[str, list[str]] = TEMPLATES, least: float = LEAST_SIMILARITY) -> DataFrame:
    """``license``, ``similarity`` and ``license_path`` of every file, added to its other columns but ``text``.

    ``files`` has a ``path`` and a ``text``. A file with a notice of its own is its own
    ``license_path``. Any other takes the licence of the licence file in its folder or
    the nearest folder above; all three are NULL if there is none. Of several licence
    files in a folder the most similar counts, then the first by path. A NULL text has no
    notice, a NULL path no folder. Older columns of the three names are replaced.
    """
    files = files.drop("license", "similarity", "license_path")
    own = match_notices(files, templates, least).alias("own")
    named = own.where(_is_license_file(F.col("path")))
    best = F.min(F.struct((-F.col("similarity")).alias("below"), F.col("path").alias("license_path"), "license"))
    granted = named.groupBy(_folder(F.col("path")).alias("above")).agg(best.alias("best"))

    folders = files.select(_folder(F.col("path")).alias("folder")).where("folder is not null").distinct()
    names = F.split(F.col("folder"), "/")
    depths = F.sequence(F.lit(0), F.size(names) - 1)
    above = folders.select("folder", F.explode(depths).alias("depth"), names.alias("names"))
    above = above.select("folder", "depth", F.concat(F.array_join(F.slice("names", 1, F.col("depth")), "/"), F.when(F.col("depth") > 0, "/").otherwise("")).alias("above"))
    nearest = above.join(granted, "above").groupBy("folder").agg(F.max_by("best", "depth").alias("inherited"))

    kept = [F.col(f"file.`{name}`") for name in files.columns if name != "text"]
    found = files.drop("text").alias("file").join(own, F.col("file.path") == F.col("own.path"), "left")
    found = found.join(nearest, _folder(F.col("file.path")) == F.col("folder"), "left")
    mine = F.col("own.license").isNotNull()
    return found.select(
        *kept,
        F.coalesce("own.license", "inherited.license").alias("license"),
        F.when(mine, F.col("own.similarity")).otherwise(-F.col("inherited.below")).alias("similarity"),
        F.when(mine, F.col("file.path")).otherwise(F.col("inherited.license_path")).alias("license_path"),
    )
