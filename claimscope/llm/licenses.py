"""Licences of files: headers and licence files compared with templates, then inherited from the directories above.

A licence file is compared as a whole with the full texts of the licences, and
a header block with the notices that their stewards ask for. Texts become
sparse TF-IDF vectors, and the template with the highest cosine names the
licence. Files without a notice take that of the nearest directory above with
a licence file. Everything is joins and aggregates of DataFrames.
"""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from claimscope.storage import run_folder, write_table

# Full texts, in files named for their SPDX identifiers.
FULL_TEXTS = Path(__file__).with_name("license_texts")
GNU_HEADER = (
    "This {0} is free software; you can redistribute it and/or modify it under the terms of the GNU {1} as published by the Free "
    "Software Foundation; either version {2} of the License, or (at your option) any later version. This {0} is distributed in the "
    "hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied warranty of MERCHANTABILITY or FITNESS FOR A "
    "PARTICULAR PURPOSE. See the GNU {1} for more details. You should have received a copy of the GNU {1} along with this {0}."
)
# Notices as the licences' stewards and common practice state them, by SPDX identifier.
NOTICES = {
    "Apache-2.0": [
        "Licensed under the Apache License, Version 2.0.",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the '
        "License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law "
        'or agreed to in writing, software distributed under the License is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR '
        "CONDITIONS OF ANY KIND, either express or implied. See the License for the specific language governing permissions and "
        "limitations under the License.",
    ],
    "BSD-2-Clause": ["Licensed under the BSD 2-Clause License."],
    "BSD-3-Clause": [
        "Licensed under the BSD 3-Clause License.",
        "Use of this source code is governed by a BSD-style license that can be found in the LICENSE file.",
    ],
    "CC-BY-4.0": ["Licensed under CC BY 4.0.", "Licensed under the Creative Commons Attribution 4.0 International License."],
    "CC-BY-NC-4.0": [
        "Licensed under CC BY-NC 4.0.", "Licensed under the Creative Commons Attribution-NonCommercial 4.0 International License.",
    ],
    "CC-BY-SA-4.0": [
        "Licensed under CC BY-SA 4.0.", "Licensed under the Creative Commons Attribution-ShareAlike 4.0 International License.",
    ],
    "CC0-1.0": ["Released under CC0 1.0.", "Dedicated to the public domain under the Creative Commons CC0 1.0 Universal license."],
    "GPL-2.0": [
        "Licensed under the GNU General Public License, version 2.", "Licensed under the GPL v2.",
        GNU_HEADER.format("program", "General Public License", "2"),
    ],
    "GPL-3.0": [
        "Licensed under the GNU General Public License, version 3.", "Licensed under the GPL v3.",
        GNU_HEADER.format("program", "General Public License", "3"),
    ],
    "LGPL-2.1": [
        "Licensed under the GNU Lesser General Public License, version 2.1.",
        GNU_HEADER.format("library", "Lesser General Public License", "2.1"),
    ],
    "LGPL-3.0": [
        "Licensed under the GNU Lesser General Public License, version 3.",
        GNU_HEADER.format("library", "Lesser General Public License", "3"),
    ],
    "MIT": ["Released under the MIT License.", "Licensed under the MIT License."],
    "MPL-2.0": [
        "Subject to the terms of the Mozilla Public License, version 2.0.",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not distributed "
        "with this file, You can obtain one at https://mozilla.org/MPL/2.0/.",
    ],
    "proprietary": ["All rights reserved."],
}
NOTICE = r"(?i)licen[sc]e|copyright|rights reserved|spdx|permission is|redistribution|free software"
LICENSE_FILE = r"(?i)(^|/)(licen[sc]e|copying|notice)[^/]*$"
TERM = r"[\p{L}\p{N}]+(?:[.-]\p{N}+)*"
SIMILARITY = 0.5


def default_templates() -> list[tuple[str, str]]:
    """Licence identifiers and template texts: full texts, notices and SPDX tags."""
    full = [(path.stem, path.read_text()) for path in sorted(FULL_TEXTS.glob("*.txt"))]
    tags = [(name, f"SPDX-License-Identifier: {name}") for name in NOTICES if name != "proprietary"]
    return full + [(name, text) for name, texts in NOTICES.items() for text in texts] + tags


def _counted(texts: DataFrame, *key: str) -> DataFrame:
    """How often each term stands in each text, by the columns `key`."""
    terms = F.regexp_extract_all(F.lower("text"), F.lit(TERM), F.lit(0))
    return texts.select(*key, F.explode(terms).alias("term")).groupBy(*key, "term").agg(F.count("*").alias("n"))


def template_vectors(spark: SparkSession, templates: list[tuple[str, str]]) -> DataFrame:
    """A row for each template and term: `template`, `license`, `term`, `idf` and `share`, its part of the unit vector."""
    rows = [F.struct(F.lit(i).alias("template"), F.lit(name).alias("license"), F.lit(text).alias("text")) for i, (name, text) in enumerate(templates)]
    counted = _counted(spark.range(1).select(F.inline(F.array(*rows))), "template", "license")
    found = counted.groupBy("term").agg(F.log((1 + len(templates)) / F.count("*")).alias("idf"))
    weighted = counted.join(found, "term").withColumn("weight", F.col("n") * F.col("idf"))
    sizes = weighted.groupBy("template").agg(F.sqrt(F.sum(F.col("weight") ** 2)).alias("size"))
    return weighted.join(sizes, "template").select("template", "license", "term", "idf", (F.col("weight") / F.col("size")).alias("share"))


def _units(path: Column, text: Column) -> Column:
    """The texts to compare: a whole licence file (0), blocks between blank lines (1), and sentences (2), each with a notice.

    Comment marks keep a header in one block, as its empty lines aren't blank.
    """
    kinds = F.when(path.rlike(LICENSE_FILE), F.array(text)).otherwise(F.array()), F.split(text, r"\R[ \t]*\R"), F.split(text, r"\R|(?<=[.;])\s+")
    marked = [
        F.transform(F.filter(parts, lambda part: part.rlike(NOTICE)), lambda part, kind=kind: F.struct(F.lit(kind).alias("kind"), part.alias("text")))
        for kind, parts in enumerate(kinds)
    ]
    return F.concat(*marked)


def notices(files: DataFrame, templates: list[tuple[str, str]] | None = None) -> DataFrame:
    """`file_id`, `license` and `similarity` of the best notice in each file (`file_id`, `path`, `text`) that has one.

    The whole of a licence file counts before its blocks, and blocks before
    sentences. "All rights reserved" counts where no licence is named. Of
    equally similar templates the first in alphabetical order counts.
    """
    spark, templates = files.sparkSession, templates or default_templates()
    # As many rows as the templates have terms: stored, their size is known, and Spark broadcasts them.
    vectors = write_table(template_vectors(spark, templates), run_folder(spark, "license-templates"))
    known = vectors.select("term", "idf").distinct()
    units = files.where(F.col("text").rlike(NOTICE)).select("file_id", F.posexplode(_units(F.col("path"), F.col("text"))).alias("unit", "_u"))
    key = "file_id", "unit", "kind"
    weighted = _counted(units.select("file_id", "unit", "_u.*"), *key).join(known, "term", "left")
    weighted = weighted.withColumn("weight", F.col("n") * F.coalesce("idf", F.log(F.lit(1.0 + len(templates)))))
    sizes = weighted.groupBy(*key).agg(F.sqrt(F.sum(F.col("weight") ** 2)).alias("size"))
    matched = weighted.join(vectors.drop("idf"), "term")
    scored = matched.groupBy(*key, "template", "license").agg(F.sum(F.col("weight") * F.col("share")).alias("product"))
    similar = scored.join(sizes, [*key]).withColumn("similarity", F.round(F.col("product") / F.col("size"), 9))
    order = (F.col("license") == "proprietary").alias("unnamed"), "kind", (-F.col("similarity")).alias("rank"), "license"
    best = similar.where(F.col("similarity") >= SIMILARITY).groupBy("file_id").agg(F.min(F.struct(*order)).alias("best"))
    return best.select("file_id", "best.license", (-F.col("best.rank")).alias("similarity"))


def _above(folder: Column) -> Column:
    """All directories from `folder` up to the root, which is an empty text."""
    parts = F.split(folder, "/")
    return F.transform(F.sequence(F.lit(0), F.size(parts)), lambda n: F.array_join(F.slice(parts, 1, n), "/"))


def scan_licenses(files: DataFrame, templates: list[tuple[str, str]] | None = None) -> DataFrame:
    """The licence of each file of a table (`path`, `text`), and where it is stated.

    Returns the other columns of `files` with `license`, `similarity` (null if
    inherited) and `stated_in`: the file's own path, or the directory whose
    licence file counts. All three are null for files that nothing covers. Of
    several licence files in a directory the first licence in alphabetical order
    counts. A null path inherits nothing; a null text has no notice. `templates`
    are pairs of a licence's identifier and a text that states it.
    """
    folder = run_folder(files.sparkSession, "licenses")
    keyed = files.withColumn("_file", F.xxhash64("path", "text"))
    own = write_table(notices(keyed.select(F.col("_file").alias("file_id"), "path", "text"), templates), f"{folder}/notices")
    slim = keyed.drop("text", "license", "similarity", "stated_in").withColumn("_in", F.regexp_replace("path", "/?[^/]*$", ""))
    slim = write_table(slim.join(own.withColumnRenamed("file_id", "_file"), "_file", "left"), f"{folder}/files")

    stated = slim.where(F.col("license").isNotNull() & F.col("path").rlike(LICENSE_FILE))
    stated = stated.groupBy(F.col("_in").alias("above")).agg(F.min("license").alias("_license"))
    stated = write_table(stated, f"{folder}/directories")
    folders = slim.where("license is null and path is not null").select("_in").distinct()
    covered = folders.select("_in", F.explode(F.array_distinct(_above(F.col("_in")))).alias("above")).join(stated, "above")
    nearest = covered.groupBy("_in").agg(F.max(F.struct(F.length("above").alias("n"), "above", "_license")).alias("_nearest"))
    nearest = write_table(nearest, f"{folder}/nearest")
    inherits = F.col("license").isNull()
    return (
        slim.join(nearest, "_in", "left")
        .withColumn("stated_in", F.when(inherits, F.col("_nearest.above")).otherwise(F.col("path")))
        .withColumn("license", F.coalesce("license", "_nearest._license"))
        .drop("_in", "_nearest", "_file")
    )
