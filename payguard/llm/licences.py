"""Licence of every file: cosine to licence templates, then inheritance from the nearest directory."""

from __future__ import annotations

import re
from pathlib import Path

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from payguard.llm.columns import ascii_lower
from payguard.llm.storage import narrow_side, stored

#: The notices by which files usually name the licence.
NOTICES = [
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0"),
    ("MIT", "Released under the MIT License"),
    ("GPL-3.0", "Licensed under the GNU General Public License, version 3"),
    ("GPL-2.0", "Licensed under the GNU General Public License, version 2"),
    ("LGPL-3.0", "Licensed under the GNU Lesser General Public License, version 3"),
    ("LGPL-2.1", "Licensed under the GNU Lesser General Public License, version 2.1"),
    ("AGPL-3.0", "Licensed under the GNU Affero General Public License, version 3"),
    ("BSD-3-Clause", "Licensed under the 3-clause BSD License"),
    ("BSD-2-Clause", "Licensed under the 2-clause BSD License"),
    ("ISC", "Released under the ISC License"),
    ("MPL-2.0", "Subject to the terms of the Mozilla Public License, version 2.0"),
]
GNU_HEADER = ("This program is free software; you can redistribute it and/or modify it under the terms of the GNU {} Public License as published "
              "by the Free Software Foundation; either version {} of the License, or (at your option) any later version.")
GNU = {"GPL-2.0": "General", "GPL-3.0": "General", "LGPL-2.1": "Lesser General", "LGPL-3.0": "Lesser General", "AGPL-3.0": "Affero General"}
CREATIVE_COMMONS = {"BY": "Attribution", "BY-NC": "Attribution-NonCommercial", "BY-SA": "Attribution-ShareAlike", "BY-ND": "Attribution-NoDerivatives",
                    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike", "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives"}


def _templates() -> list[tuple[str, str]]:
    """(licence, text) of usual notices, file headers, SPDX lines and full texts."""
    full = {path.stem: path.read_text("utf-8") for path in (Path(__file__).parent / "licence_texts").glob("*.txt")}
    # These licences share their wording with a stored text; what tells them apart is the name.
    full["AGPL-3.0"] = re.sub("(?i)GNU General Public", "GNU Affero General Public", full["GPL-3.0"])
    shared = full["CC-BY-SA-4.0"]
    full |= {f"CC-{short}-4.0": shared.replace("Attribution-ShareAlike", name) for short, name in CREATIVE_COMMONS.items()}
    notices = NOTICES + [(f"CC-{short}-4.0", f"Licensed under CC {short} 4.0") for short in CREATIVE_COMMONS]
    headers = [(name, GNU_HEADER.format(kind, name.split("-")[1].removesuffix(".0"))) for name, kind in GNU.items()]
    spdx = [(name, f"SPDX-License-Identifier: {name}{end}") for name in full for end in ("", "-only", "-or-later") if not end or name in GNU]
    return notices + headers + spdx + sorted(full.items())


TEMPLATES = _templates()
NOTICE = r"(?i)licen[cs]e|copyright|spdx-"
NOTICE_TERM = "licen[cs]e|copyright|^spdx$"
LICENCE_FILE = r"(?i)(^|/)(licen[cs]e|copying|notice)(\.[a-z]+)?$"
LEAST_SIMILARITY = 0.6
#: Longer templates are compared in passages of this many terms before and after each of their notice terms.
REACH = 15


def _terms(text: Column) -> Column:
    return F.array_remove(F.split(ascii_lower(text), r"[^a-z0-9.]+|\.(?![0-9])"), "")


def _anchors(terms: Column) -> Column:
    """Places of the terms that speak of a licence or copyright."""
    return F.filter(F.transform(terms, lambda term, i: F.when(F.rlike(term, F.lit(NOTICE_TERM)), i)), lambda i: i.isNotNull())


def _window(at: Column, before: Column, after: Column) -> Column:
    """The terms from `before` places ahead of `at` to `after` places behind it, as far as the text goes."""
    first = F.greatest(at - before, F.lit(0))
    return F.array_join(F.slice("terms", first + 1, at + after - first + 1), " ")


def _passages(templates: DataFrame) -> DataFrame:
    """(before, after, notice, licence): short templates whole, with the place of their first notice term."""
    parts = templates.select("licence", _terms(F.col("text")).alias("terms")).withColumn("anchors", _anchors(F.col("terms")))
    short = F.size("terms") <= 2 * REACH + 1
    return (parts.select("licence", "terms", short.alias("short"), F.explode(F.when(short, F.slice("anchors", 1, 1)).otherwise(F.col("anchors"))).alias("at"))
            .withColumn("before", F.when(F.col("short"), F.col("at")).otherwise(REACH))
            .withColumn("after", F.when(F.col("short"), F.size("terms") - 1 - F.col("at")).otherwise(REACH))
            .select("before", "after", _window(F.col("at"), F.col("before"), F.col("after")).alias("notice"), "licence").distinct())


def _weighted(notices: DataFrame, uses: DataFrame, licences: int) -> DataFrame:
    """Terms of every notice with their shares of its TF-IDF vector of length 1."""
    # Templates alone set how telling a term is, so that a notice keeps its licence as the corpus grows.
    weight = F.col("tf") * (1 + F.log((licences + 1) / (F.coalesce("uses", F.lit(0)) + 1)))
    keys = notices.columns
    terms = (notices.select(*keys, F.explode(F.split("notice", " ")).alias("term")).groupBy(*keys, "term").agg(F.count("*").alias("tf"))
             .join(F.broadcast(uses), "term", "left").withColumn("weight", weight))
    return (terms.groupBy(*keys).agg(F.sqrt(F.sum(F.col("weight") ** 2)).alias("length"), F.collect_list(F.struct("term", "weight")).alias("held"))
            .select(*keys, "length", F.explode("held").alias("held"))
            .select(*keys, "held.term", (F.col("held.weight") / F.col("length")).alias("share")))


def _matches(notices: DataFrame, passages: DataFrame) -> DataFrame:
    """Licences whose passages of the same reach are similar to a notice: (before, after, notice, licence, similarity)."""
    uses = stored(passages.select("licence", F.explode(F.split("notice", " ")).alias("term")).groupBy("term")
                  .agg(F.countDistinct("licence").alias("uses")), "uses")
    licences = passages.select("licence").distinct().count()
    known = stored(_weighted(passages.groupBy("before", "after", "notice").agg(F.collect_set("licence").alias("licences")), uses, licences)
                   .select("before", "after", "term", F.xxhash64("notice").alias("passage"), "licences", F.col("share").alias("known")), "templates")
    names = stored(known.select("before", "after", "passage", F.explode("licences").alias("licence")).distinct(), "names")
    return (_weighted(notices, uses, licences).join(narrow_side(known.drop("licences")), ["before", "after", "term"])
            .groupBy("before", "after", "notice", "passage").agg(F.round(F.sum(F.col("share") * F.col("known")), 9).alias("similarity"))
            .filter(F.col("similarity") >= LEAST_SIMILARITY).join(narrow_side(names), ["before", "after", "passage"])
            .groupBy("before", "after", "notice", "licence").agg(F.max("similarity").alias("similarity")))


def file_licences(files: DataFrame, templates: DataFrame, id_col: str = "file_id") -> DataFrame:
    """Licence of every file in `files` (an id, path, text): id, path, licence, similarity, inherited_from.

    `templates` (licence, text) holds notices and full texts.  Around every word of a text that speaks
    of a licence or copyright, windows as long as the templates are compared with them, whatever the
    line breaks; a cosine of 0.6 counts.  A file takes the licence with the highest sum of each such
    word's best cosine, and `similarity` is the best of them.  A file without one inherits the licence file of its own or the nearest parent directory, named in `inherited_from`.  Null paths and
    texts are valid: they have no directory and no notices.  Other columns are left out.
    """
    files = files.select(F.col(id_col).alias("id"), F.col("path"), F.col("text"))
    passages = stored(_passages(templates), "passages")
    reach = F.array(*[F.struct(F.lit(r.before).alias("before"), F.lit(r.after).alias("after"))
                      for r in passages.select("before", "after").distinct().collect()])
    windows = F.flatten(F.transform(_anchors(F.col("terms")), lambda at: F.transform(reach, lambda r: F.struct(
        at.alias("at"), r["before"].alias("before"), r["after"].alias("after"), _window(at, r["before"], r["after"]).alias("notice")))))
    found = (files.filter(F.rlike("text", F.lit(NOTICE))).select("id", "path", _terms(F.col("text")).alias("terms"))
             .select("id", "path", F.inline(windows)))
    found = stored(found, "notices")
    window = ["before", "after", "notice"]
    # Notices are small but are compared with many templates: a fixed number of parts keeps them apart.
    tasks = int(files.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    matches = stored(_matches(found.select(*window).distinct().repartition(tasks, "notice"), passages), "matches")
    own = stored(found.join(narrow_side(matches), window).groupBy("id", "path", "at", "licence").agg(F.max("similarity").alias("similarity"))
                 .groupBy("id", "path", "licence").agg(F.round(F.sum("similarity"), 6).alias("sum"), F.max("similarity").alias("similarity"))
                 .groupBy("id", "path").agg(F.min(F.struct((-F.col("sum")).alias("order"), "licence", "similarity")).alias("own"))
                 .select(F.col("id").alias("_id"), F.col("path").alias("_path"), "own"), "own")

    # Directories end in a slash; the root is the empty text.
    folder = F.regexp_extract("path", r"(?s)^(.*/)?[^/]*$", 1)
    given = stored(own.filter(F.rlike("_path", F.lit(LICENCE_FILE))).groupBy(F.regexp_extract("_path", r"(?s)^(.*/)?[^/]*$", 1).alias("above"))
                   .agg(F.min("own")["licence"].alias("given")), "directories")
    parts = F.split("folder", "/")
    above = F.transform(F.sequence(F.lit(0), F.size(parts) - 1), lambda n: F.when(n == 0, F.lit("")).otherwise(
        F.concat(F.array_join(F.slice(parts, 1, n), "/"), F.lit("/"))))
    nearest = (files.select(folder.alias("folder")).filter("folder is not null").distinct()
               .select("folder", F.explode(above).alias("above")).join(narrow_side(given), "above")
               .groupBy("folder").agg(F.max(F.struct(F.length("above").alias("depth"), "above", "given")).alias("near")))
    nearest = stored(nearest, "inherited")
    return (files.select("id", "path", folder.alias("folder"))
            .join(narrow_side(own), F.col("id").eqNullSafe(F.col("_id")) & F.col("path").eqNullSafe(F.col("_path")), "left")
            .join(narrow_side(nearest), "folder", "left")
            .select(F.col("id").alias(id_col), "path", F.coalesce("own.licence", "near.given").alias("licence"), "own.similarity",
                    F.when(F.col("own").isNull(), F.col("near.above")).alias("inherited_from")))
