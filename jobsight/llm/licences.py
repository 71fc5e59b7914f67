"""Licences of files, by text similarity and by folder.

A file's notices, each line and each paragraph on its own, are compared with the
standard headers and licence texts by the cosine of sparse TF-IDF vectors. Files without a notice of their own take the licence of
the nearest folder above them that holds a licence file. Everything runs on
Spark's own functions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobsight.llm.tables import saved

MIN_COSINE = 0.5

_GNU_HEADER = (
    "This {0} is free software; you can redistribute it and/or modify it under the terms of the GNU {1} as published by "
    "the Free Software Foundation; either version 3 of the License, or (at your option) any later version."
)

#: Licence names and the notices by which files name them: short statements, standard
#: headers, and the titles and grants of the licence texts.
NOTICES = [
    ("AGPL", _GNU_HEADER.format("program", "Affero General Public License")),
    ("AGPL", "GNU Affero General Public License Version 3, 19 November 2007"),
    ("AGPL", "SPDX-License-Identifier: AGPL-3.0-or-later"),
    ("Apache-2.0", "Apache License Version 2.0, January 2004 http://www.apache.org/licenses/"),
    (
        "Apache-2.0",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance '
        "with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
    ),
    ("Apache-2.0", "SPDX-License-Identifier: Apache-2.0"),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0"),
    ("BSD", "Redistribution and use in source and binary forms, with or without modification, are permitted"),
    (
        "BSD",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
        "the following conditions are met:",
    ),
    ("BSD", "BSD 3-Clause License"),
    ("BSD", "SPDX-License-Identifier: BSD-3-Clause"),
    ("BSD", "Use of this source code is governed by a BSD-style license"),
    ("CC-BY", "This work is licensed under a Creative Commons Attribution International License, CC BY"),
    ("CC-BY-NC", "Licensed under CC BY-NC"),
    ("CC-BY-SA", "Licensed under CC BY-SA"),
    ("GFDL", "GNU Free Documentation License Version 1.3, 3 November 2008"),
    ("GPL", "This work is licensed under the GNU General Public License"),
    ("GPL", "redistribute it and/or modify it under the terms of the GNU General Public License"),
    ("GPL", _GNU_HEADER.format("program", "General Public License")),
    ("GPL", "GNU General Public License Version 3, 29 June 2007"),
    ("GPL", "SPDX-License-Identifier: GPL-3.0-or-later"),
    ("LGPL", _GNU_HEADER.format("library", "Lesser General Public License")),
    ("LGPL", "GNU Lesser General Public License Version 3, 29 June 2007"),
    ("LGPL", "SPDX-License-Identifier: LGPL-3.0-or-later"),
    ("LGPL", "under the terms of the GNU Lesser General Public License"),
    ("MIT", "Released under the MIT License"),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software"),
    (
        "MIT",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        'documentation files (the "Software"), to deal in the Software without restriction, including without limitation '
        "the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and "
        "to permit persons to whom the Software is furnished to do so, subject to the following conditions:",
    ),
    ("MIT", "SPDX-License-Identifier: MIT"),
    (
        "MPL-1.1",
        'The contents of this file are subject to the Mozilla Public License Version 1.1 (the "License"); you may not use '
        "this file except in compliance with the License. You may obtain a copy of the License at http://www.mozilla.org/MPL/",
    ),
    (
        "MPL-2.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not "
        "distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/.",
    ),
    ("MPL-2.0", "SPDX-License-Identifier: MPL-2.0"),
    ("MPL-2.0", "subject to the terms of the Mozilla Public License, v. 2.0"),
]
NOTICE_LINE = "licen[sc]e|copyright|redistribut|permission is hereby granted|creative commons"
#: Names such as LICENSE, COPYING.md, LICENSE-MIT and LICENSE-Apache-2.0.txt.
LICENCE_FILE = r"(?i)^(licen[sc]e|copying)(\.\w+|[-_][\w-]+(\.\d+)*(\.(txt|md|rst))?)?$"
#: The end of a paragraph: a line without letters and digits, such as the bare marks of a comment.
PARAGRAPH_END = r"\n[^\p{L}\p{N}\n]*(?=\n)"
TERM = "[a-z]+"


def _terms(text):
    return F.regexp_extract_all(F.lower(text), F.lit(TERM), F.lit(0))


def notice_matches(files: DataFrame, least: float = MIN_COSINE) -> DataFrame:
    """Best licence of every file with a notice that matches one: ``path``, ``licence``, ``cosine``.

    ``files`` has ``path`` and ``text``. Terms in no known notice weigh most, so
    long passages about other things match poorly.
    """
    spark = files.sparkSession
    notices = spark.createDataFrame([(i, *n) for i, n in enumerate(NOTICES)], "notice int, licence string, text string")
    vectors = notices.select("notice", "licence", F.explode(_terms("text")).alias("term")).groupBy("notice", "licence", "term").agg(F.count("*").alias("tf"))
    rare = F.log(F.lit(float(len(NOTICES) + 1))) + 1
    idf = vectors.groupBy("term").agg((F.log((len(NOTICES) + 1) / (F.count("*") + 1)) + 1).alias("idf"))
    vectors = vectors.join(idf, "term").withColumn("weight", F.col("tf") * F.col("idf"))
    norms = vectors.groupBy("notice").agg(F.sqrt(F.sum(F.pow("weight", F.lit(2)))).alias("norm"))
    vectors = vectors.join(norms, "notice").groupBy("term").agg(
        F.first("idf").alias("idf"), F.collect_list(F.struct("notice", "licence", (F.col("weight") / F.col("norm")).alias("weight"))).alias("notices")
    )

    blocks = F.array_distinct(F.concat(F.split("text", "\n"), F.split("text", PARAGRAPH_END)))
    blocks = F.filter(blocks, lambda block: F.lower(block).rlike(NOTICE_LINE))
    found = files.where(F.lower("text").rlike(NOTICE_LINE)).select("path", F.explode(blocks).alias("text")).where("path IS NOT NULL")
    found = found.select("path", F.xxhash64("text").alias("block"), F.explode(_terms("text")).alias("term"))
    counted = found.groupBy("path", "block", "term").agg(F.count("*").alias("tf"))
    # The notices are a fixed list, so their terms always fit a broadcast.
    weighed = counted.join(F.broadcast(vectors), "term", "left").withColumn("weight", F.col("tf") * F.coalesce("idf", rare))
    length = weighed.groupBy("path", "block").agg(F.sqrt(F.sum(F.pow("weight", F.lit(2)))).alias("norm"))
    products = weighed.select("path", "block", "weight", F.explode("notices").alias("n")).groupBy("path", "block", "n.notice", "n.licence")
    products = products.agg(F.sum(F.col("weight") * F.col("n.weight")).alias("product")).join(length, ["path", "block"])
    cosine = products.select("path", "licence", (F.col("product") / F.col("norm")).alias("cosine")).where(F.col("cosine") >= least)
    best = cosine.groupBy("path").agg(F.max("cosine").alias("cosine"), F.max_by("licence", F.struct("cosine", "licence")).alias("licence"))
    return best.select("path", "licence", "cosine")


def file_licences(files: DataFrame, least: float = MIN_COSINE) -> DataFrame:
    """Licence of every file: ``path``, ``licence``, ``cosine``, ``found_in``.

    ``found_in`` is the file's own path or the folder whose licence file it
    inherits; all three are NULL for files without any licence. Of several
    licence files in a folder the closest match counts. Paths use ``/``; a path
    that repeats gets one row from all its texts, and rows without path are left out.
    NULL and empty texts hold no notice, so such files can only inherit one. Columns
    other than ``path`` and ``text`` are ignored.
    """
    own = saved(notice_matches(files, least), "file-licences")
    folder = F.regexp_replace("path", "/?[^/]*$", "")
    named = own.where(F.element_at(F.split("path", "/"), -1).rlike(LICENCE_FILE)).groupBy(folder.alias("above"))
    named = named.agg(F.max("cosine").alias("cosine"), F.max_by("licence", F.struct("cosine", "licence")).alias("licence"))
    paths = files.select("path").where("path IS NOT NULL").distinct().withColumn("folder", folder)
    parts = F.split("folder", "/")
    ups = F.transform(F.sequence(F.lit(0), F.size(parts)), lambda n: F.array_join(F.slice(parts, F.lit(1), n), "/"))
    folders = paths.select("folder").distinct().select("folder", F.explode(F.array_distinct(ups)).alias("above")).join(named, "above")
    nearest = folders.groupBy("folder").agg(F.max_by(F.struct("licence", "cosine", F.col("above").alias("found_in")), F.length("above")).alias("inherited"))
    nearest = saved(nearest, "folder-licences")
    own = own.select("path", F.struct("licence", "cosine", F.col("path").alias("found_in")).alias("own"))
    out = paths.join(own, "path", "left").join(nearest, "folder", "left").select("path", F.coalesce("own", "inherited").alias("found"))
    return out.select("path", "found.licence", "found.cosine", "found.found_in")
