import collections
import random

import numpy as np

from jobsight.llm.decontamination import MIN_TILE, leaked_items, tile, without_leaks
from jobsight.llm.licences import file_licences
from jobsight.llm.quality import keep_good, kth_largest, resample
from jobsight.llm.substrings import cut_repeats
from tests.llm.helpers import docs_frame, text, words


def cut_by_brute_force(rows, length):
    seen = collections.Counter(tuple(w[j : j + length]) for w in rows for j in range(len(w) - length + 1))
    out = []
    for w in rows:
        gone = {k for j in range(len(w) - length + 1) if seen[tuple(w[j : j + length])] > 1 for k in range(j, j + length)}
        out.append([x for i, x in enumerate(w) if i not in gone])
    return out


def test_repeated_passages_equal_brute_force(spark):
    passage, other = words(1, 60), words(2, 36)
    rows = [words(10 + i, 40) + passage[i:] + words(50 + i, 30) for i in range(12)]
    rows += [other + words(70, 5) + other, words(71, 10) + other[:34], ["same"] * 90, passage[:35], passage[:34], [], words(72, 300), words(72, 300)]
    docs = docs_frame(spark, [(i, " \t".join(w)) for i, w in enumerate(rows)] + [(None, None)])
    found = {r.doc.doc_id: r.cut for r in cut_repeats(docs).collect()}
    for i, (before, after) in enumerate(zip(rows, cut_by_brute_force(rows, 35), strict=True)):
        assert (found[i].text, found[i].n_words, found[i].n_removed) == (" ".join(after), len(before), len(before) - len(after))
    assert found[None] == ("", 0, 0)
    assert cut_repeats(docs.limit(0)).count() == 0


def test_leaks_are_found_in_any_order(spark):
    item = words(1, 40)
    moved = item[20:] + words(2, 5) + item[:20]
    rows = [(1, text(3) + " " + " ".join(item).upper() + ". " + text(4)), (2, " ".join(moved)), (3, " ".join(item[:15]) + " " + text(5)), (4, None), (5, ""), (6, text(6))]
    docs = docs_frame(spark, rows)
    items = spark.createDataFrame([(9, ", ".join(item)), (8, None), (7, "too short")], "item_id long, text string")
    found = {r.doc_id: r for r in leaked_items(docs, items).collect()}
    assert {i: (r.item_id, r.coverage, r.tiles) for i, r in found.items()} == {1: (9, 1.0, 1), 2: (9, 1.0, 2)}
    assert sorted(r.doc_id for r in without_leaks(docs, items).collect()) == [3, 4, 5, 6]
    assert leaked_items(docs, items.limit(0)).count() == 0
    assert without_leaks(docs.limit(0), items).count() == 0


def tiles_by_brute_force(doc, item):
    doc, item, tiles = list(doc), list(item), []
    while True:
        best = (MIN_TILE - 1, 0, 0)
        for i in range(len(doc)):
            for j in range(len(item)):
                n = 0
                while i + n < len(doc) and j + n < len(item) and doc[i + n] == item[j + n] is not None:
                    n += 1
                best = max(best, (n, -i, -j))
        n, i, j = best
        if n < MIN_TILE:
            return tiles
        doc[-i : n - i], item[-j : n - j] = [None] * n, [None] * n
        tiles.append(n)


def test_tiles_equal_brute_force():
    rng = random.Random(5)
    for letters in (1, 2, 2, 2, 3, 3, 4):
        for _ in range(12):
            doc, item = ([rng.randrange(letters) for _ in range(rng.randint(0, 70))] for _ in range(2))
            assert tile(np.array(doc, dtype=np.uint64), np.array(item, dtype=np.uint64)) == tiles_by_brute_force(doc, item)


def test_leaks_equal_brute_force_also_on_repetitive_texts(spark):
    rng = random.Random(6)
    items = [[rng.choice("abc") for _ in range(rng.randint(3, 40))] for _ in range(12)] + [["a"] * 2000]
    rows = [[rng.choice("abcde") for _ in range(rng.randint(0, 90))] for _ in range(25)]
    rows += [item + ["e"] + item[::-1] for item in items[:12]]
    found = leaked_items(docs_frame(spark, [(i, " ".join(r)) for i, r in enumerate([*rows, ["a"] * 50_000])]), spark.createDataFrame([(i, " ".join(w)) for i, w in enumerate(items)], "item_id long, text string"))
    found = {(r.doc_id, r.item_id): (r.coverage, r.tiles, r.longest_tile) for r in found.collect()}
    assert found.pop((len(rows), 12)) == (1.0, 1, 2000)
    expected = {}
    for i, row in enumerate(rows):
        for j, item in enumerate(items[:12]):
            tiles = tiles_by_brute_force(row, item)
            if sum(tiles) >= 0.5 * len(item):
                expected[i, j] = (sum(tiles) / len(item), len(tiles), max(tiles))
    assert {k: v for k, v in found.items() if k[0] < len(rows)} == expected


def test_quality_filter_on_held_out_documents(spark):
    # Insults are made up; half of the documents have labels.
    good = [text(i, 80) for i in range(600)]
    bad = [text(1000 + i, 80) + " blarg snork" for i in range(200)]
    docs = docs_frame(spark, list(enumerate(good + bad)) + [(5000, None), (None, "x")])
    labels = spark.createDataFrame([(i, 1, int(i >= 600)) for i in range(0, 800, 2)] + [(1, None, 0), (None, 1, 1)], "doc_id long, quality int, toxic int")
    kept = {r.doc_id for r in keep_good(docs, labels).collect()}
    held_out = range(1, 800, 2)
    assert sum(i in kept for i in held_out if i < 600) >= 0.97 * 300
    assert sum(i in kept for i in held_out if i >= 600) <= 0.03 * 100
    assert resample(docs, labels.limit(0)).count() == 801
    assert resample(docs.limit(0), labels).count() == 0


def test_kth_largest_with_ties(spark):
    values = [float(i % 700) for i in range(5000)] + [1e9]
    df = spark.createDataFrame([(v,) for v in values], "v double")
    for k in (1, 2, 777, 5001):
        assert kth_largest(df, "v", k, gather=50) == sorted(values, reverse=True)[k - 1]


def test_licences_by_notice_and_folder(spark):
    rows = [
        ("a/LICENSE", "Released under the MIT License."),
        ("a/b/c.txt", text(1)),
        ("a/b/d.txt", text(2) + "\nLicensed under the Apache License, Version 2.0.\n" + text(3)),
        ("a/b/COPYING.md", "This work is licensed under the GNU General Public License, version 3."),
        ("z/e.txt", "the licence of poets is long and has nothing to do with software at all"),
        ("top.txt", None),
        (None, "Released under the MIT License."),
    ]
    found = {r.path: (r.licence, r.found_in) for r in file_licences(spark.createDataFrame(rows, "path string, text string")).collect()}
    assert found == {
        "a/LICENSE": ("MIT", "a/LICENSE"),
        "a/b/c.txt": ("GPL", "a/b"),
        "a/b/d.txt": ("Apache-2.0", "a/b/d.txt"),
        "a/b/COPYING.md": ("GPL", "a/b/COPYING.md"),
        "z/e.txt": (None, None),
        "top.txt": (None, None),
    }


def test_licence_files_named_after_their_licence(spark):
    """Extra columns with the names of the result, NULL and empty texts, and an empty table."""
    mit, apache = "Released under the MIT License.", "Licensed under the Apache License, Version 2.0."
    rows = [("m/LICENSE-MIT", mit), ("m/a.c", None), ("p/LICENSE-Apache-2.0.txt", apache), ("p/q/b.c", ""), ("n/license-checker.js", mit), ("n/c.js", "let c;")]
    files = spark.createDataFrame([(*row, "x", 1.0, "y") for row in rows], "path string, text string, licence string, cosine double, folder string")
    found = {r.path: r.licence for r in file_licences(files).collect()}
    assert found == {"m/LICENSE-MIT": "MIT", "m/a.c": "MIT", "p/LICENSE-Apache-2.0.txt": "Apache-2.0", "p/q/b.c": "Apache-2.0", "n/license-checker.js": "MIT", "n/c.js": None}
    assert file_licences(files.limit(0)).count() == 0


def test_standard_headers_and_licence_texts(spark):
    warranty = 'THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE\nWARRANTIES OF MERCHANTABILITY. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM.'
    mit = """MIT License

Copyright (c) 2020 A. Writer

Permission is hereby granted, free of charge, to any person obtaining a copy
of this software and associated documentation files (the "Software"), to deal
in the Software without restriction, including without limitation the rights
to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
copies of the Software, and to permit persons to whom the Software is
furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all
copies or substantial portions of the Software.

"""
    apache = """# Copyright 2020 A. Writer
#
# Licensed under the Apache License, Version 2.0 (the "License");
# you may not use this file except in compliance with the License.
# You may obtain a copy of the License at
#
#     http://www.apache.org/licenses/LICENSE-2.0
#
# Unless required by applicable law or agreed to in writing, software
# distributed under the License is distributed on an "AS IS" BASIS,
# WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied.
# See the License for the specific language governing permissions and
# limitations under the License.
"""
    bsd = """Copyright (c) 2020, A. Writer
All rights reserved.

Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this
   list of conditions and the following disclaimer.

2. Redistributions in binary form must reproduce the above copyright notice,
   this list of conditions and the following disclaimer in the documentation
   and/or other materials provided with the distribution.
"""
    mpl = """/* This Source Code Form is subject to the terms of the Mozilla Public
 * License, v. 2.0. If a copy of the MPL was not distributed with this
 * file, You can obtain one at https://mozilla.org/MPL/2.0/. */
"""
    isc = "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby\ngranted, provided that the above copyright notice and this permission notice appear in all copies."
    rows = [("m/LICENSE", mit + warranty), ("m/a.c", "int a;"), ("apache.py", apache + "\nimport os\n"), ("b/LICENSE.txt", bsd), ("b/c/d.c", "int d;"), ("mpl.js", mpl + "\nlet a;\n")]
    rows += [("spdx.c", "// SPDX-License-Identifier: MIT\nint b;"), ("other.c", "// SPDX-License-Identifier: ISC\nint b;"), ("isc.txt", isc), ("warranty.txt", warranty)]
    found = {r.path: r.licence for r in file_licences(spark.createDataFrame(rows, "path string, text string")).collect()}
    expected = {"m/LICENSE": "MIT", "m/a.c": "MIT", "apache.py": "Apache-2.0", "b/LICENSE.txt": "BSD", "b/c/d.c": "BSD", "mpl.js": "MPL-2.0", "spdx.c": "MIT"}
    assert found == expected | {"other.c": None, "isc.txt": None, "warranty.txt": None}
