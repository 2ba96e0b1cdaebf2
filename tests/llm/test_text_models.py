"""Toxicity on held-out labels, benchmark leaks and licence notices on made-up texts."""

from __future__ import annotations

import os
import random
import textwrap

from gridlens.llm import leaks, licenses, toxicity


def test_toxicity_on_held_out_labels(spark, data_root):
    folder = os.path.join(data_root, "sf0.1")
    docs, labels = (spark.read.parquet(os.path.join(folder, f"{t}.parquet")) for t in ("documents", "labels"))
    held = "crc32(cast(cast(doc_id as string) as binary)) % 5 = 0"
    model = toxicity.train(docs, labels.where(f"not ({held})"))
    rows = toxicity.score(docs, model).join(labels, "doc_id").where(held).select("score", "toxic").collect()
    right = sum((r.score >= 0.5) == bool(r.toxic) for r in rows)
    caught = [r.score >= 0.5 for r in rows if r.toxic]
    assert right >= 0.97 * len(rows) and sum(caught) >= 0.85 * len(caught)


def test_toxicity_of_odd_rows(spark):
    docs = spark.createDataFrame([(1, None), (1, ""), (None, "x")], "doc_id long, text string")
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    scores = [r.score for r in toxicity.score(docs, toxicity.train(docs, labels)).collect()]
    assert len(scores) == 3 and all(0 <= s <= 1 for s in scores)


def test_copies_and_paraphrases_are_found(spark):
    draw = random.Random(6)
    vocabulary = [f"w{draw.randrange(10**6)}" for _ in range(3000)]
    prose = lambda n: draw.choices(vocabulary, k=n)
    items = [prose(draw.randrange(15, 60)) for _ in range(20)]
    docs, planted = [(i, " ".join(prose(draw.randrange(400)))) for i in range(200)], set()
    for i, item in enumerate(items):
        reworded = [w if k % 5 or k > 3 * len(item) // 4 else "other" for k, w in enumerate(item)]
        for part in (item, reworded):
            docs.append((len(docs), " ".join(prose(draw.randrange(300)) + part + prose(draw.randrange(300)))))
            planted.add((docs[-1][0], i))
    frame = spark.createDataFrame([*docs, (None, "x"), (900, None), (901, "")], "doc_id long, text string")
    bench = spark.createDataFrame([*[(i, " ".join(x)) for i, x in enumerate(items)], (77, None), (78, "")], "item_id long, text string")
    assert {(r.doc_id, r.item_id) for r in leaks.find_leaks(frame, bench).collect()} == planted
    assert leaks.drop_leaks(frame, bench).count() == frame.count() - len(planted)
    assert leaks.find_leaks(frame.limit(0), bench).count() == 0 and leaks.find_leaks(frame, bench.limit(0)).count() == 0


def test_short_items_are_reported_not_searched(spark):
    docs = spark.createDataFrame([(1, "I saw Paris and the long quiet river in spring")], "doc_id long, text string")
    bench = spark.createDataFrame([(1, "Paris"), (2, "the long quiet river in spring"), (3, None)], "item_id long, text string")
    assert [r.item_id for r in leaks.find_leaks(docs, bench).collect()] == [2]
    assert sorted(r.item_id for r in leaks.short_items(bench).collect()) == [1, 3]


def test_latent_vectors_come_from_a_bounded_sample(spark):
    docs = spark.range(5000).selectExpr("id as doc_id", "concat('text ', id) as text")
    bench = spark.createDataFrame([(1, "an item")], "item_id long, text string")
    texts = [r.text for r in leaks.fitting_texts(docs, bench).collect()]
    assert sorted(texts) == sorted(["an item", *(f"text {i}" for i in range(5000))])
    assert leaks.fitting_texts(docs, bench).count() == 5001


def test_common_words_equal_the_plain_table():
    draw = random.Random(7)
    for _ in range(300):
        a, b = draw.choices("abcd", k=draw.randrange(1, 12)), draw.choices("abcd", k=draw.randrange(12))
        row = [0] * (len(b) + 1)
        for x in a:
            row = _next(row, x, b)
        assert leaks.common_words(a, b) == row[-1]


def _next(above: list[int], x: str, b: list[str]) -> list[int]:
    row = [0]
    for j, y in enumerate(b):
        row.append(above[j] + 1 if x == y else max(above[j + 1], row[j]))
    return row


def test_licence_notices(spark):
    cases = {
        "Some code.\nReleased under the MIT License.": (1, "mit"),
        "This software is licensed under the Apache License, Version 2.0.": (0, "apache"),
        "It is licensed under the GNU General Public License, version 3": (0, "gpl"),
        "She lost her driving license on a Sunday.": (0, "unknown"),
        "The license can be read at the town hall.": (0, "unknown"),
        "Nothing here": None, "": None, None: None,
    }
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(cases)], "doc_id long, text string, family string")
    found = {r.doc_id: (r.paragraph, r.family) for r in licenses.scan_paragraphs(docs, licenses.train(spark)).collect()}
    assert found == {i: want for i, want in enumerate(cases.values()) if want}


def test_wrapped_licence_notices(spark):
    notices = {
        "gpl": "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General "
               "Public License as published by the Free Software Foundation, either version 3 of the License, or",
        "lgpl": "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser "
                "General Public License as published by the Free Software Foundation; either version 2.1 of the License, or",
        "bsd": "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
               "that the following conditions are met:",
    }
    rows = [(f"{family} {width}", "A tool.\n\n" + textwrap.fill(text, width, initial_indent="# ", subsequent_indent="# ") + "\n#\nCode.")
            for family, text in notices.items() for width in (40, 72)]
    rows.append(("unknown", "Released under the MIT License.\nThe license can be read at the town hall."))
    found = licenses.scan_paragraphs(spark.createDataFrame(rows, "doc_id string, text string"), licenses.train(spark)).collect()
    for name, _ in rows[:-1]:
        families = {r.family for r in found if r.doc_id == name}
        assert name.split()[0] in families and families <= {name.split()[0], "unknown"}, name
    assert [r.family for r in sorted(found) if r.doc_id == "unknown"] == ["mit", "unknown"]


def test_short_licence_names(spark):
    notices = {
        "Licensed under the MIT license.": "mit", "MIT License": "mit", "SPDX-License-Identifier: MIT": "mit",
        "// SPDX-License-Identifier: Apache-2.0": "apache", "License: GPL-3.0-or-later": "gpl", "# SPDX-License-Identifier: BSD-3-Clause": "bsd",
        "This file is distributed under the GNU GPL v3 license.": "gpl", "license: MPL-2.0": "mpl", "SPDX-License-Identifier: LGPL-2.1-only": "lgpl",
        "License: see the town hall": "unknown", "SPDX-License-Identifier: Custom": "unknown", "The license of the driver": "unknown",
    }
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(notices)], "doc_id long, text string")
    found = {r.doc_id: r.family for r in licenses.scan_paragraphs(docs, licenses.train(spark)).collect()}
    assert found == dict(enumerate(notices.values()))
