"""Licence notices in texts: a trained classifier of paragraphs, confirmed by templates.

A sparse logistic regression over hashed words and word pairs names the licence
family of a paragraph or the class ``unknown``.  A family must be likelier than
the limit calibrated on held-out paragraphs that name no licence, and the
paragraph must share enough three-word shingles with a template of that family.
"""

from __future__ import annotations

import re
from itertools import chain
from typing import NamedTuple

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, IndexToString, NGram, RegexTokenizer, SQLTransformer, StringIndexer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

UNKNOWN = "unknown"
# Notices in common use, by family.
TEMPLATES = {
    "gpl": [
        "This work is licensed under the GNU General Public License, version 3.",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation",
        "Licensed under the GNU General Public License v2.0 or later",
    ],
    "lgpl": [
        "This library is licensed under the GNU Lesser General Public License, version 2.1.",
        "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License",
    ],
    "agpl": [
        "This program is licensed under the GNU Affero General Public License, version 3.",
        "under the terms of the GNU Affero General Public License as published by the Free Software Foundation",
    ],
    "apache": [
        "Licensed under the Apache License, Version 2.0.",
        "Licensed under the Apache License, Version 2.0 (the License); you may not use this file except in compliance with the License.",
    ],
    "mit": [
        "Released under the MIT License.",
        "This project is licensed under the terms of the MIT license.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files",
    ],
    "bsd": [
        "Released under the 3-Clause BSD License.",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met",
    ],
    "mpl": [
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
        "Licensed under the Mozilla Public License 2.0.",
    ],
    "cc-by": [
        "This work is licensed under a Creative Commons Attribution 4.0 International License.",
        "Licensed under CC BY 4.0.",
    ],
    "cc-by-sa": [
        "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.",
        "Licensed under CC BY-SA 4.0.",
    ],
    "cc-by-nc": [
        "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License.",
        "Licensed under CC BY-NC 4.0.",
    ],
    "cc0": [
        "To the extent possible under law, the author has waived all copyright and related rights to this work. CC0 1.0 Universal license",
    ],
}
# Short names of the licences, as tags, package files and one-line notices give them.
NAMES = {
    "gpl": ["GPL-2.0-only", "GPL-3.0-or-later", "GNU GPL v3"],
    "lgpl": ["LGPL-2.1-only", "LGPL-3.0-or-later"],
    "agpl": ["AGPL-3.0-only", "AGPL-3.0-or-later"],
    "apache": ["Apache-2.0"],
    "mit": ["MIT"],
    "bsd": ["BSD-2-Clause", "BSD-3-Clause"],
    "mpl": ["MPL-2.0"],
    "cc-by": ["CC-BY-4.0"],
    "cc-by-sa": ["CC-BY-SA-4.0"],
    "cc-by-nc": ["CC-BY-NC-4.0"],
    "cc0": ["CC0-1.0"],
}
for _family, _names in NAMES.items():
    for _name in _names:
        TEMPLATES[_family] += [f"SPDX-License-Identifier: {_name}", f"License: {_name}", f"{_name} License", f"under the {_name} license"]
# Paragraphs that speak of licences or rights without naming a family.
OTHERS = [
    "All rights reserved. No part of this publication may be reproduced without permission of the publisher.",
    "A valid driving license is required for this job.",
    "The restaurant was licensed to sell wine in the spring.",
    "Copyright the authors. Please ask before you copy these pages.",
    "See the license file for details.",
    "The product comes with a two year warranty that covers parts and labour.",
    "You need a permit and permission from the city to redistribute the flyers.",
    "This software is proprietary and may be used only under a separate license agreement.",
    "The public library of the city is free to use for all, version by version.",
    "He took poetic license with the terms of the general treaty.",
    "The license fee for public television rose by two percent.",
    "Permission to land was granted to the helicopter at noon.",
    "Our lawyers reviewed the terms and conditions of use.",
    "The bureau will issue a fishing license to any person over ten.",
    "The following conditions are met by most of the files in the archive under copyright.",
    "Licensed under terms that the vendor sends on request.",
]
# Every template has one of these, so a paragraph without any cannot be confirmed.
ANCHORS = r"(?i)licen[sc]e|permission|redistribut|copyright|\bGNU\b"
FEATURES = 1 << 14
LEAST_OVERLAP = 0.6
# Words on either side of a line that may belong to its notice: no template is longer.
AROUND = max(len(re.findall(r"[^\W_]+", t)) for t in chain.from_iterable(TEMPLATES.values()))
# A line without letters and digits ends a notice.
_BREAK = r"\n[^\p{L}\p{N}\n]*(?=\n)"
# Share of held-out paragraphs of the unknown class that may exceed the limit.
FALSE_SHARE = 0.02


class Classifier(NamedTuple):
    """The fitted pipeline and the least probability of a named family."""

    model: PipelineModel
    limit: float


def _variants(text: str) -> list[str]:
    """``text`` and copies that lack every n-th word, as edited notices do."""
    parts = text.split()
    return [text] + [" ".join(w for i, w in enumerate(parts) if i % n != n - 1) for n in (4, 5, 6, 7) if len(parts) > n]


def train(spark: SparkSession) -> Classifier:
    """Fit on variants of the templates; every third variant of the unknown class is held out for the limit."""
    named = [(v, family) for family, texts in TEMPLATES.items() for t in texts for v in _variants(t)]
    other = list(chain.from_iterable(map(_variants, OTHERS)))
    rows = named + [(v, UNKNOWN) for i, v in enumerate(other) if i % 3]
    stages = [
        RegexTokenizer(inputCol="paragraph", outputCol="one", pattern=r"[^\p{L}\p{N}]+"),
        NGram(n=2, inputCol="one", outputCol="two"),
        SQLTransformer(statement="SELECT *, concat(one, two) AS grams FROM __THIS__"),
        HashingTF(numFeatures=FEATURES, binary=True, inputCol="grams", outputCol="features"),
    ]
    labels = StringIndexer(inputCol="family", outputCol="label", stringOrderType="alphabetAsc")
    data = spark.createDataFrame(rows, "paragraph string, family string").coalesce(1)
    indexed = labels.fit(data)
    fit = LogisticRegression(regParam=0.002, elasticNetParam=0.2, maxIter=60)
    names = IndexToString(inputCol="prediction", outputCol="family", labels=indexed.labels)
    features = Pipeline(stages=stages).fit(data)
    model = PipelineModel([features, fit.fit(features.transform(indexed.transform(data))), names])
    held = spark.createDataFrame([(v,) for v in other[::3]], "paragraph string")
    unknown = indexed.labels.index(UNKNOWN)
    known = model.transform(held).select((1 - vector_to_array("probability")[unknown]).alias("p"))
    return Classifier(model, max(0.5, known.agg(F.percentile("p", F.lit(1 - FALSE_SHARE))).first()[0]))


def _shingles(one: Column) -> Column:
    return F.array_distinct(F.transform(F.sequence(F.lit(1), F.greatest(F.size(one) - 2, F.lit(1))),
                                        lambda i: F.array_join(F.slice(one, i, 3), " ")))


def _words(text: Column) -> Column:
    return F.filter(F.split(text, r"[^\p{L}\p{N}]+"), lambda w: w != "")


def _licence_lines(docs: DataFrame) -> DataFrame:
    """Lines with an anchor word, and in ``before`` and ``after`` up to ``AROUND`` words next to each, within its block."""
    lines, n = F.col("lines"), F.lit(AROUND)
    hits = F.filter(F.transform(lines, lambda line, i: F.struct(i.alias("i"), line.alias("line"))), lambda x: x.line.rlike(ANCHORS))
    rows = (docs.where(F.col("text").rlike(ANCHORS)).select("doc_id", F.split("text", "\n").alias("lines"))
            .select("doc_id", F.explode(F.transform(hits, lambda x: F.struct(
                x.i.alias("position"), x.line.alias("paragraph"),
                F.slice(lines, F.greatest(x.i - n, F.lit(0)) + 1, F.least(x.i, n)).alias("above"),
                F.slice(lines, x.i + 2, n).alias("below")))).alias("hit")).select("doc_id", "hit.*"))
    # The added line ends let a blank line next to this one end the block.
    above, below = (F.split(F.concat(F.lit("\n"), F.array_join(c, "\n"), F.lit("\n")), _BREAK) for c in ("above", "below"))
    return rows.select("doc_id", "position", "paragraph",
                       _last(_words(F.element_at(above, -1)), AROUND).alias("before"),
                       F.slice(_words(below[0]), 1, AROUND).alias("after"))


def _last(items: Column, n: int) -> Column:
    return F.reverse(F.slice(F.reverse(items), 1, n))


def scan_paragraphs(docs: DataFrame, classifier: Classifier) -> DataFrame:
    """``doc_id, paragraph, family, probability, overlap`` of each line that speaks of a licence.

    ``paragraph`` counts the lines of the text from 0.  A line that names no
    family by itself is read together with its neighbours, as notices are often
    wrapped.  ``family`` is ``unknown`` when no family is likely enough or no
    template confirms it.  Null, empty and other texts give no rows; repeated
    documents repeat theirs.
    """
    templates = []
    for family, texts in TEMPLATES.items():
        for text in texts:
            tokens = [w for w in re.split(r"[\W_]+", text.lower()) if w]
            parts = sorted({" ".join(tokens[i:i + 3]) for i in range(max(len(tokens) - 2, 1))})
            templates.append(F.struct(F.lit(family).alias("family"), F.array(*map(F.lit, parts)).alias("shingles")))

    def verdict(rows: DataFrame, name: str, touching: Column | None = None) -> DataFrame:
        """``rows`` with the struct ``name``: what the classifier and the templates say of ``paragraph``."""
        scored = classifier.model.transform(rows).withColumn("shingles", _shingles(F.col("one")))
        own = F.col("shingles") if touching is None else _shingles(touching)
        shares = F.transform(
            F.filter(F.array(*templates), lambda t: (t.family == F.col("family")) & F.arrays_overlap(t.shingles, own)),
            lambda t: F.size(F.array_intersect(t.shingles, F.col("shingles"))) / F.size(t.shingles),
        )
        return scored.select(*rows.columns, F.struct(
            "family", F.array_max(vector_to_array("probability")).alias("probability"),
            F.coalesce(F.array_max(shares), F.lit(0.0)).alias("overlap")).alias(name))

    def sure(name: str) -> Column:
        return ((F.col(f"{name}.family") != UNKNOWN) & (F.col(f"{name}.probability") >= classifier.limit)
                & (F.col(f"{name}.overlap") >= LEAST_OVERLAP))

    alone = verdict(_licence_lines(docs), "alone")
    # A notice next to the line counts only if the line, with two words on either side, is part of it.
    touching = F.transform(F.concat(_last(F.col("before"), 2), _words(F.col("paragraph")), F.slice("after", 1, 2)), F.lower)
    block = alone.withColumn("touching", touching).withColumn("paragraph", F.concat_ws(" ", "before", "paragraph", "after"))
    both = verdict(block, "joined", F.col("touching"))
    best = F.when(~sure("alone") & sure("joined"), F.col("joined")).otherwise(F.col("alone"))
    named = sure("alone") | sure("joined")
    return both.select("doc_id", F.col("position").alias("paragraph"), best.alias("best"), named.alias("named")).select(
        "doc_id", "paragraph", F.when(F.col("named"), F.col("best.family")).otherwise(UNKNOWN).alias("family"),
        "best.probability", "best.overlap")
