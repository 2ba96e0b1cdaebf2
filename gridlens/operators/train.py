"""Training data preparation, splitting, weighting, model fitting and reports.

Models are Spark ML pipelines (``VectorAssembler`` plus an estimator), so
fitting is distributed and fitted models are stored and loaded with the
standard ML writer.  Splits and weights are computed with grouped
aggregates over small, bounded tables; no step ranks a whole class in one
task.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import GBTClassifier, LinearSVC, LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import Bucketizer, StandardScaler, VectorAssembler
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridlens.functions.draws import uniform
from gridlens.operators.detect import BOOSTED_FEATURES, FOREST_FEATURES, SVM_FEATURES
from gridlens.operators.scoring import ratio

# Number of draw buckets used to cut an exact stratified split without ranking a whole class at once.
SPLIT_BUCKETS = 4096
CLASS_NAMES = ("Normal", "Anomaly")


def label_from_text(c: str = "hz_modified"):
    """``true`` -> 1 and ``false`` -> 0, case ignored; any other value fails the job."""
    s = F.lower(F.col(c))
    return (
        F.when(s == "true", F.lit(1))
        .when(s == "false", F.lit(0))
        .otherwise(F.raise_error(F.concat(F.lit("label outside true/false: "), F.coalesce(F.col(c), F.lit("null")))))
        .cast("int")
    )


def prepare_labels(
    df: DataFrame,
    signal: str = "hz_adj",
    label_text: str = "hz_modified",
    means: Sequence[str] = ("ma60", "ma120", "ma180", "ma240"),
) -> DataFrame:
    """Map the text label to 0/1, add deviation features and drop rows with a missing input."""
    out = df.withColumn("label", label_from_text(label_text))
    keep = F.col(signal).isNotNull()
    for m in means:
        keep = keep & F.col(m).isNotNull()
    out = out.filter(keep)
    return out.withColumns({f"deviation_from_{m}": F.col(signal) - F.col(m) for m in means})


def class_counts(df: DataFrame, label: str = "label") -> dict[int, int]:
    """Rows per class (one small aggregate; at most a handful of rows reach the driver)."""
    return {int(r[label]): int(r["count"]) for r in df.groupBy(label).count().collect()}


def stratified_split(
    df: DataFrame, test_size: float = 0.2, seed: int = 42, label: str = "label", key: str = "sample_id"
) -> DataFrame:
    """Add ``split`` = ``'train'`` or ``'test'`` with exactly ``round(test_size * n_c)`` test rows per class.

    Each row gets a deterministic draw from ``seed`` and its key, so the split
    is repeatable and independent of partitioning.  Rows are bucketed by draw;
    per-bucket counts (a table of at most classes x buckets rows) give each
    bucket's offset, so only rows inside one bucket are ever ranked together.
    Note that rolling features of neighbouring rows overlap, so hold-out
    scores on time-series rows are optimistic.
    """
    counts = class_counts(df, label)
    if len(counts) < 2:
        raise ValueError(f"stratified split needs at least two classes, found {sorted(counts)}")
    u = uniform(seed, "split", key)
    drawn = df.withColumn("__u", u).withColumn("__b", F.floor(F.col("__u") * SPLIT_BUCKETS).cast("int"))
    per_bucket = drawn.groupBy(label, "__b").agg(F.count(F.lit(1)).alias("__nb"))
    w = Window.partitionBy(label).orderBy("__b").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_bucket.withColumn("__off", F.coalesce(F.sum("__nb").over(w), F.lit(0))).withColumn(
        "__cut", F.round(F.sum("__nb").over(Window.partitionBy(label)) * F.lit(float(test_size))).cast("long")
    )
    # The offsets table has at most (classes x SPLIT_BUCKETS) rows: a fixed bound, safe to broadcast.
    ranked = drawn.join(F.broadcast(offsets.select(label, "__b", "__off", "__cut")), on=[label, "__b"]).withColumn(
        "__rank", F.col("__off") + F.row_number().over(Window.partitionBy(label, "__b").orderBy("__u", key)) - 1
    )
    return ranked.withColumn(
        "split", F.when(F.col("__rank") < F.col("__cut"), F.lit("test")).otherwise(F.lit("train"))
    ).drop("__u", "__b", "__off", "__cut", "__rank")


def class_weights(train: DataFrame, label: str = "label") -> DataFrame:
    """Per-class weights in the ``balanced`` and ``pos_ratio`` schemes, from the training rows."""
    counts = train.groupBy(label).agg(F.count(F.lit(1)).alias("rows"))
    # The class table has one row per class, so a window over all of it is tiny.
    everything = Window.partitionBy()
    both = counts.withColumns(
        {
            "__n": F.sum("rows").over(everything),
            "__n0": F.sum(F.when(F.col(label) == 0, F.col("rows"))).over(everything),
            "__n1": F.sum(F.when(F.col(label) == 1, F.col("rows"))).over(everything),
        }
    )
    balanced = both.select(
        F.lit("balanced").alias("scheme"), F.col(label).cast("int").alias("label"), "rows",
        ratio(F.col("__n"), F.lit(2) * F.col("rows")).alias("weight"),
    )
    pos_ratio = both.select(
        F.lit("pos_ratio").alias("scheme"), F.col(label).cast("int").alias("label"), "rows",
        F.when(F.col(label) == 1, ratio(F.col("__n0"), F.col("__n1"))).otherwise(F.lit(1.0)).alias("weight"),
    )
    return balanced.unionByName(pos_ratio)


def with_weights(train: DataFrame, scheme: str, label: str = "label", out: str = "weight") -> DataFrame:
    """Attach each row's class weight (a two-row table, broadcast)."""
    w = class_weights(train, label).filter(F.col("scheme") == scheme).select(F.col("label").alias(label), F.col("weight").alias(out))
    return train.join(F.broadcast(w), on=label)


# Rows of each class that an estimator learns from.  Trees keep all their nodes on the driver, and a forest
# grows with its rows, so this bounds it.
CLASS_ROWS = 2_000_000


def bounded_rows(rows: DataFrame, label: str = "label", weight: str = "weight", class_rows: int = CLASS_ROWS) -> DataFrame:
    """About ``class_rows`` rows of every class, drawn by a hash of their values.

    Each kept row weighs as much more as its class has lost rows, so classes
    keep their total weight; without a ``weight`` column one is added.  A class
    with fewer rows stays whole.
    """
    shares = {r[label]: class_rows / r["count"] for r in rows.groupBy(label).count().collect() if r["count"] > class_rows}
    share = F.lit(1.0)
    for value, part in shares.items():
        share = F.when(F.col(label) == value, F.lit(part)).otherwise(share)
    own = F.col(weight) if weight in rows.columns else F.lit(1.0)
    drawn = F.pmod(F.xxhash64(*rows.columns), F.lit(1 << 32)) < share * (1 << 32)
    return (rows.where(drawn) if shares else rows).withColumn(weight, own / share)


# Trees see every feature as one of at most this many ranges of values.
MAX_BINS = 32
# Rows that a task of a tree fit should hold at least: with fewer, starting it takes longer than its work.
TASK_ROWS = 20_000


def feature_ranges(rows: DataFrame, features: Sequence[str], label: str = "label") -> Bucketizer:
    """Cuts every feature into at most ``MAX_BINS`` ranges, half of the cuts at quantiles of each class.

    A rare class is thus told apart as finely as a common one.
    """
    cuts: list[set[float]] = [set() for _ in features]
    per_class = (MAX_BINS - 1) // 2
    for value in (0, 1):
        found = rows.where(F.col(label) == value).approxQuantile(
            list(features), [(i + 1) / (per_class + 1) for i in range(per_class)], 0.001)
        for own, new in zip(cuts, found):
            own.update(c for c in new if math.isfinite(c))
    # A feature of one value still needs an inner cut.
    splits = [[-math.inf, *sorted(own or {0.0}), math.inf] for own in cuts]
    return Bucketizer(splitsArray=splits, inputCols=list(features), outputCols=[f"{f}_range" for f in features])


def condensed_rows(rows: DataFrame, columns: Sequence[str], most: int = 1, label: str = "label", weight: str = "weight") -> DataFrame:
    """Rows alike in ``columns`` and ``label`` as at most ``most`` rows that share their total weight."""
    cells = rows.groupBy(label, *columns).agg(F.count("*").alias("__n"), F.sum(weight).alias("__total"))
    parts = F.least(F.col("__n"), F.lit(most)).cast("int")
    # Computed columns lose the mark of a category, which would hide the order of the ranges from an estimator.
    ordered = [(F.col(c) + F.lit(0.0)).alias(c) for c in columns]
    return cells.select(label, *ordered, (F.col("__total") / parts).alias(weight), F.explode(F.sequence(F.lit(1), parts)).alias("__part")).drop("__part")


def _fit_trees(estimator, train: DataFrame, scheme: str, features: Sequence[str], label: str, least_rows: int = 1) -> PipelineModel:
    """Fit a tree ensemble on every training row, condensed to what its trees can tell apart.

    Trees take a short job per level, hundreds in a row, so each should do
    little.  Rows in the same ranges of all features are learned from as
    ``least_rows`` rows (the fewest a leaf may have) with the weight of all.
    """
    from pyspark import StorageLevel

    rows = train.select(label, *features).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        ranges = feature_ranges(rows, features, label)
        columns = ranges.getOutputCols()
        cells = condensed_rows(ranges.transform(with_weights(rows, scheme, label)), columns, least_rows, label).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            tasks = min(1 + cells.count() // TASK_ROWS, rows.sparkSession.sparkContext.defaultParallelism)
            # In a fixed order, so that equal tables give equal models.
            spread = cells.repartition(tasks, *columns).sortWithinPartitions(label, *columns)
            pipeline = Pipeline(stages=[VectorAssembler(inputCols=columns, outputCol="features"), estimator])
            model = _fit(pipeline, spread, [label, "weight", *columns])
        finally:
            cells.unpersist()
    finally:
        rows.unpersist()
    return PipelineModel(stages=[ranges, *model.stages])


def _fit(pipeline: Pipeline, rows: DataFrame, columns: Sequence[str]) -> PipelineModel:
    """Fit on only the needed columns, kept in memory (spilling to disk) for the estimator's many passes."""
    from pyspark import StorageLevel

    from gridlens.session import checkpoint_root

    checkpoint_root(rows.sparkSession)
    kept = bounded_rows(rows.select(*columns), columns[0]).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return pipeline.fit(kept)
    finally:
        kept.unpersist()


def fit_forest(train: DataFrame, features: Sequence[str] = FOREST_FEATURES, n_estimators: int = 100,
               seed: int = 42, label: str = "label") -> PipelineModel:
    """Random forest with balanced class weights, deep trees and leaves of at least 2 rows.

    Node ids are cached between levels (checkpointed under the session's
    checkpoint folder), which keeps deep trees from resending the forest to
    every task at each level.
    """
    forest = RandomForestClassifier(
        featuresCol="features", labelCol=label, weightCol="weight", numTrees=n_estimators, maxDepth=30,
        minInstancesPerNode=2, featureSubsetStrategy="sqrt", seed=seed, cacheNodeIds=True, maxMemoryInMB=1024,
    )
    return _fit_trees(forest, train, "balanced", features, label, least_rows=2)


def fit_boosted(train: DataFrame, features: Sequence[str] = BOOSTED_FEATURES, n_estimators: int = 100,
                seed: int = 42, label: str = "label") -> PipelineModel:
    """Boosted trees: depth 6, step 0.1, 80% row and feature sampling, positives weighted n_neg/n_pos."""
    gbt = GBTClassifier(
        featuresCol="features", labelCol=label, weightCol="weight", maxIter=n_estimators, maxDepth=6, stepSize=0.1,
        subsamplingRate=0.8, featureSubsetStrategy="0.8", seed=seed,
    )
    return _fit_trees(gbt, train, "pos_ratio", features, label)


def fit_svm(train: DataFrame, features: Sequence[str] = SVM_FEATURES, label: str = "label",
            max_iter: int = 50, reg: float = 0.01) -> PipelineModel:
    """A linear SVM on standardized features (mean and deviation learned from the training rows).

    Classes are weighted ``balanced`` so a rare anomaly class still moves the margin.
    """
    weighted = with_weights(train, "balanced", label)
    pipeline = Pipeline(stages=[
        VectorAssembler(inputCols=list(features), outputCol="raw_features"),
        StandardScaler(inputCol="raw_features", outputCol="features", withMean=True, withStd=True),
        LinearSVC(featuresCol="features", labelCol=label, weightCol="weight", maxIter=max_iter, regParam=reg),
    ])
    return _fit(pipeline, weighted, [label, "weight", *features])


def fit_sequence_model(train: DataFrame, window: str = "window", label: str = "label",
                       max_iter: int = 50, reg: float = 0.01) -> PipelineModel:
    """A linear sequence model: logistic regression over a flattened window of feature vectors."""
    from pyspark.ml.functions import array_to_vector

    dense = F.transform(F.col(window), lambda v: F.coalesce(v, F.lit(0.0)))
    vec = train.filter(F.col(window).isNotNull()).withColumn("features", array_to_vector(dense))
    estimator = LogisticRegression(featuresCol="features", labelCol=label, weightCol="weight", maxIter=max_iter, regParam=reg)
    model = _fit(Pipeline(stages=[estimator]), vec, [label, "features"])
    return PipelineModel(stages=model.stages)


def feature_importance(model: PipelineModel, features: Sequence[str], spark: SparkSession) -> DataFrame:
    """``(feature, importance)`` of a fitted tree ensemble, highest first."""
    importances = model.stages[-1].featureImportances.toArray().tolist()
    rows = [(f, float(v)) for f, v in zip(features, importances)]
    return spark.createDataFrame(rows, "feature string, importance double").orderBy(F.desc("importance"), "feature")


def classification_report(predictions: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """Hold-out accuracy, the 2x2 confusion matrix and per-class precision, recall, F1 and support.

    Rows ``Normal`` (0), ``Anomaly`` (1), ``macro avg``, ``weighted avg`` and
    ``accuracy`` (F1 holds the accuracy, support the total).  Zero
    denominators give 0.0.  The four matrix cells repeat on every row.
    """
    y, p = F.col(label).cast("int"), F.col(prediction).cast("int")
    cells = predictions.agg(
        *[F.count_if((y == i) & (p == j)).alias(f"n{i}{j}") for i in (0, 1) for j in (0, 1)]
    )
    n00, n01, n10, n11 = (F.col(c) for c in ("n00", "n01", "n10", "n11"))
    total = n00 + n01 + n10 + n11
    per_class = []
    for cls, tp, pred_total, actual in (
        (0, n00, n00 + n10, n00 + n01),
        (1, n11, n11 + n01, n10 + n11),
    ):
        prec = ratio(tp, pred_total)
        rec = ratio(tp, actual)
        per_class.append((prec, rec, ratio(2 * prec * rec, prec + rec), actual))
    (p0, r0, f0, s0), (p1, r1, f1, s1) = per_class
    rows = [
        F.struct(F.lit(CLASS_NAMES[0]).alias("class"), p0.alias("precision"), r0.alias("recall"), f0.alias("f1"),
                 s0.cast("long").alias("support")),
        F.struct(F.lit(CLASS_NAMES[1]).alias("class"), p1.alias("precision"), r1.alias("recall"), f1.alias("f1"),
                 s1.cast("long").alias("support")),
        F.struct(F.lit("macro avg").alias("class"), ((p0 + p1) / 2).alias("precision"), ((r0 + r1) / 2).alias("recall"),
                 ((f0 + f1) / 2).alias("f1"), total.cast("long").alias("support")),
        F.struct(F.lit("weighted avg").alias("class"), ratio(p0 * s0 + p1 * s1, total).alias("precision"),
                 ratio(r0 * s0 + r1 * s1, total).alias("recall"), ratio(f0 * s0 + f1 * s1, total).alias("f1"),
                 total.cast("long").alias("support")),
        F.struct(F.lit("accuracy").alias("class"), F.lit(None).cast("double").alias("precision"),
                 F.lit(None).cast("double").alias("recall"), ratio(n00 + n11, total).alias("f1"),
                 total.cast("long").alias("support")),
    ]
    return cells.select(F.explode(F.array(*rows)).alias("r"), "n00", "n01", "n10", "n11").select(
        "r.class", "r.precision", "r.recall", "r.f1", "r.support", "n00", "n01", "n10", "n11"
    )


def dataset_profile(prepared: DataFrame, signal: str = "hz_adj", label: str = "label") -> DataFrame:
    """Rows, signal range, class counts and anomalous share of a prepared labelled table."""
    out = prepared.agg(
        F.count(F.lit(1)).alias("rows"),
        F.min(signal).alias("hz_min"),
        F.max(signal).alias("hz_max"),
        F.count_if(F.col(label) == 0).alias("normal"),
        F.count_if(F.col(label) == 1).alias("anomalous"),
    )
    return out.withColumn("anomalous_share", ratio(F.col("anomalous"), F.col("rows")))
