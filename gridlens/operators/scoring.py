"""Detector scoring: confusion counts, segments and detection latency.

Scoring compares coerced truth labels with coerced detector flags.  Values
other than 0 and 1 fall into no confusion cell.  Everything is a grouped
aggregate with partial (map-side) aggregation; segments are found with the
gaps-and-islands pattern, so no step collects a series anywhere.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridlens.operators import series
from gridlens.operators.series import choose_layout, split_positions, with_position

# Score models and the run-log flag column each one reads.
MODEL_FLAGS = (
    ("rf", "is_anom_rf"),
    ("lstm", "is_anom_lstm"),
    ("svm", "is_anom_svm"),
    ("xgb", "is_anom_xgb"),
    ("ens3of4", "ensemble_3of4"),
)


def ratio(num: Column, den: Column) -> Column:
    """``num / den`` as a double, 0.0 when the denominator is 0 or null."""
    return F.coalesce(F.try_divide(num.cast("double"), den.cast("double")), F.lit(0.0))


def confusion_cells(truth: Column, flag: Column) -> dict[str, Column]:
    """Aggregate expressions for tp, fp, tn and fn."""
    return {
        "tp": F.count_if((truth == 1) & (flag == 1)),
        "fp": F.count_if((truth == 0) & (flag == 1)),
        "tn": F.count_if((truth == 0) & (flag == 0)),
        "fn": F.count_if((truth == 1) & (flag == 0)),
    }


def confusion_rates(df: DataFrame, accuracy_denominator: Column | None = None) -> DataFrame:
    """Add precision, recall, F1, accuracy and false-positive rate to tp/fp/tn/fn columns.

    Accuracy divides by ``tp + fp + tn + fn`` unless another denominator (such
    as all rows) is given.  Zero denominators give 0.0.
    """
    tp, fp, tn, fn = (F.col(c) for c in ("tp", "fp", "tn", "fn"))
    cells = tp + fp + tn + fn
    precision = ratio(tp, tp + fp)
    recall = ratio(tp, tp + fn)
    out = df.withColumns({"precision": precision, "recall": recall})
    return out.withColumns(
        {
            "f1": ratio(2 * F.col("precision") * F.col("recall"), F.col("precision") + F.col("recall")),
            "accuracy": ratio(tp + tn, accuracy_denominator if accuracy_denominator is not None else cells),
            "fpr": ratio(fp, fp + tn),
        }
    )


def confusion_metrics(df: DataFrame, truth: str, flag: str, by: Sequence[str]) -> DataFrame:
    """tp, fp, tn, fn and their rates per group ``by``."""
    t, p = F.col(truth), F.col(flag)
    agg = df.groupBy(*by).agg(*[e.alias(n) for n, e in confusion_cells(t, p).items()])
    return confusion_rates(agg)


def score_summary(log: DataFrame, file: str = "file", truth: str = "gt_anomaly") -> DataFrame:
    """Per file and model: confusion counts, rates, sizes and label rates.

    Rows are first summed up per file and series, with the cells of all five
    models at once and partial aggregation before the shuffle.  Distinct streams
    and nodes are then counted over series, not rows, and the models unpivoted.
    ``rows`` counts every row of the file; ``accuracy`` is over all rows.
    ``run_id`` is the run id of the file's lowest line.
    """
    t = F.col(truth)
    aggs = [
        F.count(F.lit(1)).alias("rows"),
        F.sum(t).alias("__truths"),
        F.count(t).alias("__known"),
        F.min(F.when(F.col("line_no").isNotNull(), F.struct("line_no", "run_id"))).alias("__first"),
    ]
    for model, col in MODEL_FLAGS:
        p = F.col(col)
        for cell, expr in confusion_cells(t, p).items():
            aggs.append(expr.alias(f"{model}__{cell}"))
        aggs += [F.sum(p).alias(f"{model}__flags"), F.count(p).alias(f"{model}__judged")]
    series_rows = log.groupBy(file, "stream_id", "node_id").agg(*aggs)
    counts = [c for c in series_rows.columns if c not in (file, "stream_id", "node_id", "__first")]
    wide = series_rows.groupBy(file).agg(
        F.count_distinct("stream_id").alias("streams"), F.count_distinct("node_id").alias("nodes"),
        F.min("__first").alias("__first"), *[F.sum(c).alias(c) for c in counts],
    ).withColumns({"run_id": F.col("__first.run_id"), "gt_rate": F.try_divide("__truths", "__known")} | {
        f"{model}__pred_rate": F.try_divide(f"{model}__flags", f"{model}__judged") for model, _ in MODEL_FLAGS})
    per_model = [
        F.struct(
            F.lit(model).alias("model"),
            *[F.col(f"{model}__{c}").alias(c) for c in ("tp", "fp", "tn", "fn", "pred_rate")],
        )
        for model, _ in MODEL_FLAGS
    ]
    long = wide.select(
        "run_id", F.col(file).alias("file"), "rows", "streams", "nodes", "gt_rate",
        F.explode(F.array(*per_model)).alias("m"),
    ).select("run_id", "file", "m.model", "rows", "streams", "nodes", "m.tp", "m.fp", "m.tn", "m.fn",
             "gt_rate", "m.pred_rate")
    scored = confusion_rates(long, accuracy_denominator=F.col("rows"))
    return scored.select(
        "run_id", "file", "model", "rows", "streams", "nodes", "tp", "fp", "tn", "fn",
        "precision", "recall", "f1", "accuracy", "fpr", "gt_rate", "pred_rate",
    )


def detector_agreement(
    log: DataFrame, file: str = "file", models: Sequence[tuple[str, str]] = MODEL_FLAGS[:4]
) -> DataFrame:
    """Per file and pair of detectors: how often they raise the same flag.

    A detector raises a flag where its value is 1; any other value counts as
    not raised.  ``both``, ``only_a``, ``only_b`` and ``neither`` count the
    rows of each kind; ``agreement`` is ``(both + neither) / rows`` and
    ``kappa`` is Cohen's kappa, agreement beyond what the two flag rates give
    by chance, null when chance agreement is already 1.  All pairs come from
    one ``groupBy(file)`` with partial aggregation, then are unpivoted.
    """
    pairs = [(a, b) for i, a in enumerate(models) for b in models[i + 1:]]
    aggs = [F.count(F.lit(1)).alias("rows"), F.min_by("run_id", "line_no").alias("run_id")]
    for (name_a, col_a), (name_b, col_b) in pairs:
        a, b = F.col(col_a) == 1, F.col(col_b) == 1
        aggs += [
            F.count_if(a & b).alias(f"{name_a}__{name_b}__both"),
            F.count_if(a & ~b).alias(f"{name_a}__{name_b}__only_a"),
            F.count_if(~a & b).alias(f"{name_a}__{name_b}__only_b"),
        ]
    wide = log.groupBy(file).agg(*aggs)
    per_pair = [
        F.struct(
            F.lit(name_a).alias("model_a"),
            F.lit(name_b).alias("model_b"),
            *[F.col(f"{name_a}__{name_b}__{c}").alias(c) for c in ("both", "only_a", "only_b")],
        )
        for (name_a, _), (name_b, _) in pairs
    ]
    long = wide.select("run_id", F.col(file).alias("file"), "rows", F.explode(F.array(*per_pair)).alias("p")).select(
        "run_id", "file", "p.model_a", "p.model_b", "rows", "p.both", "p.only_a", "p.only_b"
    )
    n = F.col("rows").cast("double")
    rate_a = (F.col("both") + F.col("only_a")) / n
    rate_b = (F.col("both") + F.col("only_b")) / n
    chance = rate_a * rate_b + (F.lit(1.0) - rate_a) * (F.lit(1.0) - rate_b)
    out = long.withColumn("neither", F.col("rows") - F.col("both") - F.col("only_a") - F.col("only_b"))
    out = out.withColumns({"agreement": (F.col("both") + F.col("neither")) / n, "__chance": chance})
    kappa = F.when(F.col("__chance") < F.lit(1.0), (F.col("agreement") - F.col("__chance")) / (F.lit(1.0) - F.col("__chance")))
    return out.withColumn("kappa", kappa).select(
        "run_id", "file", "model_a", "model_b", "rows", "both", "only_a", "only_b", "neither", "agreement", "kappa"
    )


def rank_models(summary: DataFrame) -> DataFrame:
    """Rank score rows within each run by F1, recall, then precision (all descending)."""
    w = Window.partitionBy("run_id").orderBy(
        F.desc("f1"), F.desc("recall"), F.desc("precision"), F.asc("file"), F.asc("model")
    )
    return summary.withColumn("rank", F.row_number().over(w).cast("int")).select(
        "run_id", "file", "model", "rank", "f1", "recall", "precision"
    )


SEGMENT_KEYS = ("file", "stream_id", "node_id")


def _islands(
    log: DataFrame, keys: Sequence[str], order: Sequence[str], truth: str, time: str, layout: str = "plain"
) -> DataFrame:
    """Number the rows of each series and mark runs of truth 1.

    Rows with truth other than 0/1 neither open nor close a run: the last 0/1
    label is carried forward over them.  A run id is the running count of run
    starts, so rows of one run share ``(keys, __run)``.  ``layout`` is
    ``plain`` (one window per series) or ``split`` (:func:`_split_islands`).
    """
    rows = log.filter(F.col(time).isNotNull())
    if layout == "split":
        return _split_islands(rows, keys, order, truth)
    w = Window.partitionBy(*keys).orderBy(*order)
    t = F.col(truth)
    binary = F.when(t.isin(0, 1), t)
    return (
        rows.withColumn("pos", (F.row_number().over(w) - 1).cast("long"))
        .withColumn("__state", F.last(binary, ignorenulls=True).over(w.rowsBetween(Window.unboundedPreceding, 0)))
        .withColumn("__prev_state", F.lag("__state", 1).over(w))
        .withColumn(
            "__opens",
            ((F.col("__state") == 1) & (F.coalesce(F.col("__prev_state"), F.lit(0)) != 1)).cast("int"),
        )
        .withColumn("__run", F.sum("__opens").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    )


def _split_islands(rows: DataFrame, keys: Sequence[str], order: Sequence[str], truth: str) -> DataFrame:
    """Islands of long series, computed in position blocks with a carry table.

    Positions come from :func:`split_positions`.  Inside each block of
    ``series.POSITION_BLOCK_ROWS`` positions the carried label, the run starts
    and their running count are computed as if the block opened the series.
    A table with one row per (series, block) holds each block's first and
    last 0/1 label and its local starts; from it every block gets the label
    carried into it and the number of runs opened before it.  A block whose
    first 0/1 label is 1 while the label carried in is also 1 continues a run
    rather than opening one, which is the only correction the local values
    need.
    """
    t = F.col(truth)
    binary = F.when(t.isin(0, 1), t)
    positioned = split_positions(rows, None, keys, order, idx="pos")
    blocked = positioned.withColumns(
        {"__bin": binary, "__ib": F.floor(F.col("pos") / F.lit(series.POSITION_BLOCK_ROWS)).cast("long")}
    )
    w = Window.partitionBy(*keys, "__ib").orderBy("pos")
    upto = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    local = blocked.withColumn("__lstate", F.last("__bin", ignorenulls=True).over(upto))
    local = local.withColumn(
        "__lopens",
        ((F.col("__lstate") == 1) & (F.coalesce(F.lag("__lstate", 1).over(w), F.lit(0)) != 1)).cast("int"),
    ).withColumn("__lrun", F.coalesce(F.sum("__lopens").over(upto), F.lit(0)))
    labelled_pos = F.when(F.col("__bin").isNotNull(), F.col("pos"))
    blocks = local.groupBy(*keys, "__ib").agg(
        F.min_by("__bin", labelled_pos).alias("__first_bin"),
        F.max_by("__bin", labelled_pos).alias("__last_bin"),
        F.coalesce(F.sum("__lopens"), F.lit(0)).alias("__bopens"),
    )
    earlier = Window.partitionBy(*keys).orderBy("__ib").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.withColumn("__enter", F.last("__last_bin", ignorenulls=True).over(earlier))
    continues = (F.col("__enter") == 1) & (F.col("__first_bin") == 1)
    blocks = blocks.withColumn("__cont", F.when(continues, F.lit(1)).otherwise(F.lit(0)))
    blocks = blocks.withColumn(
        "__run_before", F.coalesce(F.sum(F.col("__bopens") - F.col("__cont")).over(earlier), F.lit(0))
    ).select(*keys, "__ib", "__enter", "__cont", "__run_before")
    joined = series.join_groups(local, blocks, [*keys, "__ib"])
    after_first_label = F.col("__lstate").isNotNull()
    return joined.withColumns(
        {
            "__state": F.coalesce(F.col("__lstate"), F.col("__enter")),
            "__run": F.col("__run_before") + F.col("__lrun") - F.when(after_first_label, F.col("__cont")).otherwise(0),
        }
    ).drop("__bin", "__ib", "__lstate", "__lopens", "__lrun", "__enter", "__cont", "__run_before")


def anomaly_segments(
    log: DataFrame,
    keys: Sequence[str] = SEGMENT_KEYS,
    order: Sequence[str] = ("reading_ts", "line_no"),
    truth: str = "gt_anomaly",
    time: str = "reading_ts",
    min_len: int = 3,
    flags: Sequence[tuple[str, str]] = (),
    layout: str = "auto",
) -> DataFrame:
    """Maximal runs of truth 1 per series, at least ``min_len`` rows long.

    Rows without a reading time are dropped first.  A run opens at a 1 and
    closes before the next 0, so rows with other labels inside or at the end
    of a run belong to it.  Runs are numbered ``seg_id`` from 1 after short
    runs are dropped.  Positions are 0-based and
    inclusive; the type is the first row's (``'unknown'`` when null).  For
    each ``(model, flag column)`` in ``flags`` the first flagged row inside the
    run is found in the same aggregate (as ``first_pos__model`` and
    ``first_ts__model``), which is how detection latency avoids a join.
    """
    chosen = choose_layout(log, keys, layout)
    rows = _islands(log, keys, order, truth, time, chosen)
    in_run = rows.filter(F.col("__state") == 1)
    pos = F.col("pos")
    aggs = [
        F.min(pos).alias("start_pos"),
        F.max(pos).alias("end_pos"),
        F.min_by(F.col(time), pos).alias("seg_start_ts"),
        F.max_by(F.col(time), pos).alias("seg_end_ts"),
        F.count(F.lit(1)).cast("long").alias("seg_len_samples"),
        F.min_by(F.coalesce(F.col("anomaly_type"), F.lit("unknown")), pos).alias("anomaly_type"),
    ]
    for model, flag in flags:
        hit = F.col(flag) == 1
        aggs.append(F.min(F.when(hit, pos)).alias(f"first_pos__{model}"))
        aggs.append(F.min_by(F.when(hit, F.col(time)), F.when(hit, pos)).alias(f"first_ts__{model}"))
    segs = in_run.groupBy(*keys, "__run").agg(*aggs).filter(F.col("seg_len_samples") >= min_len)
    # Segments of a series are numbered in the layout chosen for its rows; start positions
    # are dense, so a block of that many positions holds at most that many segments.
    numbered = with_position(segs, keys, ("start_pos",), "seg_id", chosen, width=float(series.POSITION_BLOCK_ROWS))
    return numbered.withColumn("seg_id", (F.col("seg_id") + 1).cast("int")).drop("__run")


def detection_latency(
    log: DataFrame,
    keys: Sequence[str] = SEGMENT_KEYS,
    order: Sequence[str] = ("reading_ts", "line_no"),
    truth: str = "gt_anomaly",
    time: str = "reading_ts",
    min_len: int = 3,
    models: Sequence[tuple[str, str]] = MODEL_FLAGS,
    layout: str = "auto",
) -> DataFrame:
    """Per segment and model: whether and how fast the model flagged it.

    The first flagged row inside the segment gives ``latency_samples`` (its
    position minus the start's) and ``latency_seconds``; a miss keeps its row
    with null latencies and ``detected = 0``.  Flags after the segment do not
    count.
    """
    segs = anomaly_segments(log, keys, order, truth, time, min_len, flags=models, layout=layout)
    per_model = [
        F.struct(
            F.lit(model).alias("model"),
            F.col(f"first_pos__{model}").alias("first_pos"),
            F.col(f"first_ts__{model}").alias("first_ts"),
        )
        for model, _ in models
    ]
    long = segs.select(
        *keys, "seg_id", "anomaly_type", "seg_len_samples", "seg_start_ts", "seg_end_ts", "start_pos",
        F.explode(F.array(*per_model)).alias("m"),
    )
    seconds = (F.unix_micros(F.col("m.first_ts")) - F.unix_micros(F.col("seg_start_ts"))).cast("double") / 1e6
    return long.select(
        *keys, "seg_id", "anomaly_type", "seg_len_samples", "seg_start_ts", "seg_end_ts",
        F.col("m.model").alias("model"),
        seconds.alias("latency_seconds"),
        (F.col("m.first_pos") - F.col("start_pos")).cast("long").alias("latency_samples"),
        F.col("m.first_pos").isNotNull().cast("int").alias("detected"),
    )


def alert_episodes(
    log: DataFrame,
    keys: Sequence[str] = SEGMENT_KEYS,
    order: Sequence[str] = ("reading_ts", "line_no"),
    flag: str = "ensemble_3of4",
    truth: str = "gt_anomaly",
    time: str = "reading_ts",
    min_len: int = 1,
    layout: str = "auto",
) -> DataFrame:
    """Maximal runs of a raised alert per series, and whether each one overlaps a true anomaly.

    Runs follow the same rules as :func:`anomaly_segments` with the alert flag
    as the label: rows without a reading time are dropped, a run opens at a 1
    and closes before the next 0, and other values neither open nor close
    one.  ``hits_truth`` is 1 when a row inside the episode has truth 1, and
    ``truth_offset_samples`` is that first row's distance from the episode
    start.  Scoring alerts as episodes rather than rows counts one long alert
    once, which is how an operator sees it.
    """
    eps = anomaly_segments(log, keys, order, flag, time, min_len, flags=(("truth", truth),), layout=layout)
    return eps.select(
        *keys,
        F.col("seg_id").alias("episode_id"),
        "start_pos",
        "end_pos",
        F.col("seg_start_ts").alias("start_ts"),
        F.col("seg_end_ts").alias("end_ts"),
        F.col("seg_len_samples").alias("length"),
        F.col("first_pos__truth").isNotNull().cast("int").alias("hits_truth"),
        (F.col("first_pos__truth") - F.col("start_pos")).cast("long").alias("truth_offset_samples"),
    )


def event_scores(
    log: DataFrame,
    keys: Sequence[str] = SEGMENT_KEYS,
    models: Sequence[tuple[str, str]] = MODEL_FLAGS,
    min_len: int = 3,
    layout: str = "auto",
) -> DataFrame:
    """Per file and model: detection scored by events rather than rows.

    ``segments`` and ``detected_segments`` come from :func:`detection_latency`
    (true runs of at least ``min_len`` rows, and those the model flagged
    inside); ``episodes`` and ``true_episodes`` from :func:`alert_episodes` on
    the model's own flag (its alert runs, and those overlapping a row with
    truth 1).  The log is stacked once by model so every model's episodes
    come from one window pass keyed by (series, model).  Every file of the
    log gets a row per model; zero denominators give 0.0.  ``keys`` must start
    with the file column.
    """
    file = keys[0]
    events = detection_latency(log, keys, min_len=min_len, models=models, layout=layout)
    recall = events.groupBy(file, "model").agg(
        F.count(F.lit(1)).alias("segments"), F.sum("detected").cast("long").alias("detected_segments")
    )
    per_model = F.explode(
        F.array(*[F.struct(F.lit(m).alias("model"), F.col(c).alias("__flag")) for m, c in models])
    ).alias("__m")
    passed = (*keys, "reading_ts", "line_no", "gt_anomaly", "anomaly_type")
    stacked = log.select(*passed, per_model).select(*passed, "__m.model", "__m.__flag")
    eps = alert_episodes(stacked, keys=(*keys, "model"), flag="__flag", layout=layout)
    precision = eps.groupBy(file, "model").agg(
        F.count(F.lit(1)).alias("episodes"), F.sum("hits_truth").cast("long").alias("true_episodes")
    )
    names = F.explode(F.array(*[F.lit(m) for m, _ in models])).alias("model")
    base = log.select(file).distinct().select(file, names)
    counts = ("segments", "detected_segments", "episodes", "true_episodes")
    out = base.join(recall, [file, "model"], "left").join(precision, [file, "model"], "left")
    out = out.withColumns({c: F.coalesce(F.col(c), F.lit(0)).cast("long") for c in counts})
    out = out.withColumns(
        {
            "event_recall": ratio(F.col("detected_segments"), F.col("segments")),
            "event_precision": ratio(F.col("true_episodes"), F.col("episodes")),
        }
    )
    f1 = ratio(F.lit(2.0) * F.col("event_precision") * F.col("event_recall"), F.col("event_precision") + F.col("event_recall"))
    return out.withColumn("event_f1", f1).select(
        file, "model", *counts, "event_recall", "event_precision", "event_f1"
    )


def latency_by_anomaly_type(events: DataFrame) -> DataFrame:
    """Per model and anomaly type: segments, detections, rate and mean delays of detections."""
    det = F.col("detected") == 1
    out = events.groupBy("model", "anomaly_type").agg(
        F.count(F.lit(1)).alias("segments"),
        F.sum(F.col("detected").cast("long")).alias("detected"),
        F.avg(F.when(det, F.col("latency_samples").cast("double"))).alias("mean_latency_samples"),
        F.avg(F.when(det, F.col("latency_seconds"))).alias("mean_latency_seconds"),
    )
    return out.select(
        "model", "anomaly_type", "segments", "detected",
        ratio(F.col("detected"), F.col("segments")).alias("detection_rate"),
        "mean_latency_samples", "mean_latency_seconds",
    )


def anomaly_distribution(df: DataFrame, column: str = "anomaly_type") -> DataFrame:
    """Rows per anomaly type (null as its own group), largest first, ties by type."""
    return (
        df.groupBy(column)
        .agg(F.count(F.lit(1)).alias("rows"))
        .orderBy(F.desc("rows"), F.asc_nulls_first(column))
    )
