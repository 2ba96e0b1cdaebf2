"""Detectors and the ensemble vote.

A detector is any ``DataFrame -> DataFrame`` function that adds a 0/1 flag
column.  The threshold rule is a plain column predicate; the model-backed
detectors apply fitted Spark ML pipelines (distributed ``transform``) and fall
back to the threshold rule only when no model is given.  The sequence
detector scores fixed-length windows with a caller-supplied batch predictor
through an Arrow-batched pandas UDF.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np
import pandas as pd
from pyspark.ml import PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gridlens.functions.coerce import nan_to_null

FLAG_COLUMNS = ("is_anom_rf", "is_anom_lstm", "is_anom_svm", "is_anom_xgb")
FOREST_FEATURES = ("deviation_from_ma60", "deviation_from_ma120", "deviation_from_ma180", "deviation_from_ma240")
BOOSTED_FEATURES = FOREST_FEATURES + ("rate_of_change_60", "deviation_ratio_60_240")
SVM_FEATURES = ("ma60", "ma120", "ma180", "ma240", "ms60", "ms120")


def threshold_flag(signal: Column | str, mean: Column | str, threshold: float = 0.005) -> Column:
    """1 where ``abs(signal - mean) > threshold`` strictly, else 0; nulls and NaN give 0."""
    x = nan_to_null(F.col(signal) if isinstance(signal, str) else signal)
    m = nan_to_null(F.col(mean) if isinstance(mean, str) else mean)
    return F.when(F.abs(x - m) > F.lit(float(threshold)), F.lit(1)).otherwise(F.lit(0)).cast("int")


def detect_threshold(
    df: DataFrame, signal: str = "x", mean: str = "ma60", threshold: float = 0.005, out: str = "is_anom"
) -> DataFrame:
    """Flag rows whose signal departs from its trailing mean by more than ``threshold``."""
    return df.withColumn(out, threshold_flag(signal, mean, threshold))


def _model_flag(
    df: DataFrame,
    model: PipelineModel,
    features: Sequence[str],
    out: str,
    guard: Column | None = None,
) -> DataFrame:
    """Run a fitted pipeline and keep its prediction as a 0/1 int flag.

    Rows with a null feature are not scored (they get 0), as are rows where
    ``guard`` is false.  Only the pipeline's own output columns are dropped.
    """
    ok = F.lit(True)
    for f in features:
        ok = ok & F.col(f).isNotNull()
    if guard is not None:
        ok = ok & guard
    saved = {f"__orig_{f}": F.col(f) for f in features}
    marked = df.withColumn("__scored", ok).withColumns(saved).fillna(0.0, subset=list(features))
    before = set(marked.columns)
    scored = model.transform(marked)
    added = [c for c in scored.columns if c not in before]
    flag = F.when(F.col("__scored"), F.col("prediction").cast("int")).otherwise(F.lit(0)).cast("int")
    result = scored.withColumn(out, flag).drop(*[c for c in added if c != out])
    # Put back the original (possibly null) feature values.
    result = result.withColumns({f: F.col(f"__orig_{f}") for f in features})
    return result.drop("__scored", *saved)


def detect_forest(
    df: DataFrame, model: PipelineModel | None = None, signal: str = "x", threshold: float = 0.005
) -> DataFrame:
    """``is_anom_rf`` from the four deviation features; the threshold rule without a model."""
    if model is None:
        return df.withColumn("is_anom_rf", threshold_flag(signal, "ma60", threshold))
    return _model_flag(df, model, FOREST_FEATURES, "is_anom_rf", nan_to_null(F.col(signal)).isNotNull())


def detect_boosted(
    df: DataFrame, model: PipelineModel | None = None, signal: str = "x", threshold: float = 0.005
) -> DataFrame:
    """``is_anom_xgb`` from deviation and trend features; the threshold rule without a model."""
    if model is None:
        return df.withColumn("is_anom_xgb", threshold_flag(signal, "ma60", threshold))
    return _model_flag(df, model, BOOSTED_FEATURES, "is_anom_xgb", nan_to_null(F.col(signal)).isNotNull())


def detect_svm(df: DataFrame, model: PipelineModel | None, gate: str = "x") -> DataFrame:
    """``is_anom_svm`` from the six scaled horizon features, 0 where the gate signal is exactly 0.

    The gate reads the signal the caller names: at night a solar inverter
    reports 0 Hz, and no linear model should flag that.  A model is required.
    """
    if model is None:
        raise ValueError("detect_svm needs a fitted linear model; none was given")
    g = nan_to_null(F.col(gate))
    return _model_flag(df, model, SVM_FEATURES, "is_anom_svm", g.isNotNull() & (g != F.lit(0.0)))


def detect_sequence(
    df: DataFrame,
    predictor_factory: Callable[[], Callable[[np.ndarray], np.ndarray]] | None,
    window: str = "window",
    length: int = 240,
    width: int = 7,
    mean: Sequence[float] | None = None,
    scale: Sequence[float] | None = None,
    cutoff: float = 0.5,
    out: str = "is_anom_lstm",
) -> DataFrame:
    """``is_anom_lstm`` from a sequence model scoring each full window.

    ``predictor_factory`` is called once per Python worker and returns a
    function from a ``(batch, length, width)`` array to one score per window;
    scores above ``cutoff`` are flagged.  Features are standardized with
    ``mean`` and ``scale`` first.  Rows whose window is not full get 0.
    """
    if predictor_factory is None:
        raise ValueError("detect_sequence needs a predictor; none was given")
    mu = np.zeros(width) if mean is None else np.asarray(mean, dtype="float64")
    sd = np.ones(width) if scale is None else np.asarray(scale, dtype="float64")
    state: dict[str, Callable] = {}

    @F.pandas_udf(T.DoubleType())
    def score(windows: pd.Series) -> pd.Series:
        if "predict" not in state:
            state["predict"] = predictor_factory()
        out_scores = np.full(len(windows), np.nan)
        full = windows.map(lambda w: w is not None and len(w) == length * width).to_numpy(dtype=bool)
        if full.any():
            batch = np.stack([np.asarray(w, dtype="float64") for w in windows[full]]).reshape(-1, length, width)
            batch = np.nan_to_num((batch - mu) / np.where(sd == 0, 1.0, sd))
            out_scores[full] = np.asarray(state["predict"](batch), dtype="float64").reshape(-1)
        return pd.Series(out_scores)

    s = score(F.col(window))
    return df.withColumn(out, F.when(s > F.lit(float(cutoff)), F.lit(1)).otherwise(F.lit(0)).cast("int"))


def severity(votes: Column) -> Column:
    """``'alert'`` for 3 or more votes, ``'warning'`` for exactly 2, else ``'ok'``."""
    return F.when(votes >= 3, F.lit("alert")).when(votes == 2, F.lit("warning")).otherwise(F.lit("ok"))


def ensemble_vote(df: DataFrame, flags: Sequence[str] = FLAG_COLUMNS, quorum: int = 3) -> DataFrame:
    """``vote_sum`` of the flags (missing as 0), ``ensemble_3of4`` and ``severity``."""
    total = F.lit(0)
    for f in flags:
        total = total + (F.coalesce(F.col(f).cast("int"), F.lit(0)) if f in df.columns else F.lit(0))
    votes = total.cast("int")
    return df.withColumns(
        {
            "vote_sum": votes,
            "ensemble_3of4": F.when(votes >= F.lit(quorum), F.lit(1)).otherwise(F.lit(0)).cast("int"),
            "severity": severity(votes),
        }
    )
