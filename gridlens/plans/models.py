"""Training, evaluation and model-backed detection jobs.

Fitted pipelines live in a model store under the session's checkpoint root
(the shared folder a cluster names in ``spark.checkpoint.dir``), keyed by the
data folder they were trained on, so a scoring job loads what a training job
saved.  Detection jobs fail on a model path that does not load.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.errors import AnalysisException
from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridlens.functions.coerce import nan_to_null
from gridlens.operators import detect
from gridlens.operators import features as feat
from gridlens.operators import inject
from gridlens.operators import train
from gridlens.operators.scoring import confusion_metrics
from gridlens.operators.sequence import SequenceWeights, fit_sequences, flag_sequences
from gridlens.operators.series import ordered_lag, with_position
from gridlens.plans.telemetry import telemetry
from gridlens.session import checkpoint_root
from gridlens.sources.run_logs import read_run_logs
from gridlens.sources.tables import LABELLED_READINGS, RUN_LOG, read_table

REPORT_COLUMNS = ("class", "precision", "recall", "f1", "support")


def model_path(spark: SparkSession, data_dir: str, name: str) -> str:
    """Where the model ``name`` trained on ``data_dir`` is stored."""
    key = hashlib.sha1(data_dir.rstrip("/").encode()).hexdigest()[:16]
    return os.path.join(checkpoint_root(spark), "models", key, name)


def load_model(path: str) -> PipelineModel:
    """Load a stored pipeline; a path that does not hold one fails with the path named."""
    try:
        return PipelineModel.load(path)
    except Exception as err:
        raise FileNotFoundError(f"no loadable model at {path}") from err


def _stored(spark: SparkSession, data_dir: str, name: str, fit) -> str:
    """The stored model's path, fitting and saving it first when nothing is stored there yet."""
    path = model_path(spark, data_dir, name)
    try:
        spark.read.text(os.path.join(path, "metadata"))
    except AnalysisException as err:
        # Any other failure may pass, so it must not replace a stored model.
        if err.getCondition() != "PATH_NOT_FOUND":
            raise
        fit().write().save(path)
    return path


# ----------------------------------------------------------------------------- labelled table


def labelled(spark: SparkSession, data_dir: str) -> DataFrame:
    """The labelled training table."""
    return read_table(spark, data_dir, LABELLED_READINGS)


def prepared(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labels as 0/1 with deviation features, rows with a missing input dropped."""
    return train.prepare_labels(labelled(spark, data_dir))


def prepare_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """The labelled table's 0/1 label and four deviation features."""
    return prepared(spark, data_dir).select("sample_id", "label", *detect.FOREST_FEATURES)


def split_table(spark: SparkSession, data_dir: str, test_size: float = 0.2, seed: int = 42) -> DataFrame:
    """Prepared rows with their seeded stratified ``split``."""
    return train.stratified_split(prepared(spark, data_dir), test_size, seed)


def stratified_split(spark: SparkSession, data_dir: str, test_size: float = 0.2, seed: int = 42) -> DataFrame:
    """Seeded train/test split keeping class proportions."""
    return split_table(spark, data_dir, test_size, seed).select("sample_id", "label", "split")


def class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-class weights from the training split, balanced and positive-ratio."""
    return train.class_weights(split_table(spark, data_dir).filter(F.col("split") == "train"))


def dataset_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Size, frequency range and class balance of the labelled table."""
    return train.dataset_profile(prepared(spark, data_dir))


def boosted_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled rows with deviation and trend features, ready for the boosted model.

    The rate of change is taken in ``sample_id`` order over all rows (a missing
    neighbour gives 0), then rows with a missing feature are dropped.
    """
    df = labelled(spark, data_dir).withColumn("label", train.label_from_text("hz_modified"))
    df = df.withColumns({f"deviation_from_ma{h}": F.col("hz_adj") - F.col(f"ma{h}") for h in feat.MEAN_HORIZONS})
    df = ordered_lag(df, "deviation_from_ma60", "sample_id", name="prev_dev60")
    df = df.withColumns(
        {
            "rate_of_change_60": F.coalesce(F.col("deviation_from_ma60") - F.col("prev_dev60"), F.lit(0.0)),
            "deviation_ratio_60_240": F.col("deviation_from_ma60") / (F.abs(F.col("deviation_from_ma240")) + F.lit(1e-8)),
        }
    ).drop("prev_dev60", "has_prev_dev60")
    return df.dropna(subset=list(detect.BOOSTED_FEATURES))


# ----------------------------------------------------------------------------- training


def _forest_split(spark: SparkSession, data_dir: str) -> DataFrame:
    return train.stratified_split(prepared(spark, data_dir))


def fit_forest(spark: SparkSession, data_dir: str) -> PipelineModel:
    """Fit the balanced forest on the training split."""
    return train.fit_forest(_forest_split(spark, data_dir).filter(F.col("split") == "train"))


def forest_model_path(spark: SparkSession, data_dir: str) -> str:
    """Path of the stored forest, trained first if needed."""
    return _stored(spark, data_dir, "forest", lambda: fit_forest(spark, data_dir))


def forest_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hold-out rows with the stored forest's predictions."""
    model = load_model(forest_model_path(spark, data_dir))
    return model.transform(_forest_split(spark, data_dir).filter(F.col("split") == "test"))


def importance_path(path: str) -> str:
    """Where a training job writes the feature importances of the model at ``path``."""
    return f"{path.rstrip('/')}-importance"


def _save_with_importance(model: PipelineModel, features: Sequence[str], path: str) -> None:
    spark = SparkSession.active()
    model.write().overwrite().save(path)
    train.feature_importance(model, features, spark).coalesce(1).write.mode("overwrite").parquet(importance_path(path))


def train_forest_detector(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """Train the forest, save it (to ``out_path`` when given) and report hold-out quality.

    The importance of every feature is written beside the model, at ``importance_path``.
    """
    path = out_path or model_path(spark, data_dir, "forest")
    _save_with_importance(fit_forest(spark, data_dir), detect.FOREST_FEATURES, path)
    held = load_model(path).transform(_forest_split(spark, data_dir).filter(F.col("split") == "test"))
    return train.classification_report(held).select(*REPORT_COLUMNS)


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full hold-out report of the forest, with the confusion matrix on every row."""
    return train.classification_report(forest_holdout(spark, data_dir))


def feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Importance of each deviation feature in the stored forest, highest first."""
    model = load_model(forest_model_path(spark, data_dir))
    return train.feature_importance(model, detect.FOREST_FEATURES, spark)


def _boosted_split(spark: SparkSession, data_dir: str) -> DataFrame:
    return train.stratified_split(boosted_table(spark, data_dir))


def fit_boosted(spark: SparkSession, data_dir: str) -> PipelineModel:
    """Fit the boosted trees on the training split."""
    # The split reads its rows several times, and their trend takes a shuffle.
    table = boosted_table(spark, data_dir).select("sample_id", "label", *detect.BOOSTED_FEATURES).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return train.fit_boosted(train.stratified_split(table).filter(F.col("split") == "train"))
    finally:
        table.unpersist()


def boosted_model_path(spark: SparkSession, data_dir: str) -> str:
    """Path of the stored boosted model, trained first if needed."""
    return _stored(spark, data_dir, "boosted", lambda: fit_boosted(spark, data_dir))


def train_boosted_detector(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the boosted model, save it with its feature importances and report hold-out quality."""
    path = model_path(spark, data_dir, "boosted")
    _save_with_importance(fit_boosted(spark, data_dir), detect.BOOSTED_FEATURES, path)
    held = load_model(path).transform(_boosted_split(spark, data_dir).filter(F.col("split") == "test"))
    return train.classification_report(held).select(*REPORT_COLUMNS)


def boosted_feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Importance of each input of the stored boosted model, highest first."""
    model = load_model(boosted_model_path(spark, data_dir))
    return train.feature_importance(model, detect.BOOSTED_FEATURES, spark)


def pulse_training_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Telemetry with injected pulses and horizon features of the adjusted signal, labelled."""
    df = inject.inject_pulse(with_position(telemetry(spark, data_dir)), "x", "idx")
    df = feat.horizon_features(df, "Hz_adjusted")
    return df.withColumn("label", F.col("gt_anomaly").cast("double"))


def svm_model_path(spark: SparkSession, data_dir: str) -> str:
    """Path of the stored linear SVM (fitted on pulse-labelled horizon features), trained first if needed."""
    return _stored(spark, data_dir, "svm", lambda: train.fit_svm(pulse_training_rows(spark, data_dir)))


def sequence_model_path(spark: SparkSession, data_dir: str, length: int = 240) -> str:
    """Path of the stored linear sequence model over 240-row windows, trained first if needed."""

    def fit():
        return fit_sequences(pulse_training_rows(spark, data_dir).withColumn("x", F.col("Hz_adjusted")), length)

    return _stored(spark, data_dir, f"sequence{length}", fit)


# ----------------------------------------------------------------------------- detection


def _features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Telemetry with horizon, deviation and trend features of ``x``."""
    return feat.trend_features(feat.deviation_features(feat.horizon_features(telemetry(spark, data_dir), "x"), "x"))


def detect_forest(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """``is_anom_rf`` from the saved forest on each reading's deviation features."""
    model = load_model(path or forest_model_path(spark, data_dir))
    return detect.detect_forest(_features(spark, data_dir), model).select("seq", "is_anom_rf")


def detect_boosted(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """``is_anom_xgb`` from the saved boosted model on deviation and trend features."""
    model = load_model(path or boosted_model_path(spark, data_dir))
    return detect.detect_boosted(_features(spark, data_dir), model).select("seq", "is_anom_xgb")


def detect_svm(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """``is_anom_svm`` from the saved linear model on scaled horizon features, never at night."""
    model = load_model(path or svm_model_path(spark, data_dir))
    return detect.detect_svm(_features(spark, data_dir), model, gate="x").select("seq", "is_anom_svm")


def detect_sequence(spark: SparkSession, data_dir: str, path: str | None = None, length: int = 240) -> DataFrame:
    """``is_anom_lstm`` from the saved sequence model over each device's last ``length`` feature vectors."""
    model = SequenceWeights.of(load_model(path or sequence_model_path(spark, data_dir, length)))
    rows = feat.horizon_features(telemetry(spark, data_dir), "x").select("seq", "ts", "node_id", *feat.SEQUENCE_FEATURES)
    return flag_sequences(rows, model).select("seq", "is_anom_lstm")


def detect_with_saved_models(
    spark: SparkSession,
    data_dir: str,
    forest: str | None = None,
    boosted: str | None = None,
    svm: str | None = None,
    sequence: str | None = None,
) -> DataFrame:
    """Forest, boosted and linear flags plus the vote, 3-of-4 ensemble and severity per reading.

    The sequence flag is 0 unless the path of a ``sequence`` model is given.
    """
    df = _features(spark, data_dir)
    df = detect.detect_forest(df, load_model(forest or forest_model_path(spark, data_dir)))
    df = detect.detect_boosted(df, load_model(boosted or boosted_model_path(spark, data_dir)))
    df = detect.detect_svm(df, load_model(svm or svm_model_path(spark, data_dir)), gate="x")
    if sequence is None:
        df = df.withColumn("is_anom_lstm", F.lit(0))
    else:
        df = flag_sequences(df, SequenceWeights.of(load_model(sequence)))
        df = df.withColumn("is_anom_lstm", F.when(F.col("x").isNotNull(), F.col("is_anom_lstm")).otherwise(0))
    return detect.ensemble_vote(df).select(
        "seq", "node_id", "is_anom_rf", "is_anom_xgb", "is_anom_svm", "is_anom_lstm", "vote_sum", "ensemble_3of4", "severity"
    )


def evaluate_saved_model_on_run_logs(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Score the saved forest's flags against injected truth per run-log file.

    Features come from each file's series (file, stream, node) of the adjusted
    signal in line order.
    """
    log = read_run_logs(read_table(spark, data_dir, RUN_LOG))
    keys, order = ("file", "stream_id", "node_id"), ("line_no",)
    log = log.withColumn("x", nan_to_null(F.col("hz_adjusted")))
    log = feat.deviation_features(feat.horizon_features(log, "x", keys=keys, order=order), "x")
    model = load_model(path or forest_model_path(spark, data_dir))
    flagged = detect.detect_forest(log, model)
    out = confusion_metrics(flagged, "gt_anomaly", "is_anom_rf", ["file"])
    return out.select("file", "tp", "fp", "tn", "fn", "precision", "recall", "f1")
