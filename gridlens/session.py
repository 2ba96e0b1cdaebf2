"""Session helpers.

Jobs never create a session themselves; they take the caller's.  This module
offers a sensible local session for scripts and tests, and a way to find the
shared scratch folder a cluster names in ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every gridlens job relies on: UTC wall clock for all timestamp
# arithmetic, and adaptive execution so shuffle partitions and skewed joins are
# re-planned at run time.
REQUIRED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Let last-n-per-series (up to 10,000 rows, e.g. a 2,400-message history) cut each
    # series to n rows per partition before the shuffle.
    "spark.sql.optimizer.windowGroupLimitThreshold": "10000",
}


def local_session(
    app_name: str = "gridlens",
    cores: int | str = "*",
    shuffle_partitions: int = 8,
    checkpoint_dir: str | None = None,
) -> SparkSession:
    """A local session for scripts and tests, with the UI off."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "8g")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
    )
    for key, value in REQUIRED_CONF.items():
        builder = builder.config(key, value)
    if checkpoint_dir is not None:
        builder = builder.config("spark.checkpoint.dir", checkpoint_dir)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    configure(spark)
    if checkpoint_dir is not None and not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(checkpoint_dir)
    return spark


def configure(spark: SparkSession) -> SparkSession:
    """Apply the runtime settings gridlens jobs assume to an existing session."""
    for key, value in REQUIRED_CONF.items():
        spark.conf.set(key, value)
    return spark


_ROOTS: dict[int, str] = {}


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    When the session has none (a laptop or a test), a fresh local folder is
    made and registered, so later calls in the same session agree.
    """
    sc = spark.sparkContext
    root = sc.getConf().get("spark.checkpoint.dir", None) or _ROOTS.get(id(sc))
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder that all machines share")
        existing = sc.getCheckpointDir()
        root = os.path.dirname(existing.rstrip("/")) if existing else tempfile.mkdtemp(prefix="gridlens-ckpt-")
        _ROOTS[id(sc)] = root
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unique folder path under the checkpoint root for one job run."""
    return os.path.join(checkpoint_root(spark), f"{name}-{uuid.uuid4().hex[:12]}")


_SHIPPED: dict[int, str] = {}


def ship_package(spark: SparkSession) -> str:
    """Make the ``gridlens`` package importable in Python workers (the ``--py-files`` step).

    Jobs with pandas functions run gridlens code in Python worker processes;
    the package is zipped once per driver process and added to the context,
    which distributes it to every executor.
    """
    sc = spark.sparkContext
    key = id(sc)
    if key in _SHIPPED:
        return _SHIPPED[key]
    import shutil

    package_dir = os.path.dirname(os.path.abspath(__file__))
    target = os.path.join(tempfile.mkdtemp(prefix="gridlens-pkg-"), "gridlens")
    archive = shutil.make_archive(target, "zip", root_dir=os.path.dirname(package_dir), base_dir="gridlens")
    sc.addPyFile(archive)
    _SHIPPED[key] = archive
    return archive
