"""Session settings and the shared folder used for checkpoints and job output."""

from __future__ import annotations

import shutil
import tempfile
import uuid
from functools import cache
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

# Above this many rows a lookup table is joined by shuffle instead of broadcast.
BROADCAST_MAX_ROWS = 2_000_000


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app: str = "pricewell") -> SparkSession:
    """A session with the settings the jobs assume (UTC, adaptive execution)."""
    return (
        SparkSession.builder.master(master)
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .getOrCreate()
    )


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in spark.checkpoint.dir.

    Only when the session names none (a local run) is a private folder made and
    set, so checkpoints and scratch tables never land on one machine's disk on a
    cluster.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rsplit("/", 1)[0] if _is_spark_subdir(current) else current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if sc.master != "local" and not sc.master.startswith("local["):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        configured = tempfile.mkdtemp(prefix="pricewell-checkpoints-")
    sc.setCheckpointDir(configured)
    return configured


def _is_spark_subdir(path: str) -> bool:
    # setCheckpointDir appends a random UUID folder to the configured path.
    tail = path.rstrip("/").rsplit("/", 1)[-1]
    try:
        uuid.UUID(tail)
        return True
    except ValueError:
        return False


def scratch_folder(spark: SparkSession, label: str) -> str:
    """A new, unique folder path under the shared checkpoint folder."""
    root = checkpoint_root(spark).rstrip("/")
    return f"{root}/pricewell-{label}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame) -> DataFrame:
    """Write a frame to the reliable checkpoint folder and cut its lineage.

    Used for results read more than once, such as a load batch, so every
    reader sees the same rows even after an executor is lost.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Broadcast-hint a materialised lookup table when its row count is small.

    The count is taken on the frame as given, so callers pass tables that are
    already stored or checkpointed. Above the bound the join stays a shuffle
    join, and adaptive execution splits skewed keys.
    """
    from pyspark.sql import functions as F

    return F.broadcast(df) if df.count() <= max_rows else df


def stage(df: DataFrame, label: str) -> DataFrame:
    """Write a frame as a Parquet table in the shared checkpoint folder and read it back.

    For a large intermediate read several times (a load batch): the table is
    columnar and compressed, later passes read only the columns they need and
    in as many splits as it has files, and the lineage is cut so a lost
    executor never recomputes the cleaning.
    """
    path = scratch_folder(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def ship_package(spark: SparkSession) -> None:
    """Let Python workers import this package, wherever they run, without installing it there."""
    _ship_once(spark.sparkContext.applicationId)


@cache
def _ship_once(application_id: str) -> None:
    package = Path(__file__).parent
    target = Path(tempfile.mkdtemp(prefix="pricewell-package-")) / package.name
    archive = shutil.make_archive(str(target), "zip", package.parent, package.name)
    SparkSession.active().sparkContext.addPyFile(archive)
