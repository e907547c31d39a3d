"""Session-level helpers: shared work folders, lineage cuts and checked broadcasts."""

from __future__ import annotations

import hashlib
import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder (``spark.checkpoint.dir``).

    Jobs that write intermediate tables or streaming state put them here, since
    a machine-local folder would vanish with the executor that wrote it.
    """
    sc = spark.sparkContext
    d = sc.getCheckpointDir()
    if d:
        return d
    d = spark.conf.get("spark.checkpoint.dir", None)
    if not d:
        raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
    sc.setCheckpointDir(d)
    return sc.getCheckpointDir()


def new_work_path(spark: SparkSession, label: str) -> str:
    """A fresh, unique path under the shared folder for one run's output."""
    return os.path.join(shared_dir(spark), f"{label}-{uuid.uuid4().hex}")


def lasting_path(spark: SparkSession, label: str, data_dir: str) -> str:
    """A path under the shared folder that stays the same for a job and its input folder.

    A later session finds it again where ``spark.checkpoint.dir`` is set.
    """
    folder = spark.conf.get("spark.checkpoint.dir", None) or shared_dir(spark)
    return os.path.join(folder, f"{label}-{hashlib.sha256(data_dir.encode()).hexdigest()[:16]}")


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared folder and drop its lineage.

    Used before a DataFrame feeds iterative fits, so a lost executor re-reads
    the table instead of replaying the joins that built it.  The rows are written
    as Parquet: a checkpoint computes them twice and stores them whole and uncompressed.
    """
    return written(df, "rows")


SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def written(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` once as Parquet in the shared folder and read it from there.

    Unlike a checkpoint it is computed once, and later readers prune columns and
    see its size. Nothing runs the plan again, so its shuffle files go once the table is there.
    """
    spark = df.sparkSession
    path = new_work_path(spark, label)
    before = spark.conf.get(SHUFFLE_CLEANUP, None)
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(SHUFFLE_CLEANUP, before) if before else spark.conf.unset(SHUFFLE_CLEANUP)
    return spark.read.schema(df.schema).parquet(path)


BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"


def bound_batches(spark: SparkSession, size: str = "2m") -> None:
    """Let Spark hand Python tasks at most so many bytes of rows at once, or one longer row.

    Without it a batch has up to 10,000 rows, however long their texts are. A bound that the
    session sets itself stays.
    """
    if spark.conf.get(BATCH_BYTES, None) is None:
        spark.conf.set(BATCH_BYTES, size)


METHOD_BYTES = "spark.sql.codegen.hugeMethodLimit"


def bound_methods(spark: SparkSession) -> None:
    """Let Spark cut the code of long expressions, such as a model's score, into several methods.

    The JVM never compiles a method of more than 8000 bytes, so one long method runs many times
    slower. A limit that the session sets itself stays.
    """
    if spark.conf.get(METHOD_BYTES, None) is None:
        spark.conf.set(METHOD_BYTES, 8000)


def small_table(df: DataFrame, max_rows: int, what: str) -> list:
    """Collect a lookup table to the driver after checking its size.

    Raises instead of collecting when the table has more than ``max_rows`` rows.
    """
    rows = df.limit(max_rows + 1).collect()
    if len(rows) > max_rows:
        raise ValueError(f"{what} has more than {max_rows} rows; it is not a lookup table")
    return rows


def broadcast_if_small(df: DataFrame, max_rows: int = 1_000_000) -> DataFrame:
    """Broadcast ``df`` only when it is proven to hold at most ``max_rows`` rows.

    Larger tables are returned unchanged, so the join falls back to a shuffle.
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


def spread(df: DataFrame) -> DataFrame:
    """Round-robin ``df`` over the cluster's cores when it scans as fewer partitions.

    A table stored as one Parquet row group scans as one task, which leaves
    CPU-heavy row work such as text cleaning on a single core.  Inputs already
    split at least as many ways as there are cores are returned unchanged, so
    large tables pay no extra shuffle.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= cores:
        return df
    return df.repartition(cores)
