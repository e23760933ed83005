"""Session-level helpers: table loading, shared work folders, size checks."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Largest number of rows a lookup side may hold before we stop broadcasting it
# and let Spark shuffle both sides on the join key instead.
BROADCAST_MAX_ROWS = 2_000_000


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one Parquet table `<tables_dir>/<name>.parquet`."""
    return spark.read.parquet(os.path.join(tables_dir, f"{name}.parquet"))


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for checkpoints and intermediate tables.

    It is `spark.checkpoint.dir` (or the context's checkpoint folder). Only a
    local-mode session without one gets a fresh temporary folder, so that
    tests run anywhere; a cluster session must name a shared folder.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
        root = tempfile.mkdtemp(prefix="ferrodata-")
        spark.sparkContext.setCheckpointDir(root)
    return root


def work_path(spark: SparkSession, name: str) -> str:
    """A new, unused folder below the shared folder, for one run of one job."""
    return os.path.join(shared_dir(spark), "ferrodata", f"{name}-{uuid.uuid4().hex}")


def fits_broadcast(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> bool:
    """True when `df` has at most `max_rows` rows; reads at most max_rows + 1."""
    return df.limit(max_rows + 1).count() <= max_rows


def maybe_broadcast(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Hint a broadcast only for a side whose row count is checked to be small."""
    return F.broadcast(df) if fits_broadcast(df, max_rows) else df


def write_and_read(df: DataFrame, path: str, fmt: str = "parquet", sort_by=None,
                   partition_by=None) -> DataFrame:
    """Store `df` at `path` (overwrite) and return the stored copy.

    Reading the stored copy back cuts the lineage: a lost executor later
    re-reads files instead of recomputing the whole plan.
    """
    spark = df.sparkSession
    writer_df = df.sortWithinPartitions(*sort_by) if sort_by else df
    writer = writer_df.write.mode("overwrite").format(fmt)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)
    return spark.read.format(fmt).load(path)
