"""Store intermediate results in a scratch directory shared across the cluster."""

from __future__ import annotations

import tempfile
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from stallbook.sources.layout import staging_writer


def get_scratch_root(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`.

    Only a local session may do without the setting: it gets a temporary folder.
    """
    sc = spark.sparkContext
    if (
        checkpoint_dir := spark.conf.get("spark.checkpoint.dir", None)
        or sc.getCheckpointDir()
    ):
        return checkpoint_dir.rstrip("/")
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="stallbook-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path under the shared scratch directory."""
    return f"{get_scratch_root(spark)}/stallbook/{purpose}-{uuid4().hex}"


def stash(rows: DataFrame) -> DataFrame:
    """Materialize a DataFrame as Parquet in the shared scratch directory and read it back.

    The result survives executor loss, has no upstream lineage, and has a known size, so Spark
    can plan downstream joins using actual sizes instead of estimates.
    """
    spark = rows.sparkSession
    scratch_path = new_scratch_path(spark, "stash")
    staging_writer(rows).parquet(scratch_path)
    return spark.read.schema(rows.schema).parquet(scratch_path)
