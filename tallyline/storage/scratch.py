"""Intermediate results in the shared folder named by ``spark.checkpoint.dir``."""

import atexit
import shutil
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

from tallyline.session import is_local

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def get_scratch_dir(spark: SparkSession) -> str:
    """Return the scratch directory shared by all executors.

    Only a local session falls back to a temporary directory, which is deleted on process exit.
    """
    sc = spark.sparkContext
    checkpoint_dir = sc.getCheckpointDir()
    scratch_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or checkpoint_dir
    if scratch_dir is None:
        if not is_local(spark):
            raise RuntimeError(
                f"Set {CHECKPOINT_DIR_KEY} to a folder all executors share."
            )
        scratch_dir = tempfile.mkdtemp(prefix="tallyline-")
        atexit.register(shutil.rmtree, scratch_dir, ignore_errors=True)
    if checkpoint_dir is None:
        sc.setCheckpointDir(scratch_dir)
    return scratch_dir.rstrip("/")


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique path in the scratch directory."""
    return f"{get_scratch_dir(spark)}/tallyline-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Checkpoint a DataFrame so it can be reused without recomputing and survives executor loss."""
    get_scratch_dir(df.sparkSession)
    # Re-alias the columns so the result can be joined back to its source without ambiguity.
    return df.toDF(*df.columns).checkpoint()
