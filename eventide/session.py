"""Where jobs keep their outputs, quarantines and streaming checkpoints.

Every job that writes (output tables, quarantines, checkpoints) writes below the
shared folder the cluster names in ``spark.checkpoint.dir``.  Each run takes a fresh
sub-folder, so no run ever has to delete anything.  Only a local session without that
setting gets a private temporary folder, which is what tests and single-machine runs use.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

_WORK_SUBDIR = "eventide"


def shared_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a local master without the setting, a new temporary folder is created and set
    as the checkpoint folder.  On a cluster without it, this raises: a machine-local
    folder would not be visible to the executors and would not survive their loss.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; set it to a folder shared by all executors"
        )
    local = tempfile.mkdtemp(prefix="eventide-")
    sc.setCheckpointDir(local)
    return sc.getCheckpointDir().rstrip("/")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` below the shared folder."""
    return f"{shared_dir(spark)}/{_WORK_SUBDIR}/{job}-{uuid.uuid4().hex[:12]}"


def write_table(df: DataFrame, path: str, mode: str = "overwrite") -> DataFrame:
    """Write ``df`` as Parquet and return the table read back (its lineage is cut)."""
    df.write.mode(mode).parquet(path)
    return df.sparkSession.read.parquet(path)
