"""Where jobs keep durable intermediate data.

Stage tables, streaming checkpoints and model iterations go below the folder the
cluster names in ``spark.checkpoint.dir``: a shared file system that survives
the loss of executors. Only a local-mode session with no such setting gets a
fresh temporary folder, so that tests and single-machine runs work unchanged.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared durable folder of this session, set up as Spark's checkpoint dir."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        # Spark appends a per-application folder; keep our data beside it.
        return current.rsplit("/", 1)[0]
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    if sc.master.startswith("local"):
        local = tempfile.mkdtemp(prefix="zonefare-ckpt-")
        sc.setCheckpointDir(local)
        return local
    raise RuntimeError(
        "spark.checkpoint.dir is not set: configure a shared folder (for example "
        "on HDFS or object storage) so jobs can checkpoint and store stage tables"
    )


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make sure ``DataFrame.checkpoint()`` has a reliable target."""
    checkpoint_root(spark)


def fresh_run_dir(spark: SparkSession, label: str) -> str:
    """A new, unique folder below the checkpoint root for one run of a job."""
    return f"{checkpoint_root(spark)}/zonefare/{label}-{uuid.uuid4().hex[:12]}"


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` below the session's checkpoint folder and read it back.

    Later steps start from the files, so a lost executor costs its own tasks only.
    """
    spark = df.sparkSession
    path = fresh_run_dir(spark, label)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
