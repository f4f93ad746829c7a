"""Where jobs write, and how they cut lineage.

Outputs go under a shared folder. It is taken from the session setting
`costbook.output.dir`, else a `costbook-output` folder inside the folder the
cluster names in `spark.checkpoint.dir`. Neither is ever a machine-local
temporary folder chosen here: on a cluster both must name shared storage.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

OUTPUT_SETTING = "costbook.output.dir"


def checkpoint_dir(spark: SparkSession) -> str | None:
    conf_dir = spark.conf.get("spark.checkpoint.dir", None)
    if conf_dir:
        return conf_dir
    return spark.sparkContext.getCheckpointDir()


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder; `spark.checkpoint.dir` must name shared storage."""
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    conf_dir = spark.conf.get("spark.checkpoint.dir", None)
    if not conf_dir:
        raise RuntimeError("Set spark.checkpoint.dir to a shared folder before running costbook jobs.")
    spark.sparkContext.setCheckpointDir(conf_dir)
    return spark.sparkContext.getCheckpointDir()


def output_root(spark: SparkSession) -> str:
    configured = spark.conf.get(OUTPUT_SETTING, None)
    if configured:
        return configured.rstrip("/")
    base = checkpoint_dir(spark)
    if not base:
        raise RuntimeError(f"Set {OUTPUT_SETTING} or spark.checkpoint.dir to a shared folder for job outputs.")
    return f"{base.rstrip('/')}/costbook-output"


def new_output_dir(spark: SparkSession, job: str, out_dir: str | None = None) -> str:
    """`out_dir` if given, else a fresh folder for this run of `job` under the output root."""
    if out_dir:
        return out_dir.rstrip("/")
    return f"{output_root(spark)}/{job}/{uuid.uuid4().hex}"


def materialize(df: DataFrame, path: str) -> DataFrame:
    """Writes `df` as Parquet and returns it read back: computed once, lineage cut, safe to reuse."""
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)


def cut_lineage(df: DataFrame) -> DataFrame:
    """Writes `df` as Parquet under the shared checkpoint folder and reads it back.

    Like a reliable checkpoint it survives executor loss and cuts the lineage;
    unlike one, the written files carry real size statistics, so later joins
    are planned from actual sizes (and may be broadcast when small).
    """
    base = ensure_checkpoint_dir(df.sparkSession)
    path = f"{base.rstrip('/')}/costbook-stash/{uuid.uuid4().hex}"
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)
