"""Checkpoint intermediate results to the cluster's shared directory so they survive executor loss."""

import os
import uuid
from posixpath import normpath
from typing import Any
from urllib.parse import urlsplit

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import count

from trackflow.sources.filesystem import remove_created_folder

CHECKPOINT_DIR_CONFIG_KEY = "spark.checkpoint.dir"
WORK_DIR_ENV_VAR = "TRACKFLOW_WORK_DIR"


def get_shared_dir(spark: SparkSession) -> str:
    """This application's folder under ``spark.checkpoint.dir``.

    Only a local session may leave that unset. It then works under ``TRACKFLOW_WORK_DIR``, or else in its warehouse.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_DIR_CONFIG_KEY, None)
    current_dir = sc.getCheckpointDir()
    if configured_dir and not (
        current_dir and normpath(urlsplit(configured_dir).path) in current_dir
    ):
        sc.setCheckpointDir(configured_dir)
    elif current_dir is None:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"Set {CHECKPOINT_DIR_CONFIG_KEY} to a folder that every executor can reach"
            )
        warehouse_dir = spark.conf.get("spark.sql.warehouse.dir")
        sc.setCheckpointDir(
            os.environ.get(WORK_DIR_ENV_VAR, f"{warehouse_dir}/trackflow-work")
        )
    return sc.getCheckpointDir()


def get_unique_run_dir(spark: SparkSession, prefix: str) -> str:
    """Return a unique path for this run under the shared directory."""
    return f"{get_shared_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame, truncating its lineage so it can be reused without recomputation."""
    get_shared_dir(df.sparkSession)
    return df.checkpoint()


def materialize_with_aggregates(
    df: DataFrame, **aggregates: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Like :func:`materialize`, but also compute global aggregates in the same pass."""
    observation = Observation()
    materialized_df = materialize(
        df.observe(
            observation, *(column.alias(name) for name, column in aggregates.items())
        )
    )
    return materialized_df, observation.get


def materialize_with_count(df: DataFrame) -> tuple[DataFrame, int]:
    """Like :func:`materialize`, but also count the rows in the same pass."""
    materialized_df, metrics = materialize_with_aggregates(df, rows_stored=count("*"))
    return materialized_df, metrics["rows_stored"]


def release_materialized(df: DataFrame) -> None:
    """Delete the checkpoint files written by :func:`materialize`. The DataFrame must not be read afterwards.

    Spark keeps the files until at least the session's next garbage collection, which is too late for iterative jobs.
    """
    remove_created_folder(
        df.sparkSession,
        df._jdf.queryExecution().logical().rdd().getCheckpointFile().get(),
    )
