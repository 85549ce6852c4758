"""Batch jobs and queries, composed from the operators.

A job is a ``run_*`` function that takes input and output paths. A query takes a session and a directory of input
tables and returns its result; if it is backed by a job, the job writes to a new subdirectory of the shared workspace.
Each ``*_sql`` module reimplements the corresponding queries in DuckDB SQL, as an independent check.
"""

import logging
from typing import Any, NamedTuple

from pyspark.sql import DataFrame

log = logging.getLogger(__name__)


class JobResult(NamedTuple):
    """A job's main output and its summary metrics."""

    table: DataFrame
    figures: dict[str, Any]


def finish_job(job_name: str, table: DataFrame, **metrics: Any) -> JobResult:
    """Log a job's summary metrics and return its result."""
    log.info("Finished %s: %s", job_name, metrics)
    return JobResult(table, metrics)
