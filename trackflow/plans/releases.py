"""Canary rollouts, rollback detection and traffic share reporting."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, isnotnull

from trackflow.operators import traffic
from trackflow.operators.traffic import CANARY_PERCENT
from trackflow.plans import JobResult, finish_job
from trackflow.sources.datasets import write_and_reload, read_dataset
from trackflow.sources.filesystem import add_timestamp_suffix
from trackflow.sources.keyed_table import KeyedTable
from trackflow.sources.request_log import read_requests
from trackflow.sources.schemas import TABLE_SCHEMAS, TRAFFIC_SPLIT_SCHEMA
from trackflow.sources.tables import load_table, get_table_path
from trackflow.sources.workspace import materialize_with_aggregates, get_unique_run_dir

SPLIT_TABLE_SCHEMA = f"model_name string, traffic_split {TRAFFIC_SPLIT_SCHEMA}, previous_split {TRAFFIC_SPLIT_SCHEMA}, split_release_id bigint"
ROLLBACK_ALERT_SCHEMA = (
    "release_id bigint, model_name string, model_version string, released_at timestamp, declared_pct bigint,"
    " release_pct bigint, split_broken boolean, rolled_back boolean"
)


def get_traffic_split_table(spark: SparkSession, output_folder: str) -> KeyedTable:
    """Return the table of each model's active split, previous split and last seen declared split's release ID."""
    return KeyedTable(
        spark, f"{output_folder}/traffic_splits", SPLIT_TABLE_SCHEMA, ["model_name"]
    )


def run_canary_rollout(
    spark: SparkSession,
    releases_path: str,
    requests_path: str,
    output_folder: str,
    percent: int = CANARY_PERCENT,
) -> JobResult:
    """Route ``percent`` of each model's requests to its latest version and activate the matching traffic splits.

    A rollout starts from the split activated by the previous rollout, unless a newer one has been declared. Each run
    writes its routes to a new path. Splits are committed last and atomically, so a failure leaves them unchanged.
    """
    split_table = get_traffic_split_table(spark, output_folder)
    declared_versions = traffic.model_versions(
        read_dataset(spark, releases_path, TABLE_SCHEMAS["model_releases"])
    )
    splits = traffic.next_splits(declared_versions, split_table.read(), percent)
    requests = (
        read_requests(spark, requests_path)
        .select("request_id", "model_name")
        .distinct()
    )
    routed_df = traffic.route_requests(requests, splits, percent)
    routes_path = add_timestamp_suffix(f"{output_folder}/routes/rollout") + ".parquet"
    routes = write_and_reload(
        routed_df.select("request_id", *routed_df.drop("request_id").columns),
        routes_path,
    )
    split_table.upsert(splits.filter(isnotnull("traffic_split")))
    return finish_job("canary rollout", routes)


def run_rollback_check(
    spark: SparkSession, releases_path: str, requests_path: str, table_folder: str
) -> JobResult:
    """Validate declared traffic splits and idempotently insert an alert for each invalid split or rollback."""
    releases = read_dataset(spark, releases_path, TABLE_SCHEMAS["model_releases"])
    should_alert = col("split_broken") | col("rolled_back")
    checked_df, counts = materialize_with_aggregates(
        traffic.check_splits(releases, read_requests(spark, requests_path)),
        alerts=count_if(should_alert),
    )
    KeyedTable(spark, table_folder, ROLLBACK_ALERT_SCHEMA, ["release_id"]).insert_new(
        checked_df.filter(should_alert)
    )
    return finish_job("rollback check", checked_df, **counts)


def _get_input_paths(data_dir: str) -> tuple[str, str]:
    return get_table_path(data_dir, "model_releases"), get_table_path(
        data_dir, "request_logs"
    )


def roll_out_canary(
    spark: SparkSession, data_dir: str, percent: int = CANARY_PERCENT
) -> DataFrame:
    """Return the version each request is routed to after a canary release of every model's latest version."""
    return run_canary_rollout(
        spark, *_get_input_paths(data_dir), get_unique_run_dir(spark, "canary"), percent
    ).table


def detect_rollbacks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each declared traffic split with its request counts and flags for invalid splits and rollbacks."""
    return run_rollback_check(
        spark, *_get_input_paths(data_dir), get_unique_run_dir(spark, "alerts")
    ).table


def traffic_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hourly request count, traffic share and error rate for each model version."""
    return traffic.hourly_shares(load_table(spark, data_dir, "request_logs"))
