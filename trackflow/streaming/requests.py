"""Logging, validation and latency metrics for the stream of served requests."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_size,
    avg,
    bool_or,
    col,
    count,
    count_if,
    struct,
    to_json,
    when,
)

from trackflow.functions.numeric import finite_or_null
from trackflow.functions.sampling import is_sampled
from trackflow.functions.time import HOUR, MINUTE
from trackflow.operators.alerts import LATENCY_THRESHOLD_MS, latency_alerts
from trackflow.operators.gauges import latency_histogram, minute_latencies, per_window
from trackflow.operators.requests import (
    SCHEMA_VERSION,
    VIOLATION_TYPES,
    violates_schema,
    add_schema_violations,
)
from trackflow.plans import JobResult, finish_job
from trackflow.plans.monitoring import read_schemas
from trackflow.sources.keyed_table import KeyedTable
from trackflow.sources.request_log import append_to_log, read_requests
from trackflow.sources.serving_statistics import append_statistics
from trackflow.sources.tables import get_table_path
from trackflow.sources.workspace import materialize, get_unique_run_dir
from trackflow.streaming.history import History
from trackflow.streaming.revisions import IncrementalTable
from trackflow.streaming.runner import CATCH_UP, StreamJob, StreamOptions, in_batches

SAMPLING_RATE = 0.1

_HOURLY_FIELDS = "model_name string, hour_start timestamp, requests bigint"
HOURLY_VALIDATION_SCHEMA = (
    f"{_HOURLY_FIELDS}, malformed bigint, violating bigint, mean_latency_ms double"
)
HOURLY_LATENCIES_SCHEMA = (
    f"{_HOURLY_FIELDS}, observed bigint, sum_ms double, buckets array<bigint>"
)
LATENCY_ALERTS_SCHEMA = "model_name string, started_at timestamp, ended_at timestamp, requests bigint, peak_mean_ms double"

_LATENCY_COLUMNS = ["request_id", "model_name", "ts", "latency_ms"]


def run_request_sampling(
    spark: SparkSession,
    requests_path: str,
    output_folder: str,
    rate: float = SAMPLING_RATE,
    options: StreamOptions = CATCH_UP,
) -> JobResult:
    """Sample served requests by request ID and write them to a JSON log partitioned by model."""
    log_path = f"{output_folder}/requests.json"
    job = StreamJob(spark, output_folder, options)
    sampled_df = job.follow(requests_path, "request_logs").filter(
        is_sampled("request_id", rate, "request log")
    )
    job.run(
        log=in_batches(
            sampled_df, lambda requests, batch_id: append_to_log(requests, log_path)
        )
    )
    logged_df = read_requests(spark, log_path).select(
        "request_id", "model_name", "request", "latency_ms", "ts"
    )
    return finish_job("request sampling", logged_df)


def run_request_validation(
    spark: SparkSession,
    requests_path: str,
    schemas_path: str,
    output_folder: str,
    schema_version: str = SCHEMA_VERSION,
    options: StreamOptions = CATCH_UP,
) -> JobResult:
    """Validate requests against their schemas, upsert hourly metrics and append them to the serving statistics."""
    table = KeyedTable(
        spark,
        f"{output_folder}/hours",
        HOURLY_VALIDATION_SCHEMA,
        ["model_name", "hour_start"],
    )
    history = History(f"{output_folder}/findings.parquet")
    schemas = read_schemas(spark, schemas_path, schema_version)

    def process_batch(requests: DataFrame, batch_id: int) -> None:
        violation_flags = (
            (array_size(name) > 0).alias(name) for name in VIOLATION_TYPES
        )
        has_violation = violates_schema().alias("violating")
        validated_df = add_schema_violations(requests, schemas).select(
            *_LATENCY_COLUMNS, "valid", "has_schema", has_violation, *violation_flags
        )
        hourly_df = per_window(
            history.complete(validated_df, batch_id, ["model_name"], HOUR),
            ["model_name"],
            HOUR,
            "hour_start",
            requests=count("*"),
            malformed=count_if(~col("valid")),
            violating=when(bool_or("has_schema"), count_if("violating")),
            mean_latency_ms=avg(finite_or_null("latency_ms")),
            **{name: count_if(name) for name in VIOLATION_TYPES},
        )
        updates_df = materialize(hourly_df)
        metrics = struct(
            "hour_start", "requests", "malformed", "violating", "mean_latency_ms"
        )
        statistics_df = updates_df.withColumns(
            {
                "statistics": to_json(metrics, {"timeZone": "UTC"}),
                "anomalies": to_json(struct(*VIOLATION_TYPES)),
            }
        )
        append_statistics(statistics_df, output_folder, batch_id)
        table.upsert(updates_df, batch_id)

    job = StreamJob(spark, output_folder, options)
    request_stream = job.follow(requests_path, "request_logs", for_parsing=True)
    job.run(
        hours=in_batches(
            request_stream.select(*_LATENCY_COLUMNS, "request"), process_batch
        )
    )
    return finish_job("request validation", table.read())


def run_latency_histogram(
    spark: SparkSession,
    requests_path: str,
    output_folder: str,
    options: StreamOptions = CATCH_UP,
) -> JobResult:
    """Maintain a table of hourly request counters and cumulative latency buckets."""
    table = KeyedTable(
        spark,
        f"{output_folder}/counters",
        HOURLY_LATENCIES_SCHEMA,
        ["model_name", "hour_start"],
    )
    history = History(f"{output_folder}/latencies.parquet")

    def process_batch(requests: DataFrame, batch_id: int) -> None:
        table.upsert(
            latency_histogram(
                history.complete(requests, batch_id, ["model_name"], HOUR)
            ),
            batch_id,
        )

    job = StreamJob(spark, output_folder, options)
    job.run(
        counters=in_batches(
            job.follow(requests_path, "request_logs").select(*_LATENCY_COLUMNS),
            process_batch,
        )
    )
    return finish_job("latency histogram", table.read())


def run_latency_alert_stream(
    spark: SparkSession,
    requests_path: str,
    output_folder: str,
    threshold_ms: float = LATENCY_THRESHOLD_MS,
    options: StreamOptions = CATCH_UP,
) -> JobResult:
    """Maintain a table of alerts for consecutive minutes in which a model's mean latency exceeds the threshold."""
    alerts = IncrementalTable(
        results=KeyedTable(
            spark,
            f"{output_folder}/alerts",
            LATENCY_ALERTS_SCHEMA,
            ["model_name", "started_at"],
        ),
        history=History(f"{output_folder}/latencies.parquet"),
        series=["model_name"],
        compute=lambda requests: latency_alerts(
            minute_latencies(requests.distinct()), threshold_ms
        ),
        begins="started_at",
        ends=col("ended_at"),
        window=MINUTE,
    )
    job = StreamJob(spark, output_folder, options)
    requests = job.follow(requests_path, "request_logs").select(*_LATENCY_COLUMNS)
    job.run(
        alerts=in_batches(
            requests, lambda df, batch_id: alerts.absorb(df.distinct(), batch_id)
        )
    )
    return finish_job("latency alert stream", alerts.results.read())


def stream_sampled_request_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 10% sample of served requests written to the request log."""
    return run_request_sampling(
        spark,
        get_table_path(data_dir, "request_logs"),
        get_unique_run_dir(spark, "request-log"),
    ).table


def stream_request_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each model's hourly counts of total, malformed and schema-violating requests."""
    input_paths = get_table_path(data_dir, "request_logs"), get_table_path(
        data_dir, "stored_schemas"
    )
    return run_request_validation(
        spark, *input_paths, get_unique_run_dir(spark, "request-validation")
    ).table


def stream_latency_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each model's hourly request counters and cumulative latency buckets."""
    return run_latency_histogram(
        spark,
        get_table_path(data_dir, "request_logs"),
        get_unique_run_dir(spark, "latencies"),
    ).table


def stream_latency_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return alerts for models whose mean latency exceeded one second for at least a minute."""
    output_folder = get_unique_run_dir(spark, "latency-alerts")
    return run_latency_alert_stream(
        spark, get_table_path(data_dir, "request_logs"), output_folder
    ).table
