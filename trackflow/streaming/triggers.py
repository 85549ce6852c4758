"""Apply a per-model build cooldown to a stream of triggers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from trackflow.functions.time import add_seconds
from trackflow.operators.runs import COOLDOWN_SECONDS, apply_cooldown
from trackflow.plans import JobResult, finish_job
from trackflow.sources.keyed_table import KeyedTable
from trackflow.sources.tables import get_table_path
from trackflow.sources.workspace import get_unique_run_dir
from trackflow.streaming.history import History
from trackflow.streaming.revisions import IncrementalTable
from trackflow.streaming.runner import CATCH_UP, StreamJob, StreamOptions, in_batches

TRIGGER_KEY_COLUMNS = ["model_name", "event_id", "ts"]
BUILD_REQUESTS_SCHEMA = "event_id bigint, model_name string, ts timestamp"
DECISIONS_SCHEMA = f"{BUILD_REQUESTS_SCHEMA}, accepted boolean, blocked_by bigint"


def get_cooldown_decisions_table(
    spark: SparkSession, folder: str, cooldown_seconds: int
) -> IncrementalTable:
    """Return the table of decisions per (event_id, model_name, ts). A late trigger can change subsequent decisions."""
    return IncrementalTable(
        results=KeyedTable(
            spark, f"{folder}/decisions", DECISIONS_SCHEMA, TRIGGER_KEY_COLUMNS
        ),
        history=History(f"{folder}/triggers.parquet"),
        series=["model_name"],
        compute=lambda triggers: apply_cooldown(triggers.distinct(), cooldown_seconds),
        begins="ts",
        ends=when(col("accepted"), add_seconds("ts", cooldown_seconds)),
        longest=cooldown_seconds,
    )


def build_requests(spark: SparkSession, folder: str) -> KeyedTable:
    """Return the build requests table, which has one row per accepted trigger."""
    return KeyedTable(
        spark, f"{folder}/build_requests", BUILD_REQUESTS_SCHEMA, TRIGGER_KEY_COLUMNS
    )


def run_trigger_stream(
    spark: SparkSession,
    events_path: str,
    output_folder: str,
    cooldown_seconds: int = COOLDOWN_SECONDS,
    options: StreamOptions = CATCH_UP,
) -> JobResult:
    """Apply the cooldown to incoming build triggers and maintain a table of build requests for those accepted."""
    decisions = get_cooldown_decisions_table(spark, output_folder, cooldown_seconds)
    builds = build_requests(spark, output_folder)

    def process_batch(triggers: DataFrame, batch_id: int) -> None:
        recomputed_df, replaced_df = decisions.absorb(triggers.distinct(), batch_id)
        builds.upsert(
            recomputed_df.filter("accepted"),
            batch_id,
            replacing=replaced_df and replaced_df.filter("accepted"),
        )

    job = StreamJob(spark, output_folder, options)
    events = job.follow(events_path, "run_events")
    job.run(
        decisions=in_batches(
            events.filter(col("kind") == "trigger").select(*TRIGGER_KEY_COLUMNS),
            process_batch,
        )
    )
    return finish_job("trigger stream", decisions.results.read())


def stream_trigger_cooldown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return whether each build trigger was accepted and, if not, which accepted trigger blocked it."""
    return run_trigger_stream(
        spark,
        get_table_path(data_dir, "run_events"),
        get_unique_run_dir(spark, "triggers"),
    ).table
