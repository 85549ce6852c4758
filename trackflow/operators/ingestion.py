"""Parse saved music service API responses into catalogue rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    coalesce,
    col,
    count,
    explode,
    isnotnull,
    isnull,
    lit,
    max_by,
    posexplode_outer,
    size,
    struct,
    when,
)

from trackflow.functions.json_text import is_json_object, parse_nested_array
from trackflow.functions.numeric import null_to_zero
from trackflow.functions.text import LIST_SEPARATOR
from trackflow.operators.lookup import Lookup
from trackflow.operators.ordering import add_row_numbers
from trackflow.sources.schemas import TRACK_KEY

# The two API calls made per chart track, mapped to the catalogue column that each populates.
DETAIL_CALLS = {"tags": "tags", "similar": "similar_tracks"}

CHART_ELEMENT_SCHEMA = "struct<name: string, playcount: string, artist: struct<name: string>, album: struct<title: string>>"
DETAIL_ELEMENT_SCHEMA = "struct<name: string>"


def response_error_reason() -> Column:
    """Return a response's error reason, or null if it has status 200 and its body is a JSON object."""
    status = col("http_status")
    return (
        when(status.isNull(), "no_answer")
        .when(status != 200, "http_error")
        .when(~is_json_object("body"), "bad_json")
    )


def parse_chart_pages(pages_df: DataFrame) -> DataFrame:
    """Parse each page's body into ``elements``, recording the error reason in ``problem`` for invalid pages."""
    error_reason = col("problem")
    return (
        pages_df.withColumn("problem", response_error_reason())
        .withColumn(
            "elements",
            when(
                error_reason.isNull(),
                parse_nested_array("body", "tracks", "track", CHART_ELEMENT_SCHEMA),
            ),
        )
        .withColumn(
            "problem", coalesce(error_reason, when(isnull("elements"), "no_track_list"))
        )
        .drop("body", "http_status")
    )


def parse_detail_responses(responses_df: DataFrame) -> DataFrame:
    """Parse each response's body into ``names``, recording the error reason in ``problem`` for invalid responses."""
    kind = col("call_kind")
    elements = when(
        kind == "tags",
        parse_nested_array("body", "toptags", "tag", DETAIL_ELEMENT_SCHEMA),
    ).when(
        kind == "similar",
        parse_nested_array("body", "similartracks", "track", DETAIL_ELEMENT_SCHEMA),
    )
    names = coalesce(array_compact(elements["name"]), array())
    return (
        responses_df.withColumn("problem", response_error_reason())
        .withColumn("names", when(isnull("problem"), names))
        .drop("body", "http_status")
    )


def explode_chart_elements(parsed_pages_df: DataFrame) -> DataFrame:
    """Explode pages into one row per element, including incomplete ones, with a 1-based ``page_position``."""
    page_columns = [
        name for name in parsed_pages_df.columns if name not in ("elements", "problem")
    ]
    exploded_df = parsed_pages_df.select(
        *page_columns, posexplode_outer("elements").alias("at", "element")
    )
    return exploded_df.filter(isnotnull("at")).select(
        *page_columns,
        (col("at") + 1).alias("page_position"),
        "element.name",
        col("element.artist.name").alias("artist"),
        col("element.album.title").alias("album"),
        "element.playcount",
    )


def has_track_key() -> Column:
    """Check that both track key columns, ``name`` and ``artist``, are non-null."""
    return isnotnull("name") & isnotnull("artist")


def get_latest_chart(parsed_pages_df: DataFrame) -> DataFrame:
    """Return the elements with a complete track key from each page's latest valid fetch."""
    latest = max_by("elements", struct("fetched_at", "fetch_id")).alias("elements")
    return explode_chart_elements(
        parsed_pages_df.filter(isnull("problem")).groupBy("page").agg(latest)
    ).filter(has_track_key())


def get_latest_details(parsed_responses_df: DataFrame) -> DataFrame:
    """Return each track's latest valid tag and similar-track lists, null where missing. Supports streaming input."""
    recency = struct("fetched_at", "response_id")
    latest = (
        max_by(
            "names", when((col("call_kind") == kind) & isnull("problem"), recency)
        ).alias(column)
        for kind, column in DETAIL_CALLS.items()
    )
    return parsed_responses_df.groupBy(*TRACK_KEY).agg(
        *latest, count("*").alias("responses"), count("problem").alias("failures")
    )


def add_details(chart_df: DataFrame, parsed_responses_df: DataFrame) -> DataFrame:
    """Add tags and similar tracks as delimited strings; both are empty unless both API calls succeeded."""
    columns = list(DETAIL_CALLS.values())
    complete_df = get_latest_details(parsed_responses_df).dropna(subset=columns)
    details_df = complete_df.select(
        *TRACK_KEY, *(array_join(name, LIST_SEPARATOR).alias(name) for name in columns)
    )
    return (
        Lookup(details_df, TRACK_KEY)
        .attach(chart_df)
        .fillna("", columns)
        .select(*chart_df.columns, *columns)
    )


def assign_track_ids(ingested_df: DataFrame) -> DataFrame:
    """Assign a sequential ``track_id`` in chart order, starting at 1."""
    return add_row_numbers(ingested_df, ["page", "page_position"], "track_id", start=1)[
        0
    ]


def find_ingestion_errors(
    parsed_pages_df: DataFrame, parsed_responses_df: DataFrame
) -> DataFrame:
    """Return one error row per invalid response and per chart element missing a name or artist."""

    def select_errors(
        df: DataFrame, source: str, id_column: str, position: Column
    ) -> DataFrame:
        return df.filter(isnotnull("problem")).select(
            lit(source).alias("source"),
            col(id_column).alias("source_id"),
            position.alias("page_position"),
            "problem",
        )

    null_position = lit(None).cast("int")
    missing_key_reason = when(isnull("name"), "no_name").when(
        isnull("artist"), "no_artist"
    )
    elements_df = explode_chart_elements(parsed_pages_df).withColumn(
        "problem", missing_key_reason
    )
    return (
        select_errors(parsed_pages_df, "chart_pages", "fetch_id", null_position)
        .union(
            select_errors(elements_df, "chart_pages", "fetch_id", col("page_position"))
        )
        .union(
            select_errors(
                parsed_responses_df, "detail_responses", "response_id", null_position
            )
        )
    )


def find_calls_to_retry(pages_df: DataFrame, responses_df: DataFrame) -> DataFrame:
    """Return the detail calls required by chart tracks that have no valid response yet, with the reason."""
    tracks_df = (
        explode_chart_elements(parse_chart_pages(pages_df))
        .filter(has_track_key())
        .select(*TRACK_KEY)
        .distinct()
    )
    required_df = tracks_df.withColumn("call_kind", explode(lit(list(DETAIL_CALLS))))
    attempts_df = (
        responses_df.withColumn("problem", response_error_reason())
        .groupBy(*required_df.columns)
        .agg(
            count("*").alias("attempts"),
            count("problem").alias("failures"),
            max_by("problem", struct("fetched_at", "response_id")).alias("reason"),
            F.max("fetched_at").alias("last_fetched_at"),
        )
    )
    retry_df = required_df.join(attempts_df, required_df.columns, "left").filter(
        col("attempts").eqNullSafe(col("failures"))
    )
    return retry_df.select(
        *required_df.columns,
        null_to_zero("attempts").alias("attempts"),
        coalesce("reason", lit("never_asked")).alias("reason"),
        "last_fetched_at",
    )


def deduplicate_tracks(catalogue_df: DataFrame) -> DataFrame:
    """Deduplicate by track key, keeping the row with the highest ``track_id``."""
    non_key_columns = [name for name in catalogue_df.columns if name not in TRACK_KEY]
    latest = max_by(struct(*non_key_columns), "track_id").alias("newest")
    return (
        catalogue_df.filter(has_track_key())
        .groupBy(*TRACK_KEY)
        .agg(latest)
        .select(*TRACK_KEY, "newest.*")
    )


def upsert_chart_tracks(existing_df: DataFrame, pages_df: DataFrame) -> DataFrame:
    """Upsert each track's latest album and playcount into a deduplicated catalogue and add an ``outcome`` column."""
    update_columns = ["album", "playcount"]
    latest = max_by(
        struct(*update_columns), struct("fetched_at", "fetch_id", "page_position")
    ).alias("fresh")
    updates_df = (
        explode_chart_elements(parse_chart_pages(pages_df))
        .filter(has_track_key())
        .groupBy(*TRACK_KEY)
        .agg(latest)
    )
    merged = {name: coalesce(f"fresh.{name}", name) for name in update_columns}
    is_unchanged = merged["album"].eqNullSafe(col("album")) & merged[
        "playcount"
    ].eqNullSafe(col("playcount"))
    outcome = (
        when(isnull("was_stored"), "inserted")
        .when(is_unchanged, "unchanged")
        .otherwise("updated")
    )
    joined_df = existing_df.withColumn("was_stored", lit(True)).join(
        updates_df, TRACK_KEY, "full"
    )
    return joined_df.withColumns({**merged, "outcome": outcome}).drop(
        "was_stored", "fresh"
    )


def merge_details(tracks_df: DataFrame, responses_df: DataFrame) -> DataFrame:
    """Update the tag and similar-track lists of deduplicated tracks from the latest valid responses.

    An empty list does not overwrite the existing value. The added ``relisted`` column flags changed rows.
    """
    columns = list(DETAIL_CALLS.values())
    details_df = get_latest_details(parse_detail_responses(responses_df)).select(
        *TRACK_KEY, struct(*columns).alias("fresh")
    )
    merged = {
        name: when(
            size(f"fresh.{name}") > 0, array_join(f"fresh.{name}", LIST_SEPARATOR)
        ).otherwise(col(name))
        for name in columns
    }
    is_changed = struct(*(text.alias(name) for name, text in merged.items())) != struct(
        *columns
    )
    return (
        tracks_df.join(details_df, TRACK_KEY, "left")
        .withColumns({**merged, "relisted": is_changed})
        .drop("fresh")
    )


def assign_new_track_ids(
    tracks_df: DataFrame, num_new_tracks: int, min_used_id: int, max_used_id: int
) -> DataFrame:
    """Assign sequential IDs, ordered by name and artist, to the ``num_new_tracks`` materialized tracks without one.

    New IDs start after ``max_used_id``. If that would overflow a bigint, they are allocated below ``min_used_id``.
    """
    start_id = (
        max_used_id + 1
        if max_used_id + num_new_tracks < 2**63
        else min_used_id - num_new_tracks
    )
    new_tracks_df, _ = add_row_numbers(
        tracks_df.filter(isnull("track_id")), TRACK_KEY, "track_id", start_id
    )
    return tracks_df.filter(isnotnull("track_id")).unionByName(new_tracks_df)
