"""Schemas for the input tables and the intermediate datasets passed between jobs."""

TRACK_KEY = ["name", "artist"]
LIST_COLUMNS = ("tags", "similar_tracks")
TEXT_COLUMNS = ("name", "artist", *LIST_COLUMNS)

RESPONSE_SCHEMA = (
    "struct<similar_tracks: array<struct<name: string, score: double>>, error: string>"
)
TRAFFIC_SPLIT_SCHEMA = "array<struct<model_version: string, pct: int>>"

_TRACK_FIELDS = "name string, artist string, album string, playcount string, tags string, similar_tracks string"

TABLE_SCHEMAS = {
    "raw_tracks": f"track_id bigint, {_TRACK_FIELDS}",
    "serving_tracks": (
        "serving_id bigint, name string, artist string, playcount string, tags string, similar_tracks string,"
        " listeners string"
    ),
    "chart_pages": "fetch_id bigint, page bigint, fetched_at timestamp, http_status int, body string",
    "detail_responses": (
        "response_id bigint, name string, artist string, call_kind string, fetched_at timestamp, http_status int,"
        " body string"
    ),
    "track_vectors": "track_id bigint, embedding array<float>",
    "label_scores": "track_id bigint, model_name string, label string, relevant boolean, score double",
    "tuning_trials": (
        "trial_id bigint, experiment_id bigint, outcome string,"
        " assignments array<struct<name: string, value: string>>,"
        " epochs array<struct<loss: double, val_loss: double, val_cosine_similarity: double>>"
    ),
    "request_logs": (
        f"request_id bigint, model_name string, model_version string, request string, response {RESPONSE_SCHEMA},"
        " latency_ms double, ts timestamp, received_at timestamp"
    ),
    "metric_points": (
        "model_name string, metric string, replica_name string, ts timestamp, value double, received_at timestamp"
    ),
    "run_events": (
        "event_id bigint, model_name string, kind string, run_id bigint, step string, ts timestamp,"
        " received_at timestamp"
    ),
    "model_releases": (
        "release_id bigint, model_name string, model_version string, released_at timestamp,"
        f" traffic_split {TRAFFIC_SPLIT_SCHEMA}"
    ),
    "stored_schemas": (
        "model_name string, schema_version string, feature string, feature_type string, required boolean,"
        " allowed_values array<string>"
    ),
}

INGESTED_CATALOGUE_SCHEMA = f"page bigint, page_position int, {_TRACK_FIELDS}"

CLEAN_CATALOGUE_SCHEMA = (
    "track_id bigint, name string, artist string, playcount double, tags string, similar_tracks string,"
    " has_tags int, has_similar_tracks int"
)

TRACK_FEATURES_SCHEMA = (
    "track_id bigint, name string, artist string, tags string, similar_tracks string, log_playcount double,"
    " num_tags int, num_similar_tracks int, tag_count_category string, similar_tracks_category string,"
    " artist_avg_playcount double, artist_track_count bigint, artist_target_encoded double,"
    " avg_tag_popularity double, avg_similar_tracks_playcount double, num_tags_x_avg_similar double,"
    " tag_popularity_score double"
)

# Raw catalogue columns required for cleaning and training (excludes album).
TRACK_CONTENT_SCHEMA = (
    "name string, artist string, playcount string, tags string, similar_tracks string"
)
TRACK_INPUTS_SCHEMA = f"track_id bigint, {TRACK_CONTENT_SCHEMA}"

ITEM_POPULARITY_SCHEMA = "item string, mentions bigint, popularity double"
