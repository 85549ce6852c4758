"""Small synthetic input tables covering nulls, ties, duplicates, boundary values and malformed text."""

import json
import math
import random
from pathlib import Path

from tests.helpers import Rows, append_rows, at

NAMES = [
    "Alba",
    "alba",
    " Alba ",
    "Brise, Reprise",
    'Say "hi"\\',
    "line\r\nbreak",
    "NA",
    "Unknown",
    "",
    "Ёлка 🎵",
    None,
]
NAMES += ["e\u0301te\u0301 song song", "～ wave", "x_1 y"]
ARTISTS = ["Big Band"] * 5 + ["big band", "Solo", "Duo, The", "", "アイ", None]
TAGS = [
    "rock",
    "hard rock",
    "Rock",
    "r++(",
    "a.b",
    "axb",
    "keepers",
    "Keeper",
    "AutoListBot",
    "～",
    "🎵",
    "Unknown",
]
SEPARATORS = [", ", ", ", ",", " ,\t", "\u00a0,\u3000", ",,", ", ,"]
PLAYCOUNTS = [
    "10",
    "10",
    "10",
    " 25 ",
    "12.0",
    "1.2e+03",
    "+7",
    ".5",
    "5.",
    "0",
    "-3",
    "90000",
    "4e18",
]
PLAYCOUNTS += [
    None,
    "",
    "1,234",
    "12k",
    "NaN",
    "inf",
    " -Infinity",
    "1e999",
    "1d",
    "0x10",
    "7\n",
]
MODELS = ["busy"] * 4 + ["plain", "no schema", "", "модель/1"]
VERSIONS = ["9", "010", "10", "12-rc", "scratch"]
NOT_FINITE = [None, math.nan, math.inf]
BROKEN_JSON = [
    None,
    "",
    "<html>",
    '{"a":',
    "[]",
    '[{"a":1}]',
    "null",
    '{"a":1} x',
    "{'a':1}",
    '{"a":1}}',
]


def write_edge_case_tables(data_dir: Path, seed: int = 7) -> None:
    """Write each input table as two Parquet files."""
    rng = random.Random(seed)
    tables = {
        "raw_tracks": _generate_tracks(rng, "track_id", 90),
        "serving_tracks": _generate_tracks(rng, "serving_id", 30),
        "chart_pages": _generate_pages(rng),
        "detail_responses": _generate_responses(rng),
        "track_vectors": _generate_embeddings(rng),
        "label_scores": _generate_label_scores(rng),
        "tuning_trials": _generate_trials(rng),
        "request_logs": _generate_requests(rng),
        "metric_points": _generate_metric_points(rng),
        "run_events": _generate_events(rng),
        "model_releases": _generate_releases(rng),
        "stored_schemas": _generate_schemas(rng),
    }
    for table, rows in tables.items():
        rng.shuffle(rows)
        append_rows(data_dir, table, rows[::2])
        append_rows(data_dir, table, rows[1::2])


def _with_duplicates(rng: random.Random, rows: Rows) -> Rows:
    return rows + rng.choices(rows, k=len(rows) // 8) + rows[:1] * (len(rows) // 3)


def _random_list_text(rng: random.Random, pool: list[str]) -> str | None:
    if rng.random() < 0.3:
        return rng.choice([None, "", ",", " \u2003, "])
    items = rng.choices(pool, k=rng.randint(1, 5)) + [
        f"extra {n}" for n in range(rng.choice([0] * 9 + [9, 55]))
    ]
    return "".join(item + rng.choice(SEPARATORS) for item in items[:-1]) + items[-1]


def _generate_tracks(rng: random.Random, id_column: str, count: int) -> Rows:
    titles = [name for name in NAMES if name]
    rows = [
        {
            "name": rng.choice(NAMES),
            "artist": rng.choice(ARTISTS),
            "album": rng.choice([None, None, "First", ""]),
            "listeners": rng.choice(["1", " -2 "]),
            "playcount": rng.choice(PLAYCOUNTS),
            "tags": _random_list_text(rng, TAGS),
            "similar_tracks": _random_list_text(rng, titles),
        }
        for _ in range(count)
    ]
    rows += [rows[0]] * 12 + [
        {"name": f"Bare {n}", "artist": "Listless", "playcount": "3"} for n in range(3)
    ]
    return [{id_column: row_id, **row} for row_id, row in enumerate(rows, start=1)]


def _answer(rng: random.Random, body: dict) -> dict:
    text = (
        rng.choice([*BROKEN_JSON, '{"error":6}'])
        if rng.random() < 0.3
        else json.dumps(body)
    )
    return {
        "fetched_at": at(1, rng.randint(0, 2)),
        "http_status": rng.choice([200] * 8 + [503, None]),
        "body": text,
    }


def _generate_pages(rng: random.Random) -> Rows:
    def random_track() -> object:
        track = {
            "name": rng.choice(NAMES),
            "playcount": rng.choice(["10", 25, None, "junk"]),
            "artist": rng.choice([{"name": rng.choice(ARTISTS)}] * 6 + [{}, "text"]),
            "album": rng.choice([None, {"title": "First"}, {}]),
        }
        return rng.choice([track] * 12 + [None, 5])

    def random_page() -> dict:
        return {
            "tracks": {
                "track": rng.choice(
                    [[random_track() for _ in range(rng.randint(0, 12))]] * 8 + [{}]
                )
            }
        }

    return [
        {"fetch_id": fetch_id, "page": rng.randint(1, 8), **_answer(rng, random_page())}
        for fetch_id in range(40)
    ]


def _generate_responses(rng: random.Random) -> Rows:
    rows = []
    for response_id in range(300):
        kind = rng.choice(["tags", "similar"])
        outer_key, inner_key = (
            ("toptags", "tag") if kind == "tags" else ("similartracks", "track")
        )
        items = [
            rng.choice([{"name": rng.choice(NAMES)}] * 8 + [None, 3])
            for _ in range(rng.randint(0, 4))
        ]
        track = {"name": rng.choice(NAMES) or "", "artist": rng.choice(ARTISTS) or ""}
        body = {outer_key: rng.choice([{inner_key: items}] * 6 + [{}])}
        rows.append(
            {
                "response_id": response_id,
                **track,
                "call_kind": kind,
                **_answer(rng, body),
            }
        )
    return rows


def _generate_embeddings(rng: random.Random) -> Rows:
    vectors = [[rng.randint(-2, 4) / 4 for _ in range(32)] for _ in range(120)]
    edge_cases = [
        None,
        [],
        [1.0] * 31,
        [math.nan] * 32,
        [1.0] * 31 + [None],
        [1.0] * 31 + [math.inf],
        [0.0] * 32,
        [0.0] * 32,
    ]
    return [
        {"track_id": n, "embedding": v}
        for n, v in enumerate(
            edge_cases[:6] + vectors + edge_cases + [[1.0] * 32] * 20, start=1
        )
    ]


def _generate_label_scores(rng: random.Random) -> Rows:
    scores = [0.0, 0.25, 0.5, 0.5, 0.75, 1.0, 1.5, *NOT_FINITE]
    rows = [
        {
            "track_id": track_id,
            "model_name": model,
            "label": label,
            "relevant": rng.random() < positive_rate,
        }
        | {"score": rng.choice(scores)}
        for model, positive_rate in (("busy", 0.4), ("plain", 0.1), ("hopeless", 0))
        for track_id in range(1, 9)
        for label in TAGS[: rng.randint(1, 12)]
        + [f"l{n}" for n in range(90 * ((model, track_id) == ("busy", 1)))]
    ]
    return _with_duplicates(rng, rows)


def _generate_trials(rng: random.Random) -> Rows:
    def random_epoch() -> dict | None:
        loss, cosine = (
            rng.choice([rng.randint(1, 9) / 10] * 9 + NOT_FINITE) for _ in range(2)
        )
        return rng.choice(
            [{"val_loss": loss, "val_cosine_similarity": cosine}] * 15 + [None]
        )

    assignments = [
        {"name": "neurons", "value": "64"},
        {"name": "neurons", "value": "8"},
        {"name": "rate"},
        None,
    ]
    return [
        {
            "trial_id": trial_id,
            "experiment_id": rng.randint(1, 12),
            "outcome": rng.choice(["succeeded"] * 3 + ["failed", "running"]),
            "assignments": rng.choice([None, [], assignments, assignments[:1] * 2]),
            "epochs": rng.choice(
                [None, [], [None] * 12]
                + [[random_epoch() for _ in range(rng.randint(1, 30))]] * 6
            ),
        }
        for trial_id in range(50)
    ]


def _random_timestamp(rng: random.Random, step_seconds: int, max_steps: int) -> object:
    """Return a timestamp within ``max_steps`` steps of a midnight near the end of the baseline period."""
    return at(
        rng.choice([7, 8, 8, 9, 11]), step_seconds * rng.randint(-max_steps, max_steps)
    )


def _generate_requests(rng: random.Random) -> Rows:
    def random_request() -> str | None:
        fields = {
            "name": rng.choice([*NAMES, 7]),
            "artist": rng.choice(ARTISTS),
            "n": rng.choice([5, 5, 0, 2.5, -1e3, "5", None]),
            "client": rng.choice(["web", "web", "wéb", "tv", True, [1], {"a": 1}]),
            "a.b `c`": 1,
            "": "",
        }
        payload = {name: value for name, value in fields.items() if rng.random() < 0.9}
        return (
            rng.choice([*BROKEN_JSON, " {} "])
            if rng.random() < 0.15
            else json.dumps(payload)
        )

    def random_response() -> dict | None:
        scores = (
            [rng.randint(0, 10) / 10] * 3
            + [rng.random() for _ in range(6)]
            + NOT_FINITE
        )
        tracks = [
            {"name": rng.choice(NAMES), "score": rng.choice(scores)}
            for _ in range(rng.randint(0, 12))
        ]
        return rng.choice(
            [{"similar_tracks": tracks}] * 6
            + [{"similar_tracks": [None]}, {"error": "busy"}, {}, None]
        )

    rows = [
        {
            "request_id": request_id,
            "model_name": rng.choice(MODELS),
            "model_version": rng.choice([*VERSIONS, None]),
            "request": random_request(),
            "response": random_response(),
            "latency_ms": rng.choice(
                [5.0, 0.0, -4.0, 1000.0, 1000.5, 2500.0, 20000.0, *NOT_FINITE]
            ),
            "ts": _random_timestamp(rng, 30, 12),
        }
        for request_id in range(400)
    ]
    rows += [
        {
            **rows[1],
            "request_id": 400 + day,
            "model_name": f"only on {day}",
            "ts": at(day),
        }
        for day in (2, 12)
    ]
    return _with_duplicates(rng, [{**row, "received_at": at(14)} for row in rows])


def _generate_metric_points(rng: random.Random) -> Rows:
    values_by_metric = {
        "accuracy": [0.6, 0.8, 0.85, 0.9, 1.0],
        "data_drift": [0.1] + [0.3] * 9,
        "prediction_drift": [0.0] + [0.2] * 9,
        "schema_drift": [0.0] + [1.0] * 9,
        "cpu_utilization": [0.8] + [0.9, 0.95] * 6,
        "test_loss": [0.5],
    }
    rows = [
        {
            "model_name": rng.choice(["busy", "busy", "plain"]),
            "metric": metric,
            "replica_name": rng.choice([None, None, "r1"]),
            "ts": _random_timestamp(rng, 100, 20),
            "value": rng.choice(values_by_metric[metric] * 3 + NOT_FINITE),
        }
        for metric in rng.choices(list(values_by_metric), k=2400)
    ]
    return [
        {**row, "received_at": at(14, rng.randint(0, 9))}
        for row in _with_duplicates(rng, rows)
    ]


def _generate_events(rng: random.Random) -> Rows:
    rows = [
        {
            "event_id": event_id,
            "model_name": rng.choice(MODELS),
            "kind": rng.choice(["trigger", "trigger", "start", "end"]),
            "run_id": rng.choice([1, 2, 3, 4, None]),
            "step": rng.choice(["ingest", "train", None]),
            "ts": _random_timestamp(rng, 100, 10),
            "received_at": at(14),
        }
        for event_id in range(400)
    ]
    return _with_duplicates(rng, rows)


def _generate_releases(rng: random.Random) -> Rows:
    def random_split_entry() -> dict | None:
        entry = {
            "model_version": rng.choice([*VERSIONS, None]),
            "pct": rng.choice([100, 90, 10, 0, None]),
        }
        return rng.choice([entry] * 9 + [None])

    return [
        {
            "release_id": release_id,
            "model_name": rng.choice([*MODELS, "never serves"]),
            "model_version": rng.choice(VERSIONS),
            "released_at": at(rng.choice([1, 7, 8, 9]), rng.choice([0, 30])),
            "traffic_split": rng.choice(
                [
                    None,
                    [],
                    [random_split_entry()],
                    [random_split_entry(), random_split_entry()],
                ]
            ),
        }
        for release_id in range(50)
    ]


def _generate_schemas(rng: random.Random) -> Rows:
    feature_types = {
        "name": "STRING",
        "artist": "STRING",
        "n": "NUMBER",
        "client": "STRING",
        "never sent": "STRING",
    }
    domains = {"client": [["web", "wéb"], ["web", None], []], "n": [None, ["4"]]}
    return [
        {
            "model_name": model,
            "schema_version": version,
            "feature": feature,
            "feature_type": feature_type,
            "required": rng.random() < 0.5,
            "allowed_values": rng.choice(domains.get(feature, [None])),
        }
        for model, version in [
            *((m, "1.0.0") for m in ("busy", "plain", "", "only on 2")),
            ("no schema", "0.9.0"),
        ]
        for feature, feature_type in feature_types.items()
    ]
