"""Test credential span detection. All names, keys and passwords here are fake test data."""

import random
import re

import pytest

from tests.helpers import collect_rows
from tests.llm.corpora import (
    documents,
    in_order,
    edge_case_rows,
    get_physical_plan,
    generate_prose,
)
from trackflow.llm.secret_scan import DETECTORS, SCOPE_BREAK_PATTERN, find_secrets

FAKE_ACCESS_KEY = "AKIA" + "MADEUP0FORTEST00"
HIGH_ENTROPY_TOKEN = "madeUp/forTheTest0123456789abcdEFGHijklm"


def brute_force_scan(text: str | None, max_gap: int) -> list[tuple]:
    text = text or ""
    scope_breaks = [
        match.start() for match in re.finditer(SCOPE_BREAK_PATTERN, text, re.ASCII)
    ]
    candidates = [
        (
            match.start(),
            detector_index,
            match.end(),
            detector,
            sum(offset <= match.start() for offset in scope_breaks),
        )
        for detector_index, detector in enumerate(DETECTORS)
        for match in re.finditer(detector.pattern, text, re.ASCII)
        if re.search(detector.confirm, match[0], re.ASCII)
    ]

    def is_credential_pair(left: tuple, right: tuple) -> bool:
        gap = max(right[0] - left[2], left[0] - right[2])
        overlaps_random_token = gap < 0 and "random" in (left[3].kind, right[3].kind)
        exactly_one_secret = (left[3].role == "secret") != (right[3].role == "secret")
        return (
            left[4] == right[4]
            and gap <= max_gap
            and exactly_one_secret
            and not overlaps_random_token
        )

    findings = [
        span
        for span in candidates
        if span[3].strong
        or any(is_credential_pair(span, other) for other in candidates)
    ]
    return [
        (span[3].kind, span[0], span[2])
        for span in sorted(findings, key=lambda span: span[:2])
    ]


def collect_finding_spans(spark, rows, **scan_options) -> list[tuple]:
    result_rows = collect_rows(find_secrets(documents(spark, rows), **scan_options))
    return in_order(
        (row["doc_id"], [(f["kind"], f["start"], f["end"]) for f in row["findings"]])
        for row in result_rows
    )


CASES = {
    "a user name alone": ("user = alice", []),
    "a random word alone": (f"see {HIGH_ENTROPY_TOKEN} there", []),
    "an identifier and an endpoint": ("user=alice at https://db.example.org", []),
    "a key id and its key": (
        f"{FAKE_ACCESS_KEY} {HIGH_ENTROPY_TOKEN}",
        ["access", "random"],
    ),
    "two weak parts": ("login: alice pwd: open-sesame", ["account", "passphrase"]),
    "parts in different paragraphs": ("login: alice\n \npwd: open-sesame", []),
    "parts in different sections": ("login: alice\n[staging]\npwd: open-sesame", []),
    "parts just near enough": (
        "login: alice" + " " * 256 + "pwd: open-sesame",
        ["account", "passphrase"],
    ),
    "parts just too far apart": ("login: alice" + " " * 257 + "pwd: open-sesame", []),
    "a connection string": (
        "postgres://app:open-sesame@db.example.org/x",
        ["url", "userinfo", "email"],
    ),
    "an address and a mailbox": ("10.0.0.7:5432 or alice@example.org", []),
    "both with a password": (
        "10.0.0.7:5432 alice@example.org passwd=abcdef",
        ["address", "email", "assign"],
    ),
    "a random path of a URL": (f"https://example.org/{HIGH_ENTROPY_TOKEN}", []),
    "a host near a strong secret": (
        "host=db.example.org PassWord='abcdef'",
        ["host", "assign"],
    ),
    "a short value hides the next name": ("token:token:abcdefg", []),
    "too short": (f"secret=abcde {FAKE_ACCESS_KEY[:-1]} {'a' * 23}", []),
}


@pytest.fixture(scope="module")
def case_spans(spark):
    return dict(
        collect_finding_spans(
            spark, [(doc_id, text) for doc_id, (text, _) in enumerate(CASES.values())]
        )
    )


@pytest.mark.parametrize("case", CASES)
def test_weak_matches_require_credential_pair(case_spans, case):
    assert [kind for kind, _, _ in case_spans[list(CASES).index(case)]] == CASES[case][
        1
    ]


@pytest.mark.parametrize(
    ("user_length", "token_length"),
    [(6, 128), (6, 129), (6, 1000), (1000, 12), (6, 100_000)],
)
def test_detects_url_credentials_of_any_length(spark, user_length, token_length):
    # The username and token are fake test data.
    userinfo = f"://{'u' * user_length}:{('madeUp0' * token_length)[:token_length]}@"
    text = f"https{userinfo}repo.example.org/x"
    [(_, spans)] = collect_finding_spans(spark, [(1, text)])
    assert {("url", 0, len(text)), ("userinfo", 5, 5 + len(userinfo))} <= set(spans)


def test_offsets_count_code_points(spark):
    assert collect_finding_spans(spark, [(1, f"😀é token={'a' * 24}")]) == [
        (1, [("assign", 3, 33), ("hex", 9, 33)])
    ]


def test_spans_match_brute_force_on_edge_cases_and_random_inputs(spark):
    rng = random.Random(1)
    fragments = [text for text, _ in CASES.values() if len(text) < 100] + [
        "\n",
        "\n\n",
        "😀" * 9,
        "0f" * 13,
        generate_prose(1, 9),
    ]
    random_rows = [
        (doc_id, " ".join(rng.choices(fragments, k=12))) for doc_id in range(150)
    ]
    rows = [
        *edge_case_rows(),
        *random_rows,
        random_rows[0],
        (None, random_rows[1][1]),
        (800, " ".join(rng.choices(fragments, k=900))),
    ]
    assert collect_finding_spans(spark, rows, max_gap=20) == in_order(
        (row[0], brute_force_scan(row[1], 20)) for row in rows
    )


def test_handles_empty_input_and_plan_has_no_udfs_or_cross_joins(spark):
    findings_df = find_secrets(documents(spark, []))
    assert not re.search(
        "Python|Arrow|Cartesian|NestedLoop", get_physical_plan(findings_df)
    )
    assert (findings_df.columns, findings_df.count()) == (["doc_id", "findings"], 0)
