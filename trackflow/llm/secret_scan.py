"""Detect credentials by the proximity of their parts: an identifier, a secret and an endpoint.

Strong patterns are always reported. Weak patterns, such as a user name, an address or a random-looking token, are
common in harmless text and are reported only when an interval join finds a complementary part nearby in the same scope.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from operator import or_
from typing import Literal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    coalesce,
    col,
    collect_set,
    concat,
    count_if,
    explode,
    first,
    floor,
    get,
    greatest,
    inline_outer,
    isnotnull,
    length,
    lit,
    monotonically_increasing_id,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from trackflow.llm.corpus import select_id_and_text, let
from trackflow.sources.workspace import materialize


@dataclass(frozen=True)
class Detector:
    """A regex rule for one kind of credential part.

    Matches are leftmost and non-overlapping, and are dropped unless they also match the ``confirm`` regex. Every
    match must contain one of the ``markers``, so texts that contain none of them can be skipped.
    """

    kind: str
    role: Literal["identifier", "secret", "endpoint"]
    pattern: str
    markers: Sequence[str] = ("",)
    confirm: str = ""
    strong: bool = False


_ASSIGNMENT_OPERATOR = r"""["']?\x20*[:=]\x20*["']?"""
_VALUE_CHARACTER = r"[A-Za-z0-9+/_.=-]"
_SECRET_NAME = r"(?i:password|passwd|secret|token|api_?key)"
_ACCOUNT_NAME = r"(?i)(?<![a-z])(?:user(?:_?name|_?id)?|uid|login|(?:client|account|app|key)_?(?:id|name))"
_PASSPHRASE_NAME = r"(?i)(?<![a-z])(?:pwd|pass|passphrase|passcode)"
_HOST_NAME = r"(?i)(?<![a-z])(?:host(?:name)?|server|endpoint)"
_SECRET_ASSIGNMENT = rf"{_SECRET_NAME}{_ASSIGNMENT_OPERATOR}{_VALUE_CHARACTER}"
_ASSIGNMENT_MARKERS = (":", "=")

DETECTORS = (
    Detector(
        "assign",
        "secret",
        f"{_SECRET_ASSIGNMENT}+",
        _ASSIGNMENT_MARKERS,
        confirm=f"^{_SECRET_ASSIGNMENT}{{6}}",
        strong=True,
    ),
    Detector("access", "identifier", r"AKIA[A-Z0-9]{16,}", ["AKIA"], strong=True),
    Detector("hex", "secret", r"[0-9a-f]{24,}", strong=True),
    Detector(
        "account",
        "identifier",
        rf"{_ACCOUNT_NAME}{_ASSIGNMENT_OPERATOR}[\w.@-]{{2,}}",
        _ASSIGNMENT_MARKERS,
    ),
    Detector(
        "passphrase",
        "secret",
        rf"{_PASSPHRASE_NAME}{_ASSIGNMENT_OPERATOR}[^\s\"',;]{{4,}}",
        _ASSIGNMENT_MARKERS,
    ),
    Detector(
        "random",
        "secret",
        r"[a-zA-Z0-9+/_-]{24,}={0,2}",
        confirm=r"^(?!//)(?=.*[0-9])(?=.*[a-z][A-Z])",
    ),
    Detector("userinfo", "secret", r"://[^\s:/@]++:[^\s/@]{3,}+@", ["://"]),
    Detector("url", "endpoint", r"\b[a-z][a-z0-9+]{1,15}+://[^\s\"'<>]+", ["://"]),
    Detector(
        "host",
        "endpoint",
        rf"{_HOST_NAME}{_ASSIGNMENT_OPERATOR}[\w-]+\.[\w.:-]+",
        _ASSIGNMENT_MARKERS,
    ),
    Detector(
        "address",
        "endpoint",
        r"[0-9](?<![\w.][0-9])[0-9]{0,2}(?:\.[0-9]{1,3}){3}(?::[0-9]{1,5})?",
    ),
    Detector("email", "identifier", r"(?<![\w.+-])[\w.+-]++@[\w-]++\.[\w.-]*\w", ["@"]),
)

# A scope ends at a blank line or before a section heading such as "[staging]".
SCOPE_BREAK_PATTERN = r"\n[\x20\t\r]*+(?:\n|(?=\[[\w .-]{1,64}\]\r?\n))"
MAX_GAP = 256

_MATCHES_TYPE = (
    "array<struct<detector:int,position:int,skipped:int,length:int,confirmed:boolean>>"
)
_SCOPE_BREAK_ID = -1


def _find_matches(
    text: Column,
    detector_id: int,
    pattern: str,
    markers: Sequence[str] = ("",),
    confirm: str = "",
) -> Column:
    """Return each match's length and its distance from the previous match, in code points."""

    def to_match_structs(matches: Column) -> Column:
        pairs = arrays_zip(
            matches.alias("match"),
            F.slice(split(text, pattern), 1, size(matches)).alias("before"),
        )
        return transform(
            pairs.cast("array<struct<match:string,before:string>>"),
            lambda pair, position: struct(
                lit(detector_id),
                position,
                length(pair.before),
                length(pair.match),
                pair.match.rlike(confirm),
            ),
        ).cast(_MATCHES_TYPE)

    has_marker = reduce(or_, (text.contains(marker) for marker in markers))
    matches = when(has_marker, regexp_extract_all(text, lit(pattern), 0))
    return let(
        matches,
        lambda matches: when(size(matches) > 0, to_match_structs(matches)).otherwise(
            array()
        ),
    )


def _find_all_matches(
    text: Column, detectors: Sequence[Detector], scope_break: str
) -> Column:
    """Return the matches of all detectors, plus the scope breaks if the text has more than one match."""
    parts = concat(
        *(
            _find_matches(text, i, rule.pattern, rule.markers, rule.confirm)
            for i, rule in enumerate(detectors)
        )
    )
    breaks = _find_matches(text, _SCOPE_BREAK_ID, scope_break)
    return let(
        parts,
        lambda parts: when(size(parts) > 1, concat(parts, breaks)).otherwise(parts),
    )


def _resolve_credential_parts(
    matches: DataFrame, detectors: Sequence[Detector]
) -> DataFrame:
    """Return confirmed matches with their offsets, scopes and roles. No window partition exceeds one document."""
    end = F.sum(col("skipped") + col("length")).over(
        Window.partitionBy("row", "detector").orderBy("position")
    )
    scope = count_if(col("detector") == _SCOPE_BREAK_ID).over(
        Window.partitionBy("row").orderBy("start")
    )
    detector_columns = {
        name: get(lit([getattr(detector, name) for detector in detectors]), "detector")
        for name in ("kind", "role", "strong")
    }
    return (
        matches.filter(isnotnull("detector"))
        .repartition("row")
        .withColumn("end", end)
        .withColumn("start", col("end") - col("length"))
        .withColumn("scope", scope)
        .filter(col("confirmed") & (col("detector") != _SCOPE_BREAK_ID))
        .select("row", "scope", "detector", "start", "end")
        .withColumns(detector_columns)
    )


def _linked(parts: DataFrame, max_gap: int) -> DataFrame:
    """Return the weak parts that have a complementary part in the same scope within ``max_gap`` code points.

    Offsets are binned into fixed-width cells used as a join key, so the join stays linear for texts with many matches.
    """

    def explode_cells(lower: Column, upper: Column) -> Column:
        return explode(
            sequence(floor(lower / (max_gap + 1)), floor(upper / (max_gap + 1)))
        )

    start, end = col("start"), col("end")
    weak = (
        parts.filter(~col("strong"))
        .withColumn("cell", explode_cells(start - max_gap, end + max_gap))
        .alias("weak")
    )
    other = parts.withColumn("cell", explode_cells(start, end)).alias("other")
    same_cell = [
        col(f"weak.{name}") == col(f"other.{name}") for name in ("row", "scope", "cell")
    ]
    gap = greatest(
        col("other.start") - col("weak.end"), col("weak.start") - col("other.end")
    )
    complementary = (col("weak.role") == "secret") != (col("other.role") == "secret")
    # A random-looking substring of a URL or an account name does not count as a separate part.
    random_overlap = (gap < 0) & (
        (col("weak.kind") == "random") | (col("other.kind") == "random")
    )
    return weak.join(
        other, [*same_cell, gap <= max_gap, complementary, ~random_overlap], "left_semi"
    ).drop("cell")


def find_secrets(
    documents: DataFrame,
    detectors: Sequence[Detector] = DETECTORS,
    max_gap: int = MAX_GAP,
    scope_break: str = SCOPE_BREAK_PATTERN,
) -> DataFrame:
    """Return one row per document: ``doc_id`` and its ``findings``, each with kind, role, strong, start and end.

    Offsets are in code points and ends are exclusive. Findings are sorted by start, then by detector order. A secret
    complements an identifier or an endpoint and vice versa, but an identifier next to an endpoint is not a
    credential. Null and empty texts have no findings. Rows are scanned independently, even with null or duplicate ids.
    Only offsets are shuffled, never texts or the secrets themselves.
    """
    indexed_docs = select_id_and_text(documents).withColumn(
        "row", monotonically_increasing_id()
    )
    match_columns = inline_outer(_find_all_matches(col("text"), detectors, scope_break))
    matches = materialize(indexed_docs.select("row", "doc_id", match_columns))
    parts = _resolve_credential_parts(matches, detectors)
    reported_parts = parts.filter("strong").unionByName(_linked(parts, max_gap))
    finding = struct("start", "detector", "end", "kind", "role", "strong")
    findings = reported_parts.groupBy("row").agg(
        sort_array(collect_set(finding)).alias("findings")
    )
    findings_array = transform(
        coalesce("findings", array()), lambda x: x.dropFields("detector")
    )
    doc_ids = matches.groupBy("row").agg(first("doc_id").alias("doc_id"))
    return doc_ids.join(findings, "row", "left").select(
        "doc_id", findings_array.alias("findings")
    )
