"""Column expressions for comma-separated lists and word tokenization."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    coalesce,
    lit,
    lower,
    nullif,
    octet_length,
    regexp_extract,
    regexp_extract_all,
    sha2,
    size,
    split,
    unhex,
    when,
)

from trackflow.functions import ColumnOrName, as_column

LIST_SEPARATOR = ", "
EMPTY_LIST_TEXT = "Unknown"

# Matches one comma-separated entry, excluding leading and trailing Unicode whitespace.
_ENTRY = r"(?U)[^,\s][^,]*(?<!\s)"
_ENTRY_CHARACTER = r"(?U)[^,\s]"
# Two or more Unicode letters, numbers or underscores. Listing a-z first avoids most Unicode table lookups.
_TOKEN = r"[a-z\p{L}\p{N}_]{2,}"
_DIGEST_BYTES = 32


def _null_to_empty(text: ColumnOrName) -> Column:
    return coalesce(text, lit(""))


def parse_entries(text: ColumnOrName) -> Column:
    """Parse a list into distinct, trimmed, non-blank entries, preserving order. Null input returns an empty array."""
    return array_distinct(regexp_extract_all(_null_to_empty(text), lit(_ENTRY), 0))


def has_entries(text: ColumnOrName) -> Column:
    """Check whether :func:`parse_entries` would return any entries, without splitting the string."""
    return _null_to_empty(text).rlike(_ENTRY_CHARACTER)


def pieces(text: ColumnOrName) -> Column:
    """Split a string on commas, keeping blanks, duplicates and whitespace."""
    return split(text, ",")


def trim_entry(entry: ColumnOrName) -> Column:
    """Trim Unicode whitespace from a single comma-free entry; return null if it is blank."""
    return nullif(regexp_extract(entry, _ENTRY, 0), lit(""))


def join_entries(items: ColumnOrName, placeholder: str = EMPTY_LIST_TEXT) -> Column:
    """Join an array into a comma-separated string, or return ``placeholder`` if it is empty."""
    return when(size(items) > 0, array_join(items, LIST_SEPARATOR)).otherwise(
        placeholder
    )


def list_as_text(items: ColumnOrName) -> Column:
    """Serialize an array of strings or numbers in the format :func:`parse_entries` reads, skipping null elements."""
    return array_join(as_column(items).cast("array<string>"), LIST_SEPARATOR)


def split_entries(text: ColumnOrName) -> Column:
    """Split the output of :func:`join_entries` into an array; the placeholder becomes a single entry."""
    return split(text, LIST_SEPARATOR)


def tokens(text: ColumnOrName) -> Column:
    """Tokenize text into lowercase words, keeping duplicates. Null input returns an empty array."""
    return regexp_extract_all(lower(_null_to_empty(text)), lit(_TOKEN), 0)


def identity_key(text: ColumnOrName) -> Column:
    """Return a key of at most 32 bytes that identifies a string, to avoid shuffling long strings when counting.

    Short strings use their raw bytes; longer ones use the SHA-256 digest of the full string.
    """
    is_short = octet_length(text) < _DIGEST_BYTES
    return when(is_short, as_column(text).cast("binary")).otherwise(
        unhex(sha2(text, 256))
    )
