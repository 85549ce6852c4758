"""Joins on heavily skewed keys against lookup tables that grow with the data."""

from collections.abc import Collection, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    desc,
    explode,
    expr,
    isnull,
    lit,
    sequence,
    spark_partition_id,
    when,
)
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DateType,
    NumericType,
    StructField,
    TimestampType,
)

from trackflow.operators.ordering import collect_top_k
from trackflow.session import BROADCAST_BYTES, get_size_limit, get_parallelism
from trackflow.sources.workspace import materialize, materialize_with_aggregates

_MAX_HOT_KEYS = 4096
_FIELD_BYTES = 16
_FIXED_WIDTH_TYPES = (NumericType, BooleanType, DateType, TimestampType)
_SALT = "_salt"


class Lookup:
    """A lookup table that is materialized and measured once, then joined using a strategy suited to its size.

    A table within the broadcast limit is joined without a shuffle. Otherwise, as many hot keys as fit are broadcast
    and the remaining keys use a sort-merge join, with salting for hot keys that did not fit. This keeps a skewed
    key, such as a tag on half the tracks or an artist with a third of them, from overloading a single task, and
    avoids shuffling most rows of an exploded array column.

    ``uses`` optionally names a column holding each key's frequency on the probe side, which avoids recounting it.
    ``totals`` are aggregates over the table, computed during materialization and exposed as :attr:`totals`. For a
    table that is already materialized or known to be small, pass an upper bound on its size as ``known_bytes`` to
    skip materialization.
    """

    def __init__(
        self,
        table: DataFrame,
        keys: Sequence[str],
        uses: str | None = None,
        known_bytes: int | None = None,
        **totals: Column,
    ):
        self.keys, self.uses = list(keys), uses
        self.table = table
        self.totals = {}
        self.size = known_bytes
        if known_bytes is None:
            self.table, self.totals = materialize_with_aggregates(
                table, stored_bytes=F.sum(_estimate_row_bytes(table)), **totals
            )
            self.size = self.totals.pop("stored_bytes") or 0

    def attach(
        self, df: DataFrame, how: str = "left", costly: bool = False
    ) -> DataFrame:
        """Join the lookup table to a batch DataFrame with a left or inner join. Null join keys never match.

        A large table requires several passes over ``df``; set ``costly`` to materialize it instead of recomputing it.
        """
        broadcast_limit = get_size_limit(df.sparkSession, BROADCAST_BYTES)
        if self.size <= broadcast_limit:
            return df.join(broadcast(self.table), self.keys, how)
        df = materialize(df) if costly else df
        broadcast_hashes, salt_counts = self._plan(df, broadcast_limit)
        use_broadcast = reduce(
            or_, (isnull(key) for key in self.keys), self._among(broadcast_hashes)
        )
        broadcast_joined_df = df.filter(use_broadcast).join(
            broadcast(self.table.filter(self._among(broadcast_hashes))), self.keys, how
        )
        num_salts = coalesce(
            *(
                when(self._among([key_hash]), count)
                for key_hash, count in salt_counts.items()
            ),
            lit(1),
        )
        replicated_df = self.table.withColumn(
            _SALT, explode(sequence(lit(0), num_salts - 1))
        )
        salted_df = df.filter(~use_broadcast).withColumn(
            _SALT, spark_partition_id() % num_salts if salt_counts else lit(0)
        )
        return broadcast_joined_df.unionByName(
            salted_df.join(replicated_df.hint("merge"), [*self.keys, _SALT], how).drop(
                _SALT
            )
        )

    def _key_hash(self) -> str:
        typed_keys = (
            f"cast(`{key}` AS {data_type})"
            for key, data_type in self.table.select(self.keys).dtypes
        )
        return f"xxhash64({', '.join(typed_keys)})"

    def _among(self, hashes: Collection[int]) -> Column:
        return expr(
            f"{self._key_hash()} IN ({', '.join(f'{value}L' for value in hashes)})"
            if hashes
            else "false"
        )

    def _plan(
        self, df: DataFrame, budget_bytes: int
    ) -> tuple[list[int], dict[int, int]]:
        """Return the hot key hashes to broadcast within ``budget_bytes``, and salt counts for the other skewed keys."""
        hash_column = expr(self._key_hash()).alias("key_hash")
        source_df, frequency = (
            (self.table, F.sum(self.uses)) if self.uses else (df, F.count("*"))
        )
        key_counts_df = (
            source_df.groupBy(hash_column)
            .agg(frequency.alias("uses"))
            .filter("uses > 1")
        )
        hot_key_counts = dict(
            zip(
                *collect_top_k(
                    key_counts_df, [desc("uses"), "key_hash"], _MAX_HOT_KEYS
                ).values()
            )
        )
        hot_keys_df = self.table.filter(self._among(hot_key_counts))
        bytes_by_hash = dict(
            hot_keys_df.groupBy(hash_column)
            .agg(F.sum(_estimate_row_bytes(self.table)))
            .collect()
        )
        rows_per_task = sum(hot_key_counts.values()) / get_parallelism(df.sparkSession)
        broadcast_hashes, salt_counts = [], {}
        for key_hash, count in hot_key_counts.items():
            if bytes_by_hash.get(key_hash, 0) <= budget_bytes:
                budget_bytes -= bytes_by_hash.get(key_hash, 0)
                broadcast_hashes.append(key_hash)
            elif count > rows_per_task:
                salt_counts[key_hash] = int(count // rows_per_task) + 1
        return broadcast_hashes, salt_counts


def _estimate_row_bytes(table: DataFrame) -> Column:
    """Estimate the size in bytes of a row in a hash table."""

    def build_size_expr(field: StructField) -> str:
        if isinstance(field.dataType, ArrayType) and isinstance(
            field.dataType.elementType, _FIXED_WIDTH_TYPES
        ):
            return f"8L * array_size(`{field.name}`)"
        return f"octet_length(cast(`{field.name}` AS string))"

    variable_width_fields = [
        field
        for field in table.schema
        if not isinstance(field.dataType, _FIXED_WIDTH_TYPES)
    ]
    return expr(
        " + ".join(
            [
                f"{_FIELD_BYTES * len(table.columns)}L",
                *(f"nvl({build_size_expr(f)}, 0)" for f in variable_width_fields),
            ]
        )
    )
