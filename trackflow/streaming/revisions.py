"""Incremental recomputation of order-dependent time series results to handle late-arriving data."""

import sys
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, timestamp_seconds, unix_seconds

from trackflow.functions.time import DAY, add_seconds, window_start
from trackflow.operators.lookup import Lookup
from trackflow.sources.keyed_table import KeyedTable
from trackflow.sources.workspace import materialize, materialize_with_count
from trackflow.streaming.history import History


@dataclass(frozen=True)
class IncrementalTable:
    """The materialized result of ``compute`` over an entire stream, where each batch recomputes only the tail.

    A late row can start an alert, or split or merge stored ones, so a series cannot be tracked with bounded state.
    Input rows are retained in ``history`` instead. Each batch recomputes the affected series from ``reach`` seconds
    before the ``window`` containing their earliest ``ts`` in the batch. If that point falls between a stored result's
    ``begins`` and ``ends``, recomputation starts at ``begins``. A result may also depend on rows up to ``context``
    seconds before its start. The amount of history read per batch therefore depends on how late its rows are, not on
    the age of the stream. The same holds for stored results, provided none lasts more than ``longest`` seconds.

    A replayed batch appends its rows to the history again, so ``compute`` must be insensitive to duplicates.
    """

    results: KeyedTable
    history: History
    series: Sequence[str]
    compute: Callable[[DataFrame], DataFrame]
    begins: str
    ends: Column
    reach: int = 0
    window: int | None = None
    context: int = 0
    longest: int | None = None

    def absorb(
        self, batch_df: DataFrame, batch_id: int
    ) -> tuple[DataFrame, DataFrame | None]:
        """Process a micro-batch and return the recomputed results and the stored results they replace."""
        batch_df, row_count = materialize_with_count(batch_df)
        self.history.append(batch_df)
        if row_count == 0 or self.results.is_new(before=batch_id):
            recomputed_df = materialize(self.compute(batch_df))
            replaced_df = None
        else:
            restart_times, stored_df = self._restarts(
                batch_df, self.results.read(before=batch_id)
            )
            days = range(
                (restart_times.totals["first_second"] - self.context) // DAY,
                sys.maxsize,
            )
            recent_df = self._since(
                restart_times,
                self.history.read(batch_df, days),
                add_seconds("ts", self.context),
            )
            recomputed_df = materialize(
                self._since(restart_times, self.compute(recent_df), col(self.begins))
            )
            replaced_df = self._since(restart_times, stored_df, col(self.begins))
        self.results.upsert(recomputed_df, batch_id, replacing=replaced_df)
        return recomputed_df, replaced_df

    def _restarts(
        self, batch_df: DataFrame, stored_df: DataFrame
    ) -> tuple[Lookup, DataFrame]:
        """Return the ``restart`` time to recompute each affected series from, and the candidate stored results."""
        restart = col("restart")
        min_restart_seconds = F.min(unix_seconds("restart"))
        min_ts = window_start(F.min("ts"), self.window) if self.window else F.min("ts")
        affected = (
            self._keyed(batch_df)
            .groupBy("_series")
            .agg(add_seconds(min_ts, -self.reach).alias("restart"))
        )
        affected = Lookup(affected, ["_series"], first_second=min_restart_seconds)
        if self.longest is not None:
            cutoff_ts = timestamp_seconds(
                lit(affected.totals["first_second"] - self.longest)
            )
            stored_df = stored_df.filter(col(self.begins) >= cutoff_ts)
        overlapping_df = affected.attach(self._keyed(stored_df), "inner").filter(
            self.ends >= restart
        )
        candidates_df = affected.table.union(
            overlapping_df.select("_series", self.begins)
        )
        restart_times_df = candidates_df.groupBy("_series").agg(
            F.min(restart).alias("restart")
        )
        return (
            Lookup(restart_times_df, ["_series"], first_second=min_restart_seconds),
            stored_df,
        )

    def _since(
        self, restart_times: Lookup, df: DataFrame, time_col: Column
    ) -> DataFrame:
        return (
            restart_times.attach(self._keyed(df), "inner")
            .filter(time_col >= col("restart"))
            .select(*df.columns)
        )

    def _keyed(self, df: DataFrame) -> DataFrame:
        # Wrap the join keys in a struct for a null-safe join: null struct fields compare as equal.
        return df.withColumn("_series", struct(*self.series))
