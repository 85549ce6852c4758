"""Row numbering, running sums and top-k selection that avoid sorting a large group in a single task."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    lit,
    monotonically_increasing_id,
    shiftright,
    spark_partition_id,
    struct,
)

from trackflow.functions import ColumnOrName
from trackflow.functions.vectors import array_literal
from trackflow.session import GROUP_ROWS, get_size_limit, get_parallelism
from trackflow.sources.workspace import materialize, materialize_with_count

BLOCK_COLUMN = "_block"

# monotonically_increasing_id() stores the row number within each partition in the lower 33 bits.
_ROW_BITS = 33
# Blocks are hash-partitioned across tasks, so the load is only balanced with several blocks per task.
_BLOCKS_PER_TASK = 4


def top_k_per_group(
    df: DataFrame, group_by: Sequence[str], order_by: Sequence[ColumnOrName], k: int
) -> DataFrame:
    """Return the top ``k`` rows of each group, with a 1-based row number in ``place``.

    Spark also applies the limit before the shuffle, so each task shuffles at most ``k`` rows of a large group.
    """
    row_number = F.row_number().over(Window.partitionBy(*group_by).orderBy(*order_by))
    return df.withColumn("place", row_number).filter(col("place") <= k)


def collect_top_k(
    df: DataFrame, order_by: Sequence[ColumnOrName], k: int
) -> dict[str, list]:
    """Collect the top ``k`` rows as a dict of columns. Unlike ``take``, this does not fetch ``k`` rows per partition."""
    return df.orderBy(*order_by).limit(k).toArrow().to_pydict()


def number_top_k(
    df: DataFrame,
    order_by: Sequence[ColumnOrName],
    k: int,
    output_column: str,
    number_by: Sequence[ColumnOrName] = (),
) -> DataFrame:
    """Return the top ``k`` rows, numbered from 0 in ``number_by`` order (``order_by`` by default).

    Only those ``k`` rows are coalesced into a single partition.
    """
    top_k_df = df.orderBy(*order_by).limit(k).coalesce(1)
    return top_k_df.sortWithinPartitions(*number_by or order_by).withColumn(
        output_column, monotonically_increasing_id()
    )


def add_row_numbers(
    df: DataFrame, order_by: Sequence[ColumnOrName], output_column: str, start: int = 0
) -> tuple[DataFrame, int]:
    """Add consecutive row numbers in the given order, and return the DataFrame and its row count.

    Rows are range-partitioned and sorted in parallel. Only one count per partition is collected to compute offsets.
    """
    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    indexed_df = materialize(
        sorted_df.withColumn(output_column, monotonically_increasing_id())
    )
    partition_id = shiftright(output_column, _ROW_BITS).cast("int")
    row_counts = dict(indexed_df.groupBy(partition_id).count().collect())
    offsets = list(
        accumulate(
            (row_counts.get(index, 0) for index in range(max(row_counts, default=0))),
            initial=start,
        )
    )
    row_number = array_literal(offsets, "bigint")[partition_id] + col(
        output_column
    ).bitwiseAND((1 << _ROW_BITS) - 1)
    return indexed_df.withColumn(output_column, row_number), sum(row_counts.values())


def assign_ordered_blocks(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[ColumnOrName],
    skewed: bool = False,
) -> tuple[DataFrame, int]:
    """Materialize rows with a block ID that follows each group's sort order; return the DataFrame and block count.

    If no group exceeds the per-task row limit, there is a single block and groups are not split. Otherwise, rows
    are range-partitioned into evenly sized blocks, so that a skewed group spans many blocks. Set ``skewed`` to skip
    the group size check and always split.
    """
    spark = df.sparkSession
    num_tasks = get_parallelism(spark)
    if not skewed:
        df, row_count = materialize_with_count(df)
        max_group_rows = max(get_size_limit(spark, GROUP_ROWS), row_count // num_tasks)
        if (
            row_count <= max_group_rows
            or df.groupBy(*group_by).count().agg(F.max("count")).first()[0]
            <= max_group_rows
        ):
            return df.withColumn(BLOCK_COLUMN, lit(0)), 1
    num_blocks = num_tasks * _BLOCKS_PER_TASK
    return (
        materialize(
            df.repartitionByRange(num_blocks, *group_by, *order_by).withColumn(
                BLOCK_COLUMN, spark_partition_id()
            )
        ),
        num_blocks,
    )


def add_running_sums(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[ColumnOrName],
    sum_columns: Sequence[str],
    skewed: bool = False,
) -> DataFrame:
    """Add the inclusive running sum ``<column>_so_far`` within each group, and the group total ``<column>_total``.

    A skewed group is summed block by block, with each block offset by the total of the preceding blocks.
    """
    blocks_df, num_blocks = assign_ordered_blocks(df, group_by, order_by, skewed)
    if num_blocks == 1:
        group_window = Window.partitionBy(*group_by).orderBy(*order_by)
        running_window = group_window.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        total_window = group_window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        return blocks_df.select(
            *df.columns,
            *(
                F.sum(column).over(running_window).alias(f"{column}_so_far")
                for column in sum_columns
            ),
            *(
                F.sum(column).over(total_window).alias(f"{column}_total")
                for column in sum_columns
            ),
        )

    # Wrap the group keys in a struct to make the join null-safe.
    blocks_df = blocks_df.withColumn("_group", struct(*group_by))
    group_window = Window.partitionBy("_group")
    block_sums_df = blocks_df.groupBy("_group", BLOCK_COLUMN).agg(
        *(F.sum(column).alias(column) for column in sum_columns)
    )
    offsets_df = block_sums_df.select(
        "_group",
        BLOCK_COLUMN,
        *(
            (
                F.sum(column).over(group_window.orderBy(BLOCK_COLUMN)) - col(column)
            ).alias(f"{column}_before")
            for column in sum_columns
        ),
        *(
            F.sum(column).over(group_window).alias(f"{column}_total")
            for column in sum_columns
        ),
    )
    running_window = (
        Window.partitionBy("_group", BLOCK_COLUMN)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return blocks_df.join(offsets_df, ["_group", BLOCK_COLUMN]).select(
        *df.columns,
        *(
            (col(f"{column}_before") + F.sum(column).over(running_window)).alias(
                f"{column}_so_far"
            )
            for column in sum_columns
        ),
        *(f"{column}_total" for column in sum_columns),
    )


def rank_in_group(
    df: DataFrame, group_by: Sequence[str], order_by: Sequence[ColumnOrName]
) -> DataFrame:
    """Add each row's 1-based ``rank`` within its group, and the ``group_size``."""
    ranked_df = add_running_sums(
        df.withColumn("_one", lit(1)), group_by, order_by, ["_one"]
    )
    return ranked_df.withColumnsRenamed(
        {"_one_so_far": "rank", "_one_total": "group_size"}
    ).drop("_one")
