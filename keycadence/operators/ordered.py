"""Running totals, row numbers and sliding frames over groups that are too large for one task.

A standard window function sorts each group in a single task, which fails on skewed groups such as
an account shared by a whole school. These operators instead range-partition groups into blocks,
using a bounded hash sample of rows as boundaries, as in a sample sort. Larger groups get more
boundaries, so blocks stay small regardless of the data distribution. Rows are sorted only within
their block and then combined with per-block aggregates for the rest of the group. The choice of
boundaries does not affect the result.
"""

from collections.abc import Sequence
from typing import Literal, NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    broadcast,
    coalesce,
    col,
    collect_list,
    desc,
    explode,
    floor,
    get,
    greatest,
    least,
    lit,
    pmod,
    row_number,
    sequence,
    shiftrightunsigned,
    sort_array,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from keycadence.operators.joins import null_safe_join
from keycadence.operators.projection import with_columns_no_pushdown

MAX_BLOCKS = 2**17
CHUNK_ROWS = 4096

_BLOCKS_PER_TASK = 16
_MIN_ROWS_PER_BLOCK = 64

AggFunction = Literal["sum", "min", "max"]


class RunningAggregate(NamedTuple):
    """An aggregate function (`fold`) of `value` over a window frame (`reach`) within each group."""

    reach: Literal["earlier", "later", "overall"]
    fold: AggFunction
    value: Column

    def aggregate(self, column: str) -> Column:
        """Apply the aggregate function to `column`."""
        return {"sum": F.sum, "min": F.min, "max": F.max}[self.fold](column)

    def over(
        self, column: str, partition_by: Sequence[str], order_by: Sequence[str]
    ) -> Column:
        """Aggregate `column` over the window frame selected by `reach`."""
        window = Window.partitionBy(*partition_by)
        if self.reach != "overall":
            # Spark recomputes UNBOUNDED FOLLOWING frames for each row, so reverse the sort instead.
            direction = asc if self.reach == "earlier" else desc
            ordered_window = window.orderBy(*map(direction, order_by))
            window = ordered_window.rowsBetween(Window.unboundedPreceding, -1)
        return self.aggregate(column).over(window)

    def combine(self, cross_block: str, within_block: str) -> Column:
        """Merge the cross-block and within-block partial aggregates.

        For `overall`, the cross-block aggregate already includes the row's own block.
        """
        if self.reach == "overall":
            return coalesce(cross_block, within_block)
        if self.fold == "sum":
            return zeroifnull(cross_block) + zeroifnull(within_block)
        return (least if self.fold == "min" else greatest)(cross_block, within_block)


def _to_column(value: Column | str) -> Column:
    return col(value) if isinstance(value, str) else value


def agg_preceding(agg_func: AggFunction, value: Column | str) -> RunningAggregate:
    """Aggregate over the rows before the current row. The sum of an empty frame is 0."""
    return RunningAggregate("earlier", agg_func, _to_column(value))


def agg_following(agg_func: AggFunction, value: Column | str) -> RunningAggregate:
    """Aggregate over the rows after the current row. The sum of an empty frame is 0."""
    return RunningAggregate("later", agg_func, _to_column(value))


def agg_over_group(agg_func: AggFunction, value: Column | str) -> RunningAggregate:
    """Aggregate over the entire group."""
    return RunningAggregate("overall", agg_func, _to_column(value))


def with_bucket_index(
    df: DataFrame, value: Column, bounds_col: str, max_bounds: int, name: str
) -> DataFrame:
    """Replace a sorted array of up to `max_bounds` boundaries with the count at or below `value`.

    The binary search is unrolled into plain expressions so that it runs in whole-stage codegen.
    The result is added behind a pushdown barrier. Otherwise the optimizer would inline each step
    into the next when tracing a filter or join key, at a cost exponential in the number of steps.
    """
    index = col("_passed")
    indexed = df.withColumn("_passed", lit(0))
    for step in (2**bit for bit in reversed(range(max_bounds.bit_length()))):
        increment = when(get(bounds_col, index + (step - 1)) <= value, step).otherwise(
            0
        )
        indexed = indexed.withColumn("_passed", index + increment)
    return with_columns_no_pushdown(indexed.drop(bounds_col), **{name: index}).drop(
        "_passed"
    )


def _with_range_block(
    df: DataFrame, sample_source: DataFrame, by: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Add the `_block` index, ascending in sort order, and flag split groups with `_is_cut`."""
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    max_bounds = min(num_partitions * _BLOCKS_PER_TASK, MAX_BLOCKS) - 1
    sort_key = struct(*order_by)
    sample = hash_sample(
        sample_source.select(*by, *order_by), max_bounds, one_in=_MIN_ROWS_PER_BLOCK
    )
    bounds = sample.groupBy(*by).agg(
        sort_array(collect_list(sort_key)).alias("_cuts"), lit(True).alias("_is_cut")
    )
    with_bounds = null_safe_join(df, broadcast(bounds), by).withColumn(
        "_place", sort_key
    )
    return with_bucket_index(
        with_bounds, col("_place"), "_cuts", max_bounds, "_block"
    ).drop("_place")


def with_running_aggregates(
    df: DataFrame,
    by: Sequence[str],
    order_by: Sequence[str],
    carry_in: DataFrame | None = None,
    **columns: RunningAggregate,
) -> DataFrame:
    """Add `agg_preceding`, `agg_following` and `agg_over_group` aggregates of each row's group.

    `order_by` must be unique within a group. `carry_in` resumes from a previous run: it has one row
    per group, with an initial value for each output column, and requires non-null `order_by` values.
    `df` is read three times but shuffled only once, so pass a scan or a staged DataFrame.
    """
    inputs = df.withColumns({name: agg.value for name, agg in columns.items()})
    if carry_in is not None:
        initial_rows = carry_in.withColumn("_is_start", lit(True))
        inputs = inputs.unionByName(initial_rows, allowMissingColumns=True)
    with_blocks = _with_range_block(inputs, df, by, order_by)
    block_keys = [*by, "_block"]
    within_block = with_blocks.withColumns(
        {name: agg.over(name, block_keys, order_by) for name, agg in columns.items()}
    )

    block_aggs = (agg.aggregate(name).alias(name) for name, agg in columns.items())
    cross_block_aggs = (
        agg.over(name, by, ["_block"]).alias(f"_beyond_{name}")
        for name, agg in columns.items()
    )
    summaries = (
        with_blocks.filter("_is_cut")
        .groupBy(*block_keys)
        .agg(*block_aggs)
        .select(*block_keys, *cross_block_aggs)
    )
    # Safe to broadcast: each boundary adds at most two blocks, so there are under 2 * MAX_BLOCKS rows.
    joined = null_safe_join(within_block, broadcast(summaries), block_keys)
    if carry_in is not None:
        joined = joined.filter("_is_start IS NULL")
    result_cols = (
        agg.combine(f"_beyond_{name}", name).alias(name)
        for name, agg in columns.items()
    )
    return joined.select(*df.columns, *result_cols)


def with_row_number(
    df: DataFrame,
    by: Sequence[str],
    order_by: Sequence[str],
    name: str,
    carry_in: DataFrame | None = None,
    **columns: RunningAggregate,
) -> DataFrame:
    """Apply `with_running_aggregates` and add a 1-based row number per group as the column `name`."""
    count_agg = {name: agg_preceding("sum", lit(1))}
    counted = with_running_aggregates(
        df, by, order_by, carry_in, **count_agg, **columns
    )
    return counted.withColumn(name, col(name) + 1)


def split_overlapping_chunks(
    df: DataFrame,
    row_number_col: str,
    before: int = 0,
    after: int = 0,
    size: int = CHUNK_ROWS,
) -> DataFrame:
    """Split numbered rows into overlapping chunks for computing sliding window frames.

    Adds `chunk` and `is_context`. Rows near a chunk boundary are duplicated into the adjacent chunk
    as context. Partition the window by the group and `chunk`, use a frame of at most `before`
    preceding and `after` following rows, then drop the context rows.
    """
    first_chunk, own_chunk, last_chunk = (
        floor((col(row_number_col) + offset) / size) for offset in (-after, 0, before)
    )
    chunked = df.withColumn(
        "chunk", explode(sequence(greatest(first_chunk, lit(0)), last_chunk))
    )
    return chunked.withColumn("is_context", col("chunk") != own_chunk)


def top_n_per_group(
    df: DataFrame,
    by: Sequence[str],
    order_by: Sequence[Column | str],
    n: int,
    rank_col: str,
) -> DataFrame:
    """Return the first `n` rows of each group, numbered from 1 in `rank_col`.

    Spark applies the limit in every task before the shuffle, so groups can be of any size.
    """
    ranked = df.withColumn(
        rank_col, row_number().over(Window.partitionBy(*by).orderBy(*order_by))
    )
    return ranked.filter(col(rank_col) <= n).withColumn(
        rank_col, col(rank_col).cast("bigint")
    )


def first_row_per_group(
    df: DataFrame, by: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the first row of each group."""
    return top_n_per_group(df, by, order_by, 1, "_rank").drop("_rank")


def hash_sample(df: DataFrame, max_rows: int, one_in: int = 1) -> DataFrame:
    """Return a deterministic, uniform sample of at most `max_rows` rows.

    About one row in `one_in` is hashed into one of `max_rows` buckets, and each bucket keeps the
    row with the smallest hash. Sorting by hash with a limit would instead send `max_rows` rows from
    every task to a single partition.
    """
    row_hash = xxhash64(*df.columns)
    candidates = df.filter(shiftrightunsigned(row_hash, 32) < 2**32 // one_in)
    bucketed = candidates.withColumn("_lot", pmod(row_hash, lit(max_rows)))
    return first_row_per_group(bucketed, ["_lot"], [row_hash, *df.columns]).drop("_lot")


def repartition_by_group(df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Colocate each group in one partition.

    Use only for groups of bounded size, such as one row per date or per character.
    """
    return df.repartition(*by) if by else df.repartition(1)
