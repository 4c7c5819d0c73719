"""Co-occurrence sums for item pairs, computed without materializing a row per basket and pair.

Each task builds a basket-item matrix and multiplies it by its transpose to get the sums for all
pairs at once. Spark then aggregates the partial results.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MAX_MATRIX_CELLS = 4_000_000

_SUM_COLUMNS = ("baskets", "sum_a", "sum_b", "sum_ab")
_PAIR_SUMS_SCHEMA = "item_a string, item_b string, baskets bigint, sum_a double, sum_b double, sum_ab double"


def _compute_batch_pair_sums(
    batch: pa.RecordBatch, max_cells: int
) -> Iterator[pa.RecordBatch]:
    items = batch.column("items").flatten()
    unique_items = pc.unique(items).sort()
    if (
        batch.num_rows > 1
        and len(unique_items) * max(len(unique_items), batch.num_rows) > max_cells
    ):
        midpoint = batch.num_rows // 2
        yield from _compute_batch_pair_sums(batch.slice(0, midpoint), max_cells)
        yield from _compute_batch_pair_sums(batch.slice(midpoint), max_cells)
        return

    basket_idx = np.repeat(
        np.arange(batch.num_rows), batch.column("items").value_lengths().to_numpy()
    )
    item_idx = pc.index_in(items, unique_items).to_numpy()
    indicators, values = np.zeros((2, batch.num_rows, len(unique_items)))
    indicators[basket_idx, item_idx] = 1
    values[basket_idx, item_idx] = batch.column("values").flatten().to_numpy()

    tile_size = max(max_cells // max(len(unique_items), 1), 1)
    for start in range(0, len(unique_items), tile_size):
        indicators_a = indicators[:, start : start + tile_size].T
        values_a = values[:, start : start + tile_size].T
        cooccurrence = indicators_a @ indicators
        idx_a, idx_b = np.nonzero(np.triu(cooccurrence, start))
        sums = (
            cooccurrence.astype(np.int64),
            values_a @ indicators,
            indicators_a @ values,
            values_a @ values,
        )
        columns = [
            unique_items.take(idx_a + start),
            unique_items.take(idx_b),
            *(matrix[idx_a, idx_b] for matrix in sums),
        ]
        yield pa.record_batch(columns, ["item_a", "item_b", *_SUM_COLUMNS])


def compute_pair_sums(
    baskets: DataFrame, max_cells: int = MAX_MATRIX_CELLS
) -> DataFrame:
    """Compute totals for each pair `item_a <= item_b` over the baskets that contain both items.

    Each input row is a basket with an array of distinct string `items` and a parallel array of
    numeric `values`. The output has the number of `baskets`, the sum of each item's values
    (`sum_a`, `sum_b`) and the sum of their products (`sum_ab`). To keep matrices within
    `max_cells`, batches are split recursively and a single oversized basket is processed in tiles.
    """

    def process_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from _compute_batch_pair_sums(batch, max_cells)

    partial_sums = baskets.select("items", "values").mapInArrow(
        process_batches, _PAIR_SUMS_SCHEMA
    )
    return partial_sums.groupBy("item_a", "item_b").agg(
        *(F.sum(name).alias(name) for name in _SUM_COLUMNS)
    )
