"""Piecewise-constant segmentation of short series using optimal partitioning."""

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql.functions import pandas_udf

_TIE_TOLERANCE = 1e-9


def _compute_segment_lengths(
    values: np.ndarray, min_length: int, penalty: float
) -> list[int]:
    count = len(values)
    if count < 2 * min_length:
        return [count]
    centred = values - values.mean()
    prefix_sums, prefix_squares = (
        np.concatenate([[0.0], np.cumsum(v)]) for v in (centred, centred**2)
    )
    cost = np.full(count + 1, np.inf)
    cost[count] = 0.0
    segment_counts, segment_ends = np.zeros((2, count + 1), dtype=int)
    # Iterate backwards so that each start position can break ties on the earliest boundary.
    for start in range(count - min_length, -1, -1):
        ends = np.arange(start + min_length, count + 1)
        sse = (
            prefix_squares[ends]
            - prefix_squares[start]
            - (prefix_sums[ends] - prefix_sums[start]) ** 2 / (ends - start)
        )
        total_costs = sse + penalty + cost[ends]
        tied = np.flatnonzero(total_costs <= total_costs.min() + _TIE_TOLERANCE)
        best = tied[np.argmin(segment_counts[ends[tied]])]
        cost[start], segment_counts[start], segment_ends[start] = (
            total_costs[best],
            segment_counts[ends[best]] + 1,
            ends[best],
        )

    lengths, start = [], 0
    while start < count:
        lengths.append(int(segment_ends[start] - start))
        start = segment_ends[start]
    return lengths


def optimal_segment_lengths(
    values: Column | str, min_length: int, penalty: float
) -> Column:
    """Return the segment lengths of the minimum-cost segmentation of a numeric array.

    Segments have at least `min_length` elements, unless the array itself is shorter. The cost is
    the sum of squared deviations from each segment's mean, plus `penalty` per segment (Jackson et
    al., 2005). Ties are broken by fewest segments, then by earliest boundaries.
    """

    @pandas_udf("array<int>")
    def segment_lengths_udf(series: pd.Series) -> pd.Series:
        return series.map(
            lambda array: _compute_segment_lengths(array, min_length, penalty)
        )

    return segment_lengths_udf(values)
