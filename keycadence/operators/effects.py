"""Ridge regression of a value on two crossed factors: many groups, each with a few items."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array_repeat, col, collect_list, count, expr, size

from keycadence.operators.joins import null_safe_join
from keycadence.operators.pairs import compute_pair_sums
from keycadence.workspace import stage

MAX_DIRECT_ITEMS = 1024

_RESIDUAL_TOLERANCE = 1e-12
_MAX_ITERATIONS = 1000


def fit_item_effects(
    observations: DataFrame,
    penalty: float = 1.0,
    max_direct_items: int = MAX_DIRECT_ITEMS,
) -> DataFrame:
    """Fit the `effect` b of each `item` by minimizing |value - a - b|^2 + penalty (|a|^2 + |b|^2).

    `observations` has one `value` per `group` and `item`, and is read several times. The group
    effects a are eliminated in closed form, leaving one linear equation per item. For up to
    `max_direct_items` items, Spark aggregates the system in one pass and NumPy solves it on the
    driver. Larger systems use a distributed conjugate gradient solver, which raises RuntimeError
    if it does not converge.
    """
    group_window = Window.partitionBy("group")
    weighted = observations.withColumn(
        "share", 1 / (count("*").over(group_window) + penalty)
    )
    adjusted_value = col("value") - col("share") * F.sum("value").over(group_window)
    equations = (
        weighted.withColumn("adjusted", adjusted_value)
        .groupBy("item")
        .agg(
            (count("*") + float(penalty)).alias("diagonal"),
            F.sum("adjusted").alias("target"),
        )
    )
    local_equations = equations.limit(max_direct_items + 1).toArrow()
    if local_equations.num_rows > max_direct_items:
        return _solve_iteratively(stage(weighted), stage(equations))
    return _solve_directly(observations, local_equations, penalty)


def _solve_directly(
    observations: DataFrame, equations: pa.Table, penalty: float
) -> DataFrame:
    baskets = observations.groupBy("group").agg(collect_list("item").alias("items"))
    weights = array_repeat(1 / (size("items") + penalty), size("items"))
    pair_sums = compute_pair_sums(baskets.withColumn("values", weights)).select(
        "item_a", "item_b", "sum_a"
    )
    coupling = pair_sums.toArrow()

    items = equations["item"].combine_chunks()
    idx_a, idx_b = (
        pc.index_in(coupling[name], items).to_numpy() for name in ("item_a", "item_b")
    )
    matrix = np.zeros((len(items), len(items)))
    matrix[idx_a, idx_b] = matrix[idx_b, idx_a] = -coupling["sum_a"].to_numpy()
    matrix += np.diag(equations["diagonal"].to_numpy())
    effects = np.linalg.solve(matrix, equations["target"].to_numpy())
    return observations.sparkSession.createDataFrame(
        pa.table({"item": items, "effect": effects})
    )


def _solve_iteratively(weighted: DataFrame, equations: DataFrame) -> DataFrame:
    def collect_sum(df: DataFrame, expression: str) -> float:
        return df.agg(F.sum(expr(expression))).first()[0]

    state = equations.selectExpr(
        "item",
        "diagonal",
        "0D AS effect",
        "target AS residual",
        "target / diagonal AS direction",
    )
    error = initial_error = collect_sum(state, "residual * residual / diagonal")
    for _ in range(_MAX_ITERATIONS):
        if error <= initial_error * _RESIDUAL_TOLERANCE**2:
            return state.select("item", "effect")
        coupling_term = col("share") * F.sum("direction").over(
            Window.partitionBy("group")
        )
        with_direction = null_safe_join(
            weighted, state.select("item", "direction"), ["item"]
        )
        with_coupling = with_direction.withColumn("pull", coupling_term)
        state = stage(
            state.join(
                with_coupling.groupBy("item").agg(F.sum("pull").alias("pull")), "item"
            )
            .withColumn("product", expr("diagonal * direction - pull"))
            .drop("pull")
        )
        step_size = error / collect_sum(state, "direction * product")
        state = state.withColumn("effect", col("effect") + step_size * col("direction"))
        state = state.withColumn(
            "residual", col("residual") - step_size * col("product")
        )
        previous_error = error
        error = collect_sum(state, "residual * residual / diagonal")
        direction = expr("residual / diagonal") + error / previous_error * col(
            "direction"
        )
        state = state.withColumn("direction", direction)
    raise RuntimeError(f"the item effects did not converge in {_MAX_ITERATIONS} steps")
