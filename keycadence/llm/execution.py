"""How the operators run: Arrow batches of bounded size, state per worker, and staged tables."""

import gc
from collections.abc import Callable, Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col, length, lit, struct, xxhash64

from keycadence.llm.arrays import lengths_to_offsets, run_offsets
from keycadence.workspace import stage

SLICE_BYTES = 2**22

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def iter_slices(rows: pa.Array, size: int = SLICE_BYTES) -> Iterator[slice]:
    """Cut texts or lists into runs of at most `size` bytes or elements, plus one whole row."""
    measure = (
        pc.list_value_length if pa.types.is_nested(rows.type) else pc.binary_length
    )
    lengths = measure(rows).fill_null(0).to_numpy().astype(np.int64)
    cuts = run_offsets(lengths_to_offsets(lengths)[:-1] // size).tolist()
    return map(slice, cuts[:-1], cuts[1:])


def sliced_udf(
    function: Callable[..., pa.Array], result_type: str, size: int = SLICE_BYTES
) -> Callable[..., Column]:
    """An Arrow UDF that sees each batch in `slices` of its first column, to bound its memory."""

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            columns = batch if isinstance(batch, tuple) else (batch,)
            for at in iter_slices(columns[0], size):
                yield function(*(column[at] for column in columns))
                pa.default_memory_pool().release_unused()

    apply.__name__ = function.__name__
    return arrow_udf(apply, result_type)


def struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    """The result of a UDF that returns a struct."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def cache_per_worker[T](
    spark: SparkSession, build: Callable[..., T], *arguments
) -> Callable[[], T]:
    """A function for tasks that returns `build(*arguments)`, built once in each Python worker.

    The arguments are broadcast, so the caller must know a bound on their size.
    """
    shared = spark.sparkContext.broadcast({"arguments": arguments})

    def get() -> T:
        state = shared.value
        if "built" not in state:
            # A reused worker may still hold an earlier job's model in a cycle of objects.
            gc.collect()
            state["built"] = build(*state["arguments"])
        return state["built"]

    return get


@contextmanager
def freeing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Let each query in the block remove its shuffle files when it ends."""
    if spark.conf.get(_SHUFFLE_CLEANUP_CONF) == "true":
        yield
        return
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, "false")


def staged(rows: DataFrame) -> DataFrame:
    """Write `rows` to a table in the shared folder, and free the shuffle files that led to it."""
    with freeing_shuffles(rows.sparkSession):
        return stage(rows)


def fingerprint(*columns: Column | str) -> Column:
    """128 bits that stand for the values, as 64 would collide among billions of rows."""
    return struct(
        *(xxhash64(lit(seed), *columns).alias(f"half{seed}") for seed in (1, 2))
    )


def rewrite_texts(rows: DataFrame, text: Column) -> DataFrame:
    """Unpack the struct column `document` with a new text, and any `n_chars` to match."""
    document = col("document").withField("text", col("text"))
    fields = rows.schema["document"].dataType
    if "n_chars" in fields.names:
        document = document.withField(
            "n_chars", length("text").cast(fields["n_chars"].dataType)
        )
    rewritten = rows.select("document", text.alias("text")).select(
        document.alias("document")
    )
    return rewritten.select("document.*")
