"""Row-by-row comparison of two versions of a table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, expr, isnull, lit, when


def diff_rows(
    old_df: DataFrame,
    new_df: DataFrame,
    key_cols: Sequence[str],
    tolerance: float = 1e-9,
) -> DataFrame:
    """Return the key and `change` type (`added`, `removed` or `changed`) of each differing row.

    Keys and values are compared with null-safe equality. Doubles within `tolerance` are treated as
    equal, because distributed summation order causes rounding differences between runs.
    """

    def build_equality_sql(name: str, dtype: str) -> str:
        is_equal = f"old.`{name}` <=> new.`{name}`"
        is_close = f"abs(old.`{name}` - new.`{name}`) <= {tolerance}"
        return f"({is_equal} OR {is_close})" if dtype == "double" else is_equal

    keys_match = " AND ".join(f"old.`{name}` <=> new.`{name}`" for name in key_cols)
    values_match = " AND ".join(
        build_equality_sql(name, dtype) for name, dtype in new_df.dtypes
    )
    old_flagged = old_df.withColumn("_present", lit(True)).alias("old")
    new_flagged = new_df.withColumn("_present", lit(True)).alias("new")
    change_type = (
        when(isnull("old._present"), "added")
        .when(isnull("new._present"), "removed")
        .when(expr(f"({values_match}) IS NOT TRUE"), "changed")
    )
    key_exprs = (
        coalesce(f"new.{name}", f"old.{name}").alias(name) for name in key_cols
    )
    compared = old_flagged.join(new_flagged, expr(keys_match), "full").select(
        *key_exprs, change_type.alias("change")
    )
    return compared.filter("change IS NOT NULL")
