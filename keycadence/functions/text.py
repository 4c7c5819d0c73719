"""String helpers for keys, character classes and labels such as layout names."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    char,
    coalesce,
    col,
    concat,
    decode,
    lit,
    lower,
    lpad,
    nullif,
    trim,
    unhex,
    when,
)

# Unicode general categories for each character class. Unmatched keys are classified as `other`.
CHARACTER_CLASS_PATTERNS = {
    "lower": r"\p{Ll}",
    "upper": r"\p{Lu}",
    "digit": r"\p{Nd}",
    "symbol": r"\p{P}\p{S}",
    "space": r"\p{Z}\t\n\r",
}
CHARACTER_CLASSES = (*CHARACTER_CLASS_PATTERNS, "other")


def code_point_to_char(code_point_col: str = "code_point") -> Column:
    """Convert a code point to a character; null for surrogates and values outside Unicode."""
    code = col(code_point_col)
    # Spark's `char` wraps around at 256, so decode larger code points as UTF-32. Prepending a
    # byte-order mark (BOM) prevents a U+FEFF value from being consumed as the BOM.
    utf32 = unhex(concat(lit("0000FEFF"), lpad(F.hex(code), 8, "0")))
    is_scalar = code.between(0, 0x10FFFF) & ~code.between(0xD800, 0xDFFF)
    return when(code.between(0, 255), char(code)).when(
        is_scalar, decode(utf32, "UTF-32")
    )


def has_key() -> Column:
    """Check that `key_char` is neither null nor empty. Whitespace counts as a valid key."""
    return col("key_char").isNotNull() & (col("key_char") != "")


def filter_valid_keys(keystats_df: DataFrame) -> DataFrame:
    """Keep keystats rows with a valid key, and rename `key_char` to `key`."""
    return keystats_df.filter(has_key()).withColumnRenamed("key_char", "key")


def character_class(key_col: str = "key") -> Column:
    """Classify a key as one of `CHARACTER_CLASSES`. Multi-code-point keys are always `other`."""
    matches = (
        when(col(key_col).rlike(rf"\A[{pattern}]\z"), class_name)
        for class_name, pattern in CHARACTER_CLASS_PATTERNS.items()
    )
    return coalesce(*matches, lit("other"))


def normalize_label(label_col: str) -> Column:
    """Trim and lowercase a label, returning null if the result is empty."""
    return nullif(lower(trim(label_col)), lit(""))
