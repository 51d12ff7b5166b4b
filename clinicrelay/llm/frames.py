"""Column helpers shared by the corpus operators."""

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from clinicrelay.llm.arrays import slice_by_bytes


def sanitize_text(column: Column | str) -> Column:
    """Convert a column to valid UTF-8 text, replacing nulls with empty strings."""
    column = F.col(column) if isinstance(column, str) else column
    return F.make_valid_utf8(F.coalesce(column.cast("string"), F.lit("")))


def text_digest(column: Column | str) -> Column:
    """Return a content hash for exact matching: the first 22 Base64 characters of the SHA-256."""
    return F.substring(F.base64(F.unhex(F.sha2(sanitize_text(column), 256))), 1, 22)


def row_key(id_col: str, text_col: str) -> Column:
    """Build a join key that identifies a document even if its id is null or duplicated."""
    return F.struct(
        F.col(id_col).alias("id"),
        F.xxhash64(sanitize_text(text_col)).alias("text_hash"),
    )


def make_text_udf(
    func: Callable[..., pa.Array], return_type: str
) -> Callable[..., Column]:
    """Wrap ``func(texts, *other_cols)`` as an Arrow UDF applied to row slices of sanitized text."""

    def apply_in_slices(*columns: pa.Array) -> pa.Array:
        results = [
            func(*(column[rows] for column in columns))
            for rows in slice_by_bytes(columns[0])
        ]
        return pa.concat_arrays(results)

    udf = F.arrow_udf(apply_in_slices, return_type)
    return lambda text, *other_cols: udf(sanitize_text(text), *other_cols)
