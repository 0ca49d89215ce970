"""Keys that tell the rows of a table of texts apart, also where ids are missing or repeated."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def text_row_key(id_col: str, text_col: str) -> list[Column]:
    """``doc``, the id with null after all others, and ``text_key``, a hash of the text."""
    return [F.coalesce(F.col(id_col).cast("long"), F.lit((1 << 63) - 1)).alias("doc"),
            F.xxhash64(text_col).alias("text_key")]
