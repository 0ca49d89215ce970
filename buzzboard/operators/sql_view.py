"""Running SQL text over a DataFrame, for analysts who write their own reports."""

from __future__ import annotations

from pyspark.sql import DataFrame


def query_view(df: DataFrame, name: str, sql: str) -> DataFrame:
    """Expose ``df`` as the temporary view ``name`` and run ``sql`` over it.

    The SQL is planned by the same optimizer as the DataFrame jobs, so filters
    on the view still reach the underlying scan.
    """
    df.createOrReplaceTempView(name)
    return df.sparkSession.sql(sql)
