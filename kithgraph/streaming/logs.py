"""Tables partitioned by month, so a micro-batch can append without scanning the full history."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from kithgraph.sources.published import PublishedTable


class MonthlyLog:
    """An append-only table partitioned by ``month_start`` and deduplicated on ``key`` across batches.

    A redelivered row has the same timestamp as the original, so only the batch's own months can contain duplicates.
    """

    def __init__(
        self, spark: SparkSession, path: str, key: str, schema: str | None = None
    ) -> None:
        self._table = PublishedTable(
            spark, path, schema and f"{schema}, month_start date"
        )
        self._key = key

    def enter(self, df: DataFrame, months: list[str]) -> None:
        """Append rows whose key is not already in the log. ``months`` must cover every row of ``df``."""
        self._table.append_new(
            df, self._key, in_months(months), partition_by=["month_start"]
        )

    def read(self, months: list[str] | None = None) -> DataFrame:
        """Read the whole log, or only the partitions for ``months`` if given."""
        df = self._table.read()
        return (df if months is None else df.where(in_months(months))).drop(
            "month_start"
        )


def with_month(df: DataFrame, timestamp_column: str) -> DataFrame:
    """Add a ``month_start`` column by truncating ``timestamp_column`` to the month."""
    return df.withColumn(
        "month_start", expr(f"trunc(date({timestamp_column}), 'month')")
    )


def get_distinct_months(df: DataFrame) -> list[str]:
    """Return the distinct ``month_start`` values as strings."""
    return df.selectExpr("collect_set(string(month_start))").first()[0]


def in_months(months: list[str]) -> Column:
    return col("month_start").cast("string").isin(months)
