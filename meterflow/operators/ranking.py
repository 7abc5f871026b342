"""Exact ranks and quantiles that avoid moving a whole group or table into a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, lit, when

from meterflow.functions.text import null_to_empty
from meterflow.series import Series, scans
from meterflow.sources.scratch import materialize


def with_rank(series: Series) -> Series:
    """Add ``rank`` (1-based, in series order) and ``n_ranked`` (row count per key)."""
    return series.scan(
        rank=scans.row_number(), n_ranked=scans.aggregate_over_key(F.sum, lit(1))
    )


def with_global_rank(
    df: DataFrame, order_cols: Sequence[str], rank_col: str
) -> DataFrame:
    """Materialize ``df`` with a 1-based ``rank_col``, ordered by the unique key ``order_cols``."""
    global_series = Series.of(
        materialize(df.withColumn("_all", lit("all"))), "_all", order_cols
    )
    return materialize(
        global_series.scan(**{rank_col: scans.row_number()}).rows.select(
            *df.columns, rank_col
        )
    )


def quantile_term(
    value: Column, rank: Column, n_ranked: Column, probability: float
) -> Column:
    """Return a row's weighted term. Summing the terms gives the linearly interpolated quantile."""
    weight = 1 - F.abs(rank - 1 - probability * (n_ranked - 1))
    return when(weight > 0, value * weight)


def rank_history(readings: DataFrame) -> DataFrame:
    """Rank readings by time and by meter within each alternate serial, and across the fleet.

    Nulls sort last, ingestion order breaks ties, and readings with a null serial form one group.
    """
    by_time = ["no_time", "read_ts"]
    by_meter = ["no_meter", "meter"]
    with_sort_keys = readings.select(
        "ingest_seq",
        "alt_id",
        "read_ts",
        "meter",
        col("read_ts").isNull().alias("no_time"),
        col("meter").isNull().alias("no_meter"),
        null_to_empty(concat(lit("="), "alt_id")).alias("machine"),
    )
    fleet_ranked = with_global_rank(
        with_sort_keys, [*by_time, *by_meter, "ingest_seq"], "fleet_rank"
    )
    return (
        Series.of(fleet_ranked, "machine", [*by_time, "ingest_seq"])
        .scan(time_rank=scans.row_number())
        .reordered([*by_meter, "time_rank"])
        .scan(meter_rank=scans.row_number())
        .rows.select(
            "ingest_seq",
            "alt_id",
            "read_ts",
            "meter",
            "time_rank",
            "meter_rank",
            "fleet_rank",
        )
    )
