"""Side-by-side comparisons of usage methods and blend rules."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, min_by, struct, when

from meterflow.functions.blends import (
    renormalized_blend,
    summed_blend,
    summed_blend_or_null,
)
from meterflow.functions.times import descending_time_key


def compare_blend_rules(report: DataFrame) -> DataFrame:
    """Apply all three blend rules to the window averages in a span or ratio report."""
    return report.select(
        "asset_id",
        "alt_id",
        summed_blend().alias("blend_sum"),
        summed_blend_or_null().alias("blend_sum_or_null"),
        renormalized_blend().alias("blend_renormalized"),
    )


def compare_methods(capped: DataFrame, span: DataFrame, ratio: DataFrame) -> DataFrame:
    """Return each asset's daily and yearly usage by method, from its latest row in each report."""
    reports = {
        "capped": capped.withColumnRenamed("annual_usage", "avg_yearly_usage"),
        "span": span,
        "ratio": ratio,
    }
    metrics = struct(
        col("weighted_avg_usage").alias("daily"),
        col("avg_yearly_usage").alias("yearly"),
    )
    latest_first = struct(descending_time_key(col("read_ts")), "alt_id")
    method_dfs = (
        report.select(
            "asset_id",
            lit(method).alias("method"),
            metrics.alias("figures"),
            latest_first.alias("preference"),
        )
        for method, report in reports.items()
    )

    def latest_metrics(method: str) -> Column:
        return min_by("figures", when(col("method") == method, col("preference")))

    return (
        reduce(DataFrame.unionByName, method_dfs)
        .groupBy("asset_id")
        .agg(*(latest_metrics(method).alias(method) for method in reports))
        .select(
            "asset_id",
            *(col(method).daily.alias(f"{method}_daily") for method in reports),
            *(col(method).yearly.alias(f"{method}_yearly") for method in reports),
            sum(col(method).isNotNull().cast("int") for method in reports).alias(
                "n_methods"
            ),
        )
    )
