"""Low-cost approximate aggregations over the whole fleet."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from meterflow.jobs.staging import read_feeds
from meterflow.operators import cleaning, feeds, sketches
from meterflow.plans.common import AS_OF, load_readings


def approx_active_assets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct reporting assets per month and source, with totals."""
    return sketches.active_assets(load_readings(spark, data_dir))


def approx_rate_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of the cleaned daily rates per source."""
    return sketches.rate_quantiles(cleaning.clean(load_readings(spark, data_dir)))


def approx_heavy_serials(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy-hitter serials, such as placeholders and devices that report excessively."""
    return sketches.heavy_hitter_serials(load_readings(spark, data_dir))


def approx_feed_overlap(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Estimate the number of assets in the union and intersection of each pair of feeds."""
    return sketches.feed_overlap(
        feeds.combine_with_duplicates(read_feeds(spark, data_dir), as_of)
    )
