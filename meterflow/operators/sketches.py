"""Fleet-wide estimates from mergeable sketches, which shuffle only kilobytes per partition."""

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    coalesce,
    col,
    collect_list,
    count,
    element_at,
    get,
    grouping_id,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    least,
    lit,
    percentile_approx,
    posexplode,
    struct,
    theta_intersection,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union,
    when,
    xxhash64,
)

from meterflow.functions.text import is_non_empty, null_to_empty, strip
from meterflow.functions.times import month_label, start_of_month
from meterflow.operators.feeds import FEEDS, Feed
from meterflow.operators.fleet import ALL
from meterflow.operators.readings import is_usable

# Distinct counts use 2**14 buckets, for a standard error of about 0.8%.
SKETCH_BITS = 14

# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1_000


def active_assets(readings: DataFrame) -> DataFrame:
    """Estimate distinct assets with a valid reading by month and source, by month and overall."""
    grain = element_at(
        lit(["source", "month", "fleet"]), bit_count(col("rolled_up")) + 1
    )
    # Hash first so that the empty serial is counted; the HLL sketch skips empty strings.
    sketch = hll_sketch_agg(xxhash64("asset_id"), SKETCH_BITS)
    return (
        readings.where(is_usable())
        .groupBy(
            start_of_month(col("read_ts")).alias("month"),
            null_to_empty("source_code").alias("source"),
        )
        .agg(count("*").alias("n_rows"), sketch.alias("assets"))
        .rollup("month", "source")
        .agg(
            grouping_id().alias("rolled_up"),
            F.sum("n_rows").alias("n_rows"),
            hll_sketch_estimate(hll_union_agg("assets")).alias("approx_assets"),
        )
        .select(
            grain.alias("grain"),
            coalesce(month_label(col("month")), lit(ALL)).alias("read_month"),
            coalesce("source", lit(ALL)).alias("source_code"),
            "n_rows",
            "approx_assets",
        )
    )


def rate_quantiles(
    cleaned: DataFrame, percentiles: Sequence[int] = (5, 25, 50, 75, 95)
) -> DataFrame:
    """Compute approximate percentiles of the cleaned daily rates for each source."""
    probabilities = [percentile / 100 for percentile in percentiles]
    return (
        cleaned.groupBy(null_to_empty("source_code").alias("source_code"))
        .agg(
            count("*").alias("n_rates"),
            percentile_approx("daily_rate", probabilities, QUANTILE_ACCURACY).alias(
                "rates"
            ),
        )
        .select(
            "source_code", "n_rates", posexplode("rates").alias("index", "daily_rate")
        )
        .select(
            "source_code",
            get(lit(list(percentiles)), "index").alias("pct"),
            "n_rates",
            "daily_rate",
        )
    )


def heavy_hitter_serials(readings: DataFrame, min_support: float = 0.005) -> DataFrame:
    """Return alternate serials that account for at least ``min_support`` of the readings.

    A frequent-items sketch yields at most ``2 / min_support`` candidates with no false negatives.
    A second scan counts only the candidates, which avoids shuffling all the serials.
    """
    serials = readings.select("alt_id").dropna()
    (candidates,) = serials.freqItems(["alt_id"], min_support / 2).first()
    candidate_id = when(col("alt_id").isin(candidates), col("alt_id"))
    counts = serials.groupBy(candidate_id.alias("alt_id")).agg(
        count("*").alias("approx_rows")
    )
    return (
        counts.agg(
            collect_list(struct("alt_id", "approx_rows")).alias("suspects"),
            F.sum("approx_rows").alias("total_rows"),
        )
        .select(inline("suspects"), "total_rows")
        .where(
            col("alt_id").isNotNull()
            & (col("approx_rows") / col("total_rows") >= min_support)
        )
    )


def feed_overlap(staged: DataFrame) -> DataFrame:
    """Estimate the distinct assets in the union and intersection of each pair of feeds."""
    asset_id = col("asset_id")

    def build_sketch(feed: Feed) -> Column:
        feed_asset_id = when(col("feed_no") == feed.number, asset_id)
        return theta_sketch_agg(feed_asset_id, SKETCH_BITS).alias(feed.table)

    def estimate_overlap(feed_a: Feed, feed_b: Feed) -> Column:
        union_size = theta_sketch_estimate(
            theta_union(feed_a.table, feed_b.table, SKETCH_BITS)
        )
        intersection_size = theta_sketch_estimate(
            theta_intersection(feed_a.table, feed_b.table)
        )
        return struct(
            lit(feed_a.number).alias("feed_a"),
            lit(feed_b.number).alias("feed_b"),
            union_size.alias("approx_either"),
            least(intersection_size, union_size).alias("approx_both"),
        )

    return (
        staged.withColumn("asset_id", strip("asset_id"))
        .where(is_non_empty(asset_id))
        .agg(*map(build_sketch, FEEDS))
        .select(
            inline(array(*(estimate_overlap(*pair) for pair in combinations(FEEDS, 2))))
        )
    )
