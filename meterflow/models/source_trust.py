"""Iterative estimation of source reliability and consensus meter values.

This is truth discovery by weighted voting, based on Dong, Berti-Équille and Srivastava (2009).
Claims within 24 meter hours of each other are treated as the same value. A value's probability
increases with the reliability of its supporting sources, and a source's reliability is the mean
probability of its claims on the days that another source also reported.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, exp, lit, log, struct, try_divide

from meterflow.functions.feed_checks import PLACEHOLDER_METER
from meterflow.functions.numbers import clamp, null_to_zero
from meterflow.functions.text import null_to_empty
from meterflow.operators.conflicts import daily_claims
from meterflow.rules import HOURS_PER_DAY
from meterflow.sources.scratch import materialize

# Prior reliability of a source, and the weight of that prior in pseudo-observations.
PRIOR_RELIABILITY = 0.8
PRIOR_CHECKS = 5

# Approximate number of possible incorrect meter values, which makes chance agreement rare.
WRONG_VALUES = 100

_DAY = ["asset_id", "read_date"]


def reconcile(
    readings: DataFrame, tolerance: float = 0.005, max_passes: int = 200
) -> DataFrame:
    """Return the consensus meter per asset and day, with its source and source reliability.

    ``confidence`` is the probability that the consensus meter is correct. Readings without a source
    are grouped as one unnamed source. Placeholder meters are excluded from voting, so a day with
    only placeholders has a null meter and zero confidence. Estimation converges when no reliability
    changes by more than ``tolerance``, and raises if that takes more than ``max_passes``.
    """
    claims = materialize(
        daily_claims(readings.withColumn("source_code", null_to_empty("source_code")))
    )
    is_placeholder = col("meter") == PLACEHOLDER_METER
    valid_claims = claims.where(~is_placeholder)
    placeholder_claims = claims.where(is_placeholder).select(
        *_DAY, lit(0.0).alias("probability"), lit(0).alias("n_agreeing")
    )
    ranking_key = struct(
        "probability", "reliability", "meter", "source_code", "n_agreeing"
    )
    return (
        _with_claim_probability(
            valid_claims, source_reliability(valid_claims, tolerance, max_passes)
        )
        .unionByName(placeholder_claims, allowMissingColumns=True)
        .groupBy(*_DAY)
        .agg(F.max(ranking_key).alias("best"), count("meter").alias("n_sources"))
        .select(
            *_DAY,
            col("best.meter").alias("agreed_meter"),
            "best.source_code",
            col("best.reliability").alias("source_reliability"),
            col("best.probability").alias("confidence"),
            "n_sources",
            "best.n_agreeing",
        )
    )


def source_reliability(
    claims: DataFrame, tolerance: float, max_passes: int
) -> DataFrame:
    """Estimate ``reliability`` for each source that shares an asset and day with another source."""
    n_sources = count("*").over(Window.partitionBy(*_DAY))
    overlapping_claims = claims.withColumn("is_checkable", n_sources > 1).where(
        "is_checkable"
    )
    overlapping_claims = materialize(overlapping_claims.select(*claims.columns))
    expected_correct = F.sum("probability") + PRIOR_RELIABILITY * PRIOR_CHECKS
    smoothed = expected_correct / (count("*") + PRIOR_CHECKS)
    estimate = None
    for _ in range(max_passes):
        estimate = materialize(
            _with_claim_probability(overlapping_claims, estimate)
            .groupBy("source_code")
            .agg(
                clamp(F.round(smoothed, 6), 1e-6, 1 - 1e-6).alias("reliability"),
                F.abs(smoothed - F.max("reliability")).alias("movement"),
            )
        )
        if estimate.where(col("movement") > tolerance).isEmpty():
            return estimate.drop("movement")
    raise RuntimeError(
        f"source reliabilities were still moving after {max_passes} passes"
    )


def _with_claim_probability(
    claims: DataFrame, reliabilities: DataFrame | None
) -> DataFrame:
    """Add each claim's ``probability``. Each asset-day window partition has one row per source."""
    if reliabilities is None:
        claims = claims.withColumn("reliability", lit(PRIOR_RELIABILITY))
    else:
        joined = claims.join(reliabilities.drop("movement"), "source_code", "left")
        claims = joined.fillna({"reliability": PRIOR_RELIABILITY})
    meter_window = Window.partitionBy(*_DAY).orderBy("meter")
    agreement_window = meter_window.rangeBetween(-HOURS_PER_DAY, HOURS_PER_DAY)
    day_window = meter_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    vote_weight = log(WRONG_VALUES * col("reliability") / (1 - col("reliability")))
    # Subtract the day's maximum support before exponentiating to avoid overflow.
    odds = exp(col("support") - col("top_support"))
    unclaimed_odds = WRONG_VALUES * exp(-col("top_support"))
    odds_per_claim = odds / col("n_agreeing")
    competing_odds = F.sum(odds_per_claim).over(day_window) - F.sum(
        odds_per_claim
    ).over(agreement_window)
    return (
        claims.withColumns(
            {
                "support": F.sum(vote_weight).over(agreement_window),
                "n_agreeing": count("*").over(agreement_window),
            }
        )
        .withColumn("top_support", F.max("support").over(day_window))
        .withColumn(
            "probability",
            null_to_zero(try_divide(odds, odds + competing_odds + unclaimed_odds)),
        )
    )
