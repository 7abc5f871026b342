"""Definitions of the four source feeds and their mappings to the common reading schema.

Whitespace padding is preserved here and trimmed when the readings are normalized for analysis.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from datetime import datetime
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, greatest, lit, struct, to_json, when

from meterflow.functions.feed_checks import (
    has_code,
    has_prefix,
    is_blank,
    is_main_engine_sample,
    has_meter_reading,
)
from meterflow.functions.parsing import parse_sample_meter
from meterflow.functions.serials import alternate_serial, manufacturer_serial
from meterflow.functions.times import in_lookback_year, moment, start_of_day
from meterflow.operators.readings import (
    READING_COLUMNS,
    drop_exact_duplicates,
    normalize,
)
from meterflow.rules import TELEMATICS_SOURCE

# Codes and labels as they appear in the source systems.
HOURS_CODE = "H"
HOURS_LABEL = "Hours"
MAIN_MAKE_CODE = "AA"
MAIN_MAKE_NAME = "CATERPILLAR"
MAIN_MAKE_SHORT_NAME = "CAT"
JUNK_WORKSHOP_PREFIXES = (".", "/", "00")
JUNK_SAMPLE_PREFIXES = ("LOS",)
EXCLUDED_WORKSHOP_SOURCES = ("D", "V")

STAGED = "staged"
DUPLICATE = "repeat"
BAD_METER = "bad_meter"


@dataclass(frozen=True)
class FeedRules:
    """Validation rules and column mappings for a feed's raw rows.

    Attributes:
        tests: Validation predicates keyed by rejection reason, in reporting priority order.
        values: Expressions for each reading column except the unit.
    """

    tests: dict[str, Column]
    values: dict[str, Column]

    def passes(self) -> Column:
        """Combine all checks with AND, so the predicate can be pushed down to the scan."""
        return reduce(lambda left, right: left & right, self.tests.values())

    def first_failure(self) -> Column:
        """Return the rejection reason for the first failed check, or null if all pass."""
        failures = (
            when(~check.eqNullSafe(True), reason)
            for reason, check in self.tests.items()
        )
        return coalesce(*failures)


@dataclass(frozen=True)
class Feed:
    """A source table and a function that builds its rules from the end of the lookback year."""

    number: int
    table: str
    rules: Callable[[Column], FeedRules]
    drops_repeats: bool = False


def _maintenance_rules(as_of: Column) -> FeedRules:
    serial = col("eqmfsn")
    return FeedRules(
        tests={
            "unit": has_code("usgcde", HOURS_CODE),
            "serial": ~is_blank("eqmfsn")
            & ~has_prefix("eqmfsn", JUNK_WORKSHOP_PREFIXES),
            "source": ~has_code("insccd", *EXCLUDED_WORKSHOP_SOURCES),
            "no_meter": has_meter_reading("ltdsmu"),
            "date": in_lookback_year(col("usgda8"), as_of),
        },
        values={
            "asset_id": manufacturer_serial(serial, has_code("eqmfcd", MAIN_MAKE_CODE)),
            "alt_id": serial,
            "read_ts": col("usgda8"),
            "meter": col("cursmu"),
            "source_code": when(is_blank("insccd"), "Pm").otherwise(col("insccd")),
        },
    )


def _sample_rules(as_of: Column) -> FeedRules:
    meter = parse_sample_meter(col("meterreading"))
    return FeedRules(
        tests={
            "unit": has_code("sample_meter_units", HOURS_CODE),
            "serial": ~has_prefix("serialnumber", JUNK_SAMPLE_PREFIXES),
            "not_engine": is_main_engine_sample("testlist", "description"),
            "no_meter": ~is_blank("meterreading"),
            "date": in_lookback_year(col("sampleddate"), as_of),
            BAD_METER: meter.isNotNull(),
        },
        values={
            "asset_id": col("serialnumber"),
            "alt_id": col("dbsserialnumber"),
            "read_ts": col("sampleddate"),
            "meter": meter,
            "source_code": lit("So"),
        },
    )


def _inspection_rules(as_of: Column) -> FeedRules:
    serial = col("serialnumber")
    return FeedRules(
        tests={
            "unit": has_code("smutype", HOURS_LABEL),
            "no_meter": has_meter_reading("smu"),
            "date": in_lookback_year(col("dateopened"), as_of),
        },
        values={
            "asset_id": serial,
            "alt_id": alternate_serial(
                serial, has_code("manufacturer", MAIN_MAKE_NAME)
            ),
            "read_ts": col("dateopened"),
            "meter": col("smu"),
            "source_code": lit("Ci"),
        },
    )


def _telematics_rules(as_of: Column) -> FeedRules:
    serial = col("serial_number")
    return FeedRules(
        tests={
            "unit": has_code("smu_unit", HOURS_LABEL),
            "date": in_lookback_year(col("smu_reported_time"), as_of),
        },
        values={
            "asset_id": serial,
            "alt_id": alternate_serial(serial, has_code("make", MAIN_MAKE_SHORT_NAME)),
            "read_ts": col("smu_reported_time"),
            "meter": col("smu_value"),
            "source_code": lit(TELEMATICS_SOURCE),
        },
    )


def _any_source_maintenance_rules(as_of: Column) -> FeedRules:
    rules = _maintenance_rules(as_of)
    checks = {
        reason: check for reason, check in rules.tests.items() if reason != "source"
    }
    return replace(rules, tests=checks)


def _unrounded_sample_rules(as_of: Column) -> FeedRules:
    rules = _sample_rules(as_of)
    return replace(
        rules, values=rules.values | {"meter": col("meterreading").try_cast("double")}
    )


MAINTENANCE = Feed(1, "maintenance_log", _maintenance_rules)
SAMPLES = Feed(2, "oil_samples", _sample_rules, drops_repeats=True)
INSPECTIONS = Feed(3, "inspections", _inspection_rules)
TELEMATICS = Feed(4, "telematics_daily", _telematics_rules, drops_repeats=True)
FEEDS = (MAINTENANCE, SAMPLES, INSPECTIONS, TELEMATICS)

# Feeds for day-level cleaning. Feed order breaks ties, and the cleaning step deduplicates.
_DAY_FEEDS = (
    Feed(1, SAMPLES.table, _unrounded_sample_rules),
    Feed(2, INSPECTIONS.table, _inspection_rules),
    Feed(3, MAINTENANCE.table, _any_source_maintenance_rules),
    Feed(4, TELEMATICS.table, _telematics_rules),
)

RawFeeds = Mapping[str, DataFrame]


def accepted_rows(raw_df: DataFrame, feed: Feed, as_of: datetime) -> DataFrame:
    """Map a feed's valid rows to the reading schema without deduplicating. Supports streaming."""
    rules = feed.rules(moment(as_of))
    column_exprs = rules.values | {"unit": lit(HOURS_CODE)}
    columns = [column_exprs[name].alias(name) for name in READING_COLUMNS]
    return raw_df.where(rules.passes()).select("row_seq", *columns)


def allow_future_dates(feed: Feed) -> Feed:
    """Return a copy of the feed that also accepts rows dated after the lookback year."""

    def build_rules(as_of: Column) -> FeedRules:
        return feed.rules(greatest(as_of, feed.rules(as_of).values["read_ts"]))

    return replace(feed, rules=build_rules)


def conform(raw_df: DataFrame, feed: Feed, as_of: datetime) -> DataFrame:
    """Return a feed's readings for the calendar year up to ``as_of``, deduplicated if configured."""
    accepted = accepted_rows(raw_df, feed, as_of)
    return (
        drop_exact_duplicates(accepted, "row_seq") if feed.drops_repeats else accepted
    )


def with_feed_no(df: DataFrame, feed: Feed) -> DataFrame:
    """Add ``feed_no`` as the first column."""
    return df.select(lit(feed.number).alias("feed_no"), "*")


def combine(
    raw_feeds: RawFeeds, as_of: datetime, feeds: Sequence[Feed] = FEEDS
) -> DataFrame:
    """Union the readings of all feeds. ``raw_feeds`` maps table names to raw DataFrames."""
    feed_dfs = (
        with_feed_no(conform(raw_feeds[feed.table], feed, as_of), feed)
        for feed in feeds
    )
    return reduce(DataFrame.unionByName, feed_dfs)


def combine_with_duplicates(raw_feeds: RawFeeds, as_of: datetime) -> DataFrame:
    """Run :func:`combine` without deduplication shuffles, for callers unaffected by duplicates."""
    return combine(
        raw_feeds, as_of, tuple(replace(feed, drops_repeats=False) for feed in FEEDS)
    )


def dedup_key() -> Column:
    """Build the deduplication key for rows of the combined feeds.

    The key is the feed number and reading columns, plus ``row_seq`` for feeds that keep duplicates.
    """
    keeps_duplicates = col("feed_no").isin(
        [feed.number for feed in FEEDS if not feed.drops_repeats]
    )
    row_seq = when(keeps_duplicates, col("row_seq")).alias("row_seq")
    return struct("feed_no", row_seq, *READING_COLUMNS)


def exclude_known_rows(combined: DataFrame, existing: DataFrame) -> DataFrame:
    """Anti-join the combined feeds against ``existing`` on the deduplication key."""
    join_key = dedup_key().alias("identity")
    new_rows = combined.select("*", join_key).join(
        existing.select(join_key), "identity", "left_anti"
    )
    return new_rows.drop("identity")


def as_readings(combined: DataFrame) -> DataFrame:
    """Normalize combined feeds, using ``(feed_no, row_seq)`` as the ingestion order."""
    ingest_seq = struct("feed_no", "row_seq").alias("ingest_seq")
    return normalize(combined.select(ingest_seq, *READING_COLUMNS))


def readings_by_day(raw_feeds: RawFeeds, as_of: datetime) -> DataFrame:
    """Return readings truncated to the day, with all workshop sources and unrounded sample meters."""
    readings = as_readings(combine(raw_feeds, as_of, _DAY_FEEDS))
    return readings.withColumn("read_ts", start_of_day(col("read_ts")))


def unreadable_samples(
    samples: DataFrame, as_of: datetime, feed: Feed = SAMPLES
) -> DataFrame:
    """Return raw samples rejected only for an unparseable meter value. Supports streaming."""
    return samples.where(feed.rules(moment(as_of)).first_failure() == BAD_METER)


def rejected_rows(raw_df: DataFrame, feed: Feed, as_of: datetime) -> DataFrame:
    """Return rejected raw rows as JSON, with the rejection reason in ``outcome``.

    ``n_rows`` counts the raw rows each result represents, since identical rows share a ``row_seq``.
    """
    rules = feed.rules(moment(as_of))
    json_options = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}
    row_json = to_json(struct(*raw_df.columns), json_options).alias("raw_row")
    rejected = raw_df.withColumns(
        {"outcome": rules.first_failure(), "n_rows": lit(1).cast("long")}
    )
    rejected = rejected.where(col("outcome").isNotNull())
    if feed.drops_repeats:
        staged = conform(raw_df, feed, as_of).select(
            "row_seq", lit(1).alias("n_staged")
        )
        n_duplicates = col("count") - coalesce("n_staged", lit(0))
        duplicates = (
            raw_df.where(rules.passes())
            .groupBy(*raw_df.columns)
            .count()
            .join(staged, "row_seq", "left")
            .select(
                *raw_df.columns,
                lit(DUPLICATE).alias("outcome"),
                n_duplicates.alias("n_rows")
            )
            .where(col("n_rows") > 0)
        )
        rejected = rejected.unionByName(duplicates)
    return with_feed_no(rejected.select("row_seq", "outcome", "n_rows", row_json), feed)
