"""DuckDB SQL for the capped method."""

from meterflow.plans.common_sql import (
    AS_OF,
    POINTS,
    READINGS,
    days_between,
    normalize_sql,
    strip_sql,
)
from meterflow.plans.feeds_sql import staged, staged_in_order
from meterflow.plans.readings_sql import EXTRACT_READINGS


def _deltas_sql(readings: str) -> str:
    return f"""
    WITH first_copies AS (
        SELECT * FROM ({readings})
        WHERE asset_id IS NOT NULL AND read_ts IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY asset_id, read_ts, meter ORDER BY ingest_seq) = 1
    ), instants AS (
        SELECT asset_id, arg_max(alt_id, ingest_seq) AS alt_id, read_ts, max(meter) AS meter,
            arg_max(source_code, ingest_seq) AS source_code
        FROM first_copies
        GROUP BY ALL
    )
    SELECT *,
        meter - lag(meter) OVER w AS meter_delta,
        {days_between("lag(read_ts) OVER w", "read_ts")} AS elapsed_days,
        coalesce(meter < lag(meter) OVER w, FALSE) AS is_rollback
    FROM instants
    WINDOW w AS (PARTITION BY asset_id ORDER BY read_ts)
    """


def _intervals_sql(readings: str) -> str:
    return f"""
    SELECT *,
        least(greatest(coalesce(meter_delta, 0), 0), 24 * {days_between("start_ts", "end_ts")})
            AS hours
    FROM (
        SELECT asset_id, lag(read_ts) OVER w AS start_ts, read_ts AS end_ts,
            meter - lag(meter) OVER w AS meter_delta
        FROM ({_deltas_sql(readings)})
        WHERE NOT is_rollback
        WINDOW w AS (PARTITION BY asset_id ORDER BY read_ts))
    WHERE start_ts IS NOT NULL
    """


def _reports_sql(readings: str, report_dates: str, is_known: str = "TRUE") -> str:
    def sum_hours_sql(window_days: int) -> str:
        return f"coalesce(sum(hours) FILTER (start_ts >= as_of - INTERVAL {window_days} DAY), 0)"

    return f"""
    WITH dates(as_of) AS ({report_dates}), latest AS (
        SELECT as_of, asset_id, arg_max(alt_id, read_ts) AS alt_id,
            arg_max(meter, read_ts) AS meter, max(read_ts) AS read_ts,
            arg_max(source_code, read_ts) AS source_code
        FROM ({_deltas_sql(readings)}) JOIN dates ON {is_known}
        GROUP BY ALL
    ), averages AS (
        SELECT as_of, asset_id,
            {sum_hours_sql(10)} / 10 AS avg_daily_10d,
            {sum_hours_sql(30)} / 30 AS avg_daily_30d,
            {sum_hours_sql(90)} / 90 AS avg_daily_90d,
            {sum_hours_sql(180)} / 180 AS avg_daily_180d,
            {sum_hours_sql(365)} / 365 AS avg_daily_365d,
            {sum_hours_sql(365)} AS annual_usage
        FROM ({_intervals_sql(readings)}) JOIN dates ON end_ts <= as_of
        GROUP BY ALL
    )
    SELECT *,
        (0.5 * avg_daily_10d + 0.3 * avg_daily_30d + 0.1 * avg_daily_180d + 0.1 * avg_daily_365d)
        / (0.5 * sign(avg_daily_10d) + 0.3 * sign(avg_daily_30d) + 0.1 * sign(avg_daily_180d) + 0.1)
            AS weighted_avg_usage
    FROM latest JOIN averages USING (as_of, asset_id)
    WHERE annual_usage > 0
    """


def capped_report_sql(readings: str, as_of: str = AS_OF) -> str:
    """Build SQL for the capped report over ``readings``."""
    return (
        f"SELECT * EXCLUDE (as_of) FROM ({_reports_sql(readings, f'SELECT {as_of}')})"
    )


def refreshed_report_sql(as_of: str) -> str:
    """Build SQL for the capped report over the staged feeds."""
    return capped_report_sql(normalize_sql(f"({staged_in_order(as_of)})"), as_of)


def _run_counts_sql(as_of: str) -> str:
    extracted = f"""(
        SELECT DISTINCT * EXCLUDE (feed_no, row_seq)
            REPLACE (if(isfinite(meter), meter, NULL) AS meter)
        FROM ({staged(as_of)}))"""
    return f"""
    SELECT * EXCLUDE (n), n_assets_analyzed - n AS n_assets_dropped, n AS n_written
    FROM (
        SELECT ({as_of})::DATE AS as_of, (SELECT count(*) FROM ({staged(as_of)})) AS n_staged,
            count(*) AS n_extracted, count(DISTINCT (asset_id, read_ts, meter)) AS n_deduplicated,
            count(DISTINCT asset_id) AS n_assets_analyzed,
            (SELECT count(*) FROM ({refreshed_report_sql(as_of)})) AS n
        FROM ({normalize_sql(extracted)}))
    """


READING_DELTAS = _deltas_sql(READINGS)

CAPPED_USAGE_STEPS = _intervals_sql(READINGS)

CAPPED_USAGE_REPORT = capped_report_sql(READINGS)

USAGE_REFRESH_JOB = refreshed_report_sql(AS_OF)

USAGE_REFRESH_LOG = "UNION ALL".join(
    map(_run_counts_sql, ["TIMESTAMP '2025-01-20 00:00:00'", AS_OF])
)

_YEAR_START = f"{AS_OF} - INTERVAL 365 DAY"

_YEAR_STEPS = f"""
SELECT * FROM ({CAPPED_USAGE_STEPS}) WHERE start_ts >= {_YEAR_START} AND end_ts <= {AS_OF}
"""

_YEAR_METERS = f"""
SELECT *, lag(read_ts) OVER w AS start_ts, lag(meter) OVER w AS start_meter,
    place - lag(place) OVER w > 1 AS follows_null
FROM (
    SELECT asset_id, read_ts, meter, source_code,
        row_number() OVER (PARTITION BY asset_id ORDER BY read_ts) AS place
    FROM ({READING_DELTAS})
    WHERE NOT is_rollback AND read_ts BETWEEN {_YEAR_START} AND {AS_OF})
WHERE meter IS NOT NULL
WINDOW w AS (PARTITION BY asset_id ORDER BY read_ts)
"""

RECONCILE_USAGE_HOURS = f"""
SELECT asset_id, first_meter, last_meter, coalesce(annual_usage, 0) AS annual_usage,
    coalesce(cut_hours, 0) AS cut_hours, coalesce(fallen_hours, 0) AS fallen_hours,
    coalesce(unread_hours, 0) AS unread_hours
FROM (
    SELECT asset_id, arg_min(meter, read_ts) AS first_meter, arg_max(meter, read_ts) AS last_meter,
        sum(meter - start_meter) FILTER (follows_null) AS unread_hours
    FROM ({_YEAR_METERS})
    GROUP BY ALL)
LEFT JOIN (
    SELECT asset_id, sum(hours) AS annual_usage,
        sum(meter_delta - hours) FILTER (meter_delta > 0) AS cut_hours,
        sum(-meter_delta) FILTER (meter_delta < 0) AS fallen_hours
    FROM ({_YEAR_STEPS})
    GROUP BY ALL) USING (asset_id)
"""

USAGE_HOUR_ADJUSTMENTS = f"""
WITH meters AS ({_YEAR_METERS}), amounts AS (
    SELECT asset_id, end_ts AS read_ts, if(meter_delta < 0, 'fallen', 'cut') AS kind,
        abs(meter_delta) - hours AS hours
    FROM ({_YEAR_STEPS})
    UNION ALL
    SELECT asset_id, read_ts, 'unread', meter - start_meter FROM meters WHERE follows_null
)
SELECT asset_id, kind, start_ts, read_ts AS end_ts, start_meter, meter AS end_meter, hours,
    source_code
FROM amounts JOIN meters USING (asset_id, read_ts)
WHERE abs(hours) >= 1e-6
"""

_MONTH_STARTS = """
SELECT * FROM generate_series(TIMESTAMP '2024-03-01', TIMESTAMP '2025-02-01', INTERVAL 1 MONTH)
"""

BACKFILL_USAGE_HISTORY = f"""
SELECT * REPLACE (as_of::DATE AS as_of)
FROM ({_reports_sql(READINGS, _MONTH_STARTS, is_known="read_ts <= as_of")})
"""

USAGE_RUN_AUDIT = f"""
UNPIVOT (
    SELECT (SELECT count(*) FROM meter_readings) AS staged,
        count(*) AS extracted,
        count(DISTINCT (asset_id, read_ts, meter)) AS deduplicated,
        count(DISTINCT asset_id) FILTER (read_ts IS NOT NULL) AS assets_analyzed,
        (SELECT count(*) FROM ({CAPPED_USAGE_REPORT})) AS assets_reported,
        assets_analyzed - (SELECT count(*) FROM ({CAPPED_USAGE_REPORT})) AS assets_dropped
    FROM ({EXTRACT_READINGS}))
ON COLUMNS(*) INTO NAME stage VALUE n
"""

ASSET_METER_SUMMARY = f"""
SELECT asset_id, arg_max(alt_id, read_ts) AS alt_id, min(read_ts) AS first_seen_ts,
    max(read_ts) AS read_ts, arg_max(meter, read_ts) AS meter,
    arg_max(source_code, read_ts) AS source_code,
    max(meter) FILTER (meter BETWEEN 1 AND 200000) AS max_meter,
    last(read_ts ORDER BY meter, read_ts) FILTER (meter BETWEEN 1 AND 200000) AS max_meter_ts,
    count(*) AS n_instants, count(*) FILTER (is_rollback) AS n_rollbacks
FROM ({READING_DELTAS})
GROUP BY asset_id
"""

USAGE_BY_WINDOW = f"""
SELECT asset_id, window_days,
    count(*) FILTER (NOT is_rollback AND read_ts BETWEEN opening AND {AS_OF}) AS n_readings,
    coalesce(sum(worked) FILTER (start_ts >= opening AND read_ts <= {AS_OF}), 0) AS hours,
    least(hours / window_days, 12) AS avg_daily
FROM (
    SELECT *, {AS_OF} - to_days(window_days) AS opening
    FROM (
        SELECT d.*, start_ts, hours AS worked, unnest([10, 30, 90, 180, 365]) AS window_days
        FROM ({READING_DELTAS}) d
        LEFT JOIN ({CAPPED_USAGE_STEPS}) s ON d.asset_id = s.asset_id AND read_ts = end_ts))
GROUP BY 1, 2
"""

DAILY_USAGE_CALENDAR = f"""
SELECT asset_id, midnight::DATE AS usage_date,
    sum(hours * overlap / {days_between("start_ts", "end_ts")}) AS hours,
    24 * sum(overlap) AS covered_hours
FROM (
    SELECT *,
        {days_between("greatest(start_ts, midnight)", "least(end_ts, midnight + INTERVAL 1 DAY)")}
            AS overlap
    FROM ({CAPPED_USAGE_STEPS})
    JOIN range({AS_OF} - INTERVAL 365 DAY, {AS_OF}, INTERVAL 1 DAY) calendar(midnight)
        ON start_ts < midnight + INTERVAL 1 DAY AND end_ts > midnight)
GROUP BY 1, 2
"""

PRORATED_USAGE_BY_WINDOW = f"""
SELECT asset_id, window_days, sum(share) AS hours, sum(overlap) AS covered_days,
    sum(share) / sum(overlap) AS avg_daily
FROM (
    SELECT *, greatest(start_ts, {AS_OF} - to_days(window_days)) AS opening,
        {days_between("opening", f"least(end_ts, {AS_OF})")} AS overlap,
        hours * overlap / {days_between("start_ts", "end_ts")} AS share
    FROM (SELECT *, unnest([10, 30, 90, 180, 365]) AS window_days FROM ({CAPPED_USAGE_STEPS})))
WHERE overlap > 0
GROUP BY asset_id, window_days
"""

ROLLING_USAGE = f"""
WITH totals AS (
    SELECT *, sum(hours) OVER (PARTITION BY asset_id ORDER BY end_ts) AS total
    FROM ({CAPPED_USAGE_STEPS})
)
SELECT s.asset_id, s.end_ts AS read_ts,
    coalesce(s.total - a.total + a.hours, 0) / 10 AS avg_daily_10d,
    coalesce(s.total - b.total + b.hours, 0) / 30 AS avg_daily_30d
FROM totals s
ASOF LEFT JOIN totals a ON s.asset_id = a.asset_id AND s.end_ts - INTERVAL 10 DAY <= a.start_ts
ASOF LEFT JOIN totals b ON s.asset_id = b.asset_id AND s.end_ts - INTERVAL 30 DAY <= b.start_ts
"""

METER_TREND_PER_ASSET = f"""
SELECT asset_id, count(*) AS n_points, regr_slope(meter, elapsed) AS hours_per_day,
    regr_intercept(meter, elapsed) AS meter_at_as_of
FROM (SELECT *, {days_between(AS_OF, "read_ts")} AS elapsed FROM ({POINTS}))
WHERE elapsed BETWEEN -365 AND 0
GROUP BY asset_id
HAVING count(*) >= 2
"""

_MAKES = f"""
SELECT asset_id, first(make ORDER BY n DESC, make) AS make
FROM (
    SELECT {strip_sql("serial_number")} AS asset_id, {strip_sql("make")} AS make, count(*) AS n
    FROM telematics_daily
    GROUP BY 1, 2)
WHERE make <> ''
GROUP BY asset_id
"""

MONTHLY_USAGE_BY_MAKE = f"""
SELECT CASE grouping(maker, label) WHEN 0 THEN 'month' WHEN 1 THEN 'make' ELSE 'fleet' END AS grain,
    coalesce(maker, 'ALL') AS make, coalesce(label, 'ALL') AS usage_month, sum(hours) AS hours,
    count(DISTINCT asset_id) AS n_assets, count(DISTINCT asset_id) FILTER (hours > 0) AS n_working
FROM (
    SELECT asset_id, hours, coalesce(make, '') AS maker, strftime(end_ts, '%Y-%m') AS label
    FROM ({CAPPED_USAGE_STEPS}) LEFT JOIN ({_MAKES}) USING (asset_id))
GROUP BY ROLLUP (maker, label)
HAVING count(*) > 0
"""

TOP_ASSETS_BY_MAKE = f"""
SELECT make,
    row_number() OVER (PARTITION BY make ORDER BY round(annual_usage, 6) DESC, asset_id)::INTEGER
        AS usage_rank,
    asset_id, annual_usage, weighted_avg_usage,
    annual_usage / sum(annual_usage) OVER (PARTITION BY make) AS make_share
FROM (
    SELECT * REPLACE (coalesce(make, '') AS make)
    FROM ({CAPPED_USAGE_REPORT}) LEFT JOIN ({_MAKES}) USING (asset_id))
QUALIFY usage_rank <= 10
"""
