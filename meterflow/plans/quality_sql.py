"""DuckDB SQL for the data quality queries."""

from meterflow.plans.common_sql import (
    AS_OF,
    FLAGGED_POINTS,
    POINTS,
    READINGS,
    USABLE_READINGS,
    days_between,
)
from meterflow.plans.usage_sql import CAPPED_USAGE_REPORT

LAST_TRUSTED_READING = f"""
SELECT asset_id, trusted_ts, max(meter) FILTER (read_ts = trusted_ts) AS trusted_meter,
    max(read_ts) AS latest_ts, arg_max(meter, read_ts) AS latest_meter,
    count(*) FILTER (read_ts > trusted_ts) AS n_skipped
FROM (
    SELECT *, max(read_ts) FILTER (kind IS NULL) OVER (PARTITION BY asset_id) AS trusted_ts
    FROM ({FLAGGED_POINTS})
    WHERE read_ts <= {AS_OF})
GROUP BY asset_id, trusted_ts
"""

ESTIMATE_CURRENT_METER = f"""
SELECT *, trusted_meter + weighted_avg_usage * age_days AS estimated_meter
FROM (
    SELECT asset_id, trusted_ts, trusted_meter, {days_between("trusted_ts", AS_OF)} AS age_days,
        coalesce(weighted_avg_usage, 0) AS weighted_avg_usage
    FROM ({LAST_TRUSTED_READING}) LEFT JOIN ({CAPPED_USAGE_REPORT}) USING (asset_id))
"""

SERVICE_DUE_FORECAST = f"""
SELECT asset_id, estimated_meter, floor(trusted_meter / 500) * 500 + 500 AS service_meter,
    service_meter - estimated_meter AS hours_left,
    hours_left / nullif(weighted_avg_usage, 0) AS due_in_days, hours_left <= 0 AS is_due
FROM ({ESTIMATE_CURRENT_METER})
"""

OUT_OF_SEQUENCE_READINGS = f"""
SELECT asset_id, read_ts, meter, min(read_ts) OVER (PARTITION BY asset_id, peak_meter) AS peak_ts,
    peak_meter, peak_meter - meter AS shortfall
FROM (
    SELECT *, max(meter) OVER (PARTITION BY asset_id ORDER BY read_ts) AS peak_meter
    FROM ({POINTS}))
QUALIFY meter < peak_meter
"""

METER_REPLACEMENTS = f"""
SELECT *, sum(old_meter - new_meter) OVER (PARTITION BY asset_id ORDER BY read_ts) AS carried_hours
FROM (
    SELECT asset_id, read_ts, meter AS new_meter, lag(read_ts) OVER w AS old_ts,
        lag(meter) OVER w AS old_meter
    FROM ({POINTS})
    WINDOW w AS (PARTITION BY asset_id ORDER BY read_ts)
    QUALIFY count(*) OVER (w ROWS BETWEEN 3 PRECEDING AND 2 FOLLOWING) = 6
        AND max(meter) OVER (w ROWS BETWEEN CURRENT ROW AND 2 FOLLOWING)
            < min(meter) OVER (w ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING) / 2)
"""

REPORTING_GAPS = f"""
SELECT asset_id, read_ts AS gap_start, lead(read_ts) OVER w AS gap_end,
    {days_between("read_ts", f"coalesce(gap_end, {AS_OF})")} AS gap_days,
    lead(meter) OVER w - meter AS meter_gain
FROM ({POINTS})
WHERE read_ts <= {AS_OF}
WINDOW w AS (PARTITION BY asset_id ORDER BY read_ts)
QUALIFY gap_days > 10
"""

_FLAT_RUNS = f"""
SELECT asset_id, min(read_ts) AS start_ts, max(read_ts) AS end_ts, meter, count(*) AS n_points,
    {days_between("min(read_ts)", "max(read_ts)")} AS idle_days, bool_or(is_latest) AS is_ongoing
FROM (
    SELECT *, read_ts = max(read_ts) OVER (PARTITION BY asset_id) AS is_latest,
        row_number() OVER (PARTITION BY asset_id ORDER BY read_ts)
            - row_number() OVER (PARTITION BY asset_id, meter ORDER BY read_ts) AS run
    FROM ({POINTS}))
GROUP BY asset_id, meter, run
"""

IDLE_PERIODS = f"SELECT * FROM ({_FLAT_RUNS}) WHERE idle_days >= 10"

FROZEN_METER_SPELLS = f"""
SELECT r.* EXCLUDE (idle_days, is_ongoing), read_ts AS catch_up_ts,
    p.meter - r.meter AS catch_up_gain,
    catch_up_gain - 24 * {days_between("end_ts", "read_ts")} AS uncounted_hours
FROM ({_FLAT_RUNS}) r JOIN ({FLAGGED_POINTS}) p ON r.asset_id = p.asset_id AND end_ts = prev_ts
WHERE kind = 'spike' AND catch_up_gain <= 24 * ceil({days_between("start_ts", "read_ts")})
"""

SOURCE_METER_CONFLICTS = f"""
SELECT asset_id, read_date, count(*) AS n_sources,
    first(source_code ORDER BY meter, source_code) AS low_source, min(meter) AS low_meter,
    first(source_code ORDER BY meter DESC, source_code) AS high_source, max(meter) AS high_meter
FROM (
    SELECT asset_id, read_ts::DATE AS read_date, source_code, max(meter) AS meter
    FROM ({USABLE_READINGS})
    WHERE source_code IS NOT NULL
    GROUP BY ALL)
GROUP BY asset_id, read_date
HAVING high_meter - low_meter > 24
"""

SOURCE_DATE_CONFLICTS = f"""
SELECT asset_id, meter,
    first(source_code ORDER BY last_date, source_code) AS early_source,
    min(last_date) AS early_date,
    first(source_code ORDER BY first_date DESC, source_code) AS late_source,
    max(first_date) AS late_date,
    (late_date - early_date)::INTEGER AS days_apart
FROM (
    SELECT asset_id, meter, source_code, min(read_ts)::DATE AS first_date,
        max(read_ts)::DATE AS last_date
    FROM ({USABLE_READINGS})
    WHERE source_code IS NOT NULL
    GROUP BY ALL)
GROUP BY asset_id, meter
HAVING late_date > early_date
"""

CHECK_MANUAL_AGAINST_TELEMATICS = f"""
WITH automatic AS (
    SELECT asset_id, read_ts, max(meter) AS meter
    FROM ({USABLE_READINGS})
    WHERE source_code = 'Bd'
    GROUP BY ALL
)
SELECT m.ingest_seq, m.asset_id, m.read_ts, m.meter, m.source_code,
    a.meter AS before_meter, b.meter AS after_meter,
    if(a.read_ts = b.read_ts, a.meter,
        a.meter + (b.meter - a.meter) * {days_between("a.read_ts", "m.read_ts")}
            / {days_between("a.read_ts", "b.read_ts")}) AS expected_meter,
    coalesce(a.meter - m.meter > 24 OR m.meter - b.meter > 24, FALSE) AS is_conflict
FROM ({USABLE_READINGS}) m
ASOF LEFT JOIN automatic a ON m.asset_id = a.asset_id AND m.read_ts >= a.read_ts
ASOF LEFT JOIN automatic b ON m.asset_id = b.asset_id AND m.read_ts <= b.read_ts
WHERE m.source_code IS DISTINCT FROM 'Bd'
"""

LATE_ARRIVAL_PROFILE = f"""
SELECT coalesce(source_code, '') AS source_code, date_trunc('month', loaded_at)::DATE AS load_month,
    count(*) AS n_rows, count(*) FILTER (newest_before > read_ts) AS n_out_of_order,
    count(*) FILTER (delay > 240) AS n_late, median(delay) AS median_delay_hours,
    max(delay) AS max_delay_hours
FROM (
    SELECT *, (epoch_us(loaded_at) - epoch_us(read_ts)) / 3600e6 AS delay,
        max(read_ts) OVER (
            PARTITION BY asset_id ORDER BY loaded_at
            RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW EXCLUDE GROUP) AS newest_before
    FROM ({READINGS})
    WHERE asset_id IS NOT NULL AND read_ts IS NOT NULL)
GROUP BY 1, 2
"""
