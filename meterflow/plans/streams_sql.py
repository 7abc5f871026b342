"""DuckDB SQL for the expected output of the streaming jobs after all input is processed."""

from meterflow.plans.common_sql import (
    AS_OF,
    FLAGGED_POINTS,
    READINGS,
    USABLE_READINGS,
    days_between,
    strip_sql,
)
from meterflow.plans.feeds_sql import (
    CONFORM_INSPECTION_FEED,
    CONFORM_TELEMATICS_FEED,
    STAGE_FEED_READINGS,
)
from meterflow.plans.usage_sql import CAPPED_USAGE_REPORT

STREAM_USAGE_REFRESH = CAPPED_USAGE_REPORT

STREAM_STAGE_FEEDS = f"SELECT * EXCLUDE (row_seq) FROM ({STAGE_FEED_READINGS})"

# Models a single micro-batch. Across batches, the stream keeps whichever duplicate arrives first.
STREAM_DEDUP_READINGS = f"""
SELECT asset_id, read_ts, meter, ingest_seq, alt_id, source_code
FROM ({READINGS})
WHERE asset_id IS NOT NULL AND read_ts IS NOT NULL AND meter IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY asset_id, read_ts, meter ORDER BY ingest_seq) = 1
"""

STREAM_LATEST_READING = f"""
SELECT asset_id, alt_id, read_ts, meter, source_code,
    max(meter) OVER (PARTITION BY asset_id) AS max_meter,
    min(read_ts) OVER (PARTITION BY asset_id) AS first_seen_ts
FROM ({USABLE_READINGS})
QUALIFY row_number() OVER (
    PARTITION BY asset_id
    ORDER BY read_ts DESC, meter DESC,
        CASE source_code WHEN 'Bd' THEN 1 WHEN 'W' THEN 2 WHEN 'So' THEN 3 ELSE 4 END,
        ingest_seq) = 1
"""

STREAM_DAILY_SOURCE_COUNTS = f"""
SELECT read_ts::DATE AS read_date, coalesce(source_code, '') AS source_code, count(*) AS n_rows,
    count(*) FILTER (coalesce(asset_id, '') = '') AS n_no_serial,
    count(*) FILTER (meter IS NULL) AS n_no_meter,
    count(*) FILTER (meter NOT BETWEEN 1 AND 200000) AS n_out_of_range
FROM ({READINGS})
WHERE read_ts IS NOT NULL
GROUP BY 1, 2
"""

STREAM_SLIDING_USAGE = f"""
SELECT * REPLACE (CASE WHEN avg_daily <= 24 THEN avg_daily END AS avg_daily)
FROM (
    SELECT asset_id,
        time_bucket(INTERVAL 10 DAY, read_ts, TIMESTAMP '1970-01-01') - to_days(back)
            AS window_start,
        min(read_ts) AS first_ts, max(read_ts) AS last_ts, min(meter) AS min_meter,
        max(meter) AS max_meter,
        (max_meter - min_meter) / nullif(floor({days_between("first_ts", "last_ts")}), 0)
            AS avg_daily
    FROM (SELECT *, unnest([0, 10, 20]) AS back FROM ({USABLE_READINGS}))
    GROUP BY 1, 2)
"""

STREAM_METER_ALERTS = f"""
SELECT asset_id, read_ts, kind, meter, prev_ts, prev_meter
FROM ({FLAGGED_POINTS})
WHERE kind IS NOT NULL
"""

_DEVICE_REPORTS = f"""
SELECT {strip_sql("serial_number")} AS asset_id, smu_reported_time AS read_ts, count(*) AS n
FROM telematics_daily
WHERE serial_number IS NOT NULL AND smu_reported_time IS NOT NULL
GROUP BY 1, 2
"""

STREAM_SILENCE_ALERTS = f"""
SELECT asset_id, read_ts AS last_report_ts, read_ts + INTERVAL 10 DAY AS raised_ts,
    lead(read_ts) OVER (PARTITION BY asset_id ORDER BY read_ts) AS cleared_ts,
    cleared_ts IS NULL AS is_open
FROM ({_DEVICE_REPORTS})
WHERE asset_id <> '' AND read_ts BETWEEN {AS_OF} - INTERVAL 730 DAY AND {AS_OF} + INTERVAL 7 DAY
QUALIFY coalesce(raised_ts < cleared_ts, raised_ts <= {AS_OF})
"""

STREAM_REPORTING_SESSIONS = f"""
WITH flagged AS (
    SELECT *,
        read_ts > lag(read_ts) OVER (PARTITION BY asset_id ORDER BY read_ts) + INTERVAL 72 HOUR
            AS opens
    FROM ({_DEVICE_REPORTS})
)
SELECT asset_id, min(read_ts) AS first_ts, max(read_ts) AS last_ts, sum(n)::BIGINT AS n_reports
FROM (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY asset_id ORDER BY read_ts) AS spell
    FROM flagged)
GROUP BY asset_id, spell
"""

STREAM_INSPECTION_MATCH = f"""
SELECT row_seq, i.asset_id, i.read_ts, i.meter,
    if(d.read_ts >= i.read_ts - INTERVAL 24 HOUR, d.read_ts, NULL) AS device_ts,
    if(d.read_ts >= i.read_ts - INTERVAL 24 HOUR, d.meter, NULL) AS device_meter
FROM (SELECT * REPLACE ({strip_sql("asset_id")} AS asset_id) FROM ({CONFORM_INSPECTION_FEED})) i
ASOF LEFT JOIN (
    SELECT nullif({strip_sql("asset_id")}, '') AS asset_id, read_ts, max(meter) AS meter
    FROM ({CONFORM_TELEMATICS_FEED})
    WHERE meter BETWEEN 1 AND 200000
    GROUP BY 1, 2) d
ON i.asset_id = d.asset_id AND i.read_ts >= d.read_ts
"""
