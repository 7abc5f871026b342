"""DuckDB SQL for the queries that load, clean and sort readings."""

from meterflow.plans.common_sql import READINGS, days_between, normalize_sql, strip_sql
from meterflow.plans.feeds_sql import validated_feed_rows


def clean_sql(readings: str, order: str = "read_ts") -> str:
    """Build SQL to clean ``readings``, computing deltas in ``read_ts`` or ``lowest_meter`` order."""
    return f"""
    WITH per_meter AS (
        SELECT *, min(read_ts) OVER (PARTITION BY alt_id) AS first_seen_ts
        FROM ({readings})
        WHERE alt_id IS NOT NULL AND read_ts IS NOT NULL AND meter BETWEEN 1 AND 200000
        QUALIFY row_number() OVER (PARTITION BY alt_id, meter ORDER BY read_ts DESC, ingest_seq) = 1
    ), per_instant AS (
        SELECT *, min(meter) OVER (PARTITION BY alt_id, read_ts) AS lowest_meter
        FROM per_meter
        QUALIFY meter = max(meter) OVER (PARTITION BY alt_id, read_ts)
    ), rated AS (
        SELECT *,
            meter - lag(meter) OVER w AS meter_delta,
            floor({days_between("lag(read_ts) OVER w", "read_ts")})::BIGINT AS whole_days
        FROM per_instant
        WINDOW w AS (PARTITION BY alt_id ORDER BY {order})
    )
    SELECT ingest_seq, asset_id, alt_id, read_ts, meter, unit, source_code, meter_delta, whole_days,
        if(whole_days = 0, meter_delta, meter_delta / whole_days) AS daily_rate, first_seen_ts
    FROM rated
    WHERE daily_rate BETWEEN 0 AND 24
    """


def format_number_sql(number: str) -> str:
    """Build SQL to format a number for row hashing, expanding DuckDB's negative exponents."""
    abs_text = f"abs({number}::DOUBLE)::VARCHAR"
    expanded_text = f"""'0.' || repeat('0', split_part({abs_text}, 'e-', 2)::INTEGER - 1)
        || replace(split_part({abs_text}, 'e-', 1), '.', '')"""
    return f"coalesce(if({number} < 0, '-', '') || if({abs_text} LIKE '%e-%', {expanded_text}, {abs_text}), 'nan')"


def format_timestamp_sql(timestamp: str) -> str:
    """Build SQL to format a timestamp for row hashing."""
    return f"replace(strftime({timestamp}, '%Y-%m-%d %H:%M:%S.%f'), '.000000', '')"


EXTRACT_READINGS = normalize_sql("""(
    SELECT min(ingest_seq) AS ingest_seq, asset_id, alt_id, read_ts,
        CASE WHEN isfinite(meter) THEN meter END AS meter, unit, source_code
    FROM meter_readings
    GROUP BY ALL)""")

_JUDGED_LINES = f"""
WITH bare AS (
    SELECT line_no, {strip_sql("COLUMNS(* EXCLUDE (line_no))")} FROM text_readings
), parsed AS (
    SELECT *,
        CASE WHEN read_text NOT LIKE '0000%' AND regexp_full_match(read_text,
            '\\d{{4}}-\\d\\d-\\d\\d([ T]([01]\\d|2[0-3]):\\d\\d:[0-5]\\d([.]\\d{{1,6}})?)?')
            THEN TRY_CAST(read_text AS TIMESTAMP) END AS read_ts,
        regexp_full_match(meter_text, '[+-]?(\\d+[.]?\\d*|[.]\\d+)([eE][+-]?\\d+)?') AS is_number,
        CASE WHEN is_number AND isfinite(TRY_CAST(meter_text AS DOUBLE))
            THEN TRY_CAST(meter_text AS DOUBLE) END AS meter
    FROM bare
)
SELECT *,
    CASE WHEN coalesce(read_text, '') = '' THEN 'missing_time'
         WHEN read_ts IS NULL THEN 'bad_time'
         WHEN NOT is_number AND NOT regexp_full_match(meter_text, '(?i)([+-]?(nan|inf|infinity))?')
             THEN 'bad_meter'
         WHEN meter IS NULL THEN 'no_meter'
         ELSE 'ok' END AS verdict
FROM parsed
"""

PARSE_TEXT_READINGS = f"""
SELECT line_no, asset_id, alt_id, read_ts, meter, unit, source_code
FROM ({_JUDGED_LINES})
WHERE verdict IN ('ok', 'no_meter')
"""

VALIDATE_TEXT_READINGS = f"""
SELECT coalesce(source_code, '') AS source_code, verdict, count(*) AS n_lines,
    min(line_no) AS first_line_no
FROM ({_JUDGED_LINES})
GROUP BY 1, 2
"""

PICK_BY_SOURCE_PRIORITY = f"""
SELECT ingest_seq, asset_id, alt_id, read_ts, meter, unit, source_code
FROM ({READINGS})
WHERE alt_id IS NOT NULL AND read_ts IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY alt_id, read_ts
    ORDER BY meter DESC NULLS LAST,
        CASE source_code WHEN 'Bd' THEN 1 WHEN 'W' THEN 2 WHEN 'So' THEN 3 ELSE 4 END,
        ingest_seq) = 1
"""

SORTED_READING_HISTORY = f"""
SELECT ingest_seq, alt_id, read_ts, meter,
    row_number() OVER (PARTITION BY alt_id ORDER BY read_ts, ingest_seq) AS time_rank,
    row_number() OVER (PARTITION BY alt_id ORDER BY meter, read_ts, ingest_seq) AS meter_rank,
    row_number() OVER (ORDER BY read_ts, meter, ingest_seq) AS fleet_rank
FROM ({EXTRACT_READINGS})
"""

CLEAN_READINGS = clean_sql(READINGS)

CLEAN_IN_METER_ORDER = clean_sql(READINGS, order="lowest_meter")

_FEEDS_BY_DAY = normalize_sql(f"""(
    SELECT * REPLACE (date_trunc('day', read_ts)::TIMESTAMP AS read_ts),
        row_number() OVER (ORDER BY list_position([2, 3, 1, 4], feed_no), row_seq) AS ingest_seq
    FROM ({validated_feed_rows(by_day=True)})
    WHERE fault IS NULL)""")

CLEAN_FEEDS_BY_DAY = f"SELECT * EXCLUDE (ingest_seq) FROM ({clean_sql(_FEEDS_BY_DAY)})"

CLEAN_READINGS_IQR = f"""
SELECT * EXCLUDE (q1, q3)
FROM (
    SELECT *,
        quantile_cont(daily_rate, 0.25) OVER (PARTITION BY alt_id) AS q1,
        quantile_cont(daily_rate, 0.75) OVER (PARTITION BY alt_id) AS q3
    FROM ({CLEAN_READINGS}))
WHERE daily_rate BETWEEN q1 - 0.95 * (q3 - q1) - 1e-9 AND q3 + 0.95 * (q3 - q1) + 1e-9
"""

HASH_CLEAN_READINGS = f"""
SELECT alt_id, read_ts, sha256(concat(
    coalesce(asset_id, 'None'), alt_id, {format_timestamp_sql("read_ts")}, {format_number_sql("meter")},
    coalesce(unit, 'None'), coalesce(source_code, 'None'), {format_number_sql("meter_delta")},
    {format_number_sql("whole_days")}, {format_number_sql("daily_rate")}, {format_timestamp_sql("first_seen_ts")}
)) AS row_hash
FROM ({CLEAN_READINGS})
"""

INTERPOLATE_DAILY_RATES = f"""
WITH instants AS (
    SELECT alt_id, read_ts, max(meter) AS meter
    FROM ({READINGS})
    WHERE alt_id IS NOT NULL AND read_ts IS NOT NULL
    GROUP BY ALL
), rates AS (
    SELECT alt_id, read_ts, row_number() OVER w AS row_no,
        (meter - lag(meter) OVER w)
            / greatest(floor({days_between("lag(read_ts) OVER w", "read_ts")}), 1) AS raw_rate
    FROM instants
    WINDOW w AS (PARTITION BY alt_id ORDER BY read_ts)
), known AS (
    SELECT * FROM rates WHERE raw_rate IS NOT NULL
)
SELECT r.alt_id, r.read_ts, r.raw_rate,
    CASE WHEN r.raw_rate IS NOT NULL THEN r.raw_rate
         WHEN r.row_no - a.row_no > 10 THEN NULL
         WHEN b.row_no IS NULL THEN a.raw_rate
         ELSE a.raw_rate + (b.raw_rate - a.raw_rate) * (r.row_no - a.row_no) / (b.row_no - a.row_no)
    END AS daily_rate
FROM rates r
ASOF LEFT JOIN known a ON r.alt_id = a.alt_id AND r.row_no >= a.row_no
ASOF LEFT JOIN known b ON r.alt_id = b.alt_id AND r.row_no <= b.row_no
"""
