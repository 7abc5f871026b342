"""Shared DuckDB SQL fragments. Each input table is expected as a view of the same name."""

AS_OF = "TIMESTAMP '2025-02-20 00:00:00'"


def strip_sql(column: str) -> str:
    """Build SQL that trims leading and trailing Unicode whitespace from ``column``."""
    whitespace = r"[\t-\r\x{85}\p{Z}]+"
    return f"regexp_replace({column}, '^{whitespace}|{whitespace}$', '', 'g')"


def days_between(start: str, end: str) -> str:
    """Build SQL for the fractional days from ``start`` to ``end``."""
    return f"((epoch_us({end}) - epoch_us({start})) / 86400e6)"


def normalize_sql(source_table: str) -> str:
    """Build SQL that trims the readings' string columns and nulls out non-finite meter values."""
    return f"""
    SELECT * REPLACE (
        {strip_sql("asset_id")} AS asset_id,
        {strip_sql("alt_id")} AS alt_id,
        {strip_sql("unit")} AS unit,
        {strip_sql("source_code")} AS source_code,
        CASE WHEN isfinite(meter) THEN meter END AS meter)
    FROM {source_table}
    """


READINGS = normalize_sql("meter_readings")

USABLE_READINGS = f"""
SELECT * FROM ({READINGS})
WHERE asset_id IS NOT NULL AND read_ts IS NOT NULL AND meter BETWEEN 1 AND 200000
"""

POINTS = f"SELECT asset_id, read_ts, max(meter) AS meter FROM ({USABLE_READINGS}) GROUP BY ALL"

FLAGGED_POINTS = f"""
SELECT *,
    CASE WHEN meter < prev_meter THEN 'rollback'
         WHEN meter - prev_meter > 24 * ceil({days_between("prev_ts", "read_ts")}) THEN 'spike'
    END AS kind
FROM (
    SELECT *, lag(read_ts) OVER w AS prev_ts, lag(meter) OVER w AS prev_meter
    FROM ({POINTS})
    WINDOW w AS (PARTITION BY asset_id ORDER BY read_ts))
"""
