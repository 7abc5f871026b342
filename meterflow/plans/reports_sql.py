"""DuckDB SQL for the span and ratio methods."""

from collections.abc import Callable, Sequence

from meterflow.plans.common_sql import READINGS, days_between, normalize_sql
from meterflow.plans.feeds_sql import staged_in_order
from meterflow.plans.readings_sql import (
    CLEAN_FEEDS_BY_DAY,
    CLEAN_IN_METER_ORDER,
    CLEAN_READINGS,
    clean_sql,
    format_number_sql,
    format_timestamp_sql,
)
from meterflow.plans.usage_sql import CAPPED_USAGE_REPORT


def _round_tenth_sql(number: str) -> str:
    return f"round_even(({number}) * 10, 0) / 10"


def _yearly(start_ts: str) -> str:
    whole_days = f"floor({days_between(start_ts, 'max(read_ts)')})"
    return _round_tenth_sql(
        f"fsum(meter_delta ORDER BY read_ts) / nullif({whole_days}, 0) * 365.25e0"
    )


def _span_average(inside: str) -> str:
    observed_days = days_between(f"min(read_ts) {inside}", f"max(read_ts) {inside}")
    rate = f"(max(meter) {inside} - min(meter) {inside}) / nullif(floor({observed_days}), 0)"
    return f"CASE WHEN {rate} <= 24 THEN {rate} END"


def _ratio_average(inside: str) -> str:
    return f"fsum(meter_delta ORDER BY read_ts) {inside} / nullif(sum(whole_days) {inside}, 0)"


def _report_sql(
    readings: str,
    average_fn: Callable[[str], str],
    windows: Sequence[int] = (10, 30, 90, 180, 365),
    digest: str = "sha256",
) -> str:
    window_averages = ", ".join(
        f"{_round_tenth_sql(average_fn(f'FILTER (read_ts >= newest - INTERVAL {n} DAY)'))} AS avg_daily_{n}d"
        for n in windows
    )
    weighted_average = """coalesce(avg_daily_10d, 0) * 0.5e0 + coalesce(avg_daily_30d, 0) * 0.3e0
        + coalesce(avg_daily_180d, 0) * 0.1e0 + coalesce(avg_daily_365d, 0) * 0.1e0"""
    return f"""
    WITH totals AS (
        SELECT asset_id, alt_id, {window_averages}, arg_max(meter, read_ts) AS meter,
            max(read_ts) AS read_ts, arg_max(source_code, read_ts) AS source_code,
            {_yearly("min(first_seen_ts)")} AS avg_yearly_usage
        FROM (SELECT *, max(read_ts) OVER () AS newest FROM ({readings}))
        WHERE asset_id IS NOT NULL
        GROUP BY asset_id, alt_id
        HAVING max(read_ts) >= max(newest) - INTERVAL 365 DAY
    ), blended AS (
        SELECT *, {_round_tenth_sql(weighted_average)} AS weighted_avg_usage FROM totals
    )
    SELECT *, {digest}(concat(
        {", ".join(format_number_sql(f"avg_daily_{n}d") for n in windows)},
        {format_number_sql("meter")}, {format_timestamp_sql("read_ts")}, coalesce(source_code, 'None'),
        {format_number_sql("avg_yearly_usage")}, {format_number_sql("weighted_avg_usage")})) AS row_hash
    FROM blended
    """


def _latest_per_asset(report: str) -> str:
    return f"""
    SELECT * FROM ({report})
    QUALIFY row_number() OVER (PARTITION BY asset_id ORDER BY read_ts DESC, alt_id) = 1
    """


SPAN_USAGE_REPORT = _report_sql(CLEAN_READINGS, _span_average)

SPAN_REFRESH_JOB = _report_sql(
    clean_sql(normalize_sql(f"({staged_in_order()})")), _span_average
)

RATIO_USAGE_REPORT = _report_sql(
    CLEAN_READINGS, _ratio_average, (10, 30, 180, 365), "md5"
)

METER_ORDER_USAGE_REPORT = _report_sql(CLEAN_IN_METER_ORDER, _ratio_average)

RATIO_REFRESH_JOB = f"""
SELECT * FROM ({_report_sql(CLEAN_FEEDS_BY_DAY, _ratio_average)})
QUALIFY meter = max(meter) OVER (PARTITION BY alt_id)
"""

_EARLIER_READINGS = (
    f"SELECT * FROM ({READINGS}) WHERE loaded_at < TIMESTAMP '2025-02-01'"
)

UPSERT_REPORT_CHANGES = f"""
SELECT asset_id, alt_id,
    CASE WHEN old.row_hash IS NULL THEN 'insert'
         WHEN new.row_hash IS NULL THEN 'delete'
         WHEN old.row_hash <> new.row_hash THEN 'update'
         ELSE 'unchanged' END AS change_type,
    old.row_hash AS old_hash, new.row_hash AS new_hash, new.meter, new.weighted_avg_usage
FROM ({_report_sql(clean_sql(_EARLIER_READINGS), _span_average)}) old
FULL JOIN ({SPAN_USAGE_REPORT}) new USING (asset_id, alt_id)
"""

ANNUALIZED_USAGE = f"""
SELECT asset_id, alt_id, min(read_ts) AS first_ts, max(read_ts) AS last_ts,
    sum(meter_delta) AS total_hours, {_yearly("min(read_ts)")} AS avg_yearly_usage
FROM ({CLEAN_READINGS})
WHERE asset_id IS NOT NULL
GROUP BY asset_id, alt_id
"""

COMPARE_BLENDS = f"""
SELECT asset_id, alt_id, any_value(weighted_avg_usage) AS blend_sum,
    any_value(weighted_avg_usage) FILTER (average IS NOT NULL) AS blend_sum_or_null,
    sum(weight * average) FILTER (average > 0) / sum(weight) FILTER (average > 0)
        AS blend_renormalized
FROM (
    SELECT *, unnest([0.5, 0.3, 0.1, 0.1]) AS weight,
        unnest([avg_daily_10d, avg_daily_30d, avg_daily_180d, avg_daily_365d]) AS average
    FROM ({SPAN_USAGE_REPORT}))
GROUP BY asset_id, alt_id
"""

COMPARE_USAGE_METHODS = f"""
SELECT asset_id, capped.weighted_avg_usage AS capped_daily, span.weighted_avg_usage AS span_daily,
    ratio.weighted_avg_usage AS ratio_daily, capped.annual_usage AS capped_yearly,
    span.avg_yearly_usage AS span_yearly, ratio.avg_yearly_usage AS ratio_yearly,
    list_count([capped.read_ts, span.read_ts, ratio.read_ts])::INTEGER AS n_methods
FROM ({CAPPED_USAGE_REPORT}) capped
FULL JOIN ({_latest_per_asset(SPAN_USAGE_REPORT)}) span USING (asset_id)
FULL JOIN ({_latest_per_asset(RATIO_USAGE_REPORT)}) ratio USING (asset_id)
"""
