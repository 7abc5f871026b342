"""DuckDB SQL for the training examples and the backtest."""

from meterflow.plans.usage_sql import BACKFILL_USAGE_HISTORY, CAPPED_USAGE_STEPS

FORECAST_EXAMPLES = f"""
SELECT h.*, coalesce(sum(hours), 0) / 30 AS outcome
FROM ({BACKFILL_USAGE_HISTORY}) h
LEFT JOIN ({CAPPED_USAGE_STEPS}) s
    ON h.asset_id = s.asset_id AND start_ts >= as_of AND end_ts <= as_of + INTERVAL 30 DAY
WHERE as_of <= DATE '2025-01-01'
GROUP BY ALL
"""

BACKTEST_BLEND = f"""
SELECT as_of, predictor, count(*) AS n_assets, avg(abs(forecast - outcome)) AS mae,
    sqrt(avg((forecast - outcome) ** 2)) AS rmse
FROM (
    UNPIVOT ({FORECAST_EXAMPLES})
    ON COLUMNS('avg_daily|weighted_avg_usage') INTO NAME predictor VALUE forecast)
GROUP BY as_of, predictor
"""
