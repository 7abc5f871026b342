"""DuckDB SQL for the entity resolution queries, written for clarity rather than speed."""

from string import ascii_lowercase, ascii_uppercase

from meterflow.plans.common_sql import READINGS, USABLE_READINGS
from meterflow.plans.usage_sql import capped_report_sql

AMBIGUOUS_SERIAL_PAIRS = f"""
SELECT *, count(*) OVER (PARTITION BY asset_id) AS alts_of_asset,
    count(*) OVER (PARTITION BY alt_id) AS assets_of_alt,
    row_number() OVER (PARTITION BY alt_id ORDER BY n_readings DESC, asset_id) = 1 AS is_main
FROM (
    SELECT asset_id, alt_id, count(*) AS n_readings, min(read_ts) AS first_ts,
        max(read_ts) AS last_ts
    FROM ({READINGS})
    WHERE asset_id <> '' AND alt_id <> ''
    GROUP BY ALL)
QUALIFY alts_of_asset > 1 OR assets_of_alt > 1
"""

MATCH_MISTYPED_SERIALS = f"""
WITH serials AS (
    SELECT asset_id, count(*) AS n,
        translate(asset_id, '{ascii_lowercase}', '{ascii_uppercase}') AS text
    FROM ({READINGS})
    WHERE length(asset_id) >= 6
    GROUP BY asset_id
), deletions AS (
    SELECT *, left(text, place - 1) || substr(text, place + 1) AS rest
    FROM (SELECT *, unnest(generate_series(1, length(text))) AS place FROM serials)
), neighbours AS (
    SELECT a.asset_id AS one, b.asset_id AS other
    FROM deletions a JOIN deletions b USING (place, rest)
    UNION SELECT a.asset_id, b.asset_id FROM deletions a JOIN serials b ON a.rest = b.text
    UNION SELECT b.asset_id, a.asset_id FROM deletions a JOIN serials b ON a.rest = b.text
)
SELECT a.asset_id, b.asset_id AS suggested_id, (a.text <> b.text)::INTEGER AS edits,
    a.n AS n_readings, b.n AS suggested_readings
FROM neighbours JOIN serials a ON one = a.asset_id JOIN serials b ON other = b.asset_id
WHERE b.n > a.n
QUALIFY row_number() OVER (PARTITION BY a.asset_id ORDER BY edits, b.n DESC, b.asset_id) = 1
"""


def _meter_distance_sql(candidate_column: str) -> str:
    return f"""(
    SELECT if(coalesce(early, late) IS NULL, NULL,
        greatest(least(early, late) - d.meter, d.meter - greatest(early, late), 0))
    FROM (
        SELECT arg_max(meter, read_ts) FILTER (read_ts <= d.read_ts) AS early,
            arg_min(meter, read_ts) FILTER (read_ts >= d.read_ts) AS late
        FROM points WHERE asset_id = d.{candidate_column}))"""


RESOLVE_SERIAL_CONFLICTS = f"""
WITH usable AS (
    SELECT * FROM ({USABLE_READINGS}) WHERE asset_id <> ''
), owners AS (
    SELECT alt_id, first(asset_id ORDER BY n DESC, asset_id) AS owner_id
    FROM (SELECT alt_id, asset_id, count(*) AS n FROM usable WHERE alt_id <> '' GROUP BY ALL)
    GROUP BY alt_id
), points AS (
    SELECT asset_id, read_ts, max(meter) AS meter
    FROM usable LEFT JOIN owners USING (alt_id)
    WHERE (owner_id <> asset_id) IS NOT TRUE
    GROUP BY ALL
)
SELECT *,
    if(coalesce(owner_miss, 'inf') < coalesce(asset_miss, 'inf'), owner_id, asset_id) AS resolved_id
FROM (
    SELECT ingest_seq, asset_id, read_ts, meter, owner_id,
        {_meter_distance_sql("asset_id")} AS asset_miss, {_meter_distance_sql("owner_id")} AS owner_miss
    FROM (SELECT * FROM usable JOIN owners USING (alt_id) WHERE owner_id <> asset_id) d)
"""

MACHINE_IDENTITY_GROUPS = f"""
WITH RECURSIVE links AS (
    SELECT DISTINCT unnest([asset_id, alt_id]) AS one, unnest([alt_id, asset_id]) AS other
    FROM ({READINGS})
), reach(serial, reached) AS (
    SELECT one, one FROM links WHERE one <> ''
    UNION
    SELECT serial, other FROM reach JOIN links ON reached = one WHERE other <> ''
)
SELECT serial, min(reached) AS group_id, count(*) AS group_size FROM reach GROUP BY serial
"""

_READINGS_BY_GROUP = f"""
SELECT * REPLACE (group_id AS asset_id)
FROM ({READINGS}) JOIN ({MACHINE_IDENTITY_GROUPS}) ON asset_id = serial
"""

USAGE_BY_MACHINE_IDENTITY = f"""
SELECT * EXCLUDE (serial, asset_id)
FROM ({MACHINE_IDENTITY_GROUPS}) JOIN ({capped_report_sql(_READINGS_BY_GROUP)}) ON asset_id = serial
"""
