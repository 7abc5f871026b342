"""DuckDB SQL for the feed queries."""

from meterflow.plans.common_sql import AS_OF, days_between, strip_sql


def _outside_year(ts_column: str, as_of: str) -> str:
    return f"({ts_column} BETWEEN {as_of} - INTERVAL 1 YEAR AND {as_of}) IS NOT TRUE"


def validated_feed_rows(as_of: str = AS_OF, by_day: bool = False) -> str:
    """Build SQL mapping each raw feed row to a reading, with its first failed rule as ``fault``."""
    excluded_source = (
        "FALSE" if by_day else "(rtrim(insccd, ' ') NOT IN ('D', 'V')) IS NOT TRUE"
    )
    meter_type = "DOUBLE" if by_day else "DECIMAL(20, 2)"
    return f"""
    SELECT 1 AS feed_no, row_seq,
        CASE WHEN rtrim(eqmfcd, ' ') = 'AA' AND eqmfsn LIKE '0%' AND length(rtrim(eqmfsn, ' ')) = 9
             THEN substr(eqmfsn, 2, 8) ELSE eqmfsn END AS asset_id,
        eqmfsn AS alt_id, usgda8 AS read_ts, cursmu AS meter, 'H' AS unit,
        CASE WHEN rtrim(insccd, ' ') = '' THEN 'Pm' ELSE insccd END AS source_code,
        CASE WHEN rtrim(usgcde, ' ') IS DISTINCT FROM 'H' THEN 'unit'
             WHEN regexp_matches(eqmfsn, '^( *$|[./]|00)') IS NOT FALSE THEN 'serial'
             WHEN {excluded_source} THEN 'source'
             WHEN (ltdsmu <> 1) IS NOT TRUE THEN 'no_meter'
             WHEN {_outside_year("usgda8", as_of)} THEN 'date'
        END AS fault
    FROM maintenance_log
    UNION ALL
    SELECT 2, row_seq, serialnumber, dbsserialnumber, sampleddate,
        TRY_CAST(meterreading AS {meter_type})::VARCHAR::DOUBLE, 'H', 'So',
        CASE WHEN rtrim(sample_meter_units, ' ') IS DISTINCT FROM 'H' THEN 'unit'
             WHEN (serialnumber NOT LIKE 'LOS%') IS NOT TRUE THEN 'serial'
             WHEN (testlist LIKE 'ENG%' AND rtrim(description, ' ') NOT LIKE '%REAR') IS NOT TRUE
                 THEN 'not_engine'
             WHEN (rtrim(meterreading, ' ') <> '') IS NOT TRUE THEN 'no_meter'
             WHEN {_outside_year("sampleddate", as_of)} THEN 'date'
             WHEN NOT regexp_full_match(meterreading, ' *[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+) *')
                 OR length(regexp_extract(meterreading, '^[ +-]*0*([0-9]*)', 1)) > 16
                 THEN 'bad_meter'
        END
    FROM oil_samples
    UNION ALL
    SELECT 3, row_seq, serialnumber,
        if(rtrim(manufacturer, ' ') = 'CATERPILLAR', concat('0', serialnumber), serialnumber),
        dateopened, smu, 'H', 'Ci',
        CASE WHEN rtrim(smutype, ' ') IS DISTINCT FROM 'Hours' THEN 'unit'
             WHEN (smu <> 1) IS NOT TRUE THEN 'no_meter'
             WHEN {_outside_year("dateopened", as_of)} THEN 'date'
        END
    FROM inspections
    UNION ALL
    SELECT 4, row_seq, serial_number,
        if(rtrim(make, ' ') = 'CAT', concat('0', serial_number), serial_number),
        smu_reported_time, smu_value, 'H', 'Bd',
        CASE WHEN rtrim(smu_unit, ' ') IS DISTINCT FROM 'Hours' THEN 'unit'
             WHEN {_outside_year("smu_reported_time", as_of)} THEN 'date'
        END
    FROM telematics_daily
    """


def _feed_outcomes(as_of: str) -> str:
    return f"""
    SELECT * EXCLUDE (fault),
        CASE WHEN fault IS NOT NULL THEN fault
             WHEN feed_no IN (2, 4) AND row_number() OVER (
                 PARTITION BY feed_no, fault, asset_id, alt_id, read_ts, meter ORDER BY row_seq) > 1
                 THEN 'repeat'
             ELSE 'staged' END AS outcome
    FROM ({validated_feed_rows(as_of)})
    """


def staged(as_of: str) -> str:
    """Build SQL for the staging table at ``as_of``."""
    return f"SELECT * EXCLUDE (outcome) FROM ({_feed_outcomes(as_of)}) WHERE outcome = 'staged'"


def staged_in_order(as_of: str = AS_OF) -> str:
    """Build the :func:`staged` query with the ingestion order added as ``ingest_seq``."""
    ingest_seq = "row_number() OVER (ORDER BY feed_no, row_seq)"
    return f"SELECT {ingest_seq} AS ingest_seq, * FROM ({staged(as_of)})"


def _staged_feed_sql(number: int) -> str:
    return f"SELECT * EXCLUDE (feed_no) FROM ({staged(AS_OF)}) WHERE feed_no = {number}"


STAGE_FEED_READINGS = staged(AS_OF)
CONFORM_MAINTENANCE_FEED = _staged_feed_sql(1)
CONFORM_SAMPLE_FEED = _staged_feed_sql(2)
CONFORM_INSPECTION_FEED = _staged_feed_sql(3)
CONFORM_TELEMATICS_FEED = _staged_feed_sql(4)

FEED_REJECT_REASONS = f"""
SELECT feed_no, outcome, count(*) AS n_rows FROM ({_feed_outcomes(AS_OF)}) GROUP BY ALL
"""

ROLL_STAGING_FORWARD = f"""
SELECT feed_no, date_trunc('month', read_ts)::DATE AS read_month,
    count(old.unit) AS n_before,
    count(*) FILTER (new.unit IS NULL) AS n_expired,
    count(*) FILTER (old.unit IS NULL) AS n_added,
    count(new.unit) AS n_after
FROM ({staged("TIMESTAMP '2025-01-20 00:00:00'")}) old
FULL JOIN ({STAGE_FEED_READINGS}) new USING (feed_no, row_seq, read_ts)
GROUP BY ALL
"""

FEED_COVERAGE_GAIN = f"""
SELECT *, {days_between("maintenance_ts", "latest_ts")} AS days_fresher
FROM (
    SELECT {strip_sql("asset_id")} AS asset_id,
        count(DISTINCT feed_no) AS n_feeds,
        max(read_ts) AS latest_ts,
        first(feed_no ORDER BY read_ts DESC, feed_no) AS latest_feed_no,
        max(meter) AS max_meter,
        max(read_ts) FILTER (feed_no = 1) AS maintenance_ts,
        max(meter) FILTER (feed_no = 1) AS maintenance_max_meter
    FROM ({STAGE_FEED_READINGS})
    WHERE asset_id IS NOT NULL AND meter BETWEEN 1 AND 200000
    GROUP BY 1)
"""
