"""Reference SQL for the expected data quality check results at the sample run time."""

from shelfwork.plans.sql import RUN_TIME_SQL
from shelfwork.quality.references import FOREIGN_KEYS

DANGLING_REFERENCES_SQL = "UNION ALL".join(f"""
    SELECT '{source}' AS source_column, '{target}' AS target_table, count(*) AS row_count,
           count(*) FILTER (value IS NULL) AS null_rows,
           count(value) FILTER (is_lost) AS dangling_rows,
           count(DISTINCT value) FILTER (is_lost) AS dangling_ids
    FROM (SELECT {source} AS value, value NOT IN (SELECT #1 FROM {target}) AS is_lost
          FROM {source.partition(".")[0]})
    """ for target, sources in FOREIGN_KEYS.items() for source in sources)

LOCAL_DAY_WINDOWS_SQL = f"""
WITH zones AS (
    SELECT time_zone, CAST(timezone(time_zone, {RUN_TIME_SQL}) AS DATE) AS run_date
    FROM unnest(['UTC', 'America/New_York', 'Pacific/Auckland']) AS given(time_zone)
), spans AS (
    SELECT *, 'new_items' AS job, run_date - CAST(dayofweek(run_date) + 10 AS INT) AS first_day,
           CAST(NULL AS DATE) AS last_day
    FROM zones
    UNION ALL SELECT *, 'trending', run_date - 6, NULL FROM zones
    UNION ALL SELECT *, 'expiry', run_date + 30, run_date + 30 FROM zones
), instants AS (
    SELECT 'new_items' AS job, record_creation_date_gmt AS instant FROM item_record
    UNION ALL SELECT 'trending', placed_gmt FROM hold_request
    UNION ALL SELECT 'expiry', expiration_date_gmt FROM patron_record
)
SELECT time_zone, job, run_date, first_day, last_day,
       count(*) FILTER (CAST(timezone(time_zone, instant) AS DATE)
                        BETWEEN first_day AND coalesce(last_day, DATE 'infinity')) AS row_count
FROM spans LEFT JOIN instants USING (job)
GROUP BY time_zone, job, run_date, first_day, last_day
"""
