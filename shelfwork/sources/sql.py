"""Reference SQL for the expected results of the load and SQL-file queries at the sample run time."""

from shelfwork.plans.sql import HOLDS_SQL, ITEMS_SQL
from shelfwork.sources.schemas import SCHEMAS

SOURCE_SNAPSHOT_LOAD_SQL = "UNION ALL".join(f"""
    SELECT '{table}' AS table_name, column_name,
           (SELECT count(*) FROM {table}) AS row_count, null_count
    FROM (UNPIVOT (SELECT count(*) - count(COLUMNS(*)) FROM {table})
          ON COLUMNS(*) INTO NAME column_name VALUE null_count)
    """ for table in SCHEMAS)

SQL_FILE_REPORT_SQL = f"""
SELECT item_id, location_code, barcode, CAST(created AS DATE) AS created_date FROM ({ITEMS_SQL})
WHERE created >= DATE '2024-01-18'
  AND location_code IN ('adfic', 'jfic', $$d'l/2$$, $$x' OR '1'='1$$)
"""

STATUSES_AT_LOCATION_SQL = """
SELECT item_status_code, count(*) AS items,
       count(*) FILTER (id IN (SELECT item_record_id FROM checkout)) AS on_loan
FROM item_record WHERE location_code = 'adfic' GROUP BY item_status_code
"""

WEEKLY_HOLD_CHANGE_SQL = f"""
SELECT pickup_location_code, placed_date, count(*) AS holds,
       coalesce(max(count(*)) OVER week_before, 0) AS holds_week_before
FROM ({HOLDS_SQL}) WHERE placed IS NOT NULL GROUP BY pickup_location_code, placed_date
WINDOW week_before AS (PARTITION BY pickup_location_code ORDER BY placed_date
                       RANGE BETWEEN INTERVAL 7 DAYS PRECEDING AND INTERVAL 7 DAYS PRECEDING)
"""
