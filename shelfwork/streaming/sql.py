"""Reference SQL for the expected output of the streaming jobs once all input is processed.

The streaming trending list, new-items report and notices match the output of the batch jobs.
"""

from shelfwork.checkins.sql import LOANS_SQL, NOTES_SQL, SUSPECT_NOTES_SQL
from shelfwork.plans.sql import HOLDS_SQL

HOLD_OUTCOMES_SQL = f"""
SELECT CASE WHEN placed IS NULL THEN 'no_time'
            WHEN placed > TIMESTAMP '2024-01-30 12:00:00' THEN 'future'
            WHEN record_id NOT IN (SELECT id FROM record_metadata) THEN 'unknown_record'
            ELSE 'loaded' END AS outcome,
       placed_date, count(*) AS row_count, count(DISTINCT hold_id) AS hold_count
FROM ({HOLDS_SQL}) GROUP BY ALL
"""

CHECKIN_CASES_SQL = f"""
SELECT DISTINCT item_id, message, barcode, username, checkin_ts,
       CASE WHEN age_seconds > 120 THEN TIMESTAMP '2024-01-30 12:00:00'
            WHEN age_seconds + 240 > 120 THEN TIMESTAMP '2024-01-30 12:04:00' END AS released_at
FROM ({SUSPECT_NOTES_SQL})
"""

LOAN_MATCHES_SQL = f"""
SELECT DISTINCT item_id, message, checkout_gmt, checkin_ts, origin_loc,
       (epoch_us(checkin_ts) - epoch_us(checkout_gmt)) // 1000000 AS seconds_on_loan
FROM ({NOTES_SQL}) JOIN ({LOANS_SQL}) USING (item_id) WHERE checkin_ts >= checkout_gmt
"""
