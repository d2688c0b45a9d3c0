"""Reference SQL for the expected results of the check-in queries at the sample run time."""

from shelfwork.plans.sql import ITEMS_SQL

TRANSIT_NOTES_PARSED_SQL = """
WITH written AS (
    SELECT record_id, field_content AS message,
           trim(regexp_replace(string_split(message, ': IN')[1], ' +', ' ', 'g'), ' ') AS stamp
    FROM varfield WHERE varfield_type_code = 'm' AND contains(field_content, 'IN TRANSIT')
)
SELECT record_id, message,
       CASE WHEN regexp_full_match(stamp, '([A-Za-z]{3} ){2}[0-9]{1,2} [0-9]{4} '
                                          || '[0-9]{1,2}:[0-9]{2}[AaPp][Mm]')
                 AND NOT contains(stamp, ' 0000 ')
            THEN try_strptime(stamp, '%a %b %d %Y %I:%M%p') END AS checkin_ts,
       coalesce(string_split(string_split(message, 'from ')[2], ' to')[1], '') AS origin_loc,
       coalesce(string_split(message, 'to ')[2], '') AS destination_loc,
       checkin_ts IS NOT NULL AS readable,
       date_diff('second', checkin_ts, TIMESTAMP '2024-01-30 12:00:00') AS age_seconds
FROM written
"""

NOTES_SQL = f"SELECT record_id AS item_id, * EXCLUDE (record_id) FROM ({TRANSIT_NOTES_PARSED_SQL})"

LOANS_SQL = """
SELECT item_record_id AS item_id, timezone('UTC', checkout_gmt) AS checkout_gmt FROM checkout
"""

_LOGINS_SQL = "SELECT unnest(logins) AS username, code AS checkin_stat_group_code FROM statistic_group"

_LOANED_COPIES_SQL = f"""
SELECT * EXCLUDE (code, name), code AS checkout_stat_group_code, name AS checkout_stat_group_name
FROM ({ITEMS_SQL}) JOIN ({LOANS_SQL}) USING (item_id)
JOIN statistic_group ON code = checkout_statistic_group_code_num
"""

SUSPECT_NOTES_SQL = f"""
SELECT * FROM ({_LOANED_COPIES_SQL}) JOIN ({NOTES_SQL}) USING (item_id)
JOIN ({_LOGINS_SQL}) ON username = origin_loc
WHERE item_status_code = 't' AND readable
"""

_WITH_HOLDS = f"({SUSPECT_NOTES_SQL}) LEFT JOIN hold_request ON record_id = item_id"

_ERROR_COLUMNS = """
barcode, username, checkin_stat_group_code,
strftime(checkin_ts, '%Y-%m-%d %H:%M:%S+00') AS checkin_time,
checkout_stat_group_name, checkout_stat_group_code,
strftime(checkout_gmt, '%Y-%m-%d %H:%M:%S+00') AS checkout_time,
message, origin_loc, destination_loc, record_id IS NOT NULL AS fulfilling_hold
"""

CHECKIN_ERRORS_SQL = (
    f"SELECT {_ERROR_COLUMNS} FROM {_WITH_HOLDS} WHERE age_seconds > 120"
)

CHECKIN_AUDIT_LOG_SQL = f"""
SELECT '2024-01-30T12:00:00Z' AS run_id, * FROM ({CHECKIN_ERRORS_SQL})
UNION ALL
SELECT '2024-01-29T12:00:00Z', {_ERROR_COLUMNS} FROM {_WITH_HOLDS} WHERE age_seconds > 86400 + 120
"""

_REQUEST_PATH = """
printf('items/checkouts/%s?username=%s&statgroup=%d',
       url_encode(barcode), url_encode(username), checkin_stat_group_code)
"""

CHECKIN_CORRECTION_RUN_SQL = f"""
SELECT DISTINCT barcode, username, CAST(checkin_stat_group_code AS VARCHAR) AS statgroup,
       'DELETE' AS method, {_REQUEST_PATH} AS path
FROM ({CHECKIN_ERRORS_SQL}) WHERE barcode <> ''
"""

CHECKIN_CORRECTION_RESTART_SQL = f"""
SELECT barcode, username, checkin_stat_group_code, count(*) AS logged_rows,
       count(DISTINCT nullif(barcode, '')) AS requests, CAST(1 AS BIGINT) AS alerts
FROM ({CHECKIN_ERRORS_SQL}) GROUP BY ALL
"""

CHECKIN_ERRORS_LEFT_OUT_SQL = f"""
WITH notes AS ({NOTES_SQL})
SELECT item_id, barcode, location_code, CASE
    WHEN item_id NOT IN (SELECT item_id FROM notes) THEN 'no_note'
    WHEN item_id NOT IN (SELECT item_id FROM notes WHERE readable) THEN 'unreadable_time'
    WHEN item_id NOT IN (SELECT item_id FROM notes WHERE age_seconds > 120) THEN 'too_recent'
    WHEN item_id NOT IN (SELECT item_id FROM notes JOIN ({_LOGINS_SQL}) ON username = origin_loc
                         WHERE age_seconds > 120) THEN 'unknown_login'
    ELSE 'unknown_group' END AS reason
FROM ({ITEMS_SQL}) JOIN ({LOANS_SQL}) USING (item_id)
WHERE item_status_code = 't'
  AND item_id NOT IN (SELECT item_id FROM ({SUSPECT_NOTES_SQL}) WHERE age_seconds > 120)
"""

CHECKIN_ERRORS_BY_DESK_SQL = f"""
SELECT username, checkin_stat_group_code, count(DISTINCT item_id) AS items_sent,
       count(DISTINCT item_id) FILTER (failed) AS failed_items,
       count(DISTINCT item_id) FILTER (failed AND is_held) AS failed_with_hold,
       failed_items / items_sent AS failure_rate, min(checkin_ts) FILTER (failed) AS oldest_failure
FROM (SELECT *, item_id IN (SELECT item_id FROM ({_LOANED_COPIES_SQL})) AS failed,
             item_id IN (SELECT record_id FROM hold_request) AS is_held
      FROM ({ITEMS_SQL}) WHERE item_status_code = 't')
JOIN ({NOTES_SQL}) USING (item_id) JOIN ({_LOGINS_SQL}) ON username = origin_loc
WHERE age_seconds > 120
GROUP BY username, checkin_stat_group_code
"""

TRANSIT_ROUTE_AGES_SQL = f"""
SELECT origin_loc, destination_loc, count(*) AS item_count,
       median(age_seconds) AS median_age_seconds, max(age_seconds) AS max_age_seconds,
       count(*) FILTER (age_seconds > 7 * 86400) AS stuck_items
FROM (SELECT * FROM ({NOTES_SQL}) JOIN ({ITEMS_SQL}) USING (item_id)
      WHERE item_status_code = 't' AND age_seconds >= 0
      QUALIFY row_number() OVER (PARTITION BY item_id
                                 ORDER BY checkin_ts DESC, origin_loc, destination_loc) = 1)
GROUP BY ALL
"""

SHARED_BARCODES_SQL = f"""
SELECT item_id, barcode, replace(barcode, ' ', '') AS clean_barcode,
       count(*) OVER same AS sharing_items, count(item_record_id) OVER same AS sharing_on_loan
FROM ({ITEMS_SQL}) LEFT JOIN checkout ON item_record_id = item_id
WHERE clean_barcode <> ''
WINDOW same AS (PARTITION BY clean_barcode)
QUALIFY sharing_items > 1
"""

NOTE_TEXTS_SQL = f"SELECT item_id, message FROM ({NOTES_SQL})"

NOTE_ROUTES_SQL = (
    f"SELECT item_id, message, origin_loc, destination_loc FROM ({NOTES_SQL})"
)

NOTE_TIMES_SQL = f"SELECT item_id, message, checkin_ts FROM ({NOTES_SQL})"

NOTES_BY_TIME_SQL = f"{NOTE_TIMES_SQL} ORDER BY checkin_ts, item_id, message"

SETTLED_NOTES_SQL = f"{NOTE_TIMES_SQL} WHERE age_seconds > 120"

NOTE_SENDERS_SQL = f"""
SELECT item_id, message, username, checkin_stat_group_code
FROM ({NOTES_SQL}) JOIN ({_LOGINS_SQL}) ON username = origin_loc
"""

LOGIN_PARAMETERS_SQL = f"""
SELECT username, CAST(checkin_stat_group_code AS VARCHAR) AS statgroup,
       CAST(trunc(max(age_seconds) / 86400) AS INTEGER) AS oldest_note_days,
       oldest_note_days >= '3' AS is_overdue
FROM ({NOTES_SQL}) JOIN ({_LOGINS_SQL}) ON username = origin_loc GROUP BY 1, 2
"""

TRANSIT_HOLD_FLAGS_SQL = """
SELECT id AS item_id, id IN (SELECT record_id FROM hold_request) AS fulfilling_hold
FROM item_record WHERE item_status_code = 't'
"""

SUSPECT_LOANS_SQL = f"""
SELECT item_id, barcode, checkout_gmt, checkout_stat_group_name
FROM ({_LOANED_COPIES_SQL}) WHERE item_status_code = 't'
"""

LOAN_TIME_TEXTS_SQL = f"""
SELECT item_id, strftime(checkout_gmt, '%Y-%m-%d %H:%M:%S+00') AS checkout_time FROM ({LOANS_SQL})
"""

LOAN_AGES_SQL = f"""
SELECT item_id,
       date_diff('microsecond', checkout_gmt, TIMESTAMP '2024-01-30 12:00:00') / 1e6 AS age_seconds
FROM ({LOANS_SQL})
"""

REPEAT_CHECKIN_PATHS_SQL = f"""
SELECT DISTINCT barcode, {_REQUEST_PATH} AS path
FROM ({NOTE_SENDERS_SQL}) JOIN ({ITEMS_SQL}) USING (item_id)
WHERE item_status_code = 't' AND barcode <> ''
"""

CHECKIN_CORRECTIONS_REPEATED_SQL = """
WITH logged AS (
    SELECT *, timezone('UTC', run_gmt) AS run_time, dense_rank() OVER (ORDER BY run_gmt) AS run
    FROM checkin_error_log WHERE run_gmt IS NOT NULL
), marked AS (
    SELECT *, run - dense_rank() OVER (PARTITION BY barcode ORDER BY run) AS streak
    FROM logged WHERE barcode <> ''
)
SELECT barcode, min(run_time) AS first_run, max(run_time) AS last_run, count(DISTINCT run) AS runs,
       count(DISTINCT message) AS notes,
       first(username ORDER BY run DESC, username NULLS LAST) AS username,
       max(run) = (SELECT max(run) FROM logged) AS ongoing,
       (SELECT count(*) FROM item_record WHERE barcode = marked.barcode) AS item_count
FROM marked GROUP BY barcode, streak HAVING runs >= 2
"""
