"""Reference SQL defining the expected results of the new-items queries at the sample run time."""

from shelfwork.plans.sql import (
    CALL_NUMBER_SQL,
    IS_USABLE_SQL,
    ITEMS_SQL,
    LINKS_SQL,
    SERIES_ENTRIES_SQL,
)

_IS_NEW_SQL = "created >= DATE '2024-01-18'"
_SHELF_ORDER_SQL = "call_number, author, title, bib_record_num"
_COUNT_COLUMNS_SQL = "item_count, order_count, hold_count"
_TEXT_COLUMNS_SQL = (
    "bib_record_num, location_code, call_number, author, title, barcodes, series_info"
)

_LISTABLE_TITLES_SQL = """
SELECT id AS bib_record_id, 'b' || record_num || 'a' AS bib_record_num,
       best_author AS author, best_title AS title
FROM record_metadata JOIN bib_record_property ON bib_record_id = id
WHERE record_type_code = 'b'
"""

_SHELVED_COPIES_SQL = f"""
SELECT *, {CALL_NUMBER_SQL} AS call_number, if({IS_USABLE_SQL}, item_id, NULL) AS usable_id
FROM ({ITEMS_SQL}) JOIN ({LINKS_SQL}) USING (item_id)
JOIN ({_LISTABLE_TITLES_SQL}) USING (bib_record_id)
JOIN (SELECT record_id AS item_id, index_entry FROM phrase_entry WHERE index_tag = 'c')
     USING (item_id)
"""

# One row per new copy and title, plus one row for each of their series, orders and holds.
_NEW_ITEM_FACTS_SQL = f"""
WITH fresh AS (SELECT * FROM ({_SHELVED_COPIES_SQL}) WHERE {_IS_NEW_SQL})
SELECT * FROM fresh LEFT JOIN ({SERIES_ENTRIES_SQL}) USING (bib_record_id)
UNION ALL BY NAME
SELECT fresh.*, id AS order_id
FROM fresh JOIN order_record USING (bib_record_id) WHERE order_status_code = 'o'
UNION ALL BY NAME
SELECT fresh.*, id AS hold_id FROM fresh JOIN hold_request ON record_id = bib_record_id
UNION ALL BY NAME
SELECT fresh.*, id AS hold_id FROM fresh JOIN hold_request ON record_id = item_id
"""

NEW_ITEMS_REPORT_SQL = f"""
SELECT bib_record_num, location_code, call_number, author, title,
       string_agg(DISTINCT barcode, ' ' ORDER BY barcode) AS barcodes,
       string_agg(DISTINCT series, ' | ' ORDER BY series) AS series_info,
       count(DISTINCT usable_id) AS item_count,
       count(DISTINCT order_id) AS order_count,
       count(DISTINCT hold_id) AS hold_count
FROM ({_NEW_ITEM_FACTS_SQL}) GROUP BY ALL
"""

NEW_ITEMS_BY_LOCATION_SQL = f"""
SELECT * FROM ({NEW_ITEMS_REPORT_SQL}) WHERE location_code IN ('adfic', 'jfic')
"""

_NUMBERED_BY_LOCATION_SQL = f"""
SELECT row_number() OVER (PARTITION BY location_code ORDER BY {_SHELF_ORDER_SQL}) AS position, *
FROM ({NEW_ITEMS_BY_LOCATION_SQL})
"""
_TEXT_COLUMN_SELECTOR_SQL = f"COLUMNS(* EXCLUDE (position, {_COUNT_COLUMNS_SQL}))"
_WORKBOOK_CELLS_SQL = f"position, nullif(left({_TEXT_COLUMN_SELECTOR_SQL}, 32767), ''), {_COUNT_COLUMNS_SQL}"

NEW_ITEMS_WORKBOOK_SQL = f"""
SELECT {_WORKBOOK_CELLS_SQL}
FROM (SELECT row_number() OVER (ORDER BY location_code, {_SHELF_ORDER_SQL}) AS position, *
      FROM ({NEW_ITEMS_REPORT_SQL}))
"""

NEW_ITEMS_LOCATION_WORKBOOKS_SQL = (
    f"SELECT {_WORKBOOK_CELLS_SQL} FROM ({_NUMBERED_BY_LOCATION_SQL})"
)

NEW_ITEMS_LOCATION_CSV_SQL = f"""
SELECT position, nullif({_TEXT_COLUMN_SELECTOR_SQL}, ''), {_COUNT_COLUMNS_SQL} FROM ({_NUMBERED_BY_LOCATION_SQL})
"""

NEW_ITEMS_LOCATION_CSV_HEADER_SQL = rf"""
SELECT location_code, position,
       concat_ws(',', array_to_string(list_transform([{_TEXT_COLUMNS_SQL}], lambda field:
           if(regexp_matches(field, '[,"\r\n]'),
              '"' || replace(field, '"', '""') || '"', coalesce(field, ''))), ','),
           {_COUNT_COLUMNS_SQL}) AS csv_record
FROM ({_NUMBERED_BY_LOCATION_SQL})
UNION ALL
SELECT unnest(['adfic', 'jfic']), 0,
       'Bib Record Num,location_code,Call#,Author,Title,Barcode,Series Info,'
       || 'Item Count,Order Count,Hold Count'
"""

NEW_ITEMS_EVERY_LOCATION_EXPORT_SQL = f"""
SELECT location_code, count(*) AS row_count, CAST(sum(item_count) AS BIGINT) AS item_count,
       list(bib_record_num ORDER BY {_SHELF_ORDER_SQL})[1] AS first_bib,
       list(bib_record_num ORDER BY {_SHELF_ORDER_SQL})[-1] AS last_bib
FROM ({NEW_ITEMS_REPORT_SQL}) GROUP BY location_code
"""

_DISTINCT_COUNTS_SQL = """
count(DISTINCT bib_record_id) AS title_count, count(DISTINCT item_id) AS new_items,
count(DISTINCT usable_id) AS item_count
"""

NEW_ITEMS_LOCATION_TOTALS_SQL = f"""
SELECT grouping(location_code) = 1 AS is_total, location_code, {_DISTINCT_COUNTS_SQL},
       count(DISTINCT order_id) AS order_count, count(DISTINCT hold_id) AS hold_count
FROM ({_NEW_ITEM_FACTS_SQL}) GROUP BY ROLLUP (location_code)
"""

NEW_ITEMS_LEFT_OUT_SQL = f"""
SELECT item_id, location_code, barcode,
       CASE WHEN item_id NOT IN (SELECT item_id FROM ({LINKS_SQL})) THEN 'no_link'
            WHEN item_id NOT IN (SELECT item_id FROM ({LINKS_SQL})
                                 JOIN ({_LISTABLE_TITLES_SQL}) USING (bib_record_id)) THEN 'no_bib'
            ELSE 'no_call_number' END AS reason
FROM ({ITEMS_SQL}) ANTI JOIN ({_SHELVED_COPIES_SQL}) USING (item_id)
WHERE {_IS_NEW_SQL}
"""

NEW_ITEMS_WEEKLY_BACKFILL_SQL = f"""
SELECT report_sunday, location_code, {_DISTINCT_COUNTS_SQL}
FROM (SELECT *, CAST(created AS DATE) + CAST(unnest(range(11)) AS INT) AS report_sunday
      FROM ({_SHELVED_COPIES_SQL}))
WHERE dayname(report_sunday) = 'Sunday' AND report_sunday <= DATE '2024-01-28'
GROUP BY ALL
"""

COPIES_IN_WINDOW_SQL = f"""
SELECT item_id, location_code, created AS record_creation_date_gmt
FROM ({ITEMS_SQL}) WHERE {_IS_NEW_SQL}
"""

USABLE_COPIES_SQL = f"""
SELECT id AS item_id, location_code, item_status_code FROM item_record WHERE {IS_USABLE_SQL}
"""

COPIES_PER_WEEKDAY_SQL = f"""
SELECT location_code, CAST(dayofweek(created) AS INT) AS weekday, count(*) AS copies
FROM ({ITEMS_SQL}) GROUP BY ALL
"""

PRINTED_CALL_NUMBERS_SQL = f"""
SELECT record_id, index_entry, {CALL_NUMBER_SQL} AS call_number
FROM phrase_entry WHERE index_tag = 'c'
"""

SERIES_LISTS_SQL = f"""
SELECT bib_record_id, string_agg(DISTINCT series, ' | ' ORDER BY series) AS series_info
FROM ({SERIES_ENTRIES_SQL}) GROUP BY bib_record_id
"""

TITLES_WITH_SERIES_SQL = f"""
SELECT bib_record_id, best_title AS title, series
FROM bib_record_property LEFT JOIN ({SERIES_ENTRIES_SQL}) USING (bib_record_id)
"""

TITLES_WITH_USABLE_COPIES_SQL = f"""
SELECT bib_record_id, item_id, item_status_code
FROM bib_record_property LEFT JOIN ({LINKS_SQL}) USING (bib_record_id)
LEFT JOIN ({USABLE_COPIES_SQL}) USING (item_id)
"""

HOLDS_PER_LINK_SQL = f"""
SELECT bib_record_id, item_id, count(DISTINCT id) AS hold_count
FROM (SELECT *, unnest([bib_record_id, item_id]) AS record_id FROM ({LINKS_SQL}))
LEFT JOIN hold_request USING (record_id)
GROUP BY ALL
"""
