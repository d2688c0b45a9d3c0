"""Reference SQL for the shared query plans.

Each package has a module like this one, which defines the expected results of its queries at the
sample run time in DuckDB SQL. The statements favour readability over performance, since tests use
them to validate the Spark plans. Result timestamps are in UTC.
"""

RUN_TIME_SQL = "TIMESTAMPTZ '2024-01-30 12:00:00+00'"
IS_USABLE_SQL = (
    "item_status_code NOT IN ('m', 'n', 'z', 't', 's', '$', 'd', '8', 'w', 'y')"
)
IS_STILL_OWNED_SQL = "item_status_code NOT IN ('w', '$', 'z')"
# DuckDB's upper() maps characters one-to-one, so expand the sharp s to "SS" explicitly.
CALL_NUMBER_SQL = "upper(replace(index_entry, 'ß', 'SS'))"

LINKS_SQL = """
SELECT DISTINCT bib_record_id, item_record_id AS item_id FROM bib_record_item_record_link
"""

ITEMS_SQL = """
SELECT id AS item_id, * EXCLUDE (id), timezone('UTC', record_creation_date_gmt) AS created
FROM item_record
"""

HOLDS_SQL = """
SELECT id AS hold_id, record_id, patron_record_id, pickup_location_code,
       timezone('UTC', placed_gmt) AS placed, CAST(placed AS DATE) AS placed_date
FROM hold_request
"""

TITLED_HOLDS_SQL = f"""
SELECT hold.*, record_id AS bib_record_id, false AS is_item
FROM ({HOLDS_SQL}) AS hold
WHERE record_id IN (SELECT id FROM record_metadata WHERE record_type_code = 'b')
UNION ALL
SELECT hold.*, min(link.bib_record_id), true
FROM ({HOLDS_SQL}) AS hold JOIN ({LINKS_SQL}) AS link ON link.item_id = hold.record_id
WHERE record_id IN (SELECT id FROM record_metadata WHERE record_type_code = 'i')
GROUP BY ALL
"""

SERIES_ENTRIES_SQL = """
SELECT record_id AS bib_record_id, index_entry AS series
FROM phrase_entry WHERE index_tag = 't' AND varfield_type_code = 's'
"""

VOLUME_LABELS_SQL = """
SELECT record_id AS item_id, field_content AS volume
FROM varfield WHERE varfield_type_code = 'v' AND field_content IS NOT NULL
"""

ISBN_FIELDS_SQL = """
SELECT record_id AS bib_record_id, content,
       nullif(regexp_extract(content, '^[0-9]{9,12}[0-9|X]'), '') AS isbn
FROM subfield WHERE marc_tag = '020' AND tag = 'a'
"""

ISBN_LISTS_SQL = f"""
SELECT bib_record_id, coalesce(string_agg(DISTINCT isbn, '|' ORDER BY isbn), '') AS isbns,
       count(DISTINCT isbn) AS isbn_count
FROM ({ISBN_FIELDS_SQL}) GROUP BY bib_record_id
"""

CONTROL_FIELDS_SQL = """
SELECT record_id AS bib_record_id, content,
       nullif(regexp_extract(content, '[0-9]+'), '') AS control_number
FROM subfield WHERE marc_tag = '001'
"""
