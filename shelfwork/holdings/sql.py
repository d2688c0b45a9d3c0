"""Reference SQL defining the expected results of the holdings queries at the sample run time."""

from shelfwork.plans.sql import (
    CONTROL_FIELDS_SQL,
    IS_STILL_OWNED_SQL,
    ISBN_FIELDS_SQL,
    ISBN_LISTS_SQL,
    ITEMS_SQL,
    LINKS_SQL,
    RUN_TIME_SQL,
    SERIES_ENTRIES_SQL,
    VOLUME_LABELS_SQL,
)

_LINKED_COPIES_SQL = f"({ITEMS_SQL}) JOIN ({LINKS_SQL}) USING (item_id)"
_PRINT_TITLES_SQL = """
SELECT bib_record_id FROM bib_record_property
WHERE material_code IN ('2', 'f', '9', 'a', 'e', 'o', 'p', 't')
"""
_LINKED_TITLES_SQL = f"SELECT bib_record_id FROM ({LINKS_SQL})"
_MULTI_VOLUME_TITLES_SQL = (
    f"{_LINKED_TITLES_SQL} JOIN ({VOLUME_LABELS_SQL}) USING (item_id)"
)

SINGLE_VOLUME_TITLES_SQL = f"{_LINKED_TITLES_SQL} EXCEPT {_MULTI_VOLUME_TITLES_SQL}"

OWNED_OR_ORDERED_TITLES_SQL = f"""
SELECT 'blm' AS library, bib_record_id FROM {_LINKED_COPIES_SQL}
WHERE starts_with(location_code, 'blm') AND {IS_STILL_OWNED_SQL}
UNION
SELECT 'con', bib_record_id FROM {_LINKED_COPIES_SQL} WHERE starts_with(location_code, 'co')
UNION
SELECT if(accounting_unit_code_num = 5, 'blm', 'con'), bib_record_id FROM order_record
WHERE bib_record_id IS NOT NULL
  AND (accounting_unit_code_num = 8
       OR accounting_unit_code_num = 5 AND order_status_code IN ('o', 'q'))
"""

_NETWORK_OWNED_TITLES_SQL = f"""
SELECT DISTINCT left(location_code, 3) AS library, bib_record_id FROM {_LINKED_COPIES_SQL}
WHERE length(location_code) >= 3 AND {IS_STILL_OWNED_SQL}
"""

_EXPORTABLE_TITLES_SQL = f"""
SELECT bib_record_id, bib_record_id AS record_id,
       coalesce(control_number, '') AS control_number, isbns
FROM ({_PRINT_TITLES_SQL}) JOIN ({SINGLE_VOLUME_TITLES_SQL}) USING (bib_record_id)
JOIN ({ISBN_LISTS_SQL}) USING (bib_record_id) LEFT JOIN ({CONTROL_FIELDS_SQL}) USING (bib_record_id)
"""

HOLDINGS_EXTRACTS_SQL = f"""
SELECT * EXCLUDE (bib_record_id)
FROM ({OWNED_OR_ORDERED_TITLES_SQL}) JOIN ({_EXPORTABLE_TITLES_SQL}) USING (bib_record_id)
"""

HOLDINGS_EXTRACT_STRICT_SQL = f"""
SELECT * EXCLUDE (library) FROM ({HOLDINGS_EXTRACTS_SQL}) WHERE library = 'blm'
"""

HOLDINGS_EXTRACT_OPEN_SQL = f"""
SELECT * EXCLUDE (library) FROM ({HOLDINGS_EXTRACTS_SQL}) WHERE library = 'con'
"""

HOLDINGS_ALL_LIBRARIES_SQL = f"""
SELECT * EXCLUDE (bib_record_id) FROM ({_NETWORK_OWNED_TITLES_SQL}) JOIN ({_EXPORTABLE_TITLES_SQL}) USING (bib_record_id)
"""

# Split the ISBN list, truncating it at the first empty entry.
_ISBN_LIST_SQL = "regexp_extract_all(string_split('|' || isbns, '||')[1], '[^|]+')"

# Both MARC templates read their input rows from a relation named `extracted`.
_MARC_CONTENTS_TEMPLATE_SQL = f"""
SELECT library, record_id, control_number, {_ISBN_LIST_SQL} AS listed,
       39 + length(control_number) + 17 * len(listed)
          + length(coalesce(array_to_string(listed, ''), '')) AS record_bytes,
       record_bytes <= 99999 AND length(control_number) < 9999 AS fits
FROM extracted
"""

_MARC_RECORDS_TEMPLATE_SQL = f"""
WITH contents AS MATERIALIZED (SELECT row_number() OVER () AS serial, * FROM ({_MARC_CONTENTS_TEMPLATE_SQL})),
fields AS (
    SELECT serial, 0 AS place, '001' AS tag, control_number || chr(30) AS body FROM contents
    UNION ALL
    SELECT serial, generate_subscripts(listed, 1), '020',
           '  ' || chr(31) || 'a' || unnest(listed) || chr(30)
    FROM contents
), laid_out AS (
    SELECT serial, count(*) * 12 + 25 AS first_field, string_agg(body, '' ORDER BY place) AS bodies,
           string_agg(printf('%s%04d%05d', tag, length(body), at_byte), '' ORDER BY place)
               AS directory
    FROM (SELECT *, CAST(sum(length(body)) OVER (PARTITION BY serial ORDER BY place) AS BIGINT)
                    - length(body) AS at_byte FROM fields)
    GROUP BY serial
)
SELECT library, record_id,
       if(fits, hex(printf('%05d    a22%05d   4500', record_bytes, first_field)
                    || directory || chr(30) || bodies || chr(29)), NULL) AS marc_hex
FROM contents JOIN laid_out USING (serial)
"""

MARC_CONTENTS_SQL = (
    f"WITH extracted AS ({HOLDINGS_EXTRACTS_SQL}) FROM ({_MARC_CONTENTS_TEMPLATE_SQL})"
)
MARC_RECORDS_SQL = (
    f"WITH extracted AS ({HOLDINGS_EXTRACTS_SQL}) FROM ({_MARC_RECORDS_TEMPLATE_SQL})"
)

HOLDINGS_MARC_EXPORT_SQL = f"""
SELECT library, record_id, library || '_holdings2024-01-30.mrc' AS file_name, marc_hex
FROM ({MARC_RECORDS_SQL}) WHERE marc_hex IS NOT NULL
"""

HOLDINGS_LEFT_OUT_SQL = f"""
SELECT library, bib_record_id AS record_id, CASE
    WHEN bib_record_id NOT IN (SELECT bib_record_id FROM bib_record_property) THEN 'no_bib'
    WHEN bib_record_id NOT IN ({_PRINT_TITLES_SQL}) THEN 'material'
    WHEN bib_record_id NOT IN ({_LINKED_TITLES_SQL}) THEN 'no_items'
    WHEN bib_record_id IN ({_MULTI_VOLUME_TITLES_SQL}) THEN 'multi_volume'
    ELSE 'no_isbn_field' END AS reason
FROM ({OWNED_OR_ORDERED_TITLES_SQL}) ANTI JOIN ({_EXPORTABLE_TITLES_SQL}) USING (bib_record_id)
"""

HOLDINGS_OVERLAP_SQL = f"""
WITH owned AS (SELECT *, count(*) OVER (PARTITION BY library) AS titles FROM ({_NETWORK_OWNED_TITLES_SQL}))
SELECT a.library AS library_a, b.library AS library_b, a.titles AS titles_a, b.titles AS titles_b,
       count(*) AS shared_titles, count(*) / (a.titles + b.titles - count(*)) AS overlap
FROM owned AS a JOIN owned AS b USING (bib_record_id)
WHERE a.library < b.library
GROUP BY a.library, b.library, a.titles, b.titles
"""

ORDERS_ALREADY_OWNED_SQL = f"""
WITH owned AS (
    SELECT DISTINCT if(starts_with(location_code, 'blm'), 'blm', 'con') AS library,
           bib_record_id AS owned_id
    FROM {_LINKED_COPIES_SQL} WHERE regexp_matches(location_code, '^(blm|co)') AND {IS_STILL_OWNED_SQL}
), isbns AS (
    SELECT DISTINCT bib_record_id, isbn FROM ({ISBN_FIELDS_SQL}) WHERE replace(isbn, '0', '') <> ''
), same_book AS (
    SELECT owned_id AS bib_record_id, owned_id FROM owned
    UNION
    SELECT wanted.bib_record_id, other.bib_record_id
    FROM isbns AS wanted JOIN isbns AS other USING (isbn)
), unfilled AS (
    SELECT id AS order_id, if(accounting_unit_code_num = 5, 'blm', 'con') AS library, bib_record_id
    FROM order_record WHERE accounting_unit_code_num IN (5, 8) AND order_status_code IN ('o', 'q')
)
SELECT order_id, library, bib_record_id,
       if(bool_or(owned_id = bib_record_id), 'same_record', 'same_isbn') AS match_kind,
       if(match_kind = 'same_record', bib_record_id, min(owned_id)) AS owned_bib_id
FROM unfilled JOIN same_book USING (bib_record_id) JOIN owned USING (library, owned_id)
GROUP BY order_id, library, bib_record_id
"""

MARC_MANIFEST_SQL = f"""
SELECT library, count(record_id) AS record_count,
       CAST(coalesce(sum(record_bytes), 0) AS BIGINT) AS byte_count
FROM unnest(['blm', 'con']) AS requested(library)
LEFT JOIN (SELECT * FROM ({MARC_CONTENTS_SQL}) WHERE fits) USING (library)
GROUP BY library
"""

COPIES_OF_LIBRARY_SQL = """
SELECT id AS item_id, location_code, item_status_code
FROM item_record WHERE regexp_matches(location_code, '^co')
"""

OPEN_ORDERS_OF_LIBRARY_SQL = """
SELECT id AS order_id, bib_record_id
FROM order_record WHERE accounting_unit_code_num = 5 AND order_status_code = 'o'
"""

ORDERED_TITLES_SQL = """
SELECT bib_record_id, best_author AS author, best_title AS title, material_code
FROM bib_record_property
WHERE bib_record_id IN (SELECT bib_record_id FROM order_record WHERE order_status_code = 'o')
"""

ENCODED_ISBNS_SQL = f"""
SELECT bib_record_id, CAST(generate_subscripts(listed, 1) - 1 AS INT) AS place,
       unnest(listed) AS isbn
FROM (SELECT bib_record_id, {_ISBN_LIST_SQL} AS listed FROM ({ISBN_LISTS_SQL}))
"""

CONTROL_FIELD_DIGITS_SQL = f"""
SELECT bib_record_id, content, regexp_replace(content, '[^0-9]', '', 'g') AS digits,
       coalesce(regexp_matches(content, '[0-9][^0-9]+[0-9]'), false) AS is_cut_short
FROM ({CONTROL_FIELDS_SQL})
"""

ORDERS_PER_UNIT_SQL = """
SELECT accounting_unit_code_num, count(*) AS orders,
       count(bib_record_id) FILTER (order_status_code IN ('o', 'q')) AS unfilled_with_title
FROM order_record GROUP BY ALL
"""

HOLDINGS_FILE_NAMES_SQL = f"""
SELECT DISTINCT left(location_code, 3) AS library,
       if(regexp_full_match(library, '[a-z0-9]+'), library,
          concat_ws('-', 'code', lower(regexp_replace(library, '[^A-Za-z0-9]', '', 'g')),
                    left(sha256(library), 20))) || '_holdings2024-01-30.mrc' AS file_name
FROM item_record WHERE length(location_code) >= 3 AND {IS_STILL_OWNED_SQL}
"""

_LIBRARIES_SQL = "SELECT id AS library_id, * EXCLUDE (id) FROM library_profile"
_LIBRARY_COPIES_SQL = f"""
({_LIBRARIES_SQL}) JOIN ({ITEMS_SQL}) ON starts_with(location_code, location_prefix)
"""
_LIBRARY_LINKS_SQL = f"{_LIBRARY_COPIES_SQL} JOIN ({LINKS_SQL}) USING (item_id)"
_LIBRARY_ORDERS_SQL = (
    f"({_LIBRARIES_SQL}) JOIN order_record USING (accounting_unit_code_num)"
)

HOLDINGS_DELTA_MARC_EXPORT_SQL = f"""
WITH claimed AS (
    SELECT library_id, bib_record_id FROM {_LIBRARY_LINKS_SQL}
    WHERE excluded_item_statuses IS NULL
       OR NOT list_contains(excluded_item_statuses, item_status_code)
    UNION
    SELECT library_id, bib_record_id FROM {_LIBRARY_ORDERS_SQL}
    WHERE order_statuses IS NULL OR list_contains(order_statuses, order_status_code)
), sides AS (
    SELECT library_id, true AS is_new, record_id, control_number, isbns
    FROM claimed JOIN ({_EXPORTABLE_TITLES_SQL}) USING (bib_record_id)
    UNION ALL
    SELECT library_id, false, record_id, coalesce(control_number, ''), coalesce(isbns, '')
    FROM holdings_sent SEMI JOIN ({_LIBRARIES_SQL}) USING (library_id)
    QUALIFY sent_gmt = max(sent_gmt) OVER (PARTITION BY library_id)
), extracted AS (
    SELECT struct_pack(library_id, is_new) AS library, record_id, isbns,
           regexp_replace(sides.control_number, '[^0-9]', '', 'g') AS control_number
    FROM sides QUALIFY 1 = row_number() OVER (
        PARTITION BY library_id, is_new, record_id ORDER BY sides.control_number, isbns)
), compared AS (
    SELECT library.library_id, record_id,
           CASE WHEN bool_and(library.is_new) THEN 'add'
                WHEN bool_or(library.is_new) THEN 'change' ELSE 'delete' END AS action,
           max(marc_hex) FILTER (library.is_new) AS new_hex,
           max(marc_hex) FILTER (NOT library.is_new) AS old_hex,
           if(action = 'delete', old_hex, new_hex) AS chosen
    FROM ({_MARC_RECORDS_TEMPLATE_SQL}) GROUP BY 1, 2
)
SELECT library_id, record_id, action,
       'library' || library_id || '_changes2024-01-30.mrc' AS file_name,
       chosen[:10] || hex(if(action = 'add', 'n', action[1])) || chosen[13:] AS marc_hex
FROM compared WHERE chosen IS NOT NULL AND new_hex IS DISTINCT FROM old_hex
"""

LIBRARY_WEEKLY_SUMMARY_SQL = f"""
WITH library AS (
    SELECT library_id AS own, library_code, coalesce(name, 'UTC') AS local_zone,
           CAST(timezone(local_zone, {RUN_TIME_SQL}) AS DATE) AS today
    FROM ({_LIBRARIES_SQL}) LEFT JOIN pg_timezone_names() ON name = time_zone
), copy AS (
    SELECT library_id, item_id, record_creation_date_gmt FROM {_LIBRARY_COPIES_SQL}
), title AS (
    SELECT DISTINCT library_id, bib_record_id FROM {_LIBRARY_LINKS_SQL}
), hold AS (
    SELECT own AS library_id, record_id
    FROM library JOIN hold_request ON pickup_location_code = library_code
    WHERE timezone(local_zone, placed_gmt) >= today - 6
), held_and_owned AS (
    FROM hold SEMI JOIN (SELECT library_id, item_id AS record_id FROM copy UNION FROM title)
    USING (library_id, record_id)
)
SELECT own AS library_id, library_code,
       (SELECT count(*) FROM copy WHERE library_id = own) AS copies,
       (SELECT count(*) FROM copy JOIN checkout ON item_record_id = item_id
        WHERE library_id = own) AS on_loan,
       (SELECT count(*) FROM copy WHERE library_id = own
           AND timezone(local_zone, record_creation_date_gmt)
               >= today - CAST(dayofweek(today) + 10 AS INTEGER)) AS new_copies,
       (SELECT count(*) FROM title WHERE library_id = own) AS titles,
       (SELECT count(*) FROM (FROM title QUALIFY count(*) OVER (PARTITION BY bib_record_id) = 1)
        WHERE library_id = own) AS sole_titles,
       (SELECT count(*) FROM {_LIBRARY_ORDERS_SQL}
        WHERE library_id = own AND order_status_code = 'o') AS open_orders,
       (SELECT count(*) FROM hold WHERE library_id = own) AS new_holds,
       (SELECT count(*) FROM held_and_owned WHERE library_id = own) AS new_holds_owned
FROM library
"""

SERIES_GAPS_SQL = f"""
WITH carried AS (
    SELECT DISTINCT bib_record_id, regexp_replace(entry.series, ' [0-9]+$', '') AS series,
           CAST(regexp_extract(entry.series, '[0-9]+$') AS BIGINT) AS series_number
    FROM ({SERIES_ENTRIES_SQL}) AS entry SEMI JOIN bib_record_property USING (bib_record_id)
    WHERE regexp_full_match(entry.series, '(?s).+ [0-9]{{1,4}}')
), owned AS (
    SELECT DISTINCT library_id, series, series_number
    FROM {_LIBRARY_LINKS_SQL} JOIN carried USING (bib_record_id) WHERE {IS_STILL_OWNED_SQL}
), ordered AS (
    SELECT DISTINCT library_id, series, series_number, true AS is_ordered
    FROM {_LIBRARY_ORDERS_SQL} JOIN carried USING (bib_record_id)
    WHERE order_status_code IN ('o', 'q')
), part AS (
    SELECT series, series_number, min(bib_record_id) AS bib_record_id,
           count(DISTINCT library_id) AS owning_libraries
    FROM carried LEFT JOIN owned USING (series, series_number) GROUP BY ALL
), collected AS (
    SELECT library_id, series, list(series_number) AS numbers FROM owned GROUP BY ALL
)
SELECT library_id, series, series_number, bib_record_id, owning_libraries,
       is_ordered IS NOT NULL AS on_order
FROM collected JOIN part USING (series) LEFT JOIN ordered USING (library_id, series, series_number)
WHERE series_number BETWEEN list_min(numbers) AND list_max(numbers)
  AND NOT list_contains(numbers, series_number)
"""
