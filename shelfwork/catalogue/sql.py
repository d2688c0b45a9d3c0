"""Reference SQL that defines the expected results of the catalogue queries."""

from shelfwork.plans.sql import (
    CALL_NUMBER_SQL,
    CONTROL_FIELDS_SQL,
    ISBN_FIELDS_SQL,
    ISBN_LISTS_SQL,
    ITEMS_SQL,
    LINKS_SQL,
    SERIES_ENTRIES_SQL,
    VOLUME_LABELS_SQL,
)

TITLE_IDENTIFIERS_SQL = f"""
SELECT bib_record_id, isbns, coalesce(isbn_count, 0) AS isbn_count,
       string_agg(DISTINCT control_number, '|' ORDER BY control_number) AS control_numbers
FROM bib_record_property
LEFT JOIN ({ISBN_LISTS_SQL}) USING (bib_record_id)
LEFT JOIN ({CONTROL_FIELDS_SQL}) USING (bib_record_id)
GROUP BY ALL
"""

ISBN_AUDIT_SQL = f"""
WITH runs AS (
    SELECT DISTINCT bib_record_id AS record_id, content, isbn AS exported,
           upper(regexp_extract(replace(content, '-', ''), '[0-9]+[Xx]?')) AS run
    FROM ({ISBN_FIELDS_SQL})
), valued AS (
    SELECT *, list_transform(regexp_extract_all(run, '.'),
                             lambda digit: instr('0123456789X', digit) - 1) AS digits
    FROM runs
), rated AS (
    SELECT *, CASE
        WHEN coalesce(run, '') = '' THEN 'missing'
        WHEN NOT regexp_full_match(run, '97[89][0-9]{{10}}|[0-9]{{9}}[0-9X]') THEN 'bad_form'
        WHEN length(run) = 10
             AND list_sum(list_transform(digits, lambda d, i: d * (11 - i))) % 11 = 0 THEN 'valid'
        WHEN length(run) = 13
             AND list_sum(list_transform(digits, lambda d, i: d * (3 - i % 2 * 2))) % 10 = 0
             THEN 'valid'
        ELSE 'bad_check' END AS verdict,
        list_sum(list_transform([9, 7, 8] || digits[:9], lambda d, i: d * (3 - i % 2 * 2))) AS stem
    FROM valued
)
SELECT record_id, content, exported, verdict,
       CASE WHEN verdict <> 'valid' THEN NULL WHEN length(run) = 13 THEN run
            ELSE '978' || left(run, 9) || (10 - stem % 10) % 10 END AS isbn13,
       coalesce(verdict = 'valid' AND exported = run, false) AS export_ok
FROM rated
"""

TITLE_VOLUME_STATUS_SQL = f"""
SELECT bib_record_id, count(DISTINCT item_id) AS item_count,
       count(DISTINCT item_id) FILTER (volume IS NOT NULL) AS volume_items,
       count(DISTINCT volume) AS volume_labels, count(volume) = 0 AS single_volume
FROM ({LINKS_SQL}) LEFT JOIN ({VOLUME_LABELS_SQL}) USING (item_id)
GROUP BY bib_record_id
"""

TITLE_SUMMARY_TABLE_SQL = f"""
WITH owned AS (SELECT * FROM ({LINKS_SQL}) JOIN ({ITEMS_SQL}) USING (item_id)),
held AS (
    SELECT record_id AS bib_record_id, id FROM hold_request
    UNION
    SELECT bib_record_id, id FROM hold_request JOIN owned ON item_id = record_id
)
SELECT bib.bib_record_id,
       (SELECT record_type_code || record_num || 'a' FROM record_metadata
        WHERE id = bib.bib_record_id) AS bib_number,
       best_title AS title,
       (SELECT string_agg(DISTINCT series, ' | ' ORDER BY series) FROM ({SERIES_ENTRIES_SQL})
        WHERE bib_record_id = bib.bib_record_id) AS series_info,
       count(item_id) AS copies,
       count(item_id) FILTER (item_id IN (SELECT item_record_id FROM checkout)) AS on_loan,
       count(item_id) FILTER (item_status_code = 't') AS in_transit,
       count(DISTINCT location_code) AS location_count,
       max(created) AS newest_copy,
       (SELECT count(*) FROM order_record
        WHERE bib_record_id = bib.bib_record_id AND order_status_code = 'o') AS order_count,
       (SELECT count(*) FROM held WHERE bib_record_id = bib.bib_record_id) AS hold_count
FROM bib_record_property AS bib LEFT JOIN owned USING (bib_record_id)
GROUP BY bib.bib_record_id, best_title
"""

SHELF_LIST_SQL = f"""
WITH marks AS (
    SELECT record_id, min({CALL_NUMBER_SQL}) AS mark
    FROM phrase_entry WHERE index_tag = 'c' GROUP BY record_id
), placed AS (
    SELECT item_id, location_code, barcode, min(bib_record_id) AS bib_record_id
    FROM ({ITEMS_SQL}) LEFT JOIN ({LINKS_SQL}) USING (item_id) GROUP BY ALL
)
SELECT item_id, location_code,
       row_number() OVER (PARTITION BY location_code ORDER BY
                          coalesce(own.mark, shared.mark), best_author, best_title, item_id
       ) AS position,
       coalesce(own.mark, shared.mark) AS call_number,
       if(own.mark IS NOT NULL, 'item', if(shared.mark IS NOT NULL, 'bib', 'none')) AS call_source,
       best_author AS author, best_title AS title, barcode
FROM placed LEFT JOIN bib_record_property USING (bib_record_id)
LEFT JOIN marks AS own ON own.record_id = item_id
LEFT JOIN marks AS shared ON shared.record_id = bib_record_id
"""

# Transitive closure: all titles reachable from each title in ``tagged (bib_record_id, shared)``.
_CONNECTED_COMPONENTS_CTE = """
neighbours AS (
    SELECT DISTINCT one.bib_record_id AS here, other.bib_record_id AS there
    FROM tagged AS one JOIN tagged AS other USING (shared)
), reachable AS (
    SELECT here AS bib_record_id, there FROM neighbours
    UNION
    SELECT bib_record_id, neighbours.there
    FROM reachable JOIN neighbours ON neighbours.here = reachable.there
)
"""

DUPLICATE_TITLE_CLUSTERS_SQL = f"""
WITH RECURSIVE tagged AS (
    SELECT bib_record_id, kind || value AS shared
    FROM (SELECT bib_record_id, 'isbn' AS kind, isbn AS value FROM ({ISBN_FIELDS_SQL})
          UNION ALL
          SELECT bib_record_id, 'control', control_number FROM ({CONTROL_FIELDS_SQL}))
    JOIN bib_record_property USING (bib_record_id)
    WHERE NOT regexp_full_match(value, '0+')
), {_CONNECTED_COMPONENTS_CTE}
SELECT bib_record_id, coalesce(min(there), bib_record_id) AS cluster_id, count(*) AS cluster_size
FROM bib_record_property LEFT JOIN reachable USING (bib_record_id)
GROUP BY bib_record_id
"""

BOUND_WITH_GROUPS_SQL = f"""
WITH RECURSIVE tagged AS (SELECT bib_record_id, item_id AS shared FROM ({LINKS_SQL})), {_CONNECTED_COMPONENTS_CTE},
grouped AS (
    SELECT bib_record_id, min(there) AS group_id, count(*) AS group_titles
    FROM reachable GROUP BY bib_record_id HAVING count(*) > 1
), copies AS (
    SELECT group_id, shared, count(*) AS titles
    FROM grouped JOIN tagged USING (bib_record_id) GROUP BY ALL
)
SELECT grouped.*, count(*) AS group_items, count(*) FILTER (titles > 1) AS shared_items
FROM grouped JOIN copies USING (group_id) GROUP BY ALL
"""

ALL_COPIES_SQL = """
SELECT * REPLACE (timezone('UTC', record_creation_date_gmt) AS record_creation_date_gmt)
FROM item_record
"""

ALL_TITLES_SQL = """
SELECT bib_record_id, best_author AS author, best_title AS title, material_code
FROM bib_record_property
"""

TITLES_BY_AUTHOR_SQL = f"{ALL_TITLES_SQL} ORDER BY author, title, bib_record_id"

FIRST_TITLE_PER_COPY_SQL = f"""
SELECT DISTINCT ON (item_id) item_id, bib_record_id FROM ({LINKS_SQL}) ORDER BY ALL
"""

COPIES_WITH_TITLES_SQL = f"""
SELECT item_id, barcode, bib_record_id, best_title AS title
FROM ({ITEMS_SQL}) JOIN ({LINKS_SQL}) USING (item_id) JOIN bib_record_property USING (bib_record_id)
"""

LINK_NUMBERS_SQL = f"""
SELECT bib_record_id, bib.record_type_code || bib.record_num || 'a' AS bib_number,
       item_id, item.record_type_code || item.record_num || 'a' AS item_number
FROM ({LINKS_SQL}), record_metadata AS bib, record_metadata AS item
WHERE bib.id = bib_record_id AND item.id = item_id
"""

TITLES_WITH_ORDERS_SQL = """
SELECT bib_record_id, best_title AS title, id AS order_id, order_status_code
FROM bib_record_property LEFT JOIN order_record USING (bib_record_id)
"""

COPY_CALL_NUMBERS_SQL = (
    f"SELECT item_id, call_number, call_source FROM ({SHELF_LIST_SQL})"
)

COPIES_PER_STATUS_SQL = """
SELECT location_code, item_status_code, count(*) AS copies FROM item_record GROUP BY ALL
"""

COLLECTION_SIZES_SQL = f"""
SELECT location_code, count(DISTINCT bib_record_id) AS titles, count(DISTINCT item_id) AS copies,
       count(DISTINCT barcode) AS barcodes
FROM ({ITEMS_SQL}) JOIN ({LINKS_SQL}) USING (item_id) GROUP BY location_code
"""
