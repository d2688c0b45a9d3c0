"""Reference SQL defining the expected results of the demand queries at the sample run time."""

from shelfwork.catalogue.sql import DUPLICATE_TITLE_CLUSTERS_SQL
from shelfwork.plans.sql import (
    HOLDS_SQL,
    IS_USABLE_SQL,
    ITEMS_SQL,
    LINKS_SQL,
    TITLED_HOLDS_SQL,
)

_IS_RECENT = "placed_date >= DATE '2024-01-24'"

_RECENT_HOLDS_WITH_METADATA_SQL = f"""
SELECT *, best_title AS title, best_author AS author
FROM ({TITLED_HOLDS_SQL}) JOIN bib_record_property USING (bib_record_id) WHERE {_IS_RECENT}
"""

TRENDING_ENTRIES_SQL = f"""
SELECT DISTINCT record_type_code || record_num || 'a' AS bib_number, title, author,
       count(*) OVER (PARTITION BY bib_record_id) AS holds_on_title
FROM ({_RECENT_HOLDS_WITH_METADATA_SQL}) JOIN record_metadata ON id = bib_record_id
QUALIFY holds_on_title >= 2
"""

TRENDING_TITLES_SQL = f"""
SELECT row_number() OVER (ORDER BY holds_on_title DESC, bib_number, title, author) AS rank, *
FROM ({TRENDING_ENTRIES_SQL}) QUALIFY rank <= 50
"""

TRENDING_BY_PICKUP_LOCATION_SQL = f"""
SELECT pickup_location_code,
       row_number() OVER (PARTITION BY pickup_location_code
                          ORDER BY count(*) DESC, bib_record_id) AS rank,
       bib_record_id, title, author, count(*) AS holds_on_title
FROM ({_RECENT_HOLDS_WITH_METADATA_SQL})
GROUP BY pickup_location_code, bib_record_id, title, author
HAVING holds_on_title >= 2
QUALIFY rank <= 50
"""

HOLD_WINDOW_COUNTS_SQL = f"""
SELECT last_day, bib_record_id, count(*) AS holds_on_title
FROM (SELECT bib_record_id, placed_date + CAST(unnest(range(7)) AS INT) AS last_day
      FROM ({TITLED_HOLDS_SQL}) WHERE placed IS NOT NULL)
GROUP BY ALL HAVING holds_on_title >= 2
"""

TRENDING_DAILY_BACKFILL_SQL = f"""
WITH lists AS (
    SELECT last_day AS report_date,
           row_number() OVER (PARTITION BY last_day
                              ORDER BY holds_on_title DESC, bib_record_id) AS rank,
           bib_record_id, holds_on_title
    FROM ({HOLD_WINDOW_COUNTS_SQL}) JOIN bib_record_property USING (bib_record_id)
    WHERE last_day <= DATE '2024-01-30'
    QUALIFY rank <= 50
)
SELECT lists.*, earlier.rank AS previous_rank
FROM lists LEFT JOIN lists AS earlier
     ON earlier.bib_record_id = lists.bib_record_id AND earlier.report_date = lists.report_date - 7
"""

TRENDING_WORKS_SQL = f"""
SELECT row_number() OVER (ORDER BY count(*) DESC, cluster_id) AS rank, cluster_id,
       (SELECT best_title FROM bib_record_property WHERE bib_record_id = cluster_id) AS title,
       count(DISTINCT bib_record_id) AS requested_records, count(*) AS holds_on_work
FROM ({TITLED_HOLDS_SQL}) JOIN ({DUPLICATE_TITLE_CLUSTERS_SQL}) USING (bib_record_id)
WHERE {_IS_RECENT}
GROUP BY cluster_id HAVING holds_on_work >= 2
QUALIFY rank <= 50
"""

HOLD_QUEUE_POSITIONS_SQL = f"""
SELECT hold_id, bib_record_id, patron_record_id,
       row_number() OVER (PARTITION BY bib_record_id ORDER BY placed, hold_id) AS position,
       count(*) OVER (PARTITION BY bib_record_id) AS queue_length,
       row_number() OVER (PARTITION BY bib_record_id, patron_record_id ORDER BY placed, hold_id) > 1
           AS is_repeat
FROM ({TITLED_HOLDS_SQL})
"""

ITEM_HOLD_DEMAND_SQL = f"""
WITH answers_for AS (
    SELECT item_id, bib_record_id AS record_id FROM ({LINKS_SQL})
    UNION
    SELECT id, id FROM item_record
)
SELECT item_id, location_code, count(hold_id) AS hold_count,
       count(hold_id) FILTER (record_id = item_id) AS item_holds,
       first(hold_id ORDER BY placed, hold_id) AS oldest_hold_id, min(placed) AS oldest_placed_gmt
FROM ({ITEMS_SQL}) JOIN answers_for USING (item_id) LEFT JOIN ({HOLDS_SQL}) USING (record_id)
GROUP BY item_id, location_code
"""

TITLE_DEMAND_RANK_SQL = f"""
SELECT bib_record_id, row_number() OVER by_demand AS rank, count(*) AS holds_on_title,
       count(*) FILTER (is_item) AS item_level_holds, count(DISTINCT patron_record_id) AS patrons,
       sum(count(*)) OVER by_demand / sum(count(*)) OVER () AS cumulative_share
FROM ({TITLED_HOLDS_SQL}) GROUP BY bib_record_id
WINDOW by_demand AS (ORDER BY count(*) DESC, bib_record_id)
"""

PURCHASE_ALERT_SQL = f"""
SELECT *, hold_count / nullif(item_count + order_count, 0) AS holds_per_copy
FROM (SELECT bib_record_id, best_title AS title,
             (SELECT count(*) FROM ({TITLED_HOLDS_SQL})
              WHERE bib_record_id = bib.bib_record_id) AS hold_count,
             (SELECT count(*) FROM ({LINKS_SQL}) JOIN ({ITEMS_SQL}) USING (item_id)
              WHERE bib_record_id = bib.bib_record_id AND {IS_USABLE_SQL}) AS item_count,
             (SELECT count(*) FROM order_record
              WHERE bib_record_id = bib.bib_record_id AND order_status_code = 'o') AS order_count
      FROM bib_record_property AS bib)
WHERE hold_count > 3 * (item_count + order_count)
"""

RECENT_HOLDS_SQL = f"""
SELECT hold_id, record_id, placed AS placed_gmt FROM ({HOLDS_SQL}) WHERE {_IS_RECENT}
"""

HOLD_TITLES_SQL = f"""
SELECT hold_id, record_id, bib_record_id
FROM ({HOLDS_SQL}) LEFT JOIN ({TITLED_HOLDS_SQL}) USING (hold_id, record_id)
"""

RECENT_HOLDS_PER_TITLE_SQL = f"""
SELECT bib_record_id, count(*) AS holds_on_title
FROM ({TITLED_HOLDS_SQL}) WHERE {_IS_RECENT} GROUP BY bib_record_id
"""

TITLES_WITH_ENOUGH_HOLDS_SQL = (
    f"{RECENT_HOLDS_PER_TITLE_SQL} HAVING holds_on_title >= 2"
)

MOST_HELD_RECORDS_SQL = """
SELECT record_id, count(*) AS holds FROM hold_request
GROUP BY record_id ORDER BY holds DESC, record_id LIMIT 50
"""

HOLDS_PER_DAY_SQL = f"""
SELECT pickup_location_code, placed_date, count(*) AS holds FROM ({HOLDS_SQL}) GROUP BY ALL
"""

DATED_HOLDS_PER_LOCATION_SQL = """
SELECT pickup_location_code, count(*) AS holds, count(placed_gmt) AS dated_holds
FROM hold_request GROUP BY ALL
"""

HOLDS_AHEAD_OF_CLOCK_SQL = f"""
SELECT hold_id, placed AS placed_gmt, TIMESTAMP '2024-01-30 12:00:00' AS run_time
FROM ({HOLDS_SQL}) WHERE placed > run_time
"""

RECORD_NUMBERS_SQL = """
SELECT id AS record_id, record_type_code AS kind, kind || record_num || 'a' AS label
FROM record_metadata
"""

HOLD_PULL_LIST_SQL = f"""
WITH copy AS (
    SELECT id AS item_id, min(bib_record_id) AS bib_record_id, location_code, barcode,
           if(length(location_code) >= 3, left(location_code, 3), NULL) AS library
    FROM item_record JOIN ({LINKS_SQL}) AS link ON link.item_id = id
    WHERE item_status_code = '-' AND id NOT IN (SELECT item_record_id FROM checkout)
    GROUP BY id, location_code, barcode
), hold AS (
    SELECT id AS hold_id, record_id, pickup_location_code,
           row_number() OVER (ORDER BY placed_gmt NULLS LAST, id) AS place
    FROM hold_request
), by_item AS (
    SELECT arg_min(hold_id, place) AS hold_id, item_id, 'item' AS match_kind
    FROM copy JOIN hold ON record_id = item_id GROUP BY item_id
), nearby AS (
    FROM by_item UNION ALL SELECT hold_id, item_id, 'local'
    FROM (SELECT *, row_number() OVER (PARTITION BY bib_record_id, library ORDER BY item_id) AS n
          FROM copy ANTI JOIN by_item USING (item_id))
    JOIN (SELECT *, rank() OVER (PARTITION BY record_id, pickup_location_code ORDER BY place) AS m
          FROM hold ANTI JOIN by_item USING (hold_id))
      ON record_id = bib_record_id AND pickup_location_code = library AND n = m
), matched AS (
    FROM nearby UNION ALL SELECT hold_id, item_id, 'transfer'
    FROM (SELECT *, row_number() OVER (PARTITION BY bib_record_id ORDER BY item_id) AS n
          FROM copy ANTI JOIN nearby USING (item_id))
    JOIN (SELECT *, rank() OVER (PARTITION BY record_id ORDER BY place) AS m
          FROM hold ANTI JOIN nearby USING (hold_id)) ON record_id = bib_record_id AND n = m
)
SELECT hold_id, item_id, bib_record_id, location_code, barcode, pickup_location_code, match_kind
FROM matched JOIN copy USING (item_id) JOIN hold USING (hold_id)
"""
