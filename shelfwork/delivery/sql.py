"""Reference SQL for the expected contents of the staff exports at the sample run time."""

from shelfwork.checkins.sql import CHECKIN_ERRORS_LEFT_OUT_SQL
from shelfwork.demand.sql import TRENDING_BY_PICKUP_LOCATION_SQL
from shelfwork.expiry.sql import EXPIRING_PATRONS_LEFT_OUT_SQL, EXPIRING_PATRONS_SQL

EXPIRING_CONTACTS_CSV_SQL = f"""
SELECT position, nullif(COLUMNS(* EXCLUDE (position, patron_id)), ''), patron_id
FROM (SELECT row_number() OVER (ORDER BY last_name, first_name, patron_id) AS position, *
      FROM ({EXPIRING_PATRONS_SQL}))
"""

UNREACHABLE_PATRONS_CSV_SQL = f"""
SELECT row_number() OVER (ORDER BY patron_id) AS position, * FROM ({EXPIRING_PATRONS_LEFT_OUT_SQL})
"""

MANUAL_CHECKIN_LISTS_SQL = f"""
SELECT library, row_number() OVER (PARTITION BY library ORDER BY item_id) AS position, item_id,
       nullif(barcode, '') AS barcode, nullif(location_code, '') AS location_code, reason
FROM (SELECT *, if(length(location_code) >= 3, left(location_code, 3), NULL) AS library
      FROM ({CHECKIN_ERRORS_LEFT_OUT_SQL}))
"""

TRENDING_WORKBOOKS_SQL = f"""
SELECT pickup_location_code, rank AS position, rank, nullif(left(title, 32767), '') AS title,
       nullif(left(author, 32767), '') AS author, holds_on_title
FROM ({TRENDING_BY_PICKUP_LOCATION_SQL})
"""
