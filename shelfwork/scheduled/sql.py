"""Reference SQL for the expected run log of a complete run at the sample run time."""

from shelfwork.checkins.sql import CHECKIN_CORRECTION_RUN_SQL
from shelfwork.demand.sql import TRENDING_TITLES_SQL
from shelfwork.expiry.sql import EXPIRY_NOTICE_OUTBOX_SQL
from shelfwork.holdings.sql import HOLDINGS_MARC_EXPORT_SQL
from shelfwork.new_items.sql import NEW_ITEMS_REPORT_SQL

ALL_REPORTS_RUN_SQL = "UNION ALL".join(
    f"""
    SELECT '{job}' AS job, DATE '2024-01-30' AS run_date, 'done' AS status,
           count(*) AS row_count, CAST(1 AS BIGINT) AS times_published
    FROM ({query})
    """
    for job, query in (
        ("new_items_report", NEW_ITEMS_REPORT_SQL),
        ("trending_titles", TRENDING_TITLES_SQL),
        ("expiry_notice_outbox", EXPIRY_NOTICE_OUTBOX_SQL),
        ("checkin_correction_run", CHECKIN_CORRECTION_RUN_SQL),
        ("holdings_marc_export", HOLDINGS_MARC_EXPORT_SQL),
    )
)
