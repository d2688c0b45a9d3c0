"""Location totals, weekly history and excluded copies for the new-items report."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwork.clock import Clock, DayWindow
from shelfwork.functions.dates import days_since_sunday, to_local_date
from shelfwork.new_items import report
from shelfwork.new_items.report import NewItemRules
from shelfwork.operators.frames import with_total_row
from shelfwork.plans import records
from shelfwork.sources.tables import Tables


def compute_location_totals(
    tables: Tables, clock: Clock, rules: NewItemRules = NewItemRules()
) -> DataFrame:
    """Compute per-location and network-wide totals, counting each record once per total.

    Summing the report's columns would double count, because a title's holds and orders are
    repeated on each of its rows.
    """
    location_members_df = report.members(
        report.entries(tables, clock, rules), "location_code"
    )
    network_members_df = report.deduplicate_members(location_members_df)
    agg_exprs = [
        F.count_if("is_bib").alias("title_count"),
        F.count_if("is_item").alias("new_items"),
        *report.member_count_aggregates(),
    ]
    return with_total_row(
        location_members_df.groupBy("location_code").agg(*agg_exprs),
        network_members_df.agg(*agg_exprs),
    )


def compute_weekly_counts(
    tables: Tables, window: DayWindow, rules: NewItemRules = NewItemRules()
) -> DataFrame:
    """Count titles and copies per location for each report Sunday in the window.

    Each report looks back ``lookback_days`` from its Sunday, so consecutive reports can overlap.
    """
    copies_df = report.new_copies(
        tables, window.reaching_back(rules.lookback_days), rules
    )
    created_date = to_local_date("record_creation_date_gmt", window.zone)
    next_sunday = F.date_add(created_date, F.pmod(-days_since_sunday(created_date), 7))
    candidate_sundays = [
        F.date_add(next_sunday, days) for days in range(0, rules.lookback_days + 1, 7)
    ]
    report_sunday = F.col("report_sunday")
    return (
        report.join_call_numbers_and_bibs(
            tables, copies_df, report.get_catalogued_titles(tables)
        )
        .withColumn("report_sunday", F.explode(F.array(*candidate_sundays)))
        .filter(
            window.covers_day(report_sunday)
            & (F.datediff(report_sunday, created_date) <= rules.lookback_days)
        )
        .groupBy("report_sunday", "location_code")
        .agg(
            F.count_distinct("bib_record_id").alias("title_count"),
            F.count_distinct("item_id").alias("new_items"),
            F.count_distinct(F.when(F.col("is_usable"), F.col("item_id"))).alias(
                "item_count"
            ),
        )
    )


def find_excluded_copies(
    tables: Tables, clock: Clock, rules: NewItemRules = NewItemRules()
) -> DataFrame:
    """Return the new copies missing from the report, with the first cataloguing check each fails."""
    catalogued_df = report.get_catalogued_titles(tables).select(
        "bib_record_id", F.lit(1).alias("known")
    )
    bib_counts_df = (
        records.join_to_titles(tables, records.links(tables), catalogued_df, "left")
        .groupBy("item_id")
        .agg(F.count("known").alias("known_bibs"))
    )
    call_number_counts_df = (
        records.get_call_number_entries(tables)
        .groupBy("record_id")
        .count()
        .toDF("item_id", "entries")
    )
    reason = (
        F.when(F.col("known_bibs").isNull(), "no_link")
        .when(F.col("known_bibs") == 0, "no_bib")
        .when(F.col("entries").isNull(), "no_call_number")
    )
    return (
        report.new_copies(tables, rules.window(clock), rules)
        .join(bib_counts_df, "item_id", "left")
        .join(call_number_counts_df, "item_id", "left")
        .select("item_id", "location_code", "barcode", reason.alias("reason"))
        .filter(F.col("reason").isNotNull())
    )
