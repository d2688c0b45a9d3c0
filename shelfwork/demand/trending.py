"""Trending titles, ranked by number of recent holds."""

from dataclasses import dataclass
from math import ceil

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfwork.catalogue.duplicates import cluster_duplicate_titles
from shelfwork.clock import Clock, DayWindow
from shelfwork.functions.dates import to_local_date
from shelfwork.operators.frames import (
    repartition_by_key,
    is_estimated_broadcastable,
    join_null_safe,
    create_literal_df,
    materialize_as_parquet,
)
from shelfwork.operators.ranking import nulls_last, top_n_per_group, top_n
from shelfwork.plans import records
from shelfwork.plans.holds import (
    count_holds_per_title,
    get_holds_in_window,
    count_recent_holds_per_title,
)
from shelfwork.plans.narrowing import filter_by_record_ids
from shelfwork.session import get_broadcast_threshold
from shelfwork.sources.tables import Tables

SCHEMA = (
    "rank BIGINT, bib_number STRING, title STRING, author STRING, holds_on_title BIGINT"
)
ENTRY_COLUMNS = ("bib_number", "title", "author", "holds_on_title")
COLUMN_NAMES = ("rank", *ENTRY_COLUMNS)

_DAYS_PER_WEEK = 7
_SHORTLIST_FACTOR = 10
_ID_BYTES = 8
_HOLDS_PER_TASK = 500_000


@dataclass(frozen=True)
class TrendingRules:
    """Ranking settings: up to ``length`` titles with at least ``min_holds`` in ``days`` days."""

    days: int = 7
    min_holds: int = 2
    length: int = 50

    def __post_init__(self) -> None:
        if min(self.days, self.min_holds, self.length) < 1:
            raise ValueError("days, min_holds and length must be at least 1")

    def window(self, clock: Clock) -> DayWindow:
        """Return the lookback window, counting the run date. Future-dated holds are included."""
        return clock.window(clock.day(1 - self.days))


def trending(
    tables: Tables, clock: Clock, rules: TrendingRules = TrendingRules()
) -> DataFrame:
    """Return the network-wide trending titles, ordered by rank."""
    return rank_titles(
        tables, count_recent_holds_per_title(tables, rules.window(clock)), rules
    )


def rank_titles(
    tables: Tables, hold_counts: DataFrame, rules: TrendingRules
) -> DataFrame:
    """Rank titles by ``holds_on_title``, given one count per bib record.

    To avoid shuffling a large catalogue, metadata is first joined only to a shortlist of the titles
    with the highest counts. That ranking is used if no excluded title could beat or tie its last
    entry; otherwise it is recomputed over all titles.
    """
    shortlist_size = rules.length * _SHORTLIST_FACTOR
    exceeds_broadcast_threshold = shortlist_size * _ID_BYTES > get_broadcast_threshold(
        tables.spark
    )
    if exceeds_broadcast_threshold or is_estimated_broadcastable(
        records.titles(tables)
    ):
        return _rank_top_entries(tables, hold_counts, rules)
    hold_counts = materialize_as_parquet(
        hold_counts.filter(F.col("holds_on_title") >= rules.min_holds)
    )
    top_rows = hold_counts.orderBy(*_order_by_holds()).take(shortlist_size)
    shortlist = create_literal_df(tables.spark, top_rows, hold_counts.schema)
    ranking = _rank_top_entries(
        filter_by_record_ids(tables, shortlist.select("bib_record_id")),
        shortlist,
        rules,
    )
    if len(top_rows) < shortlist_size:
        return ranking
    ranking = materialize_as_parquet(ranking)
    if (
        ranking.filter(F.col("holds_on_title") > top_rows[-1].holds_on_title).count()
        == rules.length
    ):
        return ranking.orderBy("rank").limit(rules.length)
    return _rank_top_entries(tables, hold_counts, rules)


def get_top_titles(
    tables: Tables, hold_counts: DataFrame, rules: TrendingRules
) -> DataFrame:
    """Return the ranking with one row for each ``bib_record_id`` that matches a ranked entry."""
    enriched = _join_title_metadata(tables, hold_counts, rules).select(
        "bib_record_id", *ENTRY_COLUMNS
    )
    return join_null_safe(
        enriched, _rank_top_entries(tables, hold_counts, rules), ENTRY_COLUMNS
    )


def build_trending_entries(
    tables: Tables, hold_counts: DataFrame, rules: TrendingRules
) -> DataFrame:
    """Return titles that meet ``min_holds`` with their metadata, deduplicated on entry columns."""
    return (
        _join_title_metadata(tables, hold_counts, rules)
        .select(*ENTRY_COLUMNS)
        .distinct()
    )


def rank_titles_by_pickup_location(
    tables: Tables, clock: Clock, rules: TrendingRules = TrendingRules()
) -> DataFrame:
    """Rank trending titles separately for each pickup location."""
    location_col = "pickup_location_code"
    entries = (
        count_recent_holds_per_title(
            tables, rules.window(clock), **{location_col: F.col(location_col)}
        )
        .filter(F.col("holds_on_title") >= rules.min_holds)
        .join(records.titles(tables), "bib_record_id")
    )
    return top_n_per_group(
        entries, [location_col], _order_by_holds(), rules.length
    ).select(location_col, "rank", "bib_record_id", "title", "author", "holds_on_title")


def compute_daily_trending(
    tables: Tables,
    report_dates: DayWindow,
    rules: TrendingRules = TrendingRules(),
    holds_per_task: int = _HOLDS_PER_TASK,
) -> DataFrame:
    """Compute the ranking for each report date, with each title's rank one week earlier.

    Spark sizes tasks by input bytes, but the daily counts are much smaller than the sliding windows
    they expand into. The holds are therefore counted up front to scale the number of tasks.
    """
    ranking_dates = report_dates.reaching_back(_DAYS_PER_WEEK)
    hold_dates = ranking_dates.reaching_back(rules.days - 1)
    num_tasks = ceil(get_holds_in_window(tables, hold_dates).count() / holds_per_task)
    placed_date = to_local_date("placed_gmt", ranking_dates.zone)
    daily_counts = count_holds_per_title(
        tables, hold_dates, tasks=num_tasks, day=placed_date
    )
    # Partition by title so that the far more numerous sliding windows are summed without a shuffle.
    partitioned_counts = repartition_by_key(daily_counts, "bib_record_id", num_tasks)
    catalogued_counts = partitioned_counts.join(
        records.titles(tables).select("bib_record_id"), "bib_record_id"
    )
    report_date = F.col("report_date")
    entries = (
        compute_sliding_counts(catalogued_counts, rules.days)
        .withColumnRenamed("last_day", "report_date")
        .filter(
            ranking_dates.covers_day(report_date)
            & (F.col("holds_on_title") >= rules.min_holds)
        )
    )
    previous_week_window = (
        Window.partitionBy("bib_record_id")
        .orderBy(F.unix_date(report_date))
        .rangeBetween(-_DAYS_PER_WEEK, -_DAYS_PER_WEEK)
    )
    return (
        top_n_per_group(entries, ["report_date"], _order_by_holds(), rules.length)
        .withColumn("previous_rank", F.min("rank").over(previous_week_window))
        .filter(report_dates.covers_day(report_date))
        .select(
            "report_date", "rank", "bib_record_id", "holds_on_title", "previous_rank"
        )
    )


def compute_sliding_counts(daily_counts: DataFrame, window_days: int) -> DataFrame:
    """Sum each title's daily ``holds_on_title`` over sliding windows, keyed by ``last_day``.

    Each day's count is added to the title's running total on that day and subtracted
    ``window_days`` days later. Totals are forward-filled until the next change, so no task has to
    keep aggregation state for all of its windows.
    """
    day = F.col("day")
    hold_count = F.col("holds_on_title")
    increment = F.struct(day, hold_count.alias("change"))
    decrement = F.struct(
        F.date_add(day, window_days).alias("day"), (-hold_count).alias("change")
    )
    title_window = Window.partitionBy("bib_record_id").orderBy(day)
    cumulative_window = title_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    running_totals = (
        daily_counts.filter(day.isNotNull())
        .select("bib_record_id", F.inline(F.array(increment, decrement)))
        .select(
            "bib_record_id",
            day,
            F.sum("change").over(cumulative_window).alias("holds_on_title"),
            F.date_diff(F.lead(day).over(title_window), day).alias("lasts"),
        )
    )
    return (
        running_totals.filter((hold_count > 0) & (F.col("lasts") > 0))
        .withColumn("offset", F.explode(F.sequence(F.lit(0), F.col("lasts") - 1)))
        .select(
            F.date_add(day, "offset").alias("last_day"), "bib_record_id", hold_count
        )
    )


def rank_merged_works(
    tables: Tables, clock: Clock, rules: TrendingRules = TrendingRules()
) -> DataFrame:
    """Rank trending works, summing the holds across each cluster of duplicate bib records."""
    cluster_titles = records.titles(tables).select(
        F.col("bib_record_id").alias("cluster_id"), "title"
    )
    works = (
        count_recent_holds_per_title(tables, rules.window(clock))
        .join(cluster_duplicate_titles(tables), "bib_record_id")
        .groupBy("cluster_id")
        .agg(
            F.count("*").alias("requested_records"),
            F.sum("holds_on_title").alias("holds_on_work"),
        )
        .filter(F.col("holds_on_work") >= rules.min_holds)
        .join(cluster_titles, "cluster_id")
    )
    return top_n(works, [F.desc("holds_on_work"), "cluster_id"], rules.length).select(
        "rank", "cluster_id", "title", "requested_records", "holds_on_work"
    )


def _join_title_metadata(
    tables: Tables, hold_counts: DataFrame, rules: TrendingRules
) -> DataFrame:
    return (
        hold_counts.filter(F.col("holds_on_title") >= rules.min_holds)
        .join(records.titles(tables), "bib_record_id")
        .join(records.get_record_labels(tables), "bib_record_id")
    )


def _rank_top_entries(
    tables: Tables, hold_counts: DataFrame, rules: TrendingRules
) -> DataFrame:
    sort_order = [
        F.desc("holds_on_title"),
        *nulls_last("bib_number", "title", "author"),
    ]
    entries = build_trending_entries(tables, hold_counts, rules)
    return top_n(entries, sort_order, rules.length).select(*COLUMN_NAMES)


def _order_by_holds() -> list[Column]:
    return [F.desc("holds_on_title"), F.asc("bib_record_id")]
