"""Jobs that export the trending report and store demand history, summaries and predictions."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwork.clock import DayWindow
from shelfwork.delivery.outbox import (
    TRENDING,
    FULL_REPORT_KEY,
    Mailing,
    Subscription,
    make_report_file_namer,
)
from shelfwork.demand import estimates, forecast, recommendations
from shelfwork.demand.trending import (
    COLUMN_NAMES,
    SCHEMA,
    TrendingRules,
    compute_daily_trending,
)
from shelfwork.operators.frames import materialize
from shelfwork.run import Run
from shelfwork.session import run_concurrently
from shelfwork.sinks.csv_files import CsvLayout
from shelfwork.sinks.files import FileSet
from shelfwork.sinks.predictions import publish_predictions
from shelfwork.sinks.tables import DayPartitionedTable

REPORT = TRENDING
SUBJECT = "Weekly trending titles"


def trending_files(run: Run) -> FileSet:
    """Return the file set for the run date's trending report, as CSV with a header row."""
    return FileSet(run.dated_output(REPORT, "csv"), CsvLayout(SCHEMA, COLUMN_NAMES))


def history_table(run: Run) -> DayPartitionedTable:
    """Return the table of daily trending rankings, partitioned by report date."""
    return DayPartitionedTable(run.output(REPORT, "history"), "report_date")


def export_trending(run: Run, ranking_df: DataFrame, addresses: str) -> Mailing:
    """Write the trending report in rank order and return a mailing to queue for ``addresses``."""
    files = trending_files(run)
    if not run.can_reuse(files, [FULL_REPORT_KEY]):
        files.write(
            ranking_df.withColumn("position", F.col("rank")),
            F.lit(FULL_REPORT_KEY),
            make_report_file_namer(run, REPORT),
            only_keys=[FULL_REPORT_KEY],
            label=run.clock.run_id,
        )
    return Mailing(files, SUBJECT, [Subscription(REPORT, addresses)])


def backfill_history(
    run: Run, since: date | None = None, rules: TrendingRules = TrendingRules()
) -> DataFrame:
    """Overwrite the daily rankings from ``since`` to the run date and return the full history.

    If ``since`` is None, every partition up to the run date is rebuilt.
    """
    date_range = run.clock.window(since, run.clock.run_date)
    history = history_table(run)
    history.replace_days(
        compute_daily_trending(run.tables, date_range, rules),
        date_range,
        run.clock.run_id,
    )
    return history.read()


def store_title_summaries(run: Run, date_range: DayWindow) -> DayPartitionedTable:
    """Overwrite the daily title summary partitions in ``date_range``."""
    table = DayPartitionedTable(run.output("demand", "title_summaries"), "day")
    table.replace_days(
        estimates.title_summaries(run.tables, date_range), date_range, run.clock.run_id
    )
    return table


def store_requester_summaries(run: Run, date_range: DayWindow) -> DayPartitionedTable:
    """Overwrite the daily requester summary partitions in ``date_range``."""
    table = DayPartitionedTable(run.output("demand", "requester_summaries"), "day")
    table.replace_days(
        estimates.requester_summaries(run.tables, date_range),
        date_range,
        run.clock.run_id,
    )
    return table


def store_forecast(run: Run) -> DataFrame:
    """Publish the forecast for the week starting on the run date, with model and baseline MAE."""
    forecasts_df = forecast.forecast_week(run.tables, run.clock)
    output_dir = run.dated_output("demand", "forecast")
    return publish_predictions(
        output_dir, forecasts_df, forecast.forecast_errors, run.clock.run_id
    )


def store_recommendations(run: Run) -> DataFrame:
    """Publish patron recommendations, with hit counts for the model and a popularity baseline."""
    tables = run.tables
    holdout_window = run.clock.window(run.clock.run_date)
    model, holdout_df = run_concurrently(
        run.spark,
        lambda: recommendations.Recommender(
            recommendations.get_training_requests(tables, run.clock)
        ),
        lambda: materialize(
            recommendations.get_requests_in_window(tables, holdout_window)
        ),
    )

    def count_hits(recommendations_df: DataFrame) -> DataFrame:
        baseline_df = model.most_requested(holdout_df)
        return recommendations.hit_counts(
            holdout_df, hits=recommendations_df, most_requested_hits=baseline_df
        )

    output_dir = run.dated_output("demand", "recommendations")
    return publish_predictions(
        output_dir, model.recommend(), count_hits, run.clock.run_id
    )
