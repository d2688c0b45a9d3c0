"""Forecast each title's holds for the coming week.

A title's recent demand is either stationary (a steady rate with noise), where a long-run average
predicts best, or non-stationary (e.g. after a release), where the last week is most informative.
A linear model learns separate coefficients for each regime from every past week of every title.
"""

from itertools import pairwise

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfwork.clock import Clock
from shelfwork.functions.dates import to_local_date
from shelfwork.operators.frames import materialize
from shelfwork.plans.holds import count_holds_per_title
from shelfwork.sources.tables import Tables

_DAYS_PER_WEEK = 7
# Lag features sum the holds in these buckets of weeks before a forecast: 1, 2, 3-4 and 5-6.
# All older weeks form one additional bucket.
_LAG_BUCKET_EDGES = (0, 1, 2, 4, 6)
_RECENT_WEEKS = _LAG_BUCKET_EDGES[-1]
# Under a stationary rate, the chi-square statistic of four buckets exceeds this for 3% of titles.
_CHI_SQUARE_THRESHOLD = 9.0
# A high-volume title's rate may also drift by this fraction and still count as stationary.
_DRIFT_TOLERANCE = 0.1
# Regularization keeps the fit solvable when a regime has no training examples.
_REG_PARAM = 1e-6


def forecast_week(tables: Tables, clock: Clock) -> DataFrame:
    """Forecast holds for the seven days starting on the run date, training only on earlier days.

    Returns one row per title with an earlier hold. ``actual_holds`` is the observed count for the
    forecast week, so it is only meaningful for a run date at least a week in the past.
    """
    weekly_df = materialize(_with_lag_features(_count_weekly_holds(tables, clock)))
    weekly_df = weekly_df.withColumn("features", _build_features())
    last_week_holds = F.col("spans")[0]
    # Down-weight high-volume titles, since the variance of a count grows with its rate. Also
    # down-weight older weeks, since patron behaviour changes over time.
    sample_weight = 1 / ((1 + _recent_rate()) * F.col("week") ** 2)
    train_df = weekly_df.filter(F.col("week") > 0).withColumn("trust", sample_weight)
    scoring_df = weekly_df.filter(F.col("week") == 0)
    if train_df.isEmpty():
        predictions_df = scoring_df.withColumn("prediction", last_week_holds)
    else:
        regression = LinearRegression(
            solver="normal", labelCol="holds", weightCol="trust", regParam=_REG_PARAM
        )
        predictions_df = regression.fit(train_df).transform(scoring_df)
    # The median minimizes absolute error. For a Poisson count it is about the mean plus 1/3.
    median = F.floor(F.greatest(F.col("prediction"), F.lit(0)) + 1 / 3)
    return predictions_df.select(
        "bib_record_id",
        last_week_holds.alias("last_week_holds"),
        F.col("holds").alias("actual_holds"),
        median.cast("double").alias("predicted_holds"),
    )


def forecast_errors(forecasts: DataFrame) -> DataFrame:
    """Compute the mean absolute error of the forecasts and of a naive last-week baseline."""

    def mean_absolute_error(column: str) -> Column:
        return F.avg(F.abs(F.col(column) - F.col("actual_holds")))

    return forecasts.agg(
        F.count("*").alias("titles"),
        mean_absolute_error("predicted_holds").alias("model_error"),
        mean_absolute_error("last_week_holds").alias("last_week_error"),
    )


def _count_weekly_holds(tables: Tables, clock: Clock) -> DataFrame:
    """Count ``holds`` per title and ``week`` since its first hold, filling gaps with zero.

    Week 0 is the forecast week, and higher numbers are further in the past.
    """
    last_day = clock.day(_DAYS_PER_WEEK - 1)
    days_back = F.datediff(F.lit(last_day), to_local_date("placed_gmt", clock.zone))
    weeks_back = F.floor(days_back / _DAYS_PER_WEEK)
    active_weeks_df = count_holds_per_title(
        tables, clock.window(last_day=last_day), busy_week=weeks_back
    )
    next_active_week = F.lag("busy_week", 1, -1).over(
        Window.partitionBy("bib_record_id").orderBy("busy_week")
    )
    hold_count = F.when(
        F.col("week") == F.col("busy_week"), F.col("holds_on_title")
    ).otherwise(0)
    return (
        active_weeks_df.withColumn("later_week", next_active_week)
        .withColumn("week", F.explode(F.sequence(F.col("later_week") + 1, "busy_week")))
        .select("bib_record_id", "week", hold_count.alias("holds"))
    )


def _with_lag_features(weekly_df: DataFrame) -> DataFrame:
    """Add the lag bucket totals (``spans``) and ``older_rate``, dropping weeks with no history."""
    newest_first_window = Window.partitionBy("bib_record_id").orderBy("week")
    bucket_totals = [
        F.zeroifnull(
            F.sum("holds").over(newest_first_window.rowsBetween(start + 1, end))
        )
        for start, end in pairwise(_LAG_BUCKET_EDGES)
    ]
    older_weeks_window = (
        Window.partitionBy("bib_record_id")
        .orderBy(F.desc("week"))
        .rowsBetween(Window.unboundedPreceding, -_RECENT_WEEKS - 1)
    )
    return weekly_df.withColumns(
        {
            "spans": F.array(*bucket_totals),
            "older_rate": F.zeroifnull(F.avg("holds").over(older_weeks_window)),
            "has_history": F.lead("week").over(newest_first_window).isNotNull(),
        }
    ).filter("has_history")


def _build_features() -> Column:
    """Build a vector with one block of lag features per regime, zeroing the inactive block."""
    rate = _recent_rate()
    squared_deviations = sum(
        (F.col("spans")[bucket] - rate * (end - start)) ** 2 / (end - start)
        for bucket, (start, end) in enumerate(pairwise(_LAG_BUCKET_EDGES))
    )
    lag_features = F.array_append(
        F.col("spans").cast("array<double>"), F.col("older_rate")
    )
    zeros = F.array_repeat(F.lit(0.0), len(_LAG_BUCKET_EDGES))
    is_stationary = (
        squared_deviations
        <= (rate + (rate * _DRIFT_TOLERANCE) ** 2) * _CHI_SQUARE_THRESHOLD
    )
    return array_to_vector(
        F.when(is_stationary, F.concat(lag_features, zeros)).otherwise(
            F.concat(zeros, lag_features)
        )
    )


def _recent_rate() -> Column:
    return (
        sum(F.col("spans")[bucket] for bucket in range(len(_LAG_BUCKET_EDGES) - 1))
        / _RECENT_WEEKS
    )
