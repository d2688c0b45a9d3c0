"""Title recommendations for each patron, based on requests from patrons in the same segment.

Non-negative matrix factorisation of the patron-title requests assigns each patron to the segment
(``taste``) of their dominant latent factor. Titles are ranked once per segment. For a patron with
*n* requests, the top *n* + 10 titles contain ten unseen ones, so no patron has to be scored against
the whole catalogue.

Most patrons are served from their segment's top candidates, a fixed-length list that can be
broadcast. Only the remaining patrons fall back to a join with the full ranking, by position.
"""

from functools import cache, partial

from pyspark.ml.recommendation import ALS
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwork.clock import Clock, DayWindow
from shelfwork.operators.frames import (
    broadcast_if_small,
    is_estimated_broadcastable,
    materialize,
    materialize_as_parquet,
    union_all,
)
from shelfwork.operators.ranking import top_n_per_group, with_row_number
from shelfwork.operators.skew import (
    HotKeySource,
    hot_keys,
    salted_join,
    sort_and_replicate,
)
from shelfwork.plans.holds import get_holds_with_titles
from shelfwork.session import run_concurrently
from shelfwork.sources.tables import Tables

NUM_RECOMMENDATIONS = 10
NUM_FACTORS = 16
NUM_BLOCKS = 8
NUM_TOP_CANDIDATES = 250

_PATRON = "patron_record_id"
_TITLE = "bib_record_id"
# Segments are numbered from 1, so 0 is reserved for the global segment of all patrons.
_GLOBAL_SEGMENT = 0
_MAX_ITER = 8
# Implicit-feedback confidence weight of an observed request relative to an unobserved one.
_ALS_ALPHA = 10.0
_SEED = 1
_MAX_ALS_ID = 2**31 - 1


def get_requests_in_window(tables: Tables, window: DayWindow) -> DataFrame:
    """Return the distinct (patron, title) pairs for holds placed in the window."""
    return get_holds_with_titles(tables, window).select(_PATRON, _TITLE).distinct()


def get_training_requests(tables: Tables, clock: Clock) -> DataFrame:
    """Return the training data: all (patron, title) requests made before the run date."""
    return get_requests_in_window(tables, clock.window(last_day=clock.day(-1)))


class Recommender:
    """Segment patrons and rank the titles in each segment, given deduplicated requests.

    ``patrons`` holds each patron's segment. ALS runs in ``blocks`` tasks; allow one per few million
    requests. The block count also affects random initialisation, so keep it fixed for reproducible
    results. ``head_length`` is the number of top candidates per segment. It only affects
    performance and should be well above the number of recommendations per patron.
    """

    def __init__(
        self,
        requests: DataFrame,
        tastes: int = NUM_FACTORS,
        blocks: int = NUM_BLOCKS,
        head_length: int = NUM_TOP_CANDIDATES,
    ) -> None:
        self._requests = requests = materialize_as_parquet(requests)
        hot_patron_keys = cache(partial(hot_keys, requests, _PATRON))
        self.patrons = materialize(
            _with_dominant_factor(requests, hot_patron_keys, tastes, blocks)
        )
        self._scores = scores = materialize(
            _scores(requests, hot_patron_keys, self.patrons)
        )
        self._heads = materialize(
            top_n_per_group(scores, ["taste"], _order_by_score(), head_length)
        )
        self._readers = materialize(
            _with_known_titles(self.patrons, requests, self._heads)
        )

    def recommend(self, top_k: int = NUM_RECOMMENDATIONS) -> DataFrame:
        """Return the top unseen titles per patron, scored by request count within their segment.

        If a segment has too few titles, the global ranking supplies the rest, with negative scores.
        """
        return self._first_unrequested(self._readers, top_k)

    def most_requested(
        self, patrons: DataFrame, top_k: int = NUM_RECOMMENDATIONS
    ) -> DataFrame:
        """Return the most popular titles overall that each given patron has not yet requested."""
        profiles = materialize(
            self._readers.join(patrons.select(_PATRON).distinct(), _PATRON)
        )
        return self._first_unrequested(
            profiles.withColumn("taste", F.lit(_GLOBAL_SEGMENT)), top_k
        )

    def _first_unrequested(self, profiles: DataFrame, top_k: int) -> DataFrame:
        ranked_titles = F.array_sort(F.collect_list(F.struct("rank", _TITLE)))[_TITLE]
        top_candidates = F.broadcast(
            materialize(self._heads.groupBy("taste").agg(ranked_titles.alias("head")))
        )
        unseen_titles = F.array_except(
            F.slice("head", 1, F.size("known") + top_k), "known"
        )
        selections = profiles.join(top_candidates, "taste").withColumn(
            "titles", F.slice(unseen_titles, 1, top_k)
        )
        has_enough_titles = F.size("titles") == top_k
        exploded_titles = F.posexplode(
            F.when(has_enough_titles, F.col("titles"))
        ).alias("index", _TITLE)
        recs = (
            selections.select(_PATRON, "taste", exploded_titles)
            .join(F.broadcast(self._heads), ["taste", _TITLE])
            .select(
                _PATRON,
                (F.col("index") + 1).cast("long").alias("rank"),
                _TITLE,
                "score",
            )
        )
        fallback_patrons = materialize(
            selections.filter(~has_enough_titles).select(*self.patrons.columns)
        )
        return (
            recs
            if fallback_patrons.isEmpty()
            else union_all([recs, self._from_charts(fallback_patrons, top_k)])
        )

    def _from_charts(self, patrons: DataFrame, top_k: int) -> DataFrame:
        """Recommend from the full segment ranking, falling back to the global ranking if needed."""
        title_counts = self._scores.groupBy("taste").agg(F.count("*").alias("charted"))
        needs_global = F.col("charted") - F.col("requested") < top_k
        source_segments = F.array_distinct(
            F.array_compact(F.array("taste", F.when(needs_global, _GLOBAL_SEGMENT)))
        )
        patron_segments = salted_join(patrons, title_counts, "taste", by=_PATRON)
        patron_segments = materialize(
            patron_segments.withColumn("taste", F.explode(source_segments))
        )
        segment_ids = [
            segment_id
            for (segment_id,) in patron_segments.select("taste").distinct().collect()
        ]
        scores = self._scores.filter(F.col("taste").isin(segment_ids))
        rankings = with_row_number(scores, ["taste"], _order_by_score())
        past_requests = self._requests.join(
            broadcast_if_small(patrons.select(_PATRON)), _PATRON, "left_semi"
        )

        join_key = F.concat_ws(":", "taste", "position").alias("place")
        patron_positions = sort_and_replicate(
            patron_segments, F.col("requested") + top_k, [_PATRON], counter="position"
        ).select(_PATRON, join_key)
        candidates = (
            salted_join(
                patron_positions,
                rankings.select(join_key, _TITLE, "score"),
                "place",
                by=_PATRON,
            )
            .groupBy(_PATRON, _TITLE)
            .agg(F.max("score").alias("score"))
            .join(
                past_requests.withColumn("is_known", F.lit(True)),
                [_PATRON, _TITLE],
                "left",
            )
            .filter(F.col("is_known").isNull())
        )
        recs = top_n_per_group(candidates, [_PATRON], _order_by_score(), top_k)
        return recs.select(_PATRON, "rank", _TITLE, "score")


def hit_counts(holdout_requests: DataFrame, **recs_by_source: DataFrame) -> DataFrame:
    """Count the patrons who later requested a recommended title, per recommendation source."""
    all_recs = union_all(
        df.withColumn("source", F.lit(name)) for name, df in recs_by_source.items()
    )
    matches = all_recs.join(_hint_shuffle_hash(holdout_requests), [_PATRON, _TITLE])
    hits = matches.select("source", _PATRON).distinct()
    return hits.agg(
        *[F.count_if(F.col("source") == name).alias(name) for name in recs_by_source]
    )


def _assign_als_ids(requests: DataFrame, key: str, number: str) -> DataFrame:
    """Return each key with its ``requested`` count and a unique 32-bit ALS id, named ``number``."""
    counts = requests.groupBy(key).agg(F.count("*").alias("requested"))
    overflow_error = F.raise_error(f"there are more than {_MAX_ALS_ID} values of {key}")
    als_id = F.coalesce(F.col(number).try_cast("int"), overflow_error)
    return with_row_number(counts, [], [key], name=number).withColumn(number, als_id)


def _with_dominant_factor(
    requests: DataFrame, hot_patron_keys: HotKeySource, tastes: int, blocks: int
) -> DataFrame:
    """Fit ALS and return each patron's dominant factor (``taste``) and ``requested`` count."""
    patrons, titles = run_concurrently(
        requests.sparkSession,
        partial(_assign_als_ids, requests, _PATRON, "user"),
        partial(_assign_als_ids, requests, _TITLE, "item"),
    )
    if requests.isEmpty():
        return patrons.withColumnRenamed("user", "taste")
    user_ids, item_ids = (
        _hint_shuffle_hash(id_map.drop("requested")) for id_map in (patrons, titles)
    )
    with_user_ids = salted_join(
        requests, user_ids, _PATRON, by=_TITLE, like=hot_patron_keys
    )
    indexed_requests = salted_join(
        with_user_ids, item_ids, _TITLE, by=_PATRON, like=requests
    )
    # Materialize the input: ALS plans it twice and would otherwise run both joins each time.
    ratings = materialize_as_parquet(indexed_requests.select("user", "item"))
    model = ALS(
        rank=tastes,
        maxIter=_MAX_ITER,
        implicitPrefs=True,
        alpha=_ALS_ALPHA,
        nonnegative=True,
        numUserBlocks=blocks,
        numItemBlocks=blocks,
        seed=_SEED,
    ).fit(ratings.withColumn("rating", F.lit(1)))
    dominant_factor = F.array_position("features", F.array_max("features")).alias(
        "taste"
    )
    factors = patrons.join(model.userFactors, F.col("user") == F.col("id"))
    return factors.select(_PATRON, "requested", dominant_factor)


def _scores(
    requests: DataFrame, hot_patron_keys: HotKeySource, patrons: DataFrame
) -> DataFrame:
    """Compute the ``score`` of each requested title, per segment and globally."""
    segment_scores = (
        salted_join(
            requests,
            _hint_shuffle_hash(patrons),
            _PATRON,
            by=_TITLE,
            like=hot_patron_keys,
        )
        .groupBy("taste", _TITLE)
        .agg(F.count("*").cast("double").alias("score"))
    )
    global_scores = segment_scores.groupBy(_TITLE).agg(
        (-1 / F.sum("score")).alias("score")
    )
    return union_all(
        [segment_scores, global_scores.withColumn("taste", F.lit(_GLOBAL_SEGMENT))]
    )


def _with_known_titles(
    patrons: DataFrame, requests: DataFrame, top_candidates: DataFrame
) -> DataFrame:
    """Add a ``known`` array of the top candidates, from any segment, that the patron requested."""
    candidate_titles = F.broadcast(top_candidates.select(_TITLE).distinct())
    known_titles = (
        requests.join(candidate_titles, _TITLE, "left_semi")
        .groupBy(_PATRON)
        .agg(F.collect_list(_TITLE).alias("known"))
    )
    return patrons.join(known_titles, _PATRON, "left").withColumn(
        "known", F.coalesce("known", F.array())
    )


def _hint_shuffle_hash(lookup: DataFrame) -> DataFrame:
    """Hint a shuffle hash join to avoid sorting the large side, unless ``lookup`` can broadcast."""
    return lookup if is_estimated_broadcastable(lookup) else lookup.hint("shuffle_hash")


def _order_by_score() -> list[Column]:
    return [F.desc("score"), F.asc(_TITLE)]
