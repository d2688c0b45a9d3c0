"""Test that models outperform their baselines on held-out data, without data leakage."""

import random
from collections import Counter, defaultdict
from datetime import timedelta
from itertools import islice, product

import pytest
from pyspark.sql import functions as F

from shelfwork import Run, Tables
from shelfwork.catalogue.materials import accuracy, predict_materials
from shelfwork.demand import jobs, recommendations
from shelfwork.demand.forecast import forecast_week
from shelfwork.demand.queries import WEEK_AGO_CLOCK
from shelfwork.operators.frames import create_literal_df
from shelfwork.plans.sql import TITLED_HOLDS_SQL
from shelfwork.sinks.versions import VersionedFolder
from tests.building import utc
from tests.comparing import plan_of, collect_sorted, run_sql, to_tuples


@pytest.fixture
def run(spark, sample, tmp_path) -> Run:
    return Run.over(spark, sample, WEEK_AGO_CLOCK, str(tmp_path))


@pytest.fixture(scope="module")
def holds(sample) -> list[tuple]:
    """Return (patron, title, week) for every dated hold. The first held-out week is week 0."""
    columns = (
        "patron_record_id, bib_record_id, floor((placed_date - DATE '2024-01-23') / 7)"
    )
    query = f"SELECT {columns} FROM ({TITLED_HOLDS_SQL}) WHERE placed IS NOT NULL"
    return to_tuples(run_sql(query, sample))


def drop_later_holds(tables: Tables) -> Tables:
    train_holds_df = tables["hold_request"].filter(
        F.col("placed_gmt") < utc("2024-01-23")
    )
    return tables.with_tables(hold_request=train_holds_df)


def read_quality_metrics(run: Run, name: str) -> tuple:
    (metrics,) = collect_sorted(
        VersionedFolder(run.dated_output("demand", name)).latest().read("quality")
    )
    return metrics


def test_forecast_beats_last_week_baseline_without_leakage(run, holds):
    counts = Counter((title, week) for _, title, week in holds)
    titles = sorted({title for title, week in counts if week < 0})
    forecasts = collect_sorted(jobs.store_forecast(run))
    assert [row[:3] for row in forecasts] == [
        (t, counts[t, -1], counts[t, 0]) for t in titles
    ]
    assert min(row[3] for row in forecasts) >= 0

    mae = sum(abs(actual - predicted) for _, _, actual, predicted in forecasts) / len(
        titles
    )
    baseline_mae = sum(
        abs(actual - last_week) for _, last_week, actual, _ in forecasts
    ) / len(titles)
    assert mae < 0.95 * baseline_mae
    assert read_quality_metrics(run, "forecast") == pytest.approx(
        (len(titles), mae, baseline_mae)
    )

    train_only_forecast_df = forecast_week(drop_later_holds(run.tables), run.clock)
    assert [row[3] for row in collect_sorted(train_only_forecast_df)] == [
        row[3] for row in forecasts
    ]


@pytest.mark.parametrize("days", [["01-22", "01-22"], ["01-22", "01-15"], ["01-01"]])
def test_forecast_handles_sparse_history(make_tables, days):
    tables = make_tables(
        record_metadata=[(1, "b")],
        hold_request=[
            (hold_id, 1, utc(f"2024-{day}")) for hold_id, day in enumerate(days)
        ],
    )
    ((_, _, _, predicted),) = collect_sorted(forecast_week(tables, WEEK_AGO_CLOCK))
    assert 0 <= predicted <= 2


def test_recommendations_exclude_seen_titles_and_beat_popularity_baseline(run, holds):
    train_titles = defaultdict(set)
    test_titles = defaultdict(set)
    for patron, title, week in holds:
        (train_titles if week < 0 else test_titles)[patron].add(title)
    requester_counts = Counter(
        title for titles in train_titles.values() for title in titles
    )
    by_popularity = sorted(
        requester_counts, key=lambda title: (-requester_counts[title], title)
    )
    recs_by_patron = defaultdict(list)
    for patron, *rec in collect_sorted(jobs.store_recommendations(run)):
        recs_by_patron[patron].append(rec)

    assert recs_by_patron.keys() == train_titles.keys()
    hits = baseline_hits = 0
    for patron, recs in recs_by_patron.items():
        ranks, titles, scores = zip(*recs, strict=True)
        assert ranks == tuple(range(1, 11))
        assert list(scores) == sorted(scores, reverse=True)
        assert len(set(titles) & requester_counts.keys() - train_titles[patron]) == 10
        baseline_titles = islice(
            (title for title in by_popularity if title not in train_titles[patron]), 10
        )
        hits += not test_titles[patron].isdisjoint(titles)
        baseline_hits += not test_titles[patron].isdisjoint(baseline_titles)
    assert hits > 1.5 * baseline_hits
    assert read_quality_metrics(run, "recommendations") == (hits, baseline_hits)


def test_recommender_training_data_excludes_held_out_holds(run):
    train_only_df = recommendations.get_training_requests(
        drop_later_holds(run.tables), run.clock
    )
    assert collect_sorted(
        recommendations.get_training_requests(run.tables, run.clock)
    ) == collect_sorted(train_only_df)


def test_small_catalogue_recommends_all_unseen_titles(spark):
    pairs = [(1, 10), (2, 11), (3, 10), (3, 11), (3, 12)]
    requests_df = create_literal_df(
        spark, pairs, "patron_record_id long, bib_record_id long"
    )
    recs_df = recommendations.Recommender(requests_df).recommend()
    expected = [(1, 11), (1, 12), (2, 10), (2, 12)]
    assert collect_sorted(recs_df, "patron_record_id", "bib_record_id") == expected


def test_recommendations_from_top_ranked_titles_avoid_shuffle(spark):
    pairs = [
        (patron, (patron + offset) % 40) for patron in range(40) for offset in range(3)
    ]
    requests_df = create_literal_df(
        spark, pairs, "patron_record_id long, bib_record_id long"
    )
    model = recommendations.Recommender(requests_df, tastes=1, blocks=1)
    for recs_df in (model.recommend(), model.most_requested(requests_df)):
        assert ") Exchange" not in plan_of(recs_df)
        assert recs_df.count() == 400


@pytest.mark.usefixtures("large_scale_paths")
def test_recommendations_are_exact_within_and_beyond_head_length(spark):
    rng = random.Random(1)
    seen_titles = {
        patron: set(rng.sample(range(30), 1 + patron % 4)) for patron in range(40)
    }
    seen_titles |= {40: set(range(25)), 41: set(range(28)), 42: set(range(30))}
    pairs = [
        (patron, title) for patron, titles in seen_titles.items() for title in titles
    ]
    requests_df = create_literal_df(
        spark, pairs, "patron_record_id long, bib_record_id long"
    )
    model = recommendations.Recommender(requests_df, blocks=1, head_length=6)
    clusters = dict(collect_sorted(model.patrons, "patron_record_id", "taste"))
    global_scores = {
        title: -1 / count
        for title, count in Counter(title for _, title in pairs).items()
    }

    def get_cluster_scores(patron: int) -> dict:
        return Counter(
            title for other, title in pairs if clusters[other] == clusters[patron]
        )

    def get_top_unseen(patron: int, scores: dict) -> list[tuple]:
        unseen = sorted(
            scores.keys() - seen_titles[patron],
            key=lambda title: (-scores[title], title),
        )
        return [
            (patron, rank, title, round(scores[title], 10))
            for rank, title in enumerate(unseen[:4], 1)
        ]

    expected_personalised = [
        row
        for patron in seen_titles
        for row in get_top_unseen(
            patron, {**global_scores, **get_cluster_scores(patron)}
        )
    ]
    expected_popular = [
        row for patron in seen_titles for row in get_top_unseen(patron, global_scores)
    ]
    assert collect_sorted(model.recommend(4)) == expected_personalised
    assert collect_sorted(model.most_requested(requests_df, 4)) == expected_popular


def test_recommendations_are_empty_without_requests(make_run):
    assert collect_sorted(jobs.store_recommendations(make_run())) == []


def test_material_classifier_beats_majority_baseline_without_leakage(run):
    predictions_df = predict_materials(run.tables)
    rows = collect_sorted(predictions_df)
    train_counts = Counter(code for _, code, role, _, _ in rows if role == "train")
    test_pairs = [
        (code, predicted) for _, code, role, predicted, _ in rows if role == "test"
    ]
    model_accuracy = sum(code == predicted for code, predicted in test_pairs) / len(
        test_pairs
    )
    baseline_accuracy = sum(
        code == max(train_counts, key=train_counts.get) for code, _ in test_pairs
    ) / len(test_pairs)
    assert len(rows) == run.tables["bib_record_property"].count()
    assert all(
        predicted in train_counts and 0 <= confidence <= 1
        for *_, predicted, confidence in rows
    )
    assert model_accuracy > baseline_accuracy + 0.25
    assert collect_sorted(accuracy(predictions_df)) == [
        (len(test_pairs), pytest.approx(model_accuracy))
    ]

    masked_code = F.when(F.col("bib_record_id") % 5 != 0, F.col("material_code"))
    titles_df = run.tables["bib_record_property"].withColumn(
        "material_code", masked_code
    )
    masked_predictions_df = predict_materials(
        run.tables.with_tables(bib_record_property=titles_df)
    )
    assert [row[3] for row in collect_sorted(masked_predictions_df)] == [
        row[3] for row in rows
    ]


def test_material_classifier_handles_single_example_with_empty_code(make_tables):
    tables = make_tables(
        bib_record_property=[(1, None, None, ""), (2,), (5, "", "", "unseen")]
    )
    assert collect_sorted(predict_materials(tables)) == [
        (1, "", "train", "", 1.0),
        (2, None, "unlabelled", "", 1.0),
        (5, "unseen", "test", "", 1.0),
    ]


def test_material_classifier_predicts_null_without_training_data(make_tables):
    tables = make_tables(bib_record_property=[(2,), (5, "", "", "a")])
    expected = [(2, None, "unlabelled", None, None), (5, "a", "test", None, None)]
    assert collect_sorted(predict_materials(tables)) == expected


def test_material_classifier_uses_rare_words(make_tables):
    filler = " ".join(map("".join, islice(product("bcdfghklmn", repeat=4), 5_000)))
    titles = [(5 * n + 1, None, filler, "ag"[n % 2]) for n in range(8)]
    titles += [(n, None, "folio", "a") for n in (2, 7, 5)]
    titles += [(n, None, "videodisc", "g") for n in (3, 8, 10)]
    test_df = predict_materials(make_tables(bib_record_property=titles)).filter(
        "role = 'test'"
    )
    assert collect_sorted(test_df, "bib_record_id", "predicted_code") == [
        (5, "a"),
        (10, "g"),
    ]


def test_forecast_uses_full_history(make_tables):
    # Titles 1 and 3 have periodic spikes in holds. Titles 1 and 2 differ only 16 or more weeks ago.
    hold_weeks = [(1, week) for week in range(16, 81, 8) for _ in range(400)] + [
        (2, 80)
    ]
    hold_weeks += [(3, week) for week in range(1, 81, 8) for _ in range(400)]
    cutoff = utc("2024-01-23")
    tables = make_tables(
        record_metadata=[(title, "b") for title in (1, 2, 3)],
        hold_request=[
            (n, bib, cutoff - timedelta(weeks=weeks_ago))
            for n, (bib, weeks_ago) in enumerate(hold_weeks)
        ],
    )
    past_demand_forecast, low_demand_forecast, _ = (
        row[3] for row in collect_sorted(forecast_week(tables, WEEK_AGO_CLOCK))
    )
    assert past_demand_forecast > low_demand_forecast


def test_patron_id_hash_collision_does_not_affect_cluster_assignment(spark):
    ids_df = spark.range(300_000).select(F.xxhash64("id").alias("id"))
    collisions_df = (
        ids_df.groupBy(F.hash("id"))
        .agg(F.collect_list("id").alias("ids"))
        .filter("size(ids) > 1")
    )
    first_id, second_id = collisions_df.first().ids
    pairs = [(n, 10 * (n % 2) + title) for n in range(20) for title in range(4)]
    pairs += [(first_id, title) for title in (0, 1, 2)] + [
        (second_id, title) for title in (10, 11, 12)
    ]
    requests_df = create_literal_df(
        spark, pairs, "patron_record_id long, bib_record_id long"
    )
    patrons_df = recommendations.Recommender(requests_df, blocks=1).patrons
    clusters = dict(collect_sorted(patrons_df, "patron_record_id", "taste"))
    assert clusters[first_id] != clusters[second_id]
