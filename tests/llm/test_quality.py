import numpy as np
import pytest
from pyspark.sql import functions as F

from shelfwork.llm import quality
from shelfwork.llm.queries import quality_scores
from shelfwork.llm.tables import is_held_out, read_table, read_training_labels
from shelfwork.operators.frames import create_literal_df
from tests.comparing import collect_sorted
from tests.llm.corpus import make_documents_df, generate_text, words

SMALL_TRAINING_CONFIG = quality.TrainingConfig(quality.FeatureConfig(bucket_bits=14))


def make_text(doc_id: int) -> str:
    # Odd IDs get normal text; even IDs get synthetic low-quality text (all caps or repeated words).
    if doc_id % 2:
        return generate_text(doc_id, 40)
    if doc_id % 4:
        return "!! ".join(words(doc_id, 40)).upper()
    return " ".join(word for word in words(doc_id, 8) for _ in range(5))


def make_labels_df(spark, rows):
    return create_literal_df(spark, rows, "doc_id long, label int")


@pytest.fixture(scope="module")
def examples(spark):
    rows = [(n, make_text(n)) for n in range(80)] + [
        (1, None),
        (None, "no id"),
        (81, None),
    ]
    labels = [(n, n % 2) for n in range(82)] + [(None, 1), (3, None), (5, 7), (7, 1)]
    return make_documents_df(spark, rows), make_labels_df(spark, labels)


@pytest.fixture(scope="module")
def model(examples):
    return quality.train(*examples, SMALL_TRAINING_CONFIG)


def test_classifies_unseen_texts_correctly(spark, model):
    unseen_df = make_documents_df(spark, [(n, make_text(n)) for n in range(100, 160)])
    expected = [(n, n % 2) for n in range(100, 160)]
    assert (
        collect_sorted(quality.classify(unseen_df, model), "doc_id", "predicted")
        == expected
    )


def test_score_depends_only_on_full_text(spark, model):
    long_text = generate_text(1, 2_000) + make_text(2) * 1_500
    rows = [
        (1, None),
        (2, ""),
        (3, "é"),
        (4, make_text(5)),
        (5, long_text),
        (None, make_text(5)),
    ]
    scored_rows = collect_sorted(
        quality.classify(make_documents_df(spark, rows), model), "doc_id", "score"
    )
    null_text, empty, single_char, normal, low_quality_suffix, duplicate = (
        score for _, score in scored_rows
    )
    assert (
        null_text == empty
        and normal == duplicate
        and 0 <= single_char <= 1
        and low_quality_suffix < 0.3
    )


def test_model_does_not_depend_on_partitioning(examples, model):
    retrained_model = quality.train(
        *(df.repartition(5) for df in examples), SMALL_TRAINING_CONFIG
    )
    assert np.array_equal(retrained_model.vectors, model.vectors)


@pytest.mark.parametrize("bound", [{"max_rows": 0}, {"max_bytes": 10}])
def test_empty_training_set_yields_neutral_score(spark, bound):
    documents_df = make_documents_df(spark, [(1, make_text(1))])
    untrained_model = quality.train(
        documents_df, make_labels_df(spark, [(1, 1)]), quality.TrainingConfig(**bound)
    )
    assert collect_sorted(
        quality.classify(documents_df, untrained_model), "score", "predicted"
    ) == [(0.5, 1)]


def test_empty_input(spark, model):
    assert quality.classify(make_documents_df(spark, []), model).collect() == []


def test_held_out_accuracy_on_sample_documents(spark, sample):
    assert read_training_labels(spark, sample).filter(is_held_out()).isEmpty()
    labels_df = read_table(spark, sample, "labels")
    held_out_df = (
        quality_scores(spark, sample).filter("held_out").join(labels_df, "doc_id")
    )
    is_correct = (F.col("predicted") == F.col("quality")).cast("int")
    assert (
        min(
            recall
            for _, recall in held_out_df.groupBy("quality")
            .agg(F.avg(is_correct))
            .collect()
        )
        > 0.9
    )
