"""Predict a title's material code from its catalogue text.

Titles with a missing or mistyped code are excluded from the holdings export.
"""

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, IndexToString, StringIndexer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwork.operators.frames import materialize, union_all
from shelfwork.plans import records
from shelfwork.sources.tables import Tables

HASHED_FEATURES = 1 << 15

# Titles whose id is a multiple of this value are held out as the test set.
_TEST_SPLIT_MODULUS = 5
_MAX_ITER = 25
_REG_PARAM = 0.002


def predict_materials(tables: Tables, num_features: int = HASHED_FEATURES) -> DataFrame:
    """Return each title's code, dataset split (``role``), ``predicted_code`` and ``confidence``.

    Tokens are hashed into ``num_features`` features, with no minimum frequency cutoff.
    If the training set is empty, the prediction and confidence are null.
    """
    dataset_split = (
        F.when(F.col("material_code").isNull(), "unlabelled")
        .when(F.col("bib_record_id") % _TEST_SPLIT_MODULUS == 0, "test")
        .otherwise("train")
    )
    examples = materialize(
        records.titles(tables)
        .select("bib_record_id", "material_code", dataset_split.alias("role"))
        .join(_hash_title_tokens(tables), "bib_record_id")
    )
    train_df = examples.filter(F.col("role") == "train")
    if train_df.isEmpty():
        return examples.drop("words").withColumns(
            {
                "predicted_code": F.lit(None).cast("string"),
                "confidence": F.lit(None).cast("double"),
            }
        )
    indexer = StringIndexer(inputCol="material_code", outputCol="label").fit(train_df)
    hashing_tf = HashingTF(
        inputCol="words", outputCol="features", numFeatures=num_features, binary=True
    )
    classifier = LogisticRegression(
        family="multinomial",
        maxIter=_MAX_ITER,
        regParam=_REG_PARAM,
        standardization=False,
    )
    decoder = IndexToString(
        inputCol="prediction", outputCol="predicted_code", labels=indexer.labels
    )
    model = Pipeline(stages=[hashing_tf, classifier, decoder]).fit(
        indexer.transform(train_df)
    )
    return model.transform(examples).select(
        "bib_record_id",
        "material_code",
        "role",
        "predicted_code",
        F.array_max(vector_to_array("probability")).alias("confidence"),
    )


def accuracy(predictions: DataFrame) -> DataFrame:
    """Return the test set size and the prediction accuracy on it."""
    is_correct = F.col("predicted_code") == F.col("material_code")
    return predictions.filter(F.col("role") == "test").agg(
        F.count("*").alias("test_titles"),
        F.avg(is_correct.cast("int")).alias("accuracy"),
    )


def _hash_title_tokens(tables: Tables) -> DataFrame:
    """Collect each title's distinct (field, token) hashes into ``words``.

    Digits are normalized to 0, so numbers keep their format but cannot act as identifiers. Every
    text ends with an empty token, which serves as a field-presence feature.
    """
    columns = ["bib_record_id", "field", "text"]
    title_fields = records.titles(tables).unpivot(
        "bib_record_id", ["title", "author"], *columns[1:]
    )
    subfields = (
        tables["subfield"].select("record_id", "marc_tag", "content").toDF(*columns)
    )
    normalized_text = F.translate(
        F.lower(F.concat_ws(" ", "text", F.lit(""))), "123456789", "0" * 9
    )
    return (
        union_all([title_fields, subfields])
        .withColumn("word", F.explode(F.split(normalized_text, r"[^\p{L}\p{N}]+")))
        .groupBy("bib_record_id")
        .agg(F.collect_set(F.hash("field", "word")).alias("words"))
    )
