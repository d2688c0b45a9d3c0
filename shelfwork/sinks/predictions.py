"""Publish model predictions together with their evaluation metrics."""

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame

from shelfwork.sinks.paths import StoragePath
from shelfwork.sinks.versions import VersionedFolder

log = logging.getLogger(__name__)


def publish_predictions(
    folder: StoragePath,
    predictions_df: DataFrame,
    evaluate: Callable[[DataFrame], DataFrame],
    label: str = "",
) -> DataFrame:
    """Write a ``predictions`` table and a one-row ``quality`` table computed by ``evaluate``.

    Log the quality metrics and return the predictions read back from storage.
    """
    with VersionedFolder(folder).publish(label) as version:
        version.write(predictions_df, "predictions")
        stored_df = version.read("predictions")
        version.write(evaluate(stored_df), "quality")
    log.info("%s: %s", folder.uri, version.read("quality").first().asDict())
    return stored_df
