"""Result type and metric logging for training jobs."""

import logging
from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame

log = logging.getLogger(__name__)


class ModelResult(NamedTuple):
    """A model's predictions and its held-out metrics, keyed by metric name."""

    predictions: DataFrame
    metrics: Mapping[str, float | None]


def report_metrics(
    model_name: str, predictions: DataFrame, **metrics: float | None
) -> ModelResult:
    """Log the held-out metrics and return them with the predictions."""
    log.info(
        "%s: %s",
        model_name,
        ", ".join(f"{name}={value}" for name, value in metrics.items()),
    )
    return ModelResult(predictions, metrics)
