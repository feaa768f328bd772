"""Shared holdout helpers for the predictive models, which train on earlier months and are evaluated on the latest."""

import logging
from math import pi
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

log = logging.getLogger(__name__)

# Radians per month in the yearly seasonal cycle.
MONTH_ANGLE = 2 * pi / 12


class Predictions(NamedTuple):
    """Predictions and evaluation metrics for the held-out month."""

    rows: DataFrame
    quality: dict[str, float | None]


def held_out_month(fact: DataFrame) -> Column:
    """Collect the latest `ano_mes` once and return it as a literal column."""
    return F.lit(fact.agg(F.max("ano_mes")).first()[0]).cast("string")


def report_predictions(
    model_name: str, predictions: DataFrame, metrics: dict[str, float | None]
) -> Predictions:
    """Log a model's evaluation metrics and return them with the predictions."""
    log.info("%s on the held-out month: %s", model_name, metrics)
    return Predictions(predictions, metrics)
