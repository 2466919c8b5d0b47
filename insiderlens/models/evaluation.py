"""Evaluate predicted probabilities against a baseline that always predicts the base rate."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import avg, col, count

DEFAULT_PROBABILITY = 0.5


def compute_brier_scores(
    scored: DataFrame, label: Column, probability_col: str, base_rate: float
) -> dict:
    """Return the Brier scores of the model and the constant baseline over the labeled rows."""
    outcome = label.cast("double")
    errors = scored.agg(
        count(outcome).alias("held_out"),
        avg((col(probability_col) - outcome) ** 2).alias("model_error"),
        avg((base_rate - outcome) ** 2).alias("constant_error"),
    )
    return errors.first().asDict()
