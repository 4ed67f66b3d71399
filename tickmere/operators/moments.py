"""Linear models fitted from a Gram matrix, which Spark aggregates in one pass.

A row's contribution can be subtracted from the Gram matrix, which gives leave-one-out predictions
without retraining for each row or fold.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, expr, isnotnull, lit, when


def gram_sum(vector_col: str) -> Column:
    """Return an aggregate that sums the outer product of array column ``vector_col`` with itself, as a flat array."""
    outer_product = expr(
        f"flatten(transform({vector_col}, a -> transform({vector_col}, b -> a * b)))"
    )
    return vector_to_array(Summarizer.sum(array_to_vector(outer_product)))


@dataclass(frozen=True)
class RidgeModel:
    """Ridge (L2-regularised) regression with an intercept. Predicts zero if fitted on no rows."""

    terms: tuple[str, ...]
    weights: np.ndarray
    inverse: np.ndarray
    n_rows: int

    @classmethod
    def fit(
        cls, df: DataFrame, features: Sequence[str], target: str, penalty: float = 1.0
    ) -> RidgeModel:
        """Regress ``target`` on ``features``, which must be non-null. Rows with a null target are skipped."""
        terms = ("1d", *features)
        labelled = df.filter(f"{target} IS NOT NULL").selectExpr(
            f"array({', '.join(terms)}, {target}) AS _vector"
        )
        # Group by a constant so that empty input returns no rows instead of raising an error.
        gram_row = (
            labelled.groupBy(lit(True)).agg(gram_sum("_vector").alias("gram")).first()
        )
        shape = (len(terms) + 1,) * 2
        gram = np.reshape(gram_row.gram, shape) if gram_row else np.zeros(shape)
        inverse = np.linalg.inv(
            gram[:-1, :-1] + np.diag([1e-6] + [penalty] * len(features))
        )
        return cls(terms, inverse @ gram[:-1, -1], inverse, round(gram[0, 0]))

    def prediction(self) -> Column:
        """Return the prediction column for rows that have the model's features."""
        return expr(self._weighted(self.weights))

    def held_out_prediction(self, target: str) -> Column:
        """Return the leave-one-out prediction, or null if no other row has a target."""
        # The leverage is the weight of the row's own target in its prediction.
        leverage_terms = [
            f"{term} * ({self._weighted(row)})"
            for term, row in zip(self.terms, self.inverse)
        ]
        leverage = expr(" + ".join(leverage_terms))
        loo_prediction = (self.prediction() - leverage * col(target)) / (1 - leverage)
        n_other_rows = self.n_rows - isnotnull(target).cast("int")
        return when(n_other_rows > 0, coalesce(loo_prediction, self.prediction()))

    def _weighted(self, weights: np.ndarray) -> str:
        return " + ".join(
            f"{float(weight)!r}d * {term}" for weight, term in zip(weights, self.terms)
        )
