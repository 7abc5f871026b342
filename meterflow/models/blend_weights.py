"""Fit the window blend weights that minimize usage forecast error."""

from collections.abc import Mapping
from itertools import combinations, combinations_with_replacement

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, count
from pyspark.sql.types import StructType

from meterflow.functions.blends import average_name
from meterflow.rules import BLEND_WEIGHTS, WINDOW_DAYS
from meterflow.sources.literals import dataframe_from_rows
from meterflow.sources.tables import Table

_SCHEMA = (
    "window_days int, weight double, rmse double, default_rmse double, n_examples long"
)


def fit_weights(examples: DataFrame) -> DataFrame:
    """Fit non-negative weights that sum to 1 and minimize squared error against ``outcome``.

    Because the weights sum to 1, the blend's error is the weighted sum of the per-window errors.
    The fit therefore only needs the Gram matrix of those errors (their mean pairwise products),
    which takes a single aggregation.
    """
    errors = [col(average_name(days)) - col("outcome") for days in WINDOW_DAYS]
    index_pairs = list(combinations_with_replacement(range(len(errors)), 2))
    n_examples, *means = examples.agg(
        count("*"), *(avg(errors[row] * errors[column]) for row, column in index_pairs)
    ).first()
    rows = []
    if n_examples:
        gram = np.zeros((len(errors), len(errors)))
        for (row, column), mean in zip(index_pairs, means, strict=True):
            gram[row, column] = gram[column, row] = mean
        weights = _solve_weights(gram)
        defaults = np.array([BLEND_WEIGHTS.get(days, 0.0) for days in WINDOW_DAYS])
        metrics = _rmse(weights, gram), _rmse(defaults, gram), n_examples
        rows = [
            (*pair, *metrics)
            for pair in zip(WINDOW_DAYS, weights.tolist(), strict=True)
        ]
    return dataframe_from_rows(examples.sparkSession, rows, StructType.fromDDL(_SCHEMA))


def load_weights(table: Table) -> Mapping[int, float]:
    """Load published :func:`fit_weights` output as the window-to-weight mapping reports use."""
    return dict(sorted(table.read().select("window_days", "weight").collect()))


def _rmse(weights: np.ndarray, gram: np.ndarray) -> float:
    return float(np.sqrt(max(weights @ gram @ weights, 0.0)))


def _solve_weights(gram: np.ndarray) -> np.ndarray:
    """Solve for every subset of windows (there are few) and return the best feasible solution."""
    n_windows = len(gram)
    candidates = list(np.eye(n_windows))
    for size in range(2, n_windows + 1):
        for subset in map(list, combinations(range(n_windows), size)):
            system = np.ones((size + 1, size + 1))
            system[:size, :size], system[size, size] = gram[np.ix_(subset, subset)], 0.0
            solution = np.linalg.lstsq(system, np.eye(size + 1)[size], rcond=None)[0][
                :size
            ]
            if solution.min() > 0:
                weights = np.zeros(n_windows)
                weights[subset] = solution / solution.sum()
                candidates.append(weights)
    return min(candidates, key=lambda weights: _rmse(weights, gram))
