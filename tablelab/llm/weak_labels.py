"""Weak supervision: combine the votes of labeling functions without ground truth (Ratner et al., 2016).

Each labeling function votes 1 (good), -1 (bad) or 0 (abstain) and has its own unknown accuracy.
Expectation-maximization (EM) estimates these accuracies from how often overlapping functions agree.
It needs only the count of each vote pattern, so it scales to a corpus of any size.
"""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Bounds the vote patterns collected to the driver: n labeling functions produce at most 3**n.
MAX_LABELING_FUNCTIONS = 12

# Prior pseudo-counts: each labeling function starts with 8 correct votes out of 10.
PRIOR_ACCURACY, PRIOR_VOTES = 0.8, 10

_MAX_STEPS, _TOLERANCE = 1000, 1e-9


def vote(bad: Column, good: Column | None = None) -> Column:
    """Return -1 if ``bad`` is true, otherwise 1 if ``good`` is true, otherwise 0 (abstain)."""
    return F.when(bad, -1).when(F.lit(False) if good is None else good, 1).otherwise(0)


def fit_accuracies(df: DataFrame, votes: Column, n_functions: int) -> list[float]:
    """Estimate each labeling function's accuracy from the ``votes`` array column, assuming a uniform class prior."""
    if not 0 < n_functions <= MAX_LABELING_FUNCTIONS:
        raise ValueError(f"Give from 1 to {MAX_LABELING_FUNCTIONS} labellers.")
    pattern_counts = sorted(df.groupBy(votes.alias("votes")).count().collect())
    patterns = np.array([pattern for pattern, _ in pattern_counts]).reshape(
        -1, n_functions
    )
    counts = np.array([count for _, count in pattern_counts])
    accuracies = np.full(n_functions, PRIOR_ACCURACY)
    for _ in range(_MAX_STEPS):
        prob_good = 1 / (1 + np.exp(-patterns @ _log_odds(accuracies)))
        expected_correct = (counts * prob_good) @ (patterns > 0) + (
            counts * (1 - prob_good)
        ) @ (patterns < 0)
        prev_accuracies = accuracies
        accuracies = (expected_correct + PRIOR_ACCURACY * PRIOR_VOTES) / (
            counts @ (patterns != 0) + PRIOR_VOTES
        )
        if np.abs(accuracies - prev_accuracies).max() < _TOLERANCE:
            break
    return accuracies.tolist()


def posterior(votes: Column, accuracies: Sequence[float]) -> Column:
    """Return the probability that a row is good given its votes, or 0.5 if all labeling functions abstain."""
    weighted_votes = F.zip_with(
        votes,
        F.lit(_log_odds(np.array(accuracies)).tolist()),
        lambda x, weight: x * weight,
    )
    return 1 / (
        1 + F.exp(-F.aggregate(weighted_votes, F.lit(0.0), lambda acc, x: acc + x))
    )


def _log_odds(probabilities: np.ndarray) -> np.ndarray:
    return np.log(probabilities / (1 - probabilities))
