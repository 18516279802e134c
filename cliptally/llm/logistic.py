"""The logistic curve and its inverse, for arrays and for columns."""

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

# No probability is taken to be closer than this to 0 or 1.
MIN_PROBABILITY = 1e-6


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """The probability with these log odds, which may be infinite."""
    return 0.5 + 0.5 * np.tanh(0.5 * log_odds)


def to_log_odds(probability: Column) -> Column:
    """Finite log odds, also for a probability of 0 or 1."""
    bounded = F.greatest(
        F.lit(MIN_PROBABILITY), F.least(F.lit(1 - MIN_PROBABILITY), probability)
    )
    return F.log(bounded / (1 - bounded))


def to_probability(log_odds: Column) -> Column:
    return 1 / (1 + F.exp(-log_odds))
