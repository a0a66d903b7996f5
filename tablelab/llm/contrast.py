"""Scale features by their Naive Bayes log-count ratio for class 1 (based on Wang and Manning, 2012).

A rare discriminative word is one of hundreds of features in a document, and without scaling the learner
spreads the weight update across all of them. Scaling by the log ratio of its rates in the two classes gives
such a word a high weight after a few occurrences. Features that are no more frequent in class 1 are dropped.
"""

from dataclasses import dataclass

import numpy as np

from tablelab.llm.learning import Example

# Additive smoothing for both rates, in sample documents, so that a single occurrence has little effect.
SMOOTHING = 10


@dataclass(frozen=True)
class ClassContrast:
    """Document ``counts`` by class and feature index. The last feature is the bias: always present, never scaled."""

    counts: np.ndarray

    def scales(self) -> np.ndarray:
        """Return the scale factor of each feature for unseen documents."""
        return self._log_ratios(self.counts)

    def scale_counted(self, example: Example) -> Example:
        """Scale an example included in ``counts``, using leave-one-out counts to avoid label leakage."""
        indices, values, label = example
        leave_one_out_counts = self.counts[:, indices]
        leave_one_out_counts[int(label)] -= 1
        scaled = values * self._log_ratios(leave_one_out_counts)
        return indices[scaled > 0], scaled[scaled > 0], label

    def _log_ratios(self, counts: np.ndarray) -> np.ndarray:
        class_sizes = self.counts[:, -1:] + 1
        rates = counts * (class_sizes.sum() / class_sizes) + SMOOTHING
        log_ratios = np.maximum(np.log(rates[1] / rates[0]), 0)
        log_ratios[-1] = 1
        return log_ratios
