"""Exchange clustering of words into classes (Kneser and Ney, 1993).

Frequent words are clustered individually. Rare words have too little data, so they are bucketed by
suffix and clustered together, which also gives out-of-vocabulary words a class. The number of these
*units* is bounded, so the size of their bigram count matrix is too, regardless of corpus size.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from quarterbook.llm.words import hash_suffixes, vocabulary_indices

# End-of-text token. No word is empty, so it cannot collide. It is unit 0, the only one in class 0.
END_TOKEN = ""
SUFFIX_BYTES = 3


@dataclass(frozen=True)
class ClusteringUnits:
    """One unit for each of `words`, plus `endings` suffix hash buckets for all other words."""

    words: pa.Array
    endings: int

    def __len__(self) -> int:
        return len(self.words) + self.endings

    def of(self, words: pa.Array) -> np.ndarray:
        """Return the unit index of each word."""
        word_ids = vocabulary_indices(words, self.words)
        suffix_buckets = (hash_suffixes(words, SUFFIX_BYTES) % self.endings).astype(
            np.int64
        )
        return np.where(word_ids >= 0, word_ids, len(self.words) + suffix_buckets)


def _x_log_x(counts: np.ndarray) -> np.ndarray:
    return counts * np.log(np.maximum(counts, 1))


def exchange_classes(bigrams: np.ndarray, n_classes: int, sweeps: int) -> np.ndarray:
    """Assign a class to each unit, where `bigrams[i, j]` counts unit i followed by unit j.

    Each unit in turn moves to the class that maximises the likelihood of the class bigram model.
    Iteration stops when no unit moves, or after `sweeps` passes. The likelihood never decreases.
    """
    unit_counts = bigrams.sum(axis=1)
    movable_units = 1 + np.argsort(-unit_counts[1:], kind="stable")
    classes = np.zeros(len(unit_counts), np.int64)
    classes[movable_units] = 1 + np.arange(len(movable_units)) % (n_classes - 1)
    one_hot = np.eye(n_classes)[classes]
    class_bigrams = one_hot.T @ bigrams @ one_hot
    class_counts = unit_counts @ one_hot

    for _ in range(sweeps):
        previous_classes = classes.copy()
        for unit in movable_units[unit_counts[movable_units] > 0]:
            old_class, self_bigrams, unit_count = (
                classes[unit],
                bigrams[unit, unit],
                unit_counts[unit],
            )
            following = np.bincount(classes, bigrams[unit], n_classes)
            preceding = np.bincount(classes, bigrams[:, unit], n_classes)
            following[old_class] -= self_bigrams
            preceding[old_class] -= self_bigrams

            def update_counts(class_id: int, sign: int) -> None:
                class_bigrams[class_id] += sign * following
                class_bigrams[:, class_id] += sign * preceding
                class_bigrams[class_id, class_id] += sign * self_bigrams
                class_counts[class_id] += sign * unit_count

            update_counts(old_class, -1)
            baseline = _x_log_x(class_bigrams)
            within_class = class_bigrams.diagonal()
            deltas = (
                _x_log_x(class_bigrams + following)
                - baseline
                + _x_log_x(class_bigrams.T + preceding)
                - baseline.T
            )
            new_diagonal = _x_log_x(within_class + following + preceding + self_bigrams)
            np.fill_diagonal(deltas, new_diagonal - baseline.diagonal())
            gains = deltas.sum(axis=1) - 2 * (
                _x_log_x(class_counts + unit_count) - _x_log_x(class_counts)
            )
            best_class = 1 + np.argmax(gains[1:])
            classes[unit] = (
                best_class if gains[best_class] > gains[old_class] + 1e-6 else old_class
            )
            update_counts(classes[unit], 1)
        if (classes == previous_classes).all():
            break
    return classes
