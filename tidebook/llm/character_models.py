"""Distinguish random strings from ordinary identifiers using two character-level Markov models.

Each model gives the probability of a character given the previous one. Both are trained on labelled samples
and stored as a single table of log-likelihood ratios. The table size depends only on the alphabet, so it is
embedded in the query plan as a literal, and scoring needs neither a join nor Python on the executors.
"""

from __future__ import annotations

import math
import string
from collections import Counter
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_prepend,
    col,
    explode,
    instr,
    lit,
    regexp_extract_all,
    size,
    split,
    transform,
    zip_with,
)

# Character classes used in keys and identifiers.
_CHAR_CLASSES = (
    string.ascii_lowercase,
    string.ascii_uppercase,
    string.digits,
    "_-",
    "+/",
)
_ALPHABET = "".join(_CHAR_CLASSES)

# A character's state is its 1-based alphabet index. State 0 is the start state and any out-of-alphabet character.
_CHAR_CLASS_BY_STATE = (
    "start",
    *(char_class for char_class in _CHAR_CLASSES for _ in char_class),
)
_NUM_STATES = len(_CHAR_CLASS_BY_STATE)


class RandomnessModel(NamedTuple):
    """Log-likelihood ratios (random vs. ordinary) for each state transition."""

    log_ratios: tuple[float, ...]

    def score(self, text: Column) -> Column:
        """Return the log-likelihood ratio of a string. A positive score means it is more likely random."""
        table = split(lit(",".join(map(repr, self.log_ratios))), ",").cast(
            "array<double>"
        )

        def sum_log_ratios(ratios: Column) -> Column:
            return aggregate(
                _encode_transitions(text),
                lit(0.0),
                lambda acc, transition: acc + ratios[transition],
            )

        # Bind the table once: Spark evaluates in-memory rows before constant folding and would parse it per character.
        return transform(array(table), sum_log_ratios)[0]


def train_randomness_model(
    samples: DataFrame, smoothing: float = 0.2
) -> RandomnessModel:
    """Train a model from character bigram counts in `samples`, which has columns `sample` and `is_random`.

    Each probability is interpolated with a character-class Markov model using weight `smoothing`, so an unseen
    letter bigram still scores as more ordinary than a digit between letters. Null or empty samples and null
    labels are ignored, and duplicate samples are counted each time. With no samples, every score is 0.
    """
    if not 0 < smoothing <= 1:
        raise ValueError("The smoothing must be above 0 and at most 1.")
    labelled = samples.select(
        col("is_random").cast("boolean"), col("sample").cast("string")
    )
    transitions = labelled.dropna().select(
        "is_random", explode(_encode_transitions(col("sample"))).alias("pair")
    )
    counts = {True: Counter(), False: Counter()}
    for is_random, transition, count in (
        transitions.groupBy("is_random", "pair").count().collect()
    ):
        counts[is_random][divmod(transition, _NUM_STATES)] = count
    random_probs, ordinary_probs = (
        _estimate_transition_probabilities(counts[label], smoothing)
        for label in (True, False)
    )
    return RandomnessModel(
        tuple(math.log(p / q) for p, q in zip(random_probs, ordinary_probs))
    )


def _encode_transitions(text: Column) -> Column:
    """Encode each character's (previous state, state) transition as a single integer."""
    characters = regexp_extract_all(text, lit("(?s)."), 0)
    states = transform(characters, lambda character: instr(lit(_ALPHABET), character))
    prev_states = F.slice(array_prepend(states, 0), 1, size(characters))
    return zip_with(
        prev_states, states, lambda prev_state, state: prev_state * _NUM_STATES + state
    )


def _estimate_transition_probabilities(
    transition_counts: Counter, smoothing: float
) -> list[float]:
    """Return the smoothed transition probability matrix, flattened in row-major order."""
    state_totals = Counter()
    class_totals = Counter()
    class_bigrams = Counter()
    class_sizes = Counter(_CHAR_CLASS_BY_STATE)
    for (prev_state, state), count in transition_counts.items():
        state_totals[prev_state] += count
        class_totals[_CHAR_CLASS_BY_STATE[prev_state]] += count
        class_bigrams[
            _CHAR_CLASS_BY_STATE[prev_state], _CHAR_CLASS_BY_STATE[state]
        ] += count

    probabilities = []
    for prev_state, prev_class in enumerate(_CHAR_CLASS_BY_STATE):
        for state, char_class in enumerate(_CHAR_CLASS_BY_STATE):
            class_prob = (class_bigrams[prev_class, char_class] + 1) / (
                class_totals[prev_class] + len(class_sizes)
            )
            backoff_prob = class_prob / class_sizes[char_class]
            bigram_prob = (transition_counts[prev_state, state] + backoff_prob) / (
                state_totals[prev_state] + 1
            )
            probabilities.append(
                smoothing * backoff_prob + (1 - smoothing) * bigram_prob
            )
    return probabilities
