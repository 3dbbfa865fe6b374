"""Estimate the accuracy of weak supervision rules without ground-truth labels (Dawid and Skene, 1979)."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

GOOD, ABSTAIN, BAD = 1, 0, -1
VOTES = (BAD, ABSTAIN, GOOD)
# Only the counts of distinct vote patterns are collected to the driver: at most 3 ** MAX_RULES rows.
MAX_RULES = 12
# Prior probabilities that a row is good, and that a rule is correct, abstains or is incorrect.
PRIOR_GOOD = 0.8
PRIOR_RIGHT = 0.45
PRIOR_SILENT = 0.5
PRIOR_WRONG = 0.05
# Prior strength as a pseudo-count of rows, which stabilises the estimates on very small tables.
PRIOR_ROWS = 4
MAX_ITERATIONS, TOLERANCE = 500, 1e-9

Pattern = tuple[int, ...]


@dataclass(frozen=True)
class LabelModel:
    """Dawid-Skene model. ``rates[label][rule][vote]`` is the probability of the rule's vote given the true label."""

    share_good: float
    rates: Mapping[int, Sequence[Mapping[int, float]]]

    @classmethod
    def fit(cls, df: DataFrame, votes: Column, n_rules: int) -> LabelModel:
        """Fit by expectation-maximisation over all rows, first aggregated in Spark to a count per vote pattern."""
        if n_rules > MAX_RULES:
            raise ValueError(f"At most {MAX_RULES} rules are supported.")
        counts = dict(
            sorted(
                (tuple(pattern), count)
                for pattern, count in df.groupBy(votes).count().collect()
            )
        )
        model = cls._most_likely({}, {}, n_rules)
        posteriors = dict.fromkeys(counts, math.inf)
        for _ in range(MAX_ITERATIONS):
            previous, posteriors = posteriors, {
                pattern: model.chance_good(pattern) for pattern in counts
            }
            model = cls._most_likely(counts, posteriors, n_rules)
            if all(
                abs(posteriors[pattern] - previous[pattern]) < TOLERANCE
                for pattern in counts
            ):
                break
        return model

    def chance_good(self, pattern: Pattern) -> float:
        """Return the posterior probability that a row with this vote pattern is good."""
        return 1 / (
            1
            + math.exp(
                -self._prior_log_odds
                - sum(map(self._evidence, range(len(pattern)), pattern))
            )
        )

    def posterior(self, votes: Column) -> Column:
        """Compute :meth:`chance_good` as a column expression over an array of votes."""
        log_odds = F.lit(self._prior_log_odds)
        for rule in range(len(self.rates[GOOD])):
            log_odds += F.get(
                F.lit([self._evidence(rule, vote) for vote in VOTES]), votes[rule] - BAD
            )
        return 1 / (1 + F.exp(-log_odds))

    def accuracy(self, rule: int) -> float:
        """Return the rule's estimated accuracy when it does not abstain."""
        class_priors = {GOOD: self.share_good, BAD: 1 - self.share_good}
        p_correct = sum(
            prior * self.rates[label][rule][label]
            for label, prior in class_priors.items()
        )
        return p_correct / sum(
            prior * (1 - self.rates[label][rule][ABSTAIN])
            for label, prior in class_priors.items()
        )

    @property
    def _prior_log_odds(self) -> float:
        return math.log(self.share_good / (1 - self.share_good))

    def _evidence(self, rule: int, vote: int) -> float:
        return math.log(self.rates[GOOD][rule][vote] / self.rates[BAD][rule][vote])

    @classmethod
    def _most_likely(
        cls,
        counts: Mapping[Pattern, int],
        posteriors: Mapping[Pattern, float],
        n_rules: int,
    ) -> LabelModel:
        class_counts, rates = {}, {}
        for label in (GOOD, BAD):
            weights = {
                p: count * (posteriors[p] if label == GOOD else 1 - posteriors[p])
                for p, count in counts.items()
            }
            prior = {label: PRIOR_RIGHT, ABSTAIN: PRIOR_SILENT, -label: PRIOR_WRONG}
            vote_counts = [
                {vote: PRIOR_ROWS * prior[vote] for vote in VOTES}
                for _ in range(n_rules)
            ]
            for pattern, weight in weights.items():
                for tally, vote in zip(vote_counts, pattern):
                    tally[vote] += weight
            class_counts[label] = sum(weights.values())
            rates[label] = [
                {
                    vote: tally[vote] / (class_counts[label] + PRIOR_ROWS)
                    for vote in VOTES
                }
                for tally in vote_counts
            ]
        return cls(
            (class_counts[GOOD] + PRIOR_ROWS * PRIOR_GOOD)
            / (class_counts[GOOD] + class_counts[BAD] + PRIOR_ROWS),
            rates,
        )
