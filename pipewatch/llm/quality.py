"""Quality filtering by weak supervision.

Each rule votes on a document or abstains. Expectation-maximisation estimates each rule's accuracy
on good and bad documents from the agreement between rules, without labels (Dawid and Skene, 1979).
Documents are filtered on their posterior probability of being good, so no single rule has a veto.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, exp, expr, lit, when

from pipewatch.llm.frames import stored, exclude_documents
from pipewatch.llm.text_stats import compute_text_stats

GOOD, ABSTAIN, BAD = 1, 0, -1

# The model is fitted on counts per vote pattern, and there are up to 3^rules patterns.
MAX_RULES = 12

# Model priors and their weight, expressed as a pseudo-count of documents.
_PRIOR_GOOD_RATE = 0.8
_PRIOR_ACCURACY_ON_GOOD = 0.98
_PRIOR_ACCURACY_ON_BAD = 0.5
_PRIOR_WEIGHT = 20

# Cap rule accuracy so that one vote cannot outweigh all others on a large corpus.
_MAX_ACCURACY = 0.999

_MAX_ITERATIONS = 500
_TOLERANCE = 1e-9


@dataclass(frozen=True)
class Rule:
    """A labelling rule based on ``measure``, an SQL expression over ``compute_text_stats`` columns.

    Votes good within the ``usual`` range and bad outside the ``tolerable`` range. Abstains between
    the two or when the measure is null.
    """

    name: str
    measure: str
    usual: tuple[float, float]
    tolerable: tuple[float, float]

    def vote(self) -> Column:
        value = expr(self.measure)
        is_usual = value.between(*self.usual)
        is_tolerable = value.between(*self.tolerable)
        return when(is_usual, GOOD).when(~is_tolerable, BAD).otherwise(ABSTAIN)


# The stop word list does not apply to text in a non-Latin script.
_STOP_WORD_RATIO = (
    "if(2 * n_latin_words >= n_letter_words, try_divide(n_stop_words, n_words), NULL)"
)

RULES = (
    Rule("word_length", "try_divide(word_chars, n_words)", (3.5, 7), (3, 10)),
    Rule("symbols", "try_divide(n_symbols, n_words)", (0, 0.02), (0, 0.1)),
    Rule("punctuation", "try_divide(n_punctuation, word_chars)", (0, 0.08), (0, 0.15)),
    Rule("digits", "try_divide(n_digits, word_chars)", (0, 0.05), (0, 0.25)),
    Rule("letter_words", "try_divide(n_letter_words, n_words)", (0.9, 1), (0.8, 1)),
    Rule("plain_words", "try_divide(n_plain_words, n_words)", (0.65, 1), (0.5, 1)),
    Rule("capitals", "try_divide(n_upper_words, n_words)", (0, 0.1), (0, 0.4)),
    Rule("stop_words", _STOP_WORD_RATIO, (0.1, 0.7), (0.04, 0.85)),
    Rule("repeated_words", "try_divide(n_repeat_words, n_words)", (0, 0.2), (0, 0.4)),
    Rule("repeated_lines", "try_divide(n_dup_lines, n_lines)", (0, 0.1), (0, 0.4)),
    Rule("sentence_ends", "try_divide(n_ended_lines, n_lines)", (0.7, 1), (0.2, 1)),
)


@dataclass(frozen=True)
class LabelModel:
    """The fraction of good documents and each rule's per-class accuracy, excluding abstentions."""

    good_share: float
    accuracy_on_good: np.ndarray
    accuracy_on_bad: np.ndarray

    def weights(self) -> tuple[float, np.ndarray, np.ndarray]:
        """Return the prior log odds of being good and each rule's good and bad vote weights."""
        return (
            math.log(self.good_share / (1 - self.good_share)),
            np.log(self.accuracy_on_good / (1 - self.accuracy_on_bad)),
            np.log((1 - self.accuracy_on_good) / self.accuracy_on_bad),
        )

    def probability(self, votes: Column) -> Column:
        """Return the posterior probability that a document is good, given its array of votes."""
        prior, good_weights, bad_weights = self.weights()
        log_odds = lit(prior)
        for i, (good_weight, bad_weight) in enumerate(
            zip(good_weights.tolist(), bad_weights.tolist())
        ):
            log_odds += (
                when(votes[i] == GOOD, good_weight)
                .when(votes[i] == BAD, bad_weight)
                .otherwise(0)
            )
        return 1 / (1 + exp(-log_odds))


def fit_label_model(votes_df: DataFrame, n_rules: int) -> LabelModel:
    """Fit the label model to the ``votes`` array column. Empty input returns the prior."""
    if not 0 < n_rules <= MAX_RULES:
        raise ValueError(f"there must be between 1 and {MAX_RULES} rules")
    pattern_counts = sorted(votes_df.groupBy("votes").count().collect())
    patterns = np.array([votes for votes, _ in pattern_counts]).reshape(-1, n_rules)
    counts = np.array([count for _, count in pattern_counts], float)
    voted_good = patterns == GOOD
    voted_bad = patterns == BAD
    has_vote = patterns != ABSTAIN

    def estimate_model(n_good: np.ndarray, n_bad: np.ndarray) -> LabelModel:
        accuracy_on_good = _smooth_rate(
            n_good @ voted_good, n_good @ has_vote, _PRIOR_ACCURACY_ON_GOOD
        )
        accuracy_on_bad = _smooth_rate(
            n_bad @ voted_bad, n_bad @ has_vote, _PRIOR_ACCURACY_ON_BAD
        )
        good_rate = _smooth_rate(
            n_good.sum(), n_good.sum() + n_bad.sum(), _PRIOR_GOOD_RATE
        )
        # A rule may be uninformative but never worse than chance, or the class labels could swap.
        return LabelModel(
            good_rate,
            accuracy_on_good,
            np.maximum(accuracy_on_bad, 1 - accuracy_on_good),
        )

    posterior = np.zeros(len(counts))
    model = estimate_model(posterior, posterior)
    for _ in range(_MAX_ITERATIONS):
        prior, good_weights, bad_weights = model.weights()
        log_odds = prior + voted_good @ good_weights + voted_bad @ bad_weights
        prev_posterior = posterior
        posterior = 1 / (1 + np.exp(-log_odds))
        model = estimate_model(counts * posterior, counts * (1 - posterior))
        if np.allclose(prev_posterior, posterior, rtol=0, atol=_TOLERANCE):
            break
    return model


def _smooth_rate(successes: np.ndarray, trials: np.ndarray, prior: float) -> np.ndarray:
    return np.minimum(
        (successes + _PRIOR_WEIGHT * prior) / (trials + _PRIOR_WEIGHT), _MAX_ACCURACY
    )


def score_quality(
    docs: DataFrame,
    *,
    rules: Sequence[Rule] = RULES,
    min_probability: float = 0.5,
    min_words: int = 50,
    max_repeat_percent: int = 50,
) -> DataFrame:
    """Return ``doc_id``, the ``compute_text_stats`` columns and the quality result for each row.

    ``base_failed`` flags texts that are too short or too repetitive, regardless of the votes.
    ``objections`` lists the rules that voted bad, ``quality`` is the posterior probability, and
    ``kept`` is true if it is at least ``min_probability`` and the text passed the base checks.

    Null and empty texts have no words and therefore fail. Duplicate rows are preserved and each
    counts towards the fit. Empty input returns no rows. No text is shuffled.
    """
    votes = array(*(rule.vote() for rule in rules))
    votes_df = stored(compute_text_stats(docs).withColumn("votes", votes), "votes")
    quality = fit_label_model(votes_df, len(rules)).probability(col("votes"))
    n_words = col("n_words")
    n_repeated = col("n_repeat_words")
    base_failed = (n_words < min_words) | (
        100 * n_repeated > max_repeat_percent * n_words
    )
    rule_names = lit([rule.name for rule in rules])
    return votes_df.select(
        "doc.doc_id",
        *votes_df.drop("votes").columns,
        base_failed.alias("base_failed"),
        F.filter(rule_names, lambda _, i: col("votes")[i] == BAD).alias("objections"),
        quality.alias("quality"),
        (~base_failed & (quality >= min_probability)).alias("kept"),
    )


def drop_low_quality(docs: DataFrame, **options) -> DataFrame:
    """Return the rows that pass ``score_quality`` with the given options, keeping all columns."""
    return exclude_documents(docs, score_quality(docs, **options).filter("NOT kept"))
