"""Quality filtering by weak supervision (Dawid and Skene, 1979; Ratner et al., 2016).

Each labeling rule votes for a text, votes against it or abstains. No ground-truth labels are
needed: expectation-maximization (EM) estimates each rule's accuracy on good and bad texts from vote
agreement across the corpus. Texts are then classified by posterior probability, so no single rule
has a veto.

Metrics, votes and predictions are SQL expressions. The only shuffle counts the distinct vote
patterns, of which there are at most 3^n for n rules.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, exp, expr, lit, struct, when

from segue.llm.documents import text_or_empty
from segue.llm.text_measures import with_measures
from segue.plans.checkpoints import stage

FOR, AGAINST, ABSTAIN = 1, -1, 0

_MAX_RULES = 12
_MAX_STEPS, _TOLERANCE = 200, 1e-6
# Priors, weighted by a pseudocount of `_PRIOR_TEXTS` to stabilize estimates on small corpora.
_PRIOR_TEXTS = 20
_PRIOR_GOOD = 0.8
_PRIOR_ON_GOOD = 0.97
_PRIOR_ON_BAD = 0.4
# Cap the estimated accuracy because the rules are not fully independent.
_MAX_ACCURACY = 0.99


@dataclass(frozen=True)
class LabelingRule:
    """A labeling function that tests `value`, a SQL expression over the text metrics.

    It abstains if the value is null or meets neither the `good` nor the `bad` condition.
    """

    name: str
    value: str
    good: str
    bad: str

    def vote(self) -> Column:
        """Return a column that evaluates to `FOR`, `AGAINST` or `ABSTAIN`."""
        is_good, is_bad = (
            expr(f"({self.value}) {cond}") for cond in (self.good, self.bad)
        )
        return when(is_bad, AGAINST).when(is_good, FOR).otherwise(ABSTAIN)


RULES = (
    LabelingRule("length", "n_words", ">= 30", "< 10"),
    LabelingRule(
        "word_length", "try_divide(word_chars, n_words)", "BETWEEN 3 AND 10", "> 20"
    ),
    LabelingRule("symbols", "try_divide(n_symbols, n_words)", "<= 0.05", "> 0.2"),
    LabelingRule(
        "non_letters", "try_divide(n_non_letters, n_words)", "<= 0.35", "> 0.5"
    ),
    LabelingRule("capitals", "try_divide(n_capitals, word_chars)", "<= 0.15", "> 0.4"),
    LabelingRule(
        "exclamations", "try_divide(n_exclamations, n_words)", "<= 0.05", "> 0.25"
    ),
    LabelingRule(
        "stop_words",
        "if(n_words >= 20, n_stop_words / n_words, NULL)",
        ">= 0.12",
        "< 0.06",
    ),
    LabelingRule(
        "vocabulary",
        "if(n_words >= 20, n_distinct_words / sqrt(n_words), NULL)",
        ">= 3",
        "< 2",
    ),
    LabelingRule(
        "repeated_words", "try_divide(n_repeat_words, n_words)", "<= 0.1", "> 0.3"
    ),
    LabelingRule(
        "repeated_lines", "try_divide(n_dup_lines, n_lines)", "<= 0.1", "> 0.3"
    ),
    LabelingRule("abuse", "try_divide(n_abusive_words, n_words)", "= 0", "> 0.005"),
)


@dataclass(frozen=True)
class LabelModel:
    """The class prior for good texts and each rule's accuracy on good and bad texts."""

    good_share: float
    on_good: tuple[float, ...]
    on_bad: tuple[float, ...]

    @classmethod
    def fit(
        cls, pattern_counts: Mapping[tuple[int, ...], int], n_rules: int
    ) -> "LabelModel":
        """Fit the model with EM, given the number of texts per vote pattern."""
        model = cls(
            _PRIOR_GOOD, (_PRIOR_ON_GOOD,) * n_rules, (_PRIOR_ON_BAD,) * n_rules
        )
        for _ in range(_MAX_STEPS):
            prev = model
            model = model._improved(sorted(pattern_counts.items()))
            if (
                math.dist(prev.on_good + prev.on_bad, model.on_good + model.on_bad)
                < _TOLERANCE
            ):
                break
        return model

    def probability(self, votes: Column) -> Column:
        """Return the posterior probability that a text is good, given its array of votes."""
        log_odds = lit(self._prior_log_odds())
        for rule_idx, weight in enumerate(self._weights()):
            when_for = when(votes[rule_idx] == FOR, weight[FOR])
            log_odds += when_for.when(
                votes[rule_idx] == AGAINST, weight[AGAINST]
            ).otherwise(0.0)
        return 1 / (1 + exp(-log_odds))

    def _prior_log_odds(self) -> float:
        return math.log(self.good_share / (1 - self.good_share))

    def _weights(self) -> list[dict[int, float]]:
        return [
            {
                FOR: math.log(tpr / (1 - tnr)),
                AGAINST: math.log((1 - tpr) / tnr),
                ABSTAIN: 0.0,
            }
            for tpr, tnr in zip(self.on_good, self.on_bad)
        ]

    def _improved(
        self, pattern_counts: list[tuple[tuple[int, ...], int]]
    ) -> "LabelModel":
        """Run one EM iteration: compute expected class counts, then re-estimate the parameters."""
        weights = self._weights()
        good_counts, bad_counts = (
            [dict.fromkeys(weight, 0.0) for weight in weights] for _ in range(2)
        )
        for pattern, n_texts in pattern_counts:
            evidence = sum(weight[vote] for weight, vote in zip(weights, pattern))
            expected_good = n_texts / (1 + math.exp(-self._prior_log_odds() - evidence))
            for rule_idx, vote in enumerate(pattern):
                good_counts[rule_idx][vote] += expected_good
                bad_counts[rule_idx][vote] += n_texts - expected_good
        tprs = [
            _estimate_rate(votes[FOR], votes[AGAINST], _PRIOR_ON_GOOD)
            for votes in good_counts
        ]
        tnrs = [
            _estimate_rate(votes[AGAINST], votes[FOR], _PRIOR_ON_BAD)
            for votes in bad_counts
        ]
        # A rule may be uninformative, but a negative vote must never raise a text's score.
        tnrs = [max(tnr, 1 - tpr) for tnr, tpr in zip(tnrs, tprs)]
        class_prior = _estimate_rate(
            sum(good_counts[0].values()), sum(bad_counts[0].values()), _PRIOR_GOOD
        )
        return LabelModel(class_prior, tuple(tprs), tuple(tnrs))


def assess_quality(
    docs: DataFrame, rules: Sequence[LabelingRule] = RULES, min_probability: float = 0.5
) -> DataFrame:
    """Return `doc_id`, text metrics, `base_failed`, the `quality` probability and `kept` per row.

    `base_failed` flags texts with fewer than ten words or over 20% of their words in repeated
    windows; these are always rejected. Others are kept if `quality` is at least `min_probability`.
    Null text is treated as empty and fails. Each row is scored and counted separately, even if its
    id is null or duplicated. Other columns are ignored, and empty input returns no rows.
    """
    df = docs.select("doc_id", text_or_empty().alias("text"))
    return _score_quality(df, rules, min_probability)


def drop_low_quality(
    docs: DataFrame, rules: Sequence[LabelingRule] = RULES, min_probability: float = 0.5
) -> DataFrame:
    """Filter to the rows that `assess_quality` keeps, preserving all input columns."""
    df = docs.select(struct("*").alias("row"), text_or_empty().alias("text"))
    return _score_quality(df, rules, min_probability).filter("kept").select("row.*")


def _score_quality(
    df: DataFrame, rules: Sequence[LabelingRule], min_probability: float
) -> DataFrame:
    if not 1 <= len(rules) <= _MAX_RULES:
        raise ValueError(f"Between 1 and {_MAX_RULES} rules can vote")
    metrics_df = stage(with_measures(df)).frame
    votes_df = metrics_df.withColumn("ballot", array(*[rule.vote() for rule in rules]))
    pattern_counts = {
        tuple(votes): n for votes, n in votes_df.groupBy("ballot").count().collect()
    }
    quality = LabelModel.fit(pattern_counts, len(rules)).probability(col("ballot"))
    base_failed = expr("n_words < 10 OR 100 * n_repeat_words > 20 * n_words")
    scored_df = votes_df.withColumns(
        {"base_failed": base_failed, "quality": quality}
    ).drop("ballot")
    return scored_df.withColumn(
        "kept", ~col("base_failed") & (col("quality") >= min_probability)
    )


def _estimate_rate(successes: float, failures: float, prior: float) -> float:
    rate = (successes + _PRIOR_TEXTS * prior) / (successes + failures + _PRIOR_TEXTS)
    return min(max(rate, 1 - _MAX_ACCURACY), _MAX_ACCURACY)
