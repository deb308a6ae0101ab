"""Document quality scoring by weak supervision, using only DataFrame operations.

Each rule votes that a document is good or bad, or abstains. No labels are needed: rule accuracies
are estimated from the agreement between rules, by expectation-maximisation (Dawid and Skene, 1979).
Documents are filtered on the posterior probability that they are good, so a single unreliable rule
cannot drop a document as it would in a filter where all rules must pass.

Texts are read once and never shuffled. Documents are aggregated to a count per vote pattern, and
each EM iteration is a single aggregation over those counts.
"""

import json
import logging
import math
from collections.abc import Sequence
from dataclasses import asdict, dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from caseload.llm.text_measures import measure
from caseload.sources import scratch
from caseload.sources.files import Location

log = logging.getLogger(__name__)

GOOD, ABSTAIN, BAD = 1, 0, -1
THRESHOLD = 0.5

# Priors for rule accuracy and the share of good documents, and their weight as a pseudo-count.
_FIRST_ACCURACY = 0.8
_FIRST_SHARE = 0.8
_PRIOR_DOCUMENTS = 2.0


class Rule(NamedTuple):
    """A labelling rule: two SQL conditions on `text_measures` counts. Abstains if neither holds."""

    name: str
    bad: str
    good: str

    def vote(self) -> Column:
        return (
            F.when(F.expr(self.bad), BAD)
            .when(F.expr(self.good), GOOD)
            .otherwise(ABSTAIN)
        )


def _ratio_rule(
    name: str, numerator: str, denominator: str, bad: str, good: str, least: int = 1
) -> Rule:
    """Build a rule on a ratio, which abstains when `denominator` is below `least`."""
    ratio = f"if({denominator} >= {least}, {numerator} / {denominator}, NULL)"
    return Rule(name, f"{ratio} {bad}", f"{ratio} {good}")


RULES = (
    Rule("length", bad="n_words < 20", good="n_words >= 50"),
    _ratio_rule(
        "word_length",
        "word_chars",
        "n_words",
        "NOT BETWEEN 3 AND 12",
        "BETWEEN 4 AND 9",
    ),
    _ratio_rule("symbols", "n_symbols", "n_words", bad="> 0.1", good="< 0.02"),
    _ratio_rule("letters", "n_letters", "word_chars", bad="< 0.8", good="> 0.9"),
    _ratio_rule("capitals", "n_capitals", "n_letters", bad="> 0.4", good="< 0.15"),
    _ratio_rule("digits", "n_digits", "word_chars", bad="> 0.25", good="< 0.05"),
    _ratio_rule(
        "unlettered_words", "n_unlettered_words", "n_words", bad="> 0.2", good="< 0.05"
    ),
    _ratio_rule(
        "function_words", "n_function_words", "n_words", "< 0.03", "> 0.08", least=30
    ),
    _ratio_rule("mark_runs", "n_mark_runs", "n_words", bad="> 0.05", good="< 0.01"),
    _ratio_rule(
        "sentence_ends", "n_ended_lines", "n_lines", bad="< 0.4", good="> 0.7", least=2
    ),
    _ratio_rule(
        "repeated_lines", "n_dup_lines", "n_lines", bad="> 0.3", good="< 0.1", least=3
    ),
    _ratio_rule(
        "repeated_words", "n_repeat_words", "n_words", bad="> 0.15", good="< 0.05"
    ),
)


@dataclass(frozen=True)
class LabelModel:
    """Estimated rule accuracies. Votes are assumed conditionally independent given the true label.

    Attributes:
        good_share: Fraction of documents that are good.
        on_good: Each rule's accuracy on good documents, excluding abstentions.
        on_bad: Each rule's accuracy on bad documents. A rule that targets one kind of defect passes
            documents with other defects, so this can be low even if its `BAD` votes are reliable.
    """

    good_share: float
    on_good: Sequence[float]
    on_bad: Sequence[float]

    def quality(self, votes: Column) -> Column:
        """Return the posterior probability that a document with these votes is good.

        Abstentions carry no weight, and neither do votes from rules that are no better than chance.
        """
        log_ratios = [
            [
                min(math.log((1 - good_acc) / bad_acc), 0.0),
                0.0,
                max(math.log(good_acc / (1 - bad_acc)), 0.0),
            ]
            for good_acc, bad_acc in zip(self.on_good, self.on_bad)
        ]
        weight_table = F.from_json(F.lit(str(log_ratios)), "array<array<double>>")
        weights = F.zip_with(
            votes, weight_table, lambda vote, rule_weights: rule_weights[vote - BAD]
        )
        prior_log_odds = F.lit(math.log(self.good_share / (1 - self.good_share)))
        return 1 / (
            1 + F.exp(-F.aggregate(weights, prior_log_odds, lambda acc, x: acc + x))
        )

    def require(self, rules: Sequence[Rule]) -> None:
        """Raise `ValueError` unless the model has one accuracy per rule, as scoring requires."""
        if len(rules) != len(self.on_good):
            raise ValueError(
                f"the model weighs {len(self.on_good)} rules, not {len(rules)}"
            )

    def distance(self, other: "LabelModel") -> float:
        params, other_params = (
            (m.good_share, *m.on_good, *m.on_bad) for m in (self, other)
        )
        return max(abs(a - b) for a, b in zip(params, other_params))


def rule_votes(rules: Sequence[Rule]) -> Column:
    """Return an array column with each rule's vote on a row of `text_measures`."""
    return F.array(*(rule.vote() for rule in rules)).cast("array<tinyint>")


def fit(
    votes_df: DataFrame,
    num_rules: int,
    tolerance: float = 1e-4,
    max_iterations: int = 200,
) -> LabelModel:
    """Estimate the accuracies of `num_rules` rules from the `votes` column by EM.

    Initialisation uses a soft version of a strict filter: each `BAD` vote halves the probability
    that a document is good. The fit converges when every estimate changes by less than `tolerance`;
    otherwise the last model is returned with a warning. Empty input returns the priors.
    """
    patterns = votes_df.groupBy("votes").agg(F.count("*").alias("documents"))
    patterns, pattern_count = scratch.materialize_with_count(patterns, "patterns")
    patterns = scratch.materialize(patterns, "patterns", from_rows=pattern_count)
    bad_vote_count = F.size(F.filter("votes", lambda vote: vote == BAD))
    model = _maximization_step(patterns, F.pow(F.lit(0.5), bad_vote_count), num_rules)
    for _ in range(max_iterations):
        previous = model
        model = _maximization_step(patterns, model.quality(F.col("votes")), num_rules)
        if model.distance(previous) < tolerance:
            return model
    log.warning(
        "The accuracies of the rules had not settled after %d steps", max_iterations
    )
    return model


def _maximization_step(
    patterns: DataFrame, quality: Column, num_rules: int
) -> LabelModel:
    """Re-estimate the model, given each vote pattern's probability of being good (`quality`)."""
    expected_counts = patterns.withColumn(
        "good", quality * F.col("documents")
    ).selectExpr("votes", "good", "documents - good AS bad")

    def smoothed_ratio_sql(numerator: str, denominator: str, prior: float) -> str:
        smoothed_numerator = (
            f"coalesce(sum({numerator}), 0) + {prior * _PRIOR_DOCUMENTS}D"
        )
        return f"({smoothed_numerator}) / (coalesce(sum({denominator}), 0) + {_PRIOR_DOCUMENTS}D)"

    def accuracies_sql(count_col: str, correct_vote: int) -> str:
        ratios = (
            smoothed_ratio_sql(
                f"if(votes[{i}] = {correct_vote}, {count_col}, 0)",
                f"if(votes[{i}] != {ABSTAIN}, {count_col}, 0)",
                _FIRST_ACCURACY,
            )
            for i in range(num_rules)
        )
        return f"array({', '.join(ratios)})"

    good_share = smoothed_ratio_sql("good", "good + bad", _FIRST_SHARE)
    estimates = expected_counts.selectExpr(
        good_share, accuracies_sql("good", GOOD), accuracies_sql("bad", BAD)
    )
    return LabelModel(*estimates.first())


class QualityAssessment(NamedTuple):
    """The scored `documents` and the label `model` fitted to them."""

    documents: DataFrame
    model: LabelModel


def assess_quality(
    docs: DataFrame, rules: Sequence[Rule] = RULES, text_col: str = "text"
) -> QualityAssessment:
    """Fit a label model and return each row's `doc_id`, `text_measures`, `votes` and `quality`.

    Long texts are not truncated. A null text is treated as empty, for which every default rule
    except `length` abstains. A rule abstains when its conditions are null, and if all rules abstain
    the quality is the share of good documents. Duplicate rows are each counted and scored, ids may
    be null, empty input returns no rows, and other columns are ignored.
    """
    measures_df = scratch.materialize(measure(docs, text_col), "measures")
    votes_df = measures_df.withColumn("votes", rule_votes(rules))
    model = fit(votes_df, len(rules))
    return QualityAssessment(
        votes_df.withColumn("quality", model.quality(F.col("votes"))), model
    )


def drop_low_quality(
    docs: DataFrame,
    model: LabelModel,
    rules: Sequence[Rule] = RULES,
    text_col: str = "text",
) -> DataFrame:
    """Return the rows with quality of at least `THRESHOLD`, preserving duplicates and all columns.

    `rules` must be the rules the model was fitted on; a different number raises `ValueError`.
    """
    model.require(rules)
    measures_df = measure(docs, text_col, keep=[F.struct("*").alias("row")])
    # The generator blocks predicate pushdown, which would tokenize each text once per rule.
    quality = F.explode_outer(F.array(model.quality(rule_votes(rules)))).alias(
        "quality"
    )
    return (
        measures_df.select("row", quality)
        .filter(F.col("quality") >= THRESHOLD)
        .select("row.*")
    )


def rule_report(
    votes_df: DataFrame, model: LabelModel, rules: Sequence[Rule] = RULES
) -> DataFrame:
    """Summarise each `rule` in one aggregation over the `votes` produced by `assess_quality`.

    `approves`, `abstains` and `objects` count its `GOOD`, `ABSTAIN` and `BAD` votes. Of the `BAD`
    votes, `alone` counts those where no other rule voted `BAD`, and `overruled` counts those on
    documents that are kept anyway, which the rule would drop if all rules had to pass. `on_good`
    and `on_bad` are its accuracies.

    Duplicate rows are all counted, empty input gives zero counts, and other columns are ignored.
    """
    model.require(rules)
    votes = F.col("votes")
    patterns = (
        votes_df.groupBy("votes")
        .agg(F.count("*").alias("documents"))
        .select(
            "*",
            (model.quality(votes) >= THRESHOLD).alias("kept"),
            F.size(F.filter(votes, lambda vote: vote == BAD)).alias("objections"),
        )
    )

    def count_documents(condition: Column) -> Column:
        return F.coalesce(F.sum(F.when(condition, F.col("documents"))), F.lit(0))

    def summarize_rule(index: int) -> Column:
        voted_bad = votes[index] == BAD
        return F.struct(
            F.lit(rules[index].name).alias("rule"),
            count_documents(votes[index] == GOOD).alias("approves"),
            count_documents(votes[index] == ABSTAIN).alias("abstains"),
            count_documents(voted_bad).alias("objects"),
            count_documents(voted_bad & (F.col("objections") == 1)).alias("alone"),
            count_documents(voted_bad & F.col("kept")).alias("overruled"),
            F.lit(model.on_good[index]).alias("on_good"),
            F.lit(model.on_bad[index]).alias("on_bad"),
        )

    summaries = F.array(*map(summarize_rule, range(len(rules))))
    return patterns.agg(summaries.alias("lines")).select(F.inline("lines"))


def save(
    spark: SparkSession, model: LabelModel, path: str, rules: Sequence[Rule] = RULES
) -> None:
    """Write a model and its rules to a JSON file, so that later batches are scored consistently."""
    model.require(rules)
    payload = {"model": asdict(model), "rules": [rule._asdict() for rule in rules]}
    Location(spark, path).write_text("", json.dumps(payload, indent=1))


def load(spark: SparkSession, path: str) -> tuple[LabelModel, list[Rule]]:
    """Load the model and rules written by `save`. Rules contain SQL, so load only trusted files."""
    payload = json.loads(Location(spark, path).read_text())
    return LabelModel(**payload["model"]), [Rule(**rule) for rule in payload["rules"]]
