"""Mix sources to target weights by weighted fair queueing, using only DataFrame operations.

Each source is a queue of its documents in random order, repeated once per epoch. A document's
virtual finish time is its queue's cumulative word count, including the document, divided by the
source's weight. All queues are range-sorted together by that time and truncated at the budget.
Every prefix of that order is a fair mix, and an exhausted source's share goes to the others.

Planning sorts only ids and sizes, and never moves a whole source to one task, however large it is.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caseload.llm.columns import text_or_empty, unique_column_name, word_count
from caseload.llm.ordering import with_running_sums
from caseload.operators import skew
from caseload.sources import scratch


@dataclass(frozen=True)
class MixConfig:
    """Configuration for mixing sources.

    Attributes:
        weights: Positive integers, assigned round-robin to sources in code point order, nulls last.
        budget: Number of words to sample, as a multiple of the total word count.
        epochs: Maximum number of times a document is sampled.
        seed: Seed for the random order, which determines the documents sampled from each source.
    """

    weights: Sequence[int] = (3, 1, 2)
    budget: float = 1.5
    epochs: int = 2
    seed: int = 0

    def __post_init__(self) -> None:
        if min(self.weights, default=0) < 1 or self.epochs < 1 or self.budget < 0:
            raise ValueError(
                "weights and epochs must be positive, and the budget not negative"
            )


@dataclass(frozen=True)
class MixPlan:
    """A planned mix. An entry represents all rows with the same id, source and text.

    Attributes:
        rows: The `entry`, `doc_id`, `source` and `size` of each row.
        entries: The `source_size` and `target` of each `entry`.
        schedule: One row per sampled copy of an `entry`, with its `epoch`, its `finish` time, and
            `words`, the mix's cumulative word count including that copy, usable as a sort key.
    """

    rows: DataFrame
    entries: DataFrame
    schedule: DataFrame

    def copies(self) -> DataFrame:
        """Return the number of `copies` of each `entry` that is sampled at least once."""
        return self.schedule.groupBy("entry").agg(F.count("*").alias("copies"))

    def report(self) -> DataFrame:
        """Return each row's `doc_id`, `size`, `source_size`, `target`, words `taken`, and `source`."""
        words_taken = (F.coalesce("copies", F.lit(0)) * F.col("size")).alias("taken")
        joined = self.rows.join(
            self.entries.join(self.copies(), "entry", "left"), "entry"
        )
        return joined.select(
            "doc_id", "size", "source_size", "target", words_taken, "source"
        )


def _entry_key(text_col: str) -> Column:
    """Return a 128-bit hash of a row's id, source and text."""
    fields = F.struct(
        "doc_id", "source", F.xxhash64(text_or_empty(text_col)).alias("text")
    )
    return F.unhex(F.md5(F.to_json(fields)))


def plan_mix(
    docs: DataFrame, config: MixConfig = MixConfig(), text_col: str = "text"
) -> MixPlan:
    """Plan the mix of `docs`, measuring size in words separated by ASCII whitespace.

    The budget is split among sources by weight. A source's target is capped at `epochs` times its
    size, and the excess is redistributed to the others. Documents are sampled whole, so each source
    ends within one document of its target. The plan does not depend on row order or partitioning.

    Null text has size 0, empty documents are never sampled, and long ones are never truncated. Null
    is a valid source and a valid id. Duplicate rows all count and are sampled equally often. Ties
    in finish time are broken by the random order. Empty input returns no rows, and other columns
    are ignored.
    """
    doc_sizes = docs.select(
        _entry_key(text_col).alias("entry"),
        "doc_id",
        "source",
        word_count(text_col).alias("size"),
    )
    doc_sizes = scratch.materialize(doc_sizes, "sizes")
    entries = doc_sizes.groupBy("entry", _source_sort_key("source").alias("queue")).agg(
        F.sum("size").alias("words")
    )
    source_budgets, budget = _allocate_source_budgets(doc_sizes, config)

    randomized = entries.withColumn("ticket", F.xxhash64("entry", F.lit(config.seed)))
    with_offsets = with_running_sums(
        randomized, ["queue", "ticket", "entry"], {"place": F.col("words")}
    )
    hot_keys = skew.detect_hot_keys(
        doc_sizes.select(_source_sort_key("source").alias("queue")), ["queue"]
    )
    queued = skew.join(
        with_offsets, source_budgets, ["queue"], "inner", ["entry"], hot_keys
    )
    queued = scratch.materialize(queued, "queued")

    cumulative_words = (
        F.col("epoch") * F.col("source_size") + F.col("place") - F.col("source_start")
    )
    copies = (
        queued.withColumn(
            "epoch", F.explode(F.sequence(F.lit(0), F.lit(config.epochs - 1)))
        )
        # As in worst-case fair queueing, a copy may only start while its source is below target.
        .filter(
            (F.col("words") > 0) & (cumulative_words - F.col("words") < F.col("target"))
        ).select(
            "entry",
            "epoch",
            "ticket",
            "words",
            (cumulative_words / F.col("weight")).alias("finish"),
        )
    )
    ordered = with_running_sums(
        copies, ["finish", "ticket", "entry", "epoch"], {"mix": F.col("words")}
    )
    return MixPlan(
        doc_sizes,
        queued.select("entry", "source_size", "target"),
        ordered.filter(F.col("mix") <= budget).selectExpr(
            "entry", "epoch", "finish", "mix AS words"
        ),
    )


def _source_sort_key(source_col: str) -> Column:
    """Return a non-null key that sorts sources by code point, nulls last."""
    return F.coalesce(
        F.concat(F.lit("+"), F.col(source_col).cast("string")), F.lit("-")
    )


def _allocate_source_budgets(
    doc_sizes: DataFrame, config: MixConfig
) -> tuple[DataFrame, float]:
    """Return each queue's `weight`, `source_size`, `source_start` and `target`, and the total budget."""
    source_sizes = doc_sizes.groupBy(_source_sort_key("source").alias("queue")).agg(
        F.sum("size").alias("source_size")
    )
    ranked = with_running_sums(
        source_sizes, ["queue"], {"rank": F.lit(1), "end": F.col("source_size")}
    )
    weight = F.lit(list(config.weights))[(F.col("rank") - 1) % len(config.weights)]
    weighted = ranked.select(
        "queue",
        "source_size",
        (F.col("end") - F.col("source_size")).alias("source_start"),
        (F.col("source_size") * config.epochs).alias("most"),
        weight.alias("weight"),
    ).withColumn("dry_at", F.col("most") / F.col("weight"))
    weighted = scratch.materialize(weighted, "sources")
    total_words, total_weight = weighted.agg(
        F.sum("source_size"), F.sum("weight")
    ).first()
    budget = config.budget * (total_words or 0)

    # Water-filling: sources are exhausted in `dry_at` order. For each, find the virtual time at which
    # the budget runs out if only earlier sources are exhausted. The maximum is the actual end time.
    cumulative = with_running_sums(
        weighted, ["dry_at", "queue"], {"given": F.col("most"), "gone": F.col("weight")}
    )
    remaining_budget = F.lit(budget) - F.col("given") + F.col("most")
    end_time = cumulative.agg(
        F.max(
            remaining_budget
            / (F.lit(total_weight or 0) - F.col("gone") + F.col("weight"))
        )
    ).first()
    target = F.least(
        F.col("most").cast("double"), F.col("weight") * (end_time[0] or 0.0)
    )
    columns = ("queue", "weight", "source_size", "source_start", target.alias("target"))
    return weighted.select(*columns), budget


def mixed(
    docs: DataFrame,
    config: MixConfig = MixConfig(),
    text_col: str = "text",
    numbered: bool = False,
) -> DataFrame:
    """Return the rows sampled by `plan_mix`, once per sampled copy, sorted in mix order.

    Every prefix of the result is therefore a fair mix, as is every prefix of the files it is
    written to. All input columns are preserved. If `numbered` is true, the result also has
    `mix_epoch` (zero-based) and `mix_position` (the cumulative word count including the row), which
    overwrite any columns with those names and allow the order to be restored later.
    """
    key_col, epoch_col, position_col = (
        unique_column_name(docs, name) for name in ("entry", "epoch", "position")
    )
    copies = plan_mix(docs, config, text_col).schedule.select("entry", "epoch", "words")
    joined = docs.withColumn(key_col, _entry_key(text_col)).join(
        copies.toDF(key_col, epoch_col, position_col), key_col
    )
    ordered = joined.orderBy(position_col).drop(key_col)
    if numbered:
        ordered = ordered.withColumns(
            {"mix_epoch": F.col(epoch_col), "mix_position": F.col(position_col)}
        )
    return ordered.drop(epoch_col, position_col)
