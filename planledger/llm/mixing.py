"""Mix sources according to target weights using capped water-filling.

A word budget is allocated across sources by weight. A source whose allocation exceeds the maximum number of epochs
is capped, and the excess is redistributed by weight until no source exceeds its cap. Each source then repeats all its
documents once per full epoch and adds a seeded sample for the fractional epoch. If a long document makes that sample
undershoot or overshoot the target, later rounds add or remove shorter documents.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from planledger.llm.corpus import WHITE_SPACE, unique_column_name, text_or_empty
from planledger.operators.ranking import with_position
from planledger.runtime import checkpoint, prepare_lookup_join, target_parallelism

_MIN_SLICE_BITS = 8
_SAMPLING_ROUNDS = 4

# One rule per round: sets `sampled` for a source's documents with size < `size_limit` and hash <= `last_ticket`.
_RULES_SCHEMA = "array<struct<round: int, size_limit: double, last_ticket: bigint, sampled: boolean>>"


@dataclass(frozen=True)
class Mixture:
    """Settings for a mixture of `budget` times the corpus word count, with each source capped at `max_epochs`.

    A source's sample is adjusted if its relative error from the target exceeds `tolerance`.
    """

    budget: float = 1.0
    max_epochs: float = 2.0
    seed: int = 1
    tolerance: float = 0.002

    def __post_init__(self) -> None:
        if min(self.budget, self.max_epochs, self.tolerance) < 0:
            raise ValueError(
                "the budget, the epochs and the tolerance can't be negative"
            )

    def draw(self) -> Column:
        """Return a seeded document hash, from which each round derives its sampling hash (`ticket`)."""
        return F.xxhash64(F.lit(self.seed), "doc_id", text_or_empty())


def assign_cyclic_weights(docs: DataFrame, weight_cycle: Sequence[float]) -> DataFrame:
    """Assign `weight_cycle` round-robin to the sources, sorted by code point with nulls last."""
    sources = with_position(
        docs.select("source").distinct().orderBy(F.asc_nulls_last("source"))
    )
    weight = F.lit([float(weight) for weight in weight_cycle])[
        ((F.col("position") - 1) % len(weight_cycle)).cast("int")
    ]
    return sources.select("source", weight.alias("weight"))


def _join_by_source(df: DataFrame, per_source: DataFrame) -> DataFrame:
    """Left join `per_source` onto `df`, using null-safe equality on `source`."""
    lookup = per_source.withColumnRenamed("source", "_source")
    return df.join(lookup, F.col("source").eqNullSafe(F.col("_source")), "left").drop(
        "_source"
    )


def _word_count() -> Column:
    return F.regexp_count(text_or_empty(), F.lit(f"[^{WHITE_SPACE}]+")).cast("bigint")


def _compute_doc_sizes(docs: DataFrame, mixture: Mixture) -> DataFrame:
    return checkpoint(
        docs.select(
            "doc_id",
            "source",
            _word_count().alias("size"),
            mixture.draw().alias("draw"),
        )
    )


def water_fill(sources: DataFrame, mixture: Mixture) -> DataFrame:
    """Add a `target` word count to `sources` (`source_size`, `weight`).

    Each iteration runs one aggregation to find the water level, in words per unit of weight, at which the uncapped
    sources use up the remaining budget. The level only increases, and converges when no additional source is capped.
    """
    cap = F.col("source_size") * float(mixture.max_epochs)
    level = 0.0
    while True:
        is_capped = (F.col("weight") > 0) & (cap <= F.col("weight") * level)
        total_words, capped_words, uncapped_weight = sources.agg(
            F.sum("source_size"),
            F.sum(F.when(is_capped, cap).otherwise(0)),
            F.sum(F.when(~is_capped, F.col("weight"))),
        ).first()
        next_level = (
            (total_words * mixture.budget - capped_words) / uncapped_weight
            if uncapped_weight
            else level
        )
        if next_level <= level:
            return sources.withColumn("target", F.least(cap, F.col("weight") * level))
        level = next_level


def _aggregate_weighted_sources(doc_sizes: DataFrame, weights: DataFrame) -> DataFrame:
    valid_weights = weights.filter(
        (F.col("weight") >= 0) & (F.col("weight") < float("inf"))
    )
    source_weights = valid_weights.groupBy("source").agg(
        F.sum(F.col("weight").cast("double")).alias("weight")
    )
    sources = doc_sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    return checkpoint(_join_by_source(sources, source_weights).fillna(0.0, "weight"))


def _find_sampling_cutoffs(candidates: DataFrame) -> DataFrame:
    """Find the hash cutoff (`last_ticket`) that best closes each source's `gap`, and the words it covers (`moved`).

    Cumulative sums over hash ranges (slices) locate the slice containing the cutoff. Only that slice's documents are
    sorted, so a skewed source holding most of the corpus is never sorted by a single task.
    """
    slice_bits = max(
        _MIN_SLICE_BITS, target_parallelism(candidates.sparkSession).bit_length()
    )
    sliced = candidates.withColumn("slice", F.shiftright("ticket", 64 - slice_bits))
    slice_sizes = sliced.groupBy("source", "gap", "slice").agg(
        F.sum("size").alias("words")
    )
    source_window = Window.partitionBy("source")
    words_before = F.sum("words").over(source_window.orderBy("slice")) - F.col("words")
    target_words = F.least(F.abs("gap"), F.sum("words").over(source_window))
    totals = slice_sizes.withColumns({"before": words_before, "wanted": target_words})
    cutoff_slices = totals.filter("before < wanted AND wanted <= before + words")
    cutoff_lookup = prepare_lookup_join(
        cutoff_slices.selectExpr("source", "slice AS end", "before", "wanted")
    )

    cutoff_docs = _join_by_source(sliced, cutoff_lookup).filter("slice = end")
    sizes_by_hash = cutoff_docs.groupBy("source", "ticket", "before", "wanted").agg(
        F.sum("size").alias("size")
    )
    midpoint = (
        F.col("before")
        + F.sum("size").over(source_window.orderBy("ticket"))
        - F.col("size") / 2
    )
    flagged = sizes_by_hash.withColumn("moves", midpoint <= F.col("wanted"))
    return flagged.groupBy("source").agg(
        F.expr(
            "coalesce(max(ticket) FILTER (WHERE moves), try_subtract(min(ticket), 1)) AS last_ticket"
        ),
        F.expr("max(before) + sum(if(moves, size, 0)) AS moved"),
    )


def _is_sampled(rules: Column, doc_hash: Column, size: Column) -> Column:
    """Return whether a document is sampled for its source's fractional epoch, according to the last matching rule."""

    def apply_rule(acc: Column, rule: Column) -> Column:
        matches = (F.xxhash64(doc_hash, rule["round"]) <= rule["last_ticket"]) & (
            size < rule["size_limit"]
        )
        return F.when(matches, rule["sampled"]).otherwise(acc)

    return F.aggregate(rules, F.lit(False), apply_rule)


def _adjust_samples(
    plan: DataFrame, off_target: DataFrame, doc_sizes: DataFrame, round_index: int
) -> DataFrame:
    """Add or remove sampled documents for `off_target` sources, using only those that individually reduce the gap."""
    is_sampled = _is_sampled(F.col("rules"), F.col("draw"), F.col("size"))
    size_limit = 2 * F.abs("gap")
    below_target = F.col("gap") > 0
    candidates = _join_by_source(doc_sizes, off_target).filter(
        (F.col("size") < size_limit) & (is_sampled != below_target)
    )
    cutoffs = _find_sampling_cutoffs(
        candidates.select(
            "source",
            "gap",
            "size",
            F.xxhash64("draw", F.lit(round_index)).alias("ticket"),
        )
    )
    rule = F.array(
        F.struct(F.lit(round_index), size_limit, "last_ticket", below_target)
    ).cast(_RULES_SCHEMA)
    gap = F.expr("gap - sign(gap) * coalesce(moved, 0)")
    return (
        _join_by_source(plan, cutoffs)
        .withColumns({"rules": F.concat("rules", rule), "gap": gap})
        .select(plan.columns)
    )


def _build_sampling_plan(
    doc_sizes: DataFrame, weights: DataFrame, mixture: Mixture
) -> DataFrame:
    """Return each source's `source_size`, `target`, full `epochs`, sampling `rules` and remaining `gap`."""
    targets = water_fill(_aggregate_weighted_sources(doc_sizes, weights), mixture).drop(
        "weight"
    )
    with_epochs = targets.withColumn(
        "epochs", F.expr("coalesce(floor(try_divide(target, source_size)), 0)")
    )
    initial_plan = with_epochs.withColumns(
        {
            "gap": F.expr("target - epochs * source_size"),
            "rules": F.array().cast(_RULES_SCHEMA),
        }
    )
    plan = off_target = prepare_lookup_join(initial_plan)
    for round_index in range(_SAMPLING_ROUNDS):
        if off_target.isEmpty():
            break
        plan = prepare_lookup_join(
            _adjust_samples(plan, off_target, doc_sizes, round_index)
        )
        off_target = plan.filter(
            F.abs("gap") > F.greatest(F.col("target") * mixture.tolerance, F.lit(0.5))
        )
    return plan


def _copy_count(
    epochs: Column, rules: Column, doc_hash: Column, size: Column
) -> Column:
    return epochs + _is_sampled(rules, doc_hash, size).cast("int")


def compute_repetitions(
    docs: DataFrame, weights: DataFrame, mixture: Mixture = Mixture()
) -> DataFrame:
    """Return `doc_id`, `size`, `source_size`, `target`, `taken`, `source` and `copies` for each row of `docs`.

    `weights` has the columns `source` and `weight`. Sizes are word counts, and `taken` is `size` times `copies`.
    Documents are never split, so a source misses its target by at most half a document, and by far less if it has
    short ones. The result is deterministic for a given seed, regardless of partitioning. If the budget exceeds the
    combined caps, every weighted source gets its cap.

    Null or blank text has size 0, and null is treated as a separate source. A source whose weight is missing, negative
    or non-finite gets no allocation; multiple weights for one source are summed. Rows with the same id and text are
    counted separately but sampled together. Other columns are ignored, and empty input returns an empty result.
    """
    doc_sizes = _compute_doc_sizes(docs, mixture)
    copies = _copy_count(F.col("epochs"), F.col("rules"), F.col("draw"), F.col("size"))
    docs_with_plan = _join_by_source(
        doc_sizes, _build_sampling_plan(doc_sizes, weights, mixture)
    ).withColumn("copies", copies)
    return docs_with_plan.selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * copies AS taken",
        "source",
        "copies",
    )


def mix_sources(
    docs: DataFrame, weights: DataFrame, mixture: Mixture = Mixture()
) -> DataFrame:
    """Repeat each row of `docs` by its copy count from `compute_repetitions`, preserving all columns.

    Each row needs only its source's plan entry, so the text is not shuffled as long as the plan can be broadcast.
    """
    plan_col_name = unique_column_name(docs, "plan")
    plans = _build_sampling_plan(
        _compute_doc_sizes(docs, mixture), weights, mixture
    ).select(F.struct("*").alias(plan_col_name))
    plan = F.col(plan_col_name)
    docs_with_plan = docs.join(plans, F.col("source").eqNullSafe(plan["source"]))
    copies = _copy_count(
        plan["epochs"], plan["rules"], mixture.draw(), _word_count()
    ).cast("int")
    return docs_with_plan.withColumn(
        plan_col_name, F.explode(F.array_repeat(F.lit(True), copies))
    ).drop(plan_col_name)
