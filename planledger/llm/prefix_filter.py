"""Prefix filtering for a Jaccard similarity join across components, avoiding an all-pairs comparison.

Each set's members are sorted in a global order, rarest first. The overlap of two sets is bounded by the number of
members either has from their first shared member onward. Similar sets must therefore share a member in their
prefixes, and a text that only shares boilerplate with thousands of others is paired with none of them. A bitmap
filter in the join condition prunes further pairs before they are materialised. No pair at or above the threshold is
dropped.
"""

from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from planledger.runtime import checkpoint, prepare_lookup_join

_BITMAP_WORDS = 8


def _compute_bitmaps(members: DataFrame) -> DataFrame:
    """Build a bitmap for each set by XORing one hashed bit per member.

    The Hamming distance between two bitmaps is a lower bound on the size of the sets' symmetric difference.
    """
    hashed = members.selectExpr(
        "node", f"pmod(xxhash64(member), {64 * _BITMAP_WORDS}) AS bit"
    )
    word_exprs = (
        f"bit_xor(if(bit div 64 = {i}, shiftleft(1L, int(bit % 64)), 0L))"
        for i in range(_BITMAP_WORDS)
    )
    return hashed.groupBy("node").agg(F.array(*map(F.expr, word_exprs)).alias("bitmap"))


def _compute_prefixes(members: DataFrame, threshold: Fraction) -> DataFrame:
    """Return each set's prefix members with `reach`, the maximum size of a similar set first matched on that member."""
    member_stats = members.groupBy("member").agg(
        F.count("*").alias("holders"),
        (F.min("component") < F.max("component")).alias("bridges"),
    )
    # A member that occurs in only one component cannot contribute to the overlap of a cross-component pair.
    shared_members = members.join(
        prepare_lookup_join(member_stats.filter("bridges").drop("bridges")), "member"
    )
    frequency_window = Window.partitionBy("node").orderBy(F.desc("holders"), "member")
    ranked = shared_members.withColumn(
        "overlap", F.row_number().over(frequency_window).cast("bigint")
    )
    numerator, denominator = threshold.as_integer_ratio()
    prefixes = ranked.filter(f"overlap * {denominator} >= bigint(size) * {numerator}")
    max_size_expr = (
        f"overlap * {numerator + denominator} div {numerator} - size AS reach"
    )
    return prefixes.selectExpr("member", "node", "component", "size", max_size_expr)


def find_cross_component_candidates(sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Return cross-component candidate pairs (`left`, `right`) from `sets` (`node`, `component`, `members`).

    Among the sets that share a prefix member, those in the largest component are never joined to each other, so the
    cost of a large near-duplicate group is linear rather than quadratic.
    """
    members = sets.select(
        "node",
        "component",
        F.size("members").alias("size"),
        F.explode("members").alias("member"),
    )
    prefixes = checkpoint(_compute_prefixes(members, threshold))
    component_stats = prefixes.groupBy("member", "component").agg(
        F.count("*").alias("sets"),
        F.min("size").alias("size"),
        F.max("reach").alias("reach"),
    )
    member_stats = component_stats.groupBy("member").agg(
        F.count("*").alias("components"),
        F.max_by("component", "sets").alias("largest"),
        F.min("size").alias("least_size"),
        F.max("reach").alias("best_reach"),
    )
    shared_prefixes = prefixes.join(
        prepare_lookup_join(member_stats.filter("components > 1")), "member"
    )
    size_filtered = shared_prefixes.filter("reach >= least_size AND size <= best_reach")
    candidates = checkpoint(
        size_filtered.join(prepare_lookup_join(_compute_bitmaps(members)), "node")
    )
    probe_candidates = candidates.filter("component != largest").alias("a")
    all_candidates = candidates.alias("b")
    numerator, denominator = threshold.as_integer_ratio()
    hamming_distance = " + ".join(
        f"bit_count(a.bitmap[{i}] ^ b.bitmap[{i}])" for i in range(_BITMAP_WORDS)
    )
    join_condition = F.expr(
        "a.member = b.member AND a.component != b.component AND a.size <= b.reach AND b.size <= a.reach"
        " AND (b.component = b.largest OR a.node < b.node)"
        f" AND ({hamming_distance}) * {denominator + numerator}L <= (a.size + b.size) * {denominator - numerator}L"
    )
    return (
        probe_candidates.join(all_candidates, join_condition)
        .selectExpr("b.node AS left", "a.node AS right")
        .distinct()
    )
