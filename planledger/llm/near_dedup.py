"""Near-duplicate detection using SetSketch LSH banding, joint likelihood estimation and exact verification.

1. Sketch each text without a shuffle, then deduplicate identical texts into one node.
2. Bucket nodes that match on a band of registers, and pair each only with the bucket's hub. Compare a node with the
   hub of its largest bucket first, then only with hubs it isn't yet connected to.
3. Prune pairs whose registers make the threshold implausible, and verify the rest on their full shingle sets.
4. For buckets that still span multiple components, use a prefix filter to find all remaining pairs that could connect
   them, and apply step 3 to those. Buckets are never capped or expanded into all pairs.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from planledger.llm.batches import map_texts
from planledger.llm.components import (
    connected_components,
    merge_components,
    filter_cross_component_pairs,
    with_component,
)
from planledger.llm.corpus import filter_kept_rows, row_key
from planledger.llm.prefix_filter import find_cross_component_candidates
from planledger.llm.setsketch import REGISTER_DTYPE, JointLikelihood, SetSketch
from planledger.llm.shingles import shingle_hashes, shingle_set
from planledger.runtime import checkpoint, prepare_lookup_join

# Log-likelihood ratio for pruning a pair: five standard deviations, or a false negative rate of 3 in ten million at
# the similarity threshold.
_PRUNING_THRESHOLD = 12.5
_MAX_MISS_PROBABILITY = 1e-3
_PAIR_SCHEMA = "left bigint, right bigint"


@dataclass(frozen=True)
class SimilarityConfig:
    """Match criteria: two texts match if their sets of `shingle_words`-word shingles meet the Jaccard `threshold`."""

    shingle_words: int = 5
    threshold: float = 0.8
    sketch: SetSketch = SetSketch()

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                "shingles need at least one word, and the threshold must lie in (0, 1]"
            )
        if self.sketch.miss_chance(self.threshold) > _MAX_MISS_PROBABILITY:
            raise ValueError(
                f"the sketch would miss links at {self.threshold}; give it more or narrower bands"
            )

    @property
    def exact_threshold(self) -> Fraction:
        return Fraction(self.threshold).limit_denominator(10**6)


def _compute_sketches(docs: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Return each row's `row_key`, text `digest`, `n_shingles` and sketch `registers`."""

    def sketch_batch(texts: list[bytes]) -> list[pa.Array]:
        shingle_sets = [shingle_hashes(text, config.shingle_words) for text in texts]
        return [
            pa.array([sha256(text).digest() for text in texts], pa.binary()),
            pa.array([len(hashes) for hashes in shingle_sets], pa.int64()),
            pa.array(
                [config.sketch.registers(hashes).tobytes() for hashes in shingle_sets],
                pa.binary(),
            ),
        ]

    return map_texts(
        docs,
        sketch_batch,
        "digest binary, n_shingles bigint, registers binary",
        keep=["row_key"],
    )


def _build_text_nodes(rows: DataFrame) -> DataFrame:
    """Build one `node` per distinct text with shingles, with a representative row, `copies` and minimum `doc_id`."""
    texts = (
        rows.filter("n_shingles > 0")
        .groupBy("digest")
        .agg(
            F.min(F.struct("row_key", "n_shingles", "registers")).alias("first"),
            F.min("row_key.doc_id").alias("doc_id"),
            F.count("*").alias("copies"),
        )
    )
    return texts.select(
        F.monotonically_increasing_id().alias("node"),
        "digest",
        "doc_id",
        "copies",
        "first.*",
    )


def _find_shared_buckets(nodes: DataFrame, sketch: SetSketch) -> DataFrame:
    """Return one row per `node` and LSH `bucket`, excluding singleton buckets.

    `size` is the bucket size, and `company` is the total size of the node's shared buckets.
    """
    band_bytes = sketch.band_width * REGISTER_DTYPE.itemsize
    band_hashes = [
        F.xxhash64(
            F.lit(band), F.substring("registers", band * band_bytes + 1, band_bytes)
        )
        for band in range(sketch.bands)
    ]
    node_buckets = nodes.select(
        "node", "n_shingles", F.explode(F.array(*band_hashes)).alias("bucket")
    )
    shared_buckets = (
        node_buckets.groupBy("bucket")
        .agg(F.count("*").alias("size"))
        .filter("size > 1")
    )
    total_bucket_size = F.sum("size").over(Window.partitionBy("node"))
    return node_buckets.join(prepare_lookup_join(shared_buckets), "bucket").withColumn(
        "company", total_bucket_size
    )


def _pairs_with_hubs(buckets: DataFrame) -> DataFrame:
    """Pair each node with the hubs of its buckets, and mark the pair from its largest bucket as `is_main`.

    A bucket's hub is the node with the largest total bucket size (`company`), as it is closest to the content that
    the bucket's nodes have in common.
    """
    centrality = F.struct("company", -F.col("n_shingles"), "node")
    hubs = prepare_lookup_join(
        buckets.groupBy("bucket").agg(F.max_by("node", centrality).alias("hub"))
    )
    hub_pairs = (
        buckets.join(hubs, "bucket")
        .filter("node != hub")
        .selectExpr("node AS left", "hub AS right", "size")
    )
    pairs = (
        hub_pairs.repartition("left")
        .groupBy("left", "right")
        .agg(F.max("size").alias("size"))
    )
    rank = F.row_number().over(
        Window.partitionBy("left").orderBy(F.desc("size"), "right")
    )
    return pairs.select("left", "right", (rank == 1).alias("is_main"))


def _join_pair_nodes(pairs: DataFrame, nodes: DataFrame, *columns: str) -> DataFrame:
    """Join both nodes' `columns` onto each pair. The right node, which may be a hub, is not shuffled once per pair."""
    for side in ("left", "right"):
        prefixed_columns = [F.col(name).alias(f"{side}_{name}") for name in columns]
        pairs = pairs.join(
            nodes.select(F.col("node").alias(side), *prefixed_columns), side
        )
    return pairs


def _filter_candidate_pairs(
    pairs: DataFrame, sketches: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Keep pairs whose estimated similarity meets the threshold or is within estimation error of it."""

    def decode_registers(column: pa.Array) -> np.ndarray:
        return np.frombuffer(b"".join(column.to_pylist()), REGISTER_DTYPE).reshape(
            -1, config.sketch.size
        )

    def prune_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = (
                batch["left_n_shingles"].to_numpy(),
                batch["right_n_shingles"].to_numpy(),
            )
            registers = decode_registers(batch["left_registers"]), decode_registers(
                batch["right_registers"]
            )
            likelihood = JointLikelihood(*registers, *sizes)
            estimate = likelihood.most_likely()
            log_ratio = likelihood.log_at(estimate) - likelihood.log_at(
                np.maximum(estimate, config.threshold)
            )
            yield batch.select(["left", "right"]).filter(
                pa.array(log_ratio < _PRUNING_THRESHOLD)
            )

    numerator, denominator = config.exact_threshold.as_integer_ratio()
    size_columns = ("left_n_shingles", "right_n_shingles")
    pair_sketches = _join_pair_nodes(pairs, sketches, "n_shingles", "registers")
    return pair_sketches.filter(
        F.least(*size_columns) * denominator >= F.greatest(*size_columns) * numerator
    ).mapInArrow(prune_batches, _PAIR_SCHEMA)


def _verify_pairs(
    pairs: DataFrame, texts: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Keep pairs whose full shingle sets meet the Jaccard threshold, using exact arithmetic."""
    threshold = config.exact_threshold

    def is_match(*text_pair: pa.Scalar) -> bool:
        left, right = (
            shingle_set(text.as_py(), config.shingle_words) for text in text_pair
        )
        intersection_size = len(left & right)
        return intersection_size >= threshold * (
            len(left) + len(right) - intersection_size
        )

    def verify_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            match_mask = pa.array(
                map(is_match, batch["left_text"], batch["right_text"]), pa.bool_()
            )
            yield batch.select(["left", "right"]).filter(match_mask)

    return _join_pair_nodes(pairs, texts, "text").mapInArrow(
        verify_batches, _PAIR_SCHEMA
    )


def _find_unresolved_nodes(buckets: DataFrame, components: DataFrame) -> DataFrame:
    """Return the nodes and their components for buckets where hub comparisons may have missed a match."""
    labelled = with_component(buckets.filter("size > 2"), components)
    bucket_flags = labelled.groupBy("bucket").agg(
        (F.min("component") < F.max("component")).alias("divided")
    )
    return (
        labelled.join(prepare_lookup_join(bucket_flags.filter("divided")), "bucket")
        .select("node", "component")
        .distinct()
    )


def _compute_shingle_sets(texts: DataFrame, shingle_words: int) -> DataFrame:
    def shingle_batch(values: list[bytes]) -> list[pa.Array]:
        return [
            pa.array(
                [shingle_hashes(text, shingle_words).view(np.int64) for text in values],
                pa.list_(pa.int64()),
            )
        ]

    decoded_texts = texts.withColumn("text", F.col("text").cast("string"))
    return map_texts(
        decoded_texts,
        shingle_batch,
        "members array<bigint>",
        keep=["node", "component"],
    )


def _find_duplicate_components(
    docs: DataFrame, nodes: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Return the connected `component` of each `node` with at least one match."""
    buckets = checkpoint(_find_shared_buckets(nodes, config.sketch))
    candidate_nodes = checkpoint(
        nodes.join(prepare_lookup_join(buckets.select("node").distinct()), "node")
    )
    candidate_docs = docs.join(
        prepare_lookup_join(candidate_nodes.select("row_key", "node")), "row_key"
    )
    texts = checkpoint(
        candidate_docs.select("node", F.col("text").cast("binary")).dropDuplicates(
            ["node"]
        )
    )

    def find_matches(pairs: DataFrame) -> DataFrame:
        return _verify_pairs(
            _filter_candidate_pairs(pairs, candidate_nodes, config), texts, config
        )

    pairs = checkpoint(_pairs_with_hubs(buckets))
    components = connected_components(checkpoint(find_matches(pairs.filter("is_main"))))
    components = merge_components(
        components,
        find_matches(
            filter_cross_component_pairs(pairs.filter("NOT is_main"), components)
        ),
    )
    unresolved_nodes = prepare_lookup_join(_find_unresolved_nodes(buckets, components))
    if unresolved_nodes.isEmpty():
        return components
    shingle_sets = checkpoint(
        _compute_shingle_sets(
            texts.join(unresolved_nodes, "node"), config.shingle_words
        )
    )
    return merge_components(
        components,
        find_matches(
            find_cross_component_candidates(shingle_sets, config.exact_threshold)
        ),
    )


def near_duplicate_groups(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return `doc_id`, `n_shingles`, `component_id`, `kept` and `row_key` for each row of `docs`.

    `component_id` is the smallest id in the row's connected component, and `kept` is true when that is the row's own
    id. Every match is verified exactly; the probability of missing one is `SetSketch.miss_chance`.

    Text that is null or contains no words has no shingles and no matches. Text is never truncated. Rows that share an
    id are each evaluated on their own text, and duplicate rows get the same result. `component_id` is null only if all
    ids in the component are null. Other columns are ignored, and empty input returns an empty result.
    """
    docs = docs.select(row_key().alias("row_key"), "text")
    sketches = checkpoint(_compute_sketches(docs, config))
    nodes = checkpoint(_build_text_nodes(sketches))
    labelled_nodes = nodes.join(
        _find_duplicate_components(docs, nodes, config), "node", "left"
    )
    duplicates = labelled_nodes.filter("copies > 1 OR component IS NOT NULL")
    duplicates = checkpoint(
        duplicates.select(
            "digest", "doc_id", F.coalesce("component", "node").alias("component")
        )
    )
    min_doc_ids = prepare_lookup_join(
        duplicates.groupBy("component").agg(F.min("doc_id").alias("smallest"))
    )
    component_lookup = prepare_lookup_join(
        duplicates.join(min_doc_ids, "component").select("digest", "smallest")
    )
    component_id = F.coalesce("smallest", "row_key.doc_id")
    return sketches.join(component_lookup, "digest", "left").select(
        "row_key.doc_id",
        "n_shingles",
        component_id.alias("component_id"),
        component_id.eqNullSafe(F.col("row_key.doc_id")).alias("kept"),
        "row_key",
    )


def drop_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the document with the smallest id in each group from `near_duplicate_groups`, preserving all columns."""
    return filter_kept_rows(docs, near_duplicate_groups(docs, config))
