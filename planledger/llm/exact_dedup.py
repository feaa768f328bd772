"""Exact deduplication with content-defined chunking, using only built-in Spark functions.

Each text is split at content-defined boundaries, and each distinct chunk gets an id that is verified against its
bytes. Two texts are equal when their recipes (ordered lists of chunk ids) match. Text is shuffled once, as
bounded-size chunks after map-side deduplication; later stages shuffle recipes instead.
"""

import hashlib

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from planledger.functions.evaluation import with_pushdown_barrier
from planledger.llm.corpus import WHITE_SPACE, filter_kept_rows, row_key, text_or_empty
from planledger.runtime import checkpoint, prepare_lookup_join

MIN_CHUNK_BYTES = 768
MAX_CHUNK_BYTES = 8192

# This charset maps each byte to one character, so regular expressions can operate on bytes.
_BYTE_CHARSET = "ISO-8859-1"
_ANCHOR_BYTES = 4


def _build_anchor_pattern() -> str:
    """Build the chunk boundary regex: four byte classes, each matching a pseudo-random quarter of all byte values."""
    digests = [hashlib.sha256(bytes([value])).digest() for value in range(256)]
    byte_classes = (
        [value for value in range(256) if digests[value][offset] < 64]
        for offset in range(_ANCHOR_BYTES)
    )
    return "".join(
        "[" + "".join(rf"\x{value:02x}" for value in byte_class) + "]"
        for byte_class in byte_classes
    )


def content_chunks(
    text: Column, min_bytes: int = MIN_CHUNK_BYTES, max_bytes: int = MAX_CHUNK_BYTES
) -> Column:
    """Split the UTF-8 bytes of `text` into chunks, represented as strings with one character per byte.

    Each chunk ends at the first anchor after `min_bytes`, or at `max_bytes`.
    """
    if not _ANCHOR_BYTES <= min_bytes <= max_bytes:
        raise ValueError(
            f"chunk sizes must satisfy {_ANCHOR_BYTES} <= min_bytes <= max_bytes"
        )
    pattern = f"(?s).{{{min_bytes - _ANCHOR_BYTES},{max_bytes - _ANCHOR_BYTES}}}?{_build_anchor_pattern()}|.{{1,{max_bytes}}}"
    return F.regexp_extract_all(
        F.decode(text.cast("binary"), _BYTE_CHARSET), F.lit(pattern), 0
    )


def _explode_chunks(
    docs: DataFrame, min_bytes: int, max_bytes: int, fingerprint_bits: int
) -> DataFrame:
    """Return one row per chunk of normalised text. Empty text produces one row with null `place` and `chunk`."""
    normalised = F.regexp_replace(text_or_empty(), f"[{WHITE_SPACE}]+", "")
    texts = docs.select(
        "doc_id", "text", with_pushdown_barrier(normalised).alias("normalised")
    )
    metadata = F.struct(
        row_key().alias("row_key"),
        F.spark_partition_id().alias("origin"),
        F.length(text_or_empty()).alias("length"),
        F.sha2("normalised", 256).alias("sha256"),
    )
    with_metadata = texts.select(
        "normalised", with_pushdown_barrier(metadata).alias("document")
    )
    exploded = F.posexplode_outer(
        content_chunks(F.col("normalised"), min_bytes, max_bytes)
    ).alias("place", "piece")
    chunks = (
        with_metadata.select("document", exploded)
        .withColumn("chunk", F.encode("piece", _BYTE_CHARSET))
        .drop("piece")
    )
    return chunks.withColumn(
        "fingerprint", F.shiftright(F.xxhash64("chunk"), 64 - fingerprint_bits)
    )


def _resolve_fingerprint_collisions(chunks: DataFrame) -> DataFrame:
    """Detect hash collisions by comparing chunk bytes, and assign each colliding chunk a `variant` number."""
    distinct_chunks = chunks.groupBy("fingerprint").agg(
        F.collect_set("chunk").alias("chunks")
    )
    collisions = distinct_chunks.filter(F.size("chunks") > 1)
    return collisions.select(
        "fingerprint", F.posexplode(F.array_sort("chunks")).alias("variant", "chunk")
    )


def chunk_recipes(
    docs: DataFrame,
    *,
    min_bytes: int = MIN_CHUNK_BYTES,
    max_bytes: int = MAX_CHUNK_BYTES,
    fingerprint_bits: int = 64,
) -> DataFrame:
    """Compute each document's `row_key`, `length`, `sha256` and `recipe` (ordered list of chunk ids).

    Rows with the same id and text are counted in `rows` per source partition (`origin`) to avoid skew.
    A chunk id combines the fingerprint with a variant number that resolves collisions, so equal ids imply equal
    bytes for any `fingerprint_bits`. Chunk sizes affect the recipes but not which documents match.
    """
    chunks = _explode_chunks(docs, min_bytes, max_bytes, fingerprint_bits)
    verified = chunks.join(
        prepare_lookup_join(_resolve_fingerprint_collisions(chunks)),
        ["fingerprint", "chunk"],
        "left",
    )
    chunk_id = F.struct(
        "place", "fingerprint", F.coalesce("variant", F.lit(0)).alias("variant")
    )
    recipes = verified.groupBy("document").agg(
        F.count_if(F.coalesce("place", F.lit(0)) == 0).alias("rows"),
        F.array_sort(F.collect_set(F.when(F.col("place").isNotNull(), chunk_id))).alias(
            "recipe"
        ),
    )
    return recipes.select("document.*", "rows", "recipe")


def exact_duplicate_groups(docs: DataFrame, **chunk_options: int) -> DataFrame:
    """Group exact duplicates and select one row to keep from each group.

    Returns one row per input row: `doc_id`, `keep_id`, `group_size`, `kept`, `text_sha256`, `n_chunks`, `row_key`.
    Texts are duplicates if they match after removing ASCII whitespace; `text_sha256` hashes that normalised form.
    The row with the most code points is kept, with ties broken by smallest id. `chunk_options` are passed to
    `chunk_recipes`.

    Null, empty and blank texts are all equal. Null ids rank last. Identical rows are each counted and returned, and
    exactly one row per group is kept. Other columns are ignored, and empty input returns an empty result.
    """
    recipes = checkpoint(chunk_recipes(docs, **chunk_options))
    row_id = F.struct("row_key.*", "origin")
    sort_key = F.struct(-F.col("length"), F.col("row_key.doc_id").isNull(), row_id)
    groups = recipes.groupBy("recipe").agg(
        F.sum("rows").alias("size"), F.min_by(row_id, sort_key).alias("winner")
    )
    with_groups = recipes.join(
        prepare_lookup_join(groups.filter("size > 1")), "recipe", "left"
    )
    canonical_id = F.coalesce("winner", row_id)
    return with_groups.withColumn(
        "repeat", F.explode(F.sequence(F.lit(1), "rows"))
    ).select(
        "row_key.doc_id",
        canonical_id["doc_id"].alias("keep_id"),
        F.coalesce("size", "rows").alias("group_size"),
        ((canonical_id == row_id) & (F.col("repeat") == 1)).alias("kept"),
        F.col("sha256").alias("text_sha256"),
        F.size("recipe").alias("n_chunks"),
        "row_key",
    )


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Keep one row per group from `exact_duplicate_groups`, preserving all columns of `docs`."""
    return filter_kept_rows(docs, exact_duplicate_groups(docs))
