"""Shared helpers for corpus operators: document text, row keys, fold assignment and bounded sampling."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from planledger.runtime import checkpoint, prepare_lookup_join

# ASCII whitespace that separates words, for use inside a regex character class.
WHITE_SPACE = r"\x20\x09-\x0D"

_SAMPLE_HASH_RANGE = 2**40
_OVERSAMPLE_MARGIN = 100


def text_or_empty() -> Column:
    """Return the `text` column with nulls replaced by empty strings."""
    return F.coalesce(F.col("text"), F.lit(""))


def row_key() -> Column:
    """Build a key that distinguishes rows with a null or duplicate `doc_id`, unless their text also matches."""
    return F.struct("doc_id", F.xxhash64(text_or_empty()).alias("text_hash"))


def in_fold(fold: int, n_folds: int) -> Column:
    """Check whether the CRC-32 of `doc_id` as a string, modulo `n_folds`, equals `fold`. Null ids are in no fold."""
    return (F.crc32(F.col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that doesn't collide with any column in `df`."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def bounded_sample(
    df: DataFrame, max_rows: int, seed: int = 0, *, row_count: int | None = None
) -> DataFrame:
    """Return the `max_rows` rows with the smallest seeded hash, in hash order, or all rows if there are fewer.

    The sample is independent of row order and partitioning. A pre-filter based on `row_count` reduces the input to
    about twice `max_rows` rows in total, regardless of the number of tasks.
    """
    sample_hash = F.pmod(
        F.xxhash64(F.lit(seed), *df.columns), F.lit(_SAMPLE_HASH_RANGE)
    )
    fraction = (2 * max_rows + _OVERSAMPLE_MARGIN) / (row_count or df.count() or 1)
    if fraction < 1:
        candidates = checkpoint(df.filter(sample_hash < fraction * _SAMPLE_HASH_RANGE))
        # Duplicate rows share a hash, so the pre-filter can return too few rows.
        if candidates.count() >= max_rows:
            df = candidates
    return df.orderBy(sample_hash).limit(max_rows)


def filter_kept_rows(docs: DataFrame, keep_flags: DataFrame) -> DataFrame:
    """Filter `docs` by `keep_flags` (`row_key`, `kept`; one per input row), preserving all columns.

    Kept rows are deduplicated by id and text. The lookup contains only rejected or duplicate keys, which avoids
    shuffling the corpus unless those keys are too large to broadcast.
    """
    key = unique_column_name(docs, "row_key")
    per_key = keep_flags.groupBy(F.col("row_key").alias(key)).agg(
        F.max("kept").alias("kept"), F.count("*").alias("rows")
    )
    affected_keys = prepare_lookup_join(
        per_key.filter("NOT kept OR rows > 1").drop("rows")
    )
    keyed = docs.select(row_key().alias(key), F.struct("*").alias("document"))
    duplicates = keyed.join(
        prepare_lookup_join(affected_keys.filter("kept")), key, "left_semi"
    )
    deduplicated = duplicates.groupBy(key).agg(
        F.min_by("document", F.col("document").cast("string")).alias("document")
    )
    return (
        keyed.join(affected_keys, key, "left_anti")
        .unionByName(deduplicated)
        .select("document.*")
    )
