"""Bitmap pre-filter that reduces the input to a shuffle join when the id set is too large to broadcast."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from planledger.runtime import BROADCAST_LIMIT_BYTES, checkpoint

_WORD_BYTES = 16


def mark_candidates(
    df: DataFrame, ids: DataFrame, *, words: int = BROADCAST_LIMIT_BYTES // _WORD_BYTES
) -> DataFrame:
    """Add a `candidate` flag that is false only if the row's `id` is definitely not in `ids`, without shuffling `df`.

    The ids are hashed into a broadcast bitmap of at most `words` 64-bit words, regardless of their count. Hash
    collisions can cause false positives, so candidates still need an exact join. A null id is always a candidate.
    """
    word_idx = F.pmod(
        F.xxhash64(F.shiftright(F.col("id").cast("bigint"), 6)), F.lit(words)
    )
    bit_mask = F.expr("shiftleft(1L, int(id & 63))")
    bitmap = checkpoint(
        ids.groupBy(word_idx.alias("_word")).agg(F.bit_or(bit_mask).alias("_bits"))
    )
    joined_df = df.withColumn("_word", word_idx).join(
        F.broadcast(bitmap), "_word", "left"
    )
    is_set = F.coalesce("_bits", F.lit(0)).bitwiseAND(bit_mask) != 0
    return joined_df.select(*df.columns, (F.isnull("id") | is_set).alias("candidate"))
