import zlib

import pyarrow as pa
from pyspark.sql import functions as F

from planledger.llm.batches import slices
from planledger.llm.corpus import bounded_sample, in_fold
from tests.compare import values
from tests.llm.builders import documents_df


def test_folds_are_assigned_by_crc32_of_doc_id(spark):
    ids = [None, -3, *range(20)]
    actual = values(
        documents_df(spark, *((doc_id, "") for doc_id in ids)), in_fold(1, 3)
    )
    assert actual == [
        (doc_id is not None and zlib.crc32(str(doc_id).encode()) % 3 == 1,)
        for doc_id in ids
    ]


def test_sample_is_bounded_and_independent_of_partitioning(spark):
    df = spark.range(5000)
    sample = values(bounded_sample(df, 50))
    assert len(set(sample)) == 50 and sample == values(
        bounded_sample(df.repartition(7), 50)
    )
    assert (
        sample
        == values(bounded_sample(df, 6000))[:50]
        != values(bounded_sample(df, 50, seed=1))
    )


def test_sample_of_duplicate_rows_has_requested_size(spark):
    assert (
        bounded_sample(spark.range(5000).select(F.lit(1).alias("same")), 10).count()
        == 10
    )


def test_slices_respect_byte_and_row_limits_without_splitting_texts():
    texts = pa.array([b"aaa", b"bb", b"c" * 9, b"", b"", b"", b"d"])
    assert [(batch.start, batch.stop) for batch in slices(texts, 5, 3)] == [
        (0, 2),
        (2, 3),
        (3, 6),
        (6, 7),
    ]
