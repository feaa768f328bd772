"""Helpers for applying a NumPy kernel to text in size-limited Arrow batches."""

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from planledger.llm.corpus import text_or_empty

SLICE_BYTES = 2**20
SLICE_ROWS = 2**13

_BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 4 * SLICE_BYTES


def limit_arrow_batches(spark: SparkSession) -> None:
    """Limit Arrow batches to the size of a few slices, unless the session already sets a byte limit.

    Spark's default suits short rows. With documents, each task would hold several copies of tens of megabytes in
    Python, outside the executor heap. The setting is read at execution time, so it is left set on the session.
    """
    if spark.conf.get(_BATCH_BYTES_CONFIG_KEY, None) is None:
        spark.conf.set(_BATCH_BYTES_CONFIG_KEY, _BATCH_BYTES)


def slices(
    texts: pa.Array, max_bytes: int = SLICE_BYTES, max_rows: int = SLICE_ROWS
) -> Iterator[slice]:
    """Yield slices of non-null `texts` within both limits. An oversized text gets its own slice and is never split."""
    byte_offsets = np.concatenate(
        [[0], np.cumsum(pc.binary_length(texts).to_numpy(), dtype=np.int64)]
    )
    start = 0
    while start < len(texts):
        max_end = (
            int(
                np.searchsorted(
                    byte_offsets, byte_offsets[start] + max_bytes, side="right"
                )
            )
            - 1
        )
        end = min(max(max_end, start + 1), start + max_rows)
        yield slice(start, end)
        start = end


def decode_utf8(texts: Iterable[bytes]) -> list[str]:
    """Decode UTF-8, substituting the replacement character for invalid bytes."""
    return [text.decode(errors="replace") for text in texts]


def map_texts(
    df: DataFrame,
    kernel: Callable[[list[bytes]], Sequence[pa.Array]],
    kernel_ddl: str,
    keep: Sequence[str],
) -> DataFrame:
    """Apply `kernel` to the `text` column and return the `keep` columns followed by the kernel's output columns.

    The kernel receives UTF-8 bytes, with nulls passed as empty strings. `kernel_ddl` declares its output schema.
    Output columns replace any `keep` columns with the same name.
    """
    limit_arrow_batches(df.sparkSession)
    kernel_schema = StructType.fromDDL(kernel_ddl)
    passthrough_cols = [
        f"`{name.replace('`', '``')}`"
        for name in keep
        if name.lower() not in kernel_schema.names
    ]
    projected_df = df.select(*passthrough_cols, text_or_empty().cast("binary"))
    # Use positional names because Arrow functions do not support column names that need quoting.
    renamed_df = projected_df.toDF(
        *(f"_{index}" for index in range(len(passthrough_cols) + 1))
    )
    schema = StructType(renamed_df.schema.fields[:-1] + kernel_schema.fields)
    column_names = schema.names

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in slices(batch.columns[-1]):
                *columns, texts = batch[row_slice].columns
                yield pa.record_batch(
                    [*columns, *kernel(texts.to_pylist())], names=column_names
                )

    return renamed_df.mapInArrow(process_batches, schema).toDF(
        *projected_df.columns[:-1], *kernel_schema.names
    )


def as_matrix(list_array: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Convert an Arrow array of equal-length lists to a NumPy matrix with one row per list."""
    return pc.list_flatten(list_array).to_numpy().reshape(len(list_array), width)


def as_list_array(matrix: np.ndarray) -> pa.ListArray:
    """Convert a NumPy matrix to an Arrow array with one list per row."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())
