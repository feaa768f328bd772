"""Process sheet lines submitted by branches after a load: new lines add fact rows and corrections replace them."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from planledger.operators.cleaning import drop_inactive_rows, standardize
from planledger.schema import FACT_COLUMNS


def _is_first_in_batch(line_ids: pa.Array) -> pa.Array:
    is_first = np.zeros(len(line_ids), bool)
    is_first[
        np.unique(line_ids.to_numpy(zero_copy_only=False), return_index=True)[1]
    ] = True
    return pa.array(is_first)


def deduplicate_lines(lines: DataFrame) -> DataFrame:
    """Deduplicate lines by `linha_id`.

    Streaming keeps one state key per line and uses no watermark, because duplicates can arrive months late. Unlike
    batch deduplication, it shuffles every duplicate, so each Arrow batch is first deduplicated on the map side.
    Only the line ids are passed to the Python UDF.
    """
    if lines.isStreaming:
        lines = lines.filter(
            F.arrow_udf(_is_first_in_batch, "boolean").asNondeterministic()("linha_id")
        )
    return lines.dropDuplicates(["linha_id"])


def extract_new_lines(lines: DataFrame, *extra_cols: str) -> DataFrame:
    """Return the active new lines, cleaned and deduplicated, with the fact columns and any `extra_cols`."""
    cleaned = drop_inactive_rows(standardize(lines.filter("fato_id IS NULL")))
    return deduplicate_lines(cleaned.select("linha_id", *FACT_COLUMNS, *extra_cols))


def extract_corrections(lines: DataFrame) -> DataFrame:
    """Return the cleaned corrections, each with its target row's `id`. Inactive corrections represent deletes."""
    cleaned = standardize(lines.filter("fato_id IS NOT NULL"))
    return cleaned.select(
        F.col("fato_id").alias("id"), "enviado_em", "linha_id", *FACT_COLUMNS
    )


def version() -> Column:
    """Return the sort key for corrections to the same id: submission time, then line id."""
    return F.struct("enviado_em", "linha_id")


def get_latest_corrections(valid_corrections: DataFrame) -> DataFrame:
    """Return the latest correction for each id. Map-side partial aggregation keeps hot ids from causing skew."""
    payload = F.struct(*(name for name in valid_corrections.columns if name != "id"))
    return (
        valid_corrections.groupBy("id")
        .agg(F.max_by(payload, version()).alias("winner"))
        .select("id", "winner.*")
    )
