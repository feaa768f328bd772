"""Split input CSV files into numbered records: (`arquivo`, `record_no`, `record`).

Spark's CSV reader repairs malformed quoting, doesn't number records, and reads each file in a single task in
multiline mode. Instead, this module splits small files with one regular expression. Large files are read
line by line in parallel blocks, and records with multiline quoted fields are then reassembled.

Headers are dropped, except that a header with an unclosed quote may have consumed data records and is emitted as
record 0. A hidden file, which Spark skips because of its name, is emitted as record 0 with null text.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from planledger.runtime import checkpoint, target_parallelism
from planledger.schema import FACT_COLUMNS, TEXT_LIMITS
from planledger.sources import files

EXTENSION = "csv"

# All quantifiers are possessive, so matching takes linear time and needs no backtracking stack. A quote only
# opens a quoted field at the start of the field, so a stray quote invalidates only its own record.
OPEN_QUOTED_PATTERN = r'"[^"]*+(?:""[^"]*+)*+'
_ANY_FIELD_PATTERN = rf'(?:{OPEN_QUOTED_PATTERN}"?+)?+[^,\n]*+'
_RECORD_PATTERN = rf"(?!\z){_ANY_FIELD_PATTERN}(?:,{_ANY_FIELD_PATTERN})*+\n?+"
_ENDS_IN_QUOTES_PATTERN = rf"\A(?:{_ANY_FIELD_PATTERN},)*+{OPEN_QUOTED_PATTERN}\z"

_MAX_WHOLE_FILE_BYTES = 64 * 2**20


def read_records(
    spark: SparkSession, location: str, *, whole_file_bytes: int = _MAX_WHOLE_FILE_BYTES
) -> DataFrame:
    """Read the data records of each CSV file in a directory or archive table, numbered from 1."""
    small_files_df = split_files(
        files.read_files(
            spark, location, EXTENSION, "string", max_bytes=whole_file_bytes
        )
    )
    if files.is_archive(location):
        # An archived file is a single value regardless of size. Splitting is cheap; repartition to parallelize parsing.
        return small_files_df.repartition(
            target_parallelism(spark), "arquivo", "record_no"
        )
    small_files_df = small_files_df.unionByName(
        files.list_hidden_files(spark, location, EXTENSION).withColumn(
            "record_no", F.lit(0)
        ),
        allowMissingColumns=True,
    )
    text_df = spark.read.text(
        location, lineSep="\n", pathGlobFilter=files.extension_glob(EXTENSION)
    )
    lines_df = text_df.filter(F.col("_metadata.file_size") > whole_file_bytes).select(
        files.file_name(),
        F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("serial"),
        F.col("value").alias("line"),
    )
    return (
        small_files_df
        if lines_df.isEmpty()
        else small_files_df.unionByName(_join_lines(_assign_record_numbers(lines_df)))
    )


def split_files(files_df: DataFrame) -> DataFrame:
    """Split whole files, given as `arquivo` and `conteudo` columns, into numbered records."""
    records = F.posexplode(
        F.regexp_extract_all("conteudo", F.lit(_RECORD_PATTERN), 0)
    ).alias("number", "record")
    numbered_df = files_df.select("arquivo", records).selectExpr(
        "arquivo", "bigint(number) AS record_no", "record"
    )
    return numbered_df.filter(
        (F.col("record_no") > 0)
        | F.substring_index("record", "\n", 1).rlike(_ENDS_IN_QUOTES_PATTERN)
    )


def _propagate_quote_state(segments_df: DataFrame, window: WindowSpec) -> DataFrame:
    """Make `open_if_closed` and `open_if_open` cumulative over all text segments up to the current one.

    The flags indicate whether a segment ends inside a quoted field, for each possible starting state. A segment
    preserves, toggles or resets that state, so the result is the last reset value combined with any later toggles.
    """
    parity_df = segments_df.withColumn(
        "flipped",
        F.expr("count_if(open_if_closed AND NOT open_if_open)").over(window) % 2 == 1,
    )
    last_reset_state = F.last(
        F.expr("if(open_if_closed = open_if_open, open_if_open != flipped, NULL)"), True
    ).over(window)
    return parity_df.withColumns(
        {
            "open_if_closed": F.coalesce(last_reset_state, F.lit(False))
            != F.col("flipped"),
            "open_if_open": F.coalesce(last_reset_state, F.lit(True))
            != F.col("flipped"),
        }
    )


def _exclusive_running_sum(value: Column, window: WindowSpec) -> Column:
    return F.sum(value).over(window) - value


def _assign_record_numbers(lines_df: DataFrame) -> DataFrame:
    """Assign each line a `record_no` and flag complete records (`whole`) and continuation lines (`continues`).

    Each block is evaluated for both possible starting quote states. A summary row per block then determines the
    actual starting state and the number of records in the preceding blocks.
    """
    block_window = Window.partitionBy("arquivo", "block").orderBy("serial")
    file_window = Window.partitionBy("arquivo").orderBy("block")
    flagged_df = lines_df.withColumns(
        {
            "open_if_closed": F.col("line").rlike(_ENDS_IN_QUOTES_PATTERN),
            "open_if_open": F.concat(F.lit('"'), "line").rlike(_ENDS_IN_QUOTES_PATTERN),
        }
    )
    line_states_df = checkpoint(_propagate_quote_state(flagged_df, block_window))
    blocks_df = line_states_df.groupBy("arquivo", "block").agg(
        *(
            F.expr(f"max_by(open_if_{state}, serial) AS open_if_{state}")
            for state in ("closed", "open")
        ),
        *(
            F.expr(f"count_if(NOT open_if_{state}) AS ends_if_{state}")
            for state in ("closed", "open")
        ),
    )
    block_states_df = _propagate_quote_state(blocks_df, file_window).withColumn(
        "starts_open", F.lag("open_if_closed", default=False).over(file_window)
    )
    record_count = F.expr("if(starts_open, ends_if_open, ends_if_closed)")
    offsets_df = block_states_df.select(
        "arquivo",
        "block",
        "starts_open",
        _exclusive_running_sum(record_count, file_window).alias("offset"),
    )

    is_open = F.expr("if(starts_open, open_if_open, open_if_closed)")
    resolved_df = line_states_df.join(offsets_df, ["arquivo", "block"]).withColumn(
        "open", is_open
    )
    numbered_df = resolved_df.withColumns(
        {
            "record_no": F.col("offset")
            + _exclusive_running_sum(F.expr("int(NOT open)"), block_window),
            "continues": F.coalesce(F.lag("open").over(block_window), "starts_open"),
        }
    )
    return numbered_df.withColumn("whole", F.expr("NOT (open OR continues)"))


def _prune_redundant_lines(
    fragments_df: DataFrame, *partition_columns: str
) -> DataFrame:
    """Drop lines that can't affect a record's validation error. Valid records are left intact.

    A field with more line breaks than the sum of all text limits is too long regardless of what follows. Each line
    not entirely inside a field starts a new field or ends the record, so too many such lines mean too many fields.
    """
    window = Window.partitionBy(*partition_columns).orderBy("block", "serial")
    is_inside_field = F.col("continues") & F.concat(F.lit('"'), "line").rlike(
        rf"\A{OPEN_QUOTED_PATTERN}\z"
    )
    counted_df = fragments_df.withColumn(
        "edges", F.count_if(~is_inside_field).over(window)
    )
    field_line_no = F.row_number().over(
        Window.partitionBy(*partition_columns, "edges").orderBy("block", "serial")
    )
    is_relevant = (F.col("edges") <= len(FACT_COLUMNS) + 1) & (
        F.col("place") <= sum(TEXT_LIMITS.values()) + 1
    )
    return (
        counted_df.withColumn("place", field_line_no)
        .filter(is_relevant)
        .select(fragments_df.columns)
    )


def _join_lines(numbered_df: DataFrame) -> DataFrame:
    keys = ["arquivo", "record_no"]
    fragments_df = numbered_df.filter("NOT whole").select(
        *keys, "block", "serial", "continues", "line"
    )
    # Prune within each block first to avoid skew when an unclosed quote extends to the end of a huge file.
    pruned_df = _prune_redundant_lines(
        _prune_redundant_lines(fragments_df, *keys, "block"), *keys
    )
    sorted_lines = F.sort_array(F.collect_list(F.struct("block", "serial", "line")))
    multiline_df = pruned_df.groupBy(keys).agg(
        F.array_join(sorted_lines["line"], "\n").alias("record")
    )
    return (
        numbered_df.filter("whole AND record_no > 0")
        .select(*keys, F.col("line").alias("record"))
        .unionByName(multiline_df)
    )
