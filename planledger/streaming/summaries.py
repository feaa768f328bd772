"""Streaming summaries and alerts, updated incrementally. Each job stores its table under `summary`."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from planledger.functions.indicators import TOTAL
from planledger.functions.months import month_label, month_number
from planledger.functions.text import normalized
from planledger.operators.cleaning import is_inactive
from planledger.operators.constraints import valid_rows
from planledger.operators.kpis import MAIN_TOTALS, monthly_totals, sum_measures
from planledger.operators.sent_lines import (
    extract_corrections,
    get_latest_corrections,
    extract_new_lines,
    deduplicate_lines,
    version,
)
from planledger.operators.views import REGIONAL_VIEW
from planledger.reports.trends import cost_spikes
from planledger.runtime import checkpoint, empty_dataframe
from planledger.streaming.lookup import IdLookup, id_bucket
from planledger.streaming.runner import RunningJob, start
from planledger.streaming.sinks import (
    BEFORE_FIRST_BATCH,
    BucketedTable,
    SummaryTable,
    resolve_bucket_count,
)

# A line is late if it is sent at least this many calendar months after its period.
LATE_MONTHS = 2

_SUMMED_MEASURES = ("vidas", "receita", "custo")


def _start_summary_stream(
    aggregate_df: DataFrame, folder: str, every: str | None
) -> RunningJob:
    """Write a streaming aggregate in complete mode. The group count must stay small regardless of input volume."""
    summary = SummaryTable(aggregate_df.sparkSession, folder, aggregate_df.schema)
    return RunningJob(
        start(aggregate_df, summary.publish, folder, every, "complete"), summary.read
    )


def regional_kpis(
    lines: DataFrame, folder: str, *, every: str | None = None
) -> RunningJob:
    """Start a job that maintains the regional view over valid new lines."""
    return _start_summary_stream(
        REGIONAL_VIEW.of(valid_rows(extract_new_lines(lines))), folder, every
    )


def arrival_monitor(
    lines: DataFrame, folder: str, *, every: str | None = None
) -> RunningJob:
    """Start a job that counts distinct, redelivered, correction, undated and late lines per day and state."""
    deliveries = lines.select(
        "linha_id",
        F.to_date("enviado_em").alias("sent_on"),
        normalized("uf").alias("uf"),
        F.isnotnull("fato_id").alias("corrections"),
        F.isnull("periodo").alias("undated"),
        (month_number("enviado_em") - month_number("periodo") >= LATE_MONTHS).alias(
            "late"
        ),
    )
    deduplicated = deduplicate_lines(deliveries).withColumn("is_line", F.lit(True))
    counts = (
        deduplicated.unionByName(deliveries.withColumn("is_line", F.lit(False)))
        .groupBy("sent_on", "uf")
        .agg(
            F.expr("count_if(is_line) AS lines"),
            F.expr("count_if(NOT is_line) - count_if(is_line) AS redelivered"),
            *(
                F.expr(f"count_if(is_line AND {flag}) AS {flag}")
                for flag in ("corrections", "undated", "late")
            ),
        )
    )
    return _start_summary_stream(counts, folder, every)


def cost_alerts(
    lines: DataFrame, fact: DataFrame, folder: str, *, every: str | None = None
) -> RunningJob:
    """Start a job that raises, updates and retracts cost-per-life alerts over `fact` and the new lines.

    The fact table is aggregated once, when the job first starts. Totals and alerts are bucketed by product, and each
    micro-batch reads and rewrites only the buckets for its products.
    """

    def aggregate_by_product(df: DataFrame) -> DataFrame:
        projected = df.select(
            month_label("periodo").alias("ano_mes"), "produto", "vidas", "custo"
        )
        return monthly_totals(projected, "produto")

    spark = lines.sparkSession
    initial_totals = aggregate_by_product(fact)
    bucket_expr = F.pmod(
        F.xxhash64("produto"),
        F.lit(resolve_bucket_count(spark, folder, initial_totals.count)),
    )
    totals = BucketedTable(spark, folder, bucket_expr, "totals")
    alerts = BucketedTable(spark, folder, bucket_expr)
    if not alerts.exists():
        totals.publish(initial_totals, BEFORE_FIRST_BATCH)
        alerts.publish(cost_spikes(totals.read()), BEFORE_FIRST_BATCH)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_totals = checkpoint(aggregate_by_product(batch_df))
        buckets = totals.parts_of(batch_totals)
        totals.publish(
            monthly_totals(totals.read(buckets).unionByName(batch_totals), "produto"),
            batch_id,
            buckets,
        )
        alerts.publish(cost_spikes(totals.read(buckets)), batch_id, buckets)

    return RunningJob(
        start(valid_rows(extract_new_lines(lines)), process_batch, folder, every),
        alerts.read,
    )


def _contract_summary(entries: DataFrame) -> DataFrame:
    """Sum signed entries by month and contract type, dropping groups whose rows have all been retracted."""
    totals = sum_measures(
        entries,
        ["ano_mes", "tipo"],
        F.sum("total_linhas").alias("total_linhas"),
        zero_fill=True,
    )
    return totals.filter("total_linhas > 0").withColumn(
        "sinistralidade_pct", TOTAL.loss_ratio.value()
    )


def _weighted_entries(df: DataFrame) -> DataFrame:
    """Return each row's contribution to the summary, multiplied by `weight`."""
    amounts = (
        f"weight * {name} AS {total}"
        for name, total in zip(_SUMMED_MEASURES, MAIN_TOTALS)
    )
    return df.selectExpr("ano_mes", "tipo", "weight AS total_linhas", *amounts)


def _correction_deltas(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    """Return entries that retract the latest `existing` version of each id and add its latest version overall."""
    versions = existing.withColumn("is_known", F.lit(True)).unionByName(
        incoming, allowMissingColumns=True
    )
    row = F.struct("ano_mes", "tipo", *_SUMMED_MEASURES, "weight")
    latest_versions = versions.groupBy("id").agg(
        F.max_by(row, F.when(F.col("is_known"), version())).alias("before"),
        F.max_by(row, version()).alias("now"),
    )
    retraction = F.col("before").withField("weight", -F.col("before.weight"))
    return _weighted_entries(
        latest_versions.select(F.inline(F.array(retraction, "now"))).filter(
            "weight <> 0"
        )
    )


def corrected_totals(
    lines: DataFrame, fact: DataFrame, folder: str, *, every: str | None = None
) -> RunningJob:
    """Start a job that maintains the contract-type summary of `fact` as corrections arrive in any order.

    A fact row counts as the oldest version of its id. The fact table is aggregated once, when the job first starts.
    Fact rows and the latest corrections are bucketed by id, and each micro-batch reads and rewrites only the buckets
    for its ids. `fact` must not change while the job is in use.
    """
    spark = lines.sparkSession
    corrections = valid_rows(extract_corrections(lines))
    columns = ("id", month_label("periodo").alias("ano_mes"), "tipo", *_SUMMED_MEASURES)
    originals = fact.select(*columns, F.expr("1L AS weight"))
    updates = corrections.select(
        *columns,
        (~is_inactive()).cast("long").alias("weight"),
        "enviado_em",
        "linha_id",
    )
    initial_summary = _contract_summary(_weighted_entries(originals))
    num_buckets = resolve_bucket_count(spark, folder, fact.count)
    fact_lookup = IdLookup(originals, folder, "fact_by_id", num_buckets)
    corrections_table = BucketedTable(
        spark, folder, id_bucket(num_buckets), "corrections"
    )
    summary = SummaryTable(spark, folder, initial_summary.schema)
    if not summary.exists():
        corrections_table.publish(
            empty_dataframe(spark, updates.schema), BEFORE_FIRST_BATCH
        )
        summary.publish(initial_summary, BEFORE_FIRST_BATCH)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        incoming = checkpoint(get_latest_corrections(batch_df))
        ids = incoming.select("id")
        previous = corrections_table.read(corrections_table.parts_of(incoming))
        existing = previous.join(ids, "id", "left_semi").unionByName(
            fact_lookup.find(ids), allowMissingColumns=True
        )
        entries = (
            summary.read()
            .drop("sinistralidade_pct")
            .unionByName(_correction_deltas(existing, incoming))
        )
        # Publish the summary first: once the corrections are stored, a replay cannot retract the versions they replaced.
        summary.publish(_contract_summary(entries), batch_id)
        corrections_table.publish(
            get_latest_corrections(previous.unionByName(incoming)), batch_id
        )

    return RunningJob(start(updates, process_batch, folder, every), summary.read)
