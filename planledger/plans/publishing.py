"""Jobs that publish results for downstream consumers.

Each job writes to a dedicated folder under `output` and overwrites only its own previous output.
"""

import logging
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from planledger.models.peer_groups import PeerGroups, cluster_products
from planledger.models.relativities import Relativities, fit_cost_relativities
from planledger.operators.cleaning import clean_fact
from planledger.operators.kpis import segment_totals, snapshot_grains
from planledger.operators.views import register_views
from planledger.reports import archive, bi, checks, dashboard, indicators
from planledger.runtime import checkpoint, map_concurrently
from planledger.schema import MISSING_TEXT
from planledger.sources.csv_export import write_fact_csv
from planledger.sources.jdbc import Database, copy_fact
from planledger.sources.json_datasets import write_archive, write_datasets
from planledger.sources.storage import list_children, claim_output_folder
from planledger.thresholds import Thresholds

log = logging.getLogger(__name__)


def export_csv(sheet: DataFrame, output: str) -> tuple[str, int]:
    """Clean the sheet and export it as CSV for a database load. Return the output folder and row count."""
    folder = claim_output_folder(sheet.sparkSession, output, "fact_csv")
    row_count = write_fact_csv(clean_fact(sheet, missing_text=MISSING_TEXT), folder)
    log.info("exported %d rows to %s", row_count, folder)
    return folder, row_count


def export_dashboard(
    sheet: DataFrame,
    source_name: str,
    output: str,
    thresholds: Thresholds = Thresholds(),
) -> str:
    """Build and publish all ten dashboard datasets from a single scan of the sheet. Return the output folder."""
    folder = claim_output_folder(sheet.sparkSession, output, "dashboard")
    grains = snapshot_grains(dashboard.dashboard_fact(sheet), zero_fill=True)
    write_datasets(dashboard.build_datasets(grains, source_name, thresholds), folder)
    log.info("published the dashboard to %s", folder)
    return folder


def archive_dashboard(
    sheet: DataFrame,
    source_name: str,
    output: str,
    thresholds: Thresholds = Thresholds(),
) -> str:
    """Publish a dashboard snapshot as of each month from a single scan of the sheet. Return the archive folder."""
    folder = claim_output_folder(sheet.sparkSession, output, "dashboard_archive")
    grains = snapshot_grains(dashboard.dashboard_fact(sheet), zero_fill=True)
    months = sorted(month for (month,) in grains.portfolio.select("ano_mes").collect())
    write_archive(
        archive.datasets_by_snapshot(grains, months, source_name, thresholds),
        months,
        folder,
    )
    log.info("archived %d dashboard snapshots in %s", len(months), folder)
    return folder


def publish_to_database(fact: DataFrame, database: Database, table: str) -> DataFrame:
    """Overwrite a database table with the fact table; return its earliest monthly loss ratios and row count."""
    _, row_count = copy_fact(fact, database, table)
    monthly_df = database.monthly_money(fact.sparkSession, table)
    return checkpoint(
        checks.first_months(monthly_df).withColumn(
            "total_linhas", F.lit(row_count).cast("bigint")
        )
    )


def refresh_charts(
    fact: DataFrame, output: str, thresholds: Thresholds = Thresholds()
) -> DataFrame:
    """Write and return all eight BI chart datasets, including empty ones, from a single scan of the fact table."""
    folder = claim_output_folder(fact.sparkSession, output, "charts")
    points = bi.chart_points(
        snapshot_grains(fact),
        rise_pct=thresholds.rise_pct,
        min_lives=thresholds.min_lives,
    )
    points.write.mode("overwrite").option(
        "partitionOverwriteMode", "static"
    ).partitionBy("chart").parquet(folder)
    for partition in {f"chart={chart_id}" for chart_id in bi.CHARTS} - set(
        list_children(fact.sparkSession, folder)
    ):
        points.drop("chart").limit(0).write.parquet(f"{folder}/{partition}")
    log.info("refreshed the charts in %s", folder)
    return (
        fact.sparkSession.read.schema(points.schema)
        .parquet(folder)
        .select(*points.columns)
    )


def _store_report(name: str, report_df: DataFrame, folder: str) -> DataFrame:
    """Write a report as Parquet and return a one-row summary of its row count and month coverage."""
    report_df.write.parquet(f"{folder}/{name}", mode="overwrite")
    stored_df = report_df.sparkSession.read.schema(report_df.schema).parquet(
        f"{folder}/{name}"
    )
    return stored_df.agg(
        F.count("*").alias("row_count"), F.collect_set("ano_mes").alias("labels")
    ).select(
        F.lit(name).alias("report"),
        "row_count",
        F.size("labels").cast("bigint").alias("months"),
        F.array_min("labels").alias("first_month"),
        F.array_max("labels").alias("last_month"),
    )


def store_reports(
    fact: DataFrame, output: str, thresholds: Thresholds = Thresholds()
) -> DataFrame:
    """Write the eight indicator reports to separate folders and return one summary row per report.

    Seven reports share the checkpointed segment totals. `product_loss_ratio` groups the fact table by period instead.
    """
    folder = claim_output_folder(fact.sparkSession, output, "reports")
    register_views(fact)
    segments = checkpoint(segment_totals(fact))
    reports = {
        "base_indicators": indicators.base_indicators(segments),
        "low_volume_segments": indicators.low_volume_segments(
            segments, min_lives=thresholds.min_lives
        ),
        "deficit_segments": indicators.deficit_segments(segments),
        "regional_performance": indicators.regional_performance(segments),
        "contract_comparison": indicators.contract_comparison(segments),
        "product_loss_ratio": indicators.product_loss_ratio(fact),
        "cost_increases": indicators.cost_increases(
            segments, rise_pct=thresholds.rise_pct
        ),
        "growth_with_high_loss": indicators.growth_with_high_loss(
            segments, loss_pct=thresholds.loss_pct
        ),
    }
    summaries = map_concurrently(
        fact.sparkSession,
        lambda name: _store_report(name, reports[name], folder),
        reports,
    )
    log.info("stored %d reports in %s", len(reports), folder)
    return reduce(DataFrame.unionByName, summaries)


def store_relativities(fact: DataFrame, output: str) -> Relativities:
    """Fit the cost relativities and write the product, region and contract factors."""
    model = fit_cost_relativities(fact)
    model.factors().write.parquet(
        claim_output_folder(fact.sparkSession, output, "cost_factors"), mode="overwrite"
    )
    return model


def store_peer_groups(fact: DataFrame, output: str) -> PeerGroups:
    """Cluster the products and write each peer group's size and mean profile."""
    groups = cluster_products(fact)
    groups.clusters.write.parquet(
        claim_output_folder(fact.sparkSession, output, "peer_groups"), mode="overwrite"
    )
    return groups
