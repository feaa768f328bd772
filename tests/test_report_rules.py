"""Tests for report business rules, using a portfolio small enough to verify by hand."""

import json
from decimal import Decimal
from pathlib import Path

import pytest

from planledger.operators import kpis, views
from planledger.operators.cleaning import clean_fact
from planledger.operators.periods import latest_period
from planledger.plans import publishing
from planledger.queries import dashboard_sql, jobs
from planledger.reports import bi, checks, dashboard, indicators
from planledger.sources.monthly_table import partition_by_month
from planledger.sources.tables import read_fact
from tests.builders import fact, row, sheet_df
from tests.compare import assert_same_rows, run_sql, values

PORTFOLIO_ROWS = [
    row(" alfa", "2024-01", 30, 3000, 1500, usuarios=6),
    row("ALFA", "2024-01-15", 10, 1000, 2500, usuarios=4, tipo="Individual"),
    row("alfa", "2024-02", 50, 6000, 5500, usuarios=10),
    row("alfa", "2024-03", 30, 3000, 3960, usuarios=9),
    row("beta", "2024-01", 20, 2000, 1000, usuarios=2),
    row("beta", "2024-02", 25, 0, 0, usuarios=0),
    row("beta", "2024-03", 29, 2900, 2610, usuarios=5),
    row("gama", "2024-02", 0, 500, 100, usuarios=0),
    row("gama", "2024-03", 40, 1000, 950, usuarios=8),
    row("delta", "2024-03", 35, 0, 700, usuarios=3),
    row("épsilon", "2024-03", 5, 0, None, usuarios=0, regiao=None),
    row("zeta", "2024-03", 8, 800, None, usuarios=1),
    row("eta", "2024-03", 12, -200, 100, usuarios=1),
    row("eta", "2024-03", 12, -200, 100, usuarios=1),
]

DATASET_SQL = {
    "meta": dashboard_sql.DASH_META,
    "cards": dashboard_sql.DASH_CARDS,
    "monthly": dashboard_sql.DASH_MONTHLY,
    "productLatest": dashboard_sql.DASH_PRODUCT_LATEST,
    "regionLatest": dashboard_sql.DASH_REGION_LATEST,
    "typeLatest": dashboard_sql.DASH_CONTRACT_LATEST,
    "deficitProducts": dashboard_sql.DASH_DEFICIT_PRODUCTS,
    "lowLives": dashboard_sql.DASH_LOW_LIVES,
    "costAlerts": dashboard_sql.DASH_COST_ALERTS,
    "growthAlerts": dashboard_sql.DASH_GROWTH_ALERTS,
}


@pytest.fixture(scope="module")
def typed(spark):
    return sheet_df(spark, *PORTFOLIO_ROWS)


@pytest.fixture(scope="module")
def cleaned(typed):
    return clean_fact(typed)


@pytest.fixture(scope="module")
def products(typed):
    return dashboard.sheet_totals(typed, "produto")


def test_loss_ratio_is_ratio_of_sums(cleaned):
    january_df = indicators.product_loss_ratio(cleaned).filter("ano_mes = '2024-01'")
    assert values(january_df, "produto", "sinistralidade_pct") == [
        ("ALFA", 100.0),
        ("BETA", 50.0),
    ]
    assert values(checks.first_months(cleaned), "sinistralidade_pct") == [
        (83.33,),
        (86.15,),
        (115.34,),
    ]


def test_deficits_are_evaluated_at_report_grain(cleaned, products):
    deficits_df = indicators.deficit_segments(kpis.segment_totals(cleaned))
    assert values(deficits_df, "produto", "ano_mes", "sinistralidade_pct") == [
        ("ALFA", "2024-01", 250.0),
        ("ALFA", "2024-03", 132.0),
    ]
    assert values(dashboard.deficit_products(latest_period(products)), "produto") == [
        ("ALFA",)
    ]


def test_deficit_is_reported_when_loss_ratio_rounds_to_break_even(spark):
    segments_df = kpis.segment_totals(
        fact(
            spark,
            row("OVER", receita=10000, custo=10004),
            row("EVEN", receita=100.10, custo=100.10),
        )
    )
    assert values(
        indicators.deficit_segments(segments_df), "produto", "sinistralidade_pct"
    ) == [("OVER", 100.0)]


def test_cost_increases_skip_gaps_and_exclude_exactly_ten_percent(cleaned, products):
    increases_df = indicators.cost_increases(cleaned)
    assert values(increases_df, "produto", "ano_mes", "variacao_pct") == [
        ("BETA", "2024-03", 80.0),
        ("ALFA", "2024-03", 20.0),
    ]
    assert values(dashboard.cost_alerts(products), "produto", "total_vidas") == [
        ("ALFA", 30)
    ]
    assert dashboard.cost_alerts(products, rise_pct=9.5, min_lives=29).count() == 3


def test_growth_from_zero_lives_is_reported_for_segments_but_not_on_dashboard(
    cleaned, products
):
    columns = ("produto", "vidas_anterior", "crescimento_vidas_pct")
    assert values(
        indicators.growth_with_high_loss(kpis.segment_totals(cleaned)), *columns
    ) == [
        ("GAMA", 0, None),
        ("ALFA", 10, 400.0),
    ]
    assert values(dashboard.growth_alerts(products), *columns) == [("ALFA", 40, 25.0)]


def test_undefined_values_are_null_unless_zero_filled(cleaned):
    def compute_ratios(zero_fill: bool) -> list[tuple]:
        kpis_df = kpis.aggregate_kpis(
            cleaned.filter("produto IN ('DELTA', 'ZETA')"),
            ["produto"],
            zero_fill=zero_fill,
        )
        return values(
            kpis_df.orderBy("produto"), "sinistralidade_pct", "margem_operacional_pct"
        )

    assert compute_ratios(zero_fill=False) == [(None, None), (None, None)]
    assert compute_ratios(zero_fill=True) == [(0.0, 0.0), (0.0, 100.0)]


def test_bi_ranking_sorts_null_ratios_first_and_breaks_ties_by_name(spark, cleaned):
    assert values(bi.top_products(cleaned), "produto", "sinistralidade_pct") == [
        ("DELTA", None),
        ("ALFA", 132.0),
        ("GAMA", 95.0),
    ]
    tied_df = fact(spark, *(row(name) for name in "MLKJIHGFEDCBA"))
    assert [name for (name,) in values(bi.top_products(tied_df), "produto")] == list(
        "ABCDEFGHIJKL"
    )


def test_dashboard_low_lives_products_and_kpi_cards(typed, products):
    assert values(
        dashboard.low_lives(latest_period(products)), "produto", "total_vidas"
    ) == [
        ("ÉPSILON", 5),
        ("ZETA", 8),
        ("ETA", 24),
        ("BETA", 29),
    ]
    card_values = [
        value
        for (value,) in values(dashboard.cards(dashboard.sheet_totals(typed)), "value")
    ]
    assert card_values == [
        "171",
        "R$ 7.300,00",
        "R$ 8.420,00",
        "115,3%",
        "-15,3%",
        "0.164",
    ]


def test_catalog_views_match_dataframe_views(spark, awkward_dir, warehouse):
    fact_df = read_fact(spark, awkward_dir)
    warehouse.fact.replace(partition_by_month(fact_df))
    warehouse.define_views()
    for view in views.VIEWS:
        catalog_df = spark.table(f"{warehouse.database}.{view.name}")
        assert catalog_df.dtypes == view.of(fact_df).dtypes
        assert_same_rows(values(catalog_df), values(view.of(fact_df)))


@pytest.mark.parametrize("tables", ["data_dir", "awkward_dir"])
def test_dashboard_export_contains_every_dataset_in_order(spark, request, tables):
    input_dir = request.getfixturevalue(tables)
    expected = []
    for dataset, sql in DATASET_SQL.items():
        columns, records = run_sql(input_dir, sql)
        for position, record in enumerate(records, start=1):
            for field, value in zip(columns, record):
                normalized = json.dumps(value) if isinstance(value, bool) else value
                value_pair = (
                    (float(normalized), None)
                    if isinstance(normalized, int | float | Decimal)
                    else (None, normalized)
                )
                expected += (
                    []
                    if field == "position"
                    else [(dataset, position, field, *value_pair)]
                )
    assert_same_rows(values(jobs.export_dashboard_json(spark, input_dir)), expected)


def test_snapshot_preserves_accents_and_nulls_and_fully_overwrites_previous_export(
    spark, typed, tmp_path
):
    publishing.export_dashboard(typed, "first", str(tmp_path))
    zero_baseline_df = sheet_df(
        spark, row("ação", "2024-01", 40, 100, 0), row("ação", "2024-02", 50, 100, 95)
    )
    snapshot_dir = Path(
        publishing.export_dashboard(zero_baseline_df, "second", str(tmp_path))
    )

    (alert_json,) = (
        path.read_text(encoding="utf-8")
        for path in snapshot_dir.glob("dataset=growthAlerts/part-*")
    )
    assert '"produto":"AÇÃO"' in alert_json
    assert json.loads(alert_json)["variacao_custo_pct"] is None
    assert spark.read.json(str(snapshot_dir / "dataset=lowLives")).collect() == []
