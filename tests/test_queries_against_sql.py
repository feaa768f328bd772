"""Test every query that has a SQL equivalent against DuckDB, on realistic, edge-case, extreme and empty tables."""

from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

from planledger.queries import (
    analysis_sql,
    cleaning_sql,
    dashboard_sql,
    jobs_sql,
    reports_sql,
    streams_sql,
)
from planledger.queries.catalog import QUERIES
from planledger.sources.jdbc import TRIAL_URL_SETTING
from tests.compare import assert_matches_sql

SQL_STATEMENTS = {
    name.lower(): statement
    for module in (
        cleaning_sql,
        reports_sql,
        dashboard_sql,
        analysis_sql,
        jobs_sql,
        streams_sql,
    )
    for name, statement in vars(module).items()
    if name.isupper() and not name.startswith("_")
}

# The column names and types that downstream consumers of each query rely on.
EXPECTED_SCHEMAS = dict(
    line.split(": ")
    for line in Path(__file__).with_name("result_schemas.txt").read_text().splitlines()
)

# Sort keys for the reports that guarantee row order.
SORT_COLUMNS = {
    "base_indicators": ("ano_mes", "sinistralidade_pct"),
    "low_volume_segments": ("total_vidas", "sinistralidade_pct"),
    "deficit_segments": ("sinistralidade_pct",),
    "regional_performance": ("ano_mes", "sinistralidade_pct"),
    "contract_comparison": ("ano_mes", "tipo"),
    "product_loss_ratio": ("ano_mes", "sinistralidade_pct"),
    "product_loss_ratio_rounded": ("ano_mes", "produto"),
    "cost_increases": ("variacao_pct",),
    "growth_with_high_loss": ("sinistralidade_pct",),
    "bi_monthly_evolution": ("competencia",),
    "bi_top_products": ("position",),
    "bi_regional_latest": ("position",),
    "check_first_months": ("ano_mes",),
    "dash_cards": ("position",),
    "dash_monthly": ("ano_mes",),
    "dash_product_latest": ("produto",),
    "dash_region_latest": ("regiao",),
    "dash_contract_latest": ("tipo",),
    "dash_deficit_products": ("produto",),
    "dash_top_products": ("position",),
}


def assert_expected_schema(name: str, result_df):
    assert ", ".join(map(" ".join, result_df.dtypes)) == EXPECTED_SCHEMAS[name]
    return result_df


def compare(spark, name: str, tables: str, folder: str) -> None:
    session = spark.newSession()
    session.conf.set(TRIAL_URL_SETTING, f"jdbc:derby:memory:{tables};create=true")
    result_df = assert_expected_schema(name, QUERIES[name](session, folder))
    assert_matches_sql(
        result_df, folder, SQL_STATEMENTS[name], SORT_COLUMNS.get(name, ())
    )


@pytest.fixture(scope="module")
def comparisons(spark, request):
    """Submit all selected comparisons to a thread pool, since running them serially leaves most cores idle."""
    selected = [
        item.callspec.params
        for item in request.session.items
        if item.function is test_query_matches_sql
    ]
    cases = [(params["name"], params["tables"]) for params in selected]
    pool = ThreadPoolExecutor(4)
    yield {
        case: pool.submit(compare, spark, *case, request.getfixturevalue(case[1]))
        for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(
    "tables", ["data_dir", "awkward_dir", "extreme_dir", "empty_dir"]
)
@pytest.mark.parametrize("name", SQL_STATEMENTS)
def test_query_matches_sql(comparisons, name, tables):
    comparisons[name, tables].result()


@pytest.mark.parametrize("name", sorted(QUERIES.keys() - SQL_STATEMENTS.keys()))
def test_query_without_sql_returns_no_rows_for_empty_tables(spark, empty_dir, name):
    assert assert_expected_schema(name, QUERIES[name](spark, empty_dir)).collect() == []
