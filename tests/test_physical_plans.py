"""Test the physical plan properties that determine whether queries scale to a large cluster."""

import re

import pytest

from planledger.operators.periods import latest_period, trailing_months
from planledger.operators.ranking import assign_ids
from planledger.queries.catalog import QUERIES
from planledger.reports import bi
from planledger.runtime import (
    BROADCAST_LIMIT_BYTES,
    broadcast_if_small,
    session_settings,
)
from planledger.sources.monthly_table import cluster_for_lookups
from planledger.sources.tables import read_fact, read_sheet

REPORT_QUERY_NAMES = [
    name
    for name, query in QUERIES.items()
    if query.__module__.endswith(("cleaning", "reports", "dashboard", "analysis"))
]


@pytest.fixture
def plan_of(spark, capsys):
    def capture_plan(df) -> str:
        with session_settings(spark, {"spark.sql.maxMetadataStringLength": "10000"}):
            df.explain()
        return capsys.readouterr().out

    return capture_plan


def count_shuffles(plan: str) -> int:
    return len(re.findall(r"- Exchange ", plan))


@pytest.mark.parametrize("name", REPORT_QUERY_NAMES)
def test_reports_avoid_python_udfs_and_cartesian_joins(
    spark, awkward_dir, plan_of, name
):
    assert not re.search(
        "Python|InPandas|InArrow|Cartesian|NestedLoop",
        plan_of(QUERIES[name](spark, awkward_dir)),
    )


@pytest.mark.parametrize(
    ("name", "expected"),
    [
        ("row_kpis", 0),
        ("view_indicators", 1),
        ("reload_differences", 1),
        ("cost_trend", 2),
        ("growth_sources_by_region", 2),
    ],
)
def test_shuffle_counts(spark, awkward_dir, plan_of, name, expected):
    assert count_shuffles(plan_of(QUERIES[name](spark, awkward_dir))) == expected


def test_assign_ids_uses_one_shuffle(spark, awkward_dir, plan_of):
    assert count_shuffles(plan_of(assign_ids(read_sheet(spark, awkward_dir)))) == 1


@pytest.mark.parametrize(
    ("name", "columns"),
    [
        ("product_loss_ratio", {"periodo", "produto", "receita", "custo"}),
        ("cost_increases", {"ano_mes", "produto", "vidas", "custo"}),
        ("lives_trend", {"periodo", "produto", "vidas", "receita", "custo"}),
    ],
)
def test_scans_prune_unused_columns(spark, awkward_dir, plan_of, name, columns):
    (schema,) = re.findall(
        r"ReadSchema: struct<(.*)>", plan_of(QUERIES[name](spark, awkward_dir))
    )
    assert set(re.findall(r"(\w+):", schema)) == columns


@pytest.mark.parametrize(
    "name",
    ["bi_top_products", "check_top_segments", "dash_cost_alerts", "dash_top_products"],
)
def test_top_n_queries_avoid_global_sort(spark, awkward_dir, plan_of, name):
    plan = plan_of(QUERIES[name](spark, awkward_dir))
    assert "TakeOrderedAndProject" in plan and "rangepartitioning" not in plan


def test_lookups_use_partition_pruning_and_predicate_pushdown(
    spark, awkward_dir, warehouse, plan_of
):
    warehouse.fact.replace(cluster_for_lookups(read_fact(spark, awkward_dir)))
    plan = plan_of(
        warehouse.fact.look_up(
            {"month": "ano_mes = '2025-02'", "region": "regiao = 'SUL'"}
        )
    )
    assert re.search(r"PartitionFilters: \[[^]]*ano_mes#\d+ = 2025-02", plan)
    assert "EqualTo(regiao,SUL)" in plan
    assert re.search(
        r"PartitionFilters: \[[^]]*ano_mes#\d+ = Subquery",
        plan_of(bi.top_products(warehouse.fact.read())),
    )


def test_trailing_months_prunes_month_partitions(
    spark, awkward_dir, warehouse, plan_of
):
    warehouse.replace_fact(read_fact(spark, awkward_dir))
    plan = plan_of(trailing_months(warehouse.fact.read()))
    assert re.search(r"PartitionFilters: \[[^]]*ano_mes#\d+ >= \w*Subquery", plan)


def test_latest_period_with_explicit_month_avoids_subquery(spark, awkward_dir, plan_of):
    plan = plan_of(latest_period(read_fact(spark, awkward_dir), "2025-02"))
    assert "EqualTo(ano_mes,2025-02)" in plan and "Subquery" not in plan


def test_broadcast_join_is_used_only_within_size_limit(spark, plan_of):
    large_df = spark.range(10**9)
    assert "Broadcast" in plan_of(
        large_df.join(
            broadcast_if_small(spark.range(10**8), BROADCAST_LIMIT_BYTES), "id"
        )
    )
    assert "Broadcast" not in plan_of(
        large_df.join(
            broadcast_if_small(spark.range(10**8), BROADCAST_LIMIT_BYTES + 1), "id"
        )
    )
