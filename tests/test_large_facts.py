"""Test the optimizations that limit KPI cube memory usage and monthly close disk usage on large fact tables."""

import pytest
from pyspark.sql import functions as F

from planledger.operators import kpis
from planledger.operators.id_filter import mark_candidates
from planledger.plans import maintenance
from planledger.plans.monthly_close import close_month
from planledger.sources.id_journal import register
from planledger.sources.monthly_table import partition_by_month
from planledger.sources.warehouse import FACT_COLUMNS_DDL
from tests.builders import fact, sent_line, lines_df, row, sheet_df
from tests.compare import assert_same_rows, values


def test_cube_scales_partition_count_to_bound_partition_size(spark, monkeypatch):
    monkeypatch.setattr(kpis, "_CUBE_ROWS_PER_TASK", 100, raising=False)
    num_products = 400 * spark.sparkContext.defaultParallelism
    products_df = spark.range(num_products).selectExpr("string(id) AS produto")
    cube_df = kpis.kpi_cube(products_df.crossJoin(fact(spark, row()).drop("produto")))
    partition_sizes = dict(
        values(
            cube_df.select(F.spark_partition_id().alias("task")).groupBy("task").count()
        )
    )
    assert sum(partition_sizes.values()) == 4 * num_products + 4
    assert max(partition_sizes.values()) < 2 * 4 * 100


def test_close_computes_each_new_id_once(spark, warehouse, monkeypatch):
    assigned_count = spark.sparkContext.accumulator(0)
    original_assign = maintenance.assign_ids_by_month
    counting_udf = F.udf(lambda id: assigned_count.add(1) or id, "bigint")

    def assign_and_count(df, after):
        return original_assign(df, after=after).withColumn("id", counting_udf("id"))

    monkeypatch.setattr(maintenance, "assign_ids_by_month", assign_and_count)
    warehouse.fact.replace(partition_by_month(fact(spark, row())), FACT_COLUMNS_DDL)
    close_month(
        lines_df(spark, sent_line(1, row())),
        sheet_df(spark, *[row(periodo="2024-02")] * 2),
        warehouse,
    )
    assert assigned_count.value == 3


def test_register_preserves_stored_order_of_rows_without_journal_entries(
    spark, warehouse
):
    ids = list(range(200, 0, -1))
    warehouse.fact.replace(
        fact(spark, *(row(id=id) for id in ids)).coalesce(1), FACT_COLUMNS_DDL
    )
    close_month(
        lines_df(spark, sent_line(1, row(periodo="2024-02"))),
        sheet_df(spark, row(periodo="2024-03")),
        warehouse,
    )
    assert [
        entry.id
        for entry in register(warehouse.fact).collect()
        if entry.origin == "loaded"
    ] == ids


def test_register_lists_duplicate_null_and_removed_ids_once(spark, warehouse):
    rows = [row("TWICE", id=1), row("NO ID", id=None)] * 2
    warehouse.fact.replace(partition_by_month(fact(spark, *rows)), FACT_COLUMNS_DDL)
    close_month(
        lines_df(spark), sheet_df(spark, row("journalled", "2024-02")), warehouse
    )
    maintenance.reload_months(
        sheet_df(spark, row("unjournalled", "2024-02")), warehouse
    )
    assert_same_rows(
        values(register(warehouse.fact), "id", "origin", "state", "produto"),
        [
            (None, "loaded", "live", "NO ID"),
            (1, "loaded", "live", "TWICE"),
            (2, "extract", None, None),
            (3, "loaded", "live", "UNJOURNALLED"),
        ],
    )


@pytest.mark.parametrize(
    ("words", "also_marked"), [(2**20, set()), (1, {-64, -61, 0, 63})]
)
def test_bitmap_filter_has_no_false_negatives_at_any_size(spark, words, also_marked):
    lookup_ids = [-1, 3, 2**40]
    df = fact(spark, *(row(id=id) for id in (*range(-64, 64), 2**40, None)))
    marked_df = mark_candidates(
        df, fact(spark, *(row(id=id) for id in lookup_ids * 2)), words=words
    )
    assert marked_df.count() == df.count()
    assert {id for (id,) in values(marked_df.filter("candidate"), "id")} == {
        *lookup_ids,
        None,
        *also_marked,
    }


def test_merge_preserves_rows_that_are_bitmap_false_positives(
    spark, warehouse, monkeypatch
):
    monkeypatch.setattr(maintenance, "BROADCAST_LIMIT_BYTES", 0)
    monkeypatch.setattr(
        maintenance,
        "mark_candidates",
        lambda df, ids_df: mark_candidates(df, ids_df, words=1),
    )
    warehouse.fact.copy_from(
        fact(spark, row("A"), row("B"), row("C"), row("SHARING", id=65)),
        FACT_COLUMNS_DDL,
    )
    corrections = {1: row("fixed"), 2: row(receita=0, custo=0), 66: row()}
    sent_lines = [
        sent_line(id, corrected_row, replaces=id)
        for id, corrected_row in corrections.items()
    ]
    assert maintenance.merge_corrections(
        lines_df(spark, *sent_lines), warehouse, journal=True
    ) == (1, 1, 1)
    assert sorted(
        values(register(warehouse.fact), "id", "origin", "state", "produto")
    ) == [
        (1, "loaded", "live", "FIXED"),
        (2, "loaded", "deleted", "B"),
        (3, "loaded", "live", "C"),
        (65, "loaded", "live", "SHARING"),
        (66, "correction", "live", "ALFA"),
    ]
