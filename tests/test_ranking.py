from collections import Counter
from itertools import accumulate

import pytest
from pyspark.sql import functions as F

from planledger.operators.ranking import (
    assign_ids,
    assign_ids_by_month,
    with_position,
    with_running_total,
)
from planledger.runtime import session_settings
from planledger.sources.tables import read_sheet
from tests.compare import assert_same_rows, values


@pytest.fixture
def many_slices(spark):
    with session_settings(
        spark,
        {
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.shuffle.partitions": "13",
        },
    ):
        yield


@pytest.fixture
def rows_with_a_mass_of_copies(spark, awkward_dir):
    sheet_df = read_sheet(spark, awkward_dir)
    duplicates_df = (
        sheet_df.orderBy(*sheet_df.columns)
        .limit(1)
        .withColumn("copy", F.expr("explode(sequence(1, 700))"))
        .drop("copy")
    )
    return sheet_df.unionByName(duplicates_df)


def test_positions_and_running_totals_continue_across_partitions(spark, many_slices):
    sorted_df = (
        spark.range(1000)
        .selectExpr("id", "greatest(id * 37 % 100, 40) AS amount")
        .orderBy(F.desc("amount"), "id")
    )
    expected = values(sorted_df)
    running_totals = list(accumulate(amount for _, amount in expected))

    assert sorted(values(with_position(sorted_df))) == [
        (position, *row) for position, row in enumerate(expected, 1)
    ]
    assert sorted(values(with_running_total(sorted_df, "amount"))) == [
        (position, *row, running_totals[position - 1], running_totals[-1])
        for position, row in enumerate(expected, 1)
    ]


def test_assign_ids_is_consecutive_and_preserves_rows(rows_with_a_mass_of_copies):
    rows_with_ids = values(assign_ids(rows_with_a_mass_of_copies, after=100))
    assert sorted(row[0] for row in rows_with_ids) == list(range(101, 101 + 1260 + 700))
    assert_same_rows(
        [row[1:] for row in rows_with_ids], values(rows_with_a_mass_of_copies)
    )


def test_assign_ids_is_independent_of_row_order_partition_count_and_skew_threshold(
    spark, rows_with_a_mass_of_copies
):
    expected = values(assign_ids(rows_with_a_mass_of_copies))
    shuffled_df = rows_with_a_mass_of_copies.repartition(7, "custo")
    with session_settings(spark, {"spark.sql.shuffle.partitions": "50"}):
        assert_same_rows(values(assign_ids(shuffled_df)), expected)
    assert_same_rows(values(assign_ids(shuffled_df, crowded_rows=30)), expected)


def test_assign_ids_spreads_duplicate_rows_across_partitions(spark):
    result_df = assign_ids(
        spark.range(10_000).selectExpr("'same' AS text"), crowded_rows=100
    )
    assert (
        max(
            row_count
            for _, row_count in values(
                result_df.groupBy(F.spark_partition_id()).count()
            )
        )
        < 5_000
    )


def test_assign_ids_spreads_rows_differing_only_in_text_across_partitions(spark):
    result_df = assign_ids(
        spark.range(10_000).selectExpr("0 AS amount", "string(id) AS text"),
        crowded_rows=100,
    )
    ids, texts, partition_ids = zip(
        *sorted(values(result_df, "id", "text", F.spark_partition_id()))
    )
    assert ids == tuple(range(1, 10_001)) and list(texts) == sorted(
        map(str, range(10_000))
    )
    assert max(Counter(partition_ids).values()) < 5_000


def test_assign_ids_by_month_orders_by_month_and_balances_skewed_month(spark):
    period_expr = "if(id < 10, NULL, add_months(date'2024-01-01', int(if(id % 2 = 0, 5, id % 13)))) AS periodo"
    result_df = assign_ids_by_month(
        spark.range(39_000).selectExpr(period_expr, "id AS vidas")
    )
    ids, periods, partition_ids = zip(
        *sorted(values(result_df, "id", "periodo", F.spark_partition_id()))
    )
    assert ids == tuple(range(1, 39_001))
    assert periods[:10] == (None,) * 10 and list(periods[10:]) == sorted(periods[10:])
    assert (
        list(partition_ids) == sorted(partition_ids)
        and max(Counter(partition_ids).values()) < 11_000
    )
