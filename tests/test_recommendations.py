import pytest
from pyspark.sql import functions as F

from planledger.analysis.actions import portfolio_action_plan, sales_priorities
from planledger.analysis.growth import (
    growth_sources_by_region,
    high_cost_events,
    new_lives_risk_profile,
)
from planledger.sources.tables import read_fact
from tests.builders import fact, row
from tests.compare import assert_same_rows, run_sql, values


def test_action_depends_on_cause_of_high_loss_ratio(spark):
    # Values are (lives, revenue, cost, procedures). The first product is large enough to dominate the peer rates.
    products = {
        "maintain": (100_000, 12_500_000, 10_000_000, 100_000),
        "expand": (100, 20_000, 10_000, 100),
        "reprice": (100, 10_000, 10_000, 100),
        "manage_use": (100, 12_500, 13_000, 130),
        "renegotiate_network": (100, 12_500, 13_000, 100),
        "redesign": (100, 12_500, 16_900, 130),
        "withdraw": (100, 12_500, 30_000, 100),
        "monitor": (5, 100, 30_000, 100),
    }
    rows = [
        row(name, "2024-06", *metrics[:3], procedimentos=metrics[3])
        for name, metrics in products.items()
    ]
    dental_row = row(
        "dental",
        "2024-06",
        100_000,
        100_000,
        80_000,
        vertical="ODONTOLÓGICO",
        procedimentos=9,
    )
    plan_df = portfolio_action_plan(
        fact(spark, *rows, dental_row, row("expand", "2023-06", custo=10**9))
    )

    assert dict(values(plan_df, "produto", "action")) == {
        name: name for name in products
    } | {"dental": "maintain"}
    reprice_row = plan_df.filter("produto = 'reprice'").first()
    assert (reprice_row.increase_pct, reprice_row.price_index) == pytest.approx(
        (100 / 9, 80), rel=1e-3
    )


def test_every_recent_product_and_region_gets_one_action(spark, awkward_dir):
    plan_df = portfolio_action_plan(read_fact(spark, awkward_dir))
    recent_costs_sql = """SELECT produto, regiao, coalesce(sum(custo), 0) FROM fato_assistencial
        WHERE ano_mes > '2024-02' GROUP BY ALL"""
    assert_same_rows(
        values(plan_df, "produto", "regiao", "total_custo"),
        run_sql(awkward_dir, recent_costs_sql)[1],
    )
    assert plan_df.filter("action IS NULL").isEmpty()


def test_new_lives_are_profiled_by_any_member_attribute(spark):
    fact_df = fact(
        spark,
        row("A", "2024-01", 100, 10_000, 8_000, cidade="19-58"),
        row("A", "2024-01", 10, 1_000, 2_000, cidade="59+"),
        row("A", "2024-03", 90, 9_000, 7_000, cidade="19-58"),
        row(
            "A",
            "2024-03",
            30,
            3_000,
            9_000,
            cidade="59+",
            usuarios=15,
            procedimentos=45,
        ),
    ).withColumn("age_band", F.col("cidade"))
    (older_age_band,) = new_lives_risk_profile(fact_df, ["age_band"]).collect()
    assert older_age_band[:7] == ("A", "2024-03", "2024-01", "age_band", "59+", 30, 20)
    assert older_age_band[7:] == pytest.approx(
        (200, 300, 200, 0.5, 3, 200, 100, 350, 225)
    )


def test_risk_profile_matches_growth_sources_for_growing_regions(spark, awkward_dir):
    fact_df = read_fact(spark, awkward_dir)
    profile_df = new_lives_risk_profile(fact_df).filter("dimension = 'regiao'")
    growing_regions_df = growth_sources_by_region(fact_df).filter(
        "vidas > vidas_anterior"
    )
    assert_same_rows(
        values(profile_df, "produto", "ano_mes", "value", "vidas", "share_pct"),
        values(
            growing_regions_df, "produto", "ano_mes", "regiao", "vidas", "share_pct"
        ),
    )


def test_high_cost_events_are_the_cause_only_if_remaining_loss_ratio_is_within_threshold(
    spark,
):
    # January costs 10 per life for every product. February has two rows per product: 100 lives and a single life.
    february_costs = {
        "ONE EVENT": (1800, 5000),
        "DEAR ANYWAY": (1801, 5000),
        None: (1900, 30),
        "SOUND": (1000, 31),
    }
    rows = [
        record
        for product, (group_cost, single_life_cost) in february_costs.items()
        for record in (
            row(product, "2024-01", 100, 2000, 1000),
            row(product, "2024-02", 100, 2000, group_cost),
            row(product, "2024-02", 1, 20, single_life_cost),
        )
    ]
    assert_same_rows(
        values(
            high_cost_events(fact(spark, *rows)),
            "produto",
            "events",
            "event_cost",
            "cause",
        ),
        [
            ("ONE EVENT", 1, 5000, "events"),
            ("DEAR ANYWAY", 1, 5000, "broad"),
            (None, 0, 0, "broad"),
        ],
    )


def test_sales_priorities_include_only_active_offers_with_healthy_loss_ratio_history(
    spark,
):
    costs = {
        "BEST": [500] * 8,
        "ON THE LIMIT": [900] * 8,
        "ONE BAD MONTH": [600] * 7 + [1400],
        "TWO BAD MONTHS": [100] * 6 + [901] * 2,
        "WITHDRAWN": [100] * 7,
    }
    rows = [
        row(name, f"2024-0{n}", custo=cost)
        for name, series in costs.items()
        for n, cost in enumerate(series, 1)
    ]
    rows += [row("SMALL", f"2024-0{n}", vidas=29) for n in range(1, 9)] + [
        row("YOUNG", "2024-08")
    ]
    assert sorted(
        values(
            sales_priorities(fact(spark, *rows)),
            "position",
            "produto",
            "margin_per_life",
        )
    ) == [
        (1, "BEST", 10.0),
        (2, "ONE BAD MONTH", 6.0),
        (3, "ON THE LIMIT", 2.0),
    ]


def test_action_is_inactive_for_discontinued_offer_and_monitor_for_null_cost(spark):
    rows = [
        row("ENDED", "2024-05", custo=1),
        row("NO COST", "2024-06", custo=None),
        row("FREE", "2024-06", custo=0),
    ]
    action_by_product = dict(
        values(portfolio_action_plan(fact(spark, *rows)), "produto", "action")
    )
    assert action_by_product == {
        "ENDED": "inactive",
        "NO COST": "monitor",
        "FREE": "expand",
    }


def test_null_cost_months_are_excluded_from_history_and_margin(spark):
    costs = {
        "UNKNOWN": [None] * 8,
        "TOO FEW": [500] * 5 + [None] * 3,
        "GAPS": [None, *[500] * 6, None],
    }
    rows = [
        row(name, f"2024-0{n}", custo=cost)
        for name, series in costs.items()
        for n, cost in enumerate(series, 1)
    ]
    priorities_df = sales_priorities(fact(spark, *rows))
    assert values(
        priorities_df, "produto", "months", "member_months", "margin_per_life"
    ) == [("GAPS", 6, 300, 10.0)]
