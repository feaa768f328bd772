"""Edge-case tests for the follow-up analyses and quality reports, with hand-calculated expected values."""

from planledger.analysis import (
    cohorts,
    comparisons,
    costs,
    deficits,
    reliability,
    results,
)
from planledger.operators import kpis
from planledger.plans import publishing
from planledger.reports import checks, dashboard, quality
from tests.builders import fact, sent_line, lines_df, row, sheet_df
from tests.compare import assert_same_rows, values


def make_monthly_rows(
    product: str | None, monthly_costs: list, start: int = 1, **overrides
) -> list[dict]:
    """Build one row per cost in consecutive months from month `start` of 2024. A None cost skips that month."""
    months = (
        f"{2024 + offset // 12}-{offset % 12 + 1:02d}"
        for offset in range(start - 1, 99)
    )
    return [
        row(product, month, custo=cost, **overrides)
        for cost, month in zip(monthly_costs, months)
        if cost is not None
    ]


def test_moving_loss_ratio_is_ratio_of_sums_over_calendar_months(spark):
    rows = [
        row(None, "2024-11", 30, 100, 100),
        row(None, "2024-12", 30, 300, 0),
        row(None, "2025-01", 30, 0, 100),
    ]
    assert_same_rows(
        values(
            reliability.moving_loss_ratio(
                fact(spark, *rows, row(None, "2025-03", 30, 100, 50))
            )
        ),
        [
            (None, "2024-11", 30, 1, 100.0, 100.0, False),
            (None, "2024-12", 30, 2, 0.0, 25.0, False),
            (None, "2025-01", 30, 3, None, 50.0, True),
            (None, "2025-03", 30, 2, 50.0, 150.0, False),
        ],
    )


def test_cost_exactly_at_iqr_bound_is_not_an_outlier(spark):
    # With nine months, Q1 and Q3 are the third and seventh values (10 and 12), so the 1.5 * IQR bounds are 7 and 15.
    middle_costs = [10, 10, 11, 11, 11, 12, 12]
    rows = make_monthly_rows("ON", [7, *middle_costs, 15], vidas=1) + make_monthly_rows(
        "OVER", [6.99, *middle_costs, 15.01], vidas=1
    )
    assert_same_rows(
        values(
            reliability.cost_outlier_months(
                fact(spark, *rows, *make_monthly_rows("YOUNG", [1, 1, 1, 1, 900]))
            )
        ),
        [
            ("OVER", "2024-01", 6.99, 10.0, 12.0, "low"),
            ("OVER", "2024-09", 15.01, 10.0, 12.0, "high"),
        ],
    )


def test_deficit_run_spans_year_boundary_but_ends_at_gap_or_break_even(spark):
    rows = make_monthly_rows(None, [1001, 1001, 1001, 1000, 1002, 1002, 1002], start=8)
    rows += make_monthly_rows(
        "GAP", [2000, 2000, None, 2000, 2000]
    ) + make_monthly_rows("SMALL", [2000] * 3, vidas=29)
    assert_same_rows(
        values(deficits.recurring_deficit_runs(fact(spark, *rows))),
        [
            (None, "2024-08", "2024-10", 3, 3, False),
            (None, "2024-12", "2025-02", 3, 6, True),
        ],
    )


def test_hidden_deficits_report_revenue_issue_as_cause(spark):
    amounts_by_product = {
        "MISSING": (None, 5),
        "NEGATIVE": (-9, -2),
        "EVEN": (-2, -2),
        "PLAIN": (1, 5),
        None: (4, 1),
    }
    rows = [
        row(product, receita=revenue, custo=cost)
        for product, (revenue, cost) in amounts_by_product.items()
    ]
    result_df = deficits.hidden_deficits(
        fact(spark, *rows, row(None, receita=-4, custo=None))
    )
    assert_same_rows(
        values(result_df, "produto", "loss", "cause"),
        [
            ("MISSING", 5, "missing_revenue"),
            ("NEGATIVE", 7, "negative_revenue"),
            (None, 1, "zero_revenue"),
        ],
    )


def test_worst_month_tie_resolves_to_earliest_month(spark):
    rows = (
        make_monthly_rows("TIED", [900, 1500, 1500])
        + make_monthly_rows("EVEN", [1000, 3000])
        + make_monthly_rows(None, [1100])
    )
    assert_same_rows(
        values(
            deficits.classify_deficits(
                fact(spark, *rows, row("EVEN", "2023-03", custo=10**6))
            )
        ),
        [
            ("TIED", 3, 2, "2024-02", 130.0, 120.0, "structural"),
            ("EVEN", 2, 1, "2024-02", 200.0, 100.0, "one_off"),
            (None, 1, 1, "2024-01", 110.0, None, "one_off"),
        ],
    )


def test_no_price_adjustment_at_exact_target_loss_ratio(spark):
    rows = (
        make_monthly_rows("ON", [900])
        + make_monthly_rows("DEAR", [1080, 1080], vidas=30, tipo=None)
        + make_monthly_rows("FEW", [5000], vidas=29)
    )
    result_df = deficits.price_adjustment_needed(fact(spark, *rows))
    assert_same_rows(
        values(result_df), [("DEAR", None, 60, 2000, 2160, 108.0, 20.0, 40.0)]
    )


def test_equal_losses_rank_by_name_with_nulls_last(spark):
    rows = [
        row(product, custo=1000 + loss)
        for product, loss in {None: 20, "B": 20, "C": 60, "EVEN": 0}.items()
    ]
    actual = values(
        deficits.loss_concentration(fact(spark, *rows)),
        "position",
        "produto",
        "cumulative_pct",
    )
    assert_same_rows(actual, [(1, "C", 60.0), (2, "B", 80.0), (3, None, 100.0)])


def test_cost_increase_decomposes_into_three_drivers_only_above_ten_percent(spark):
    april_row = row("A", "2024-04", 100, custo=4800, usuarios=30, procedimentos=30)
    result_df = costs.cost_change_drivers(
        fact(spark, row("A"), april_row, *make_monthly_rows("TEN", [800, 880]))
    )
    assert_same_rows(
        values(result_df), [("A", "2024-04", "2024-01", 3.0, 1.5, 0.5, 4.0)]
    )


def test_equal_cost_and_price_growth_is_not_flagged_as_deterioration(spark):
    prior_year_rows = [
        row(product, "2023-05", 30, 300, 100)
        for product in ("EQUAL", None, "ELEVEN MONTHS")
    ]
    current_year_rows = [
        row("EQUAL", "2024-05", 60, 660, 220),
        row(None, "2024-05", 60, 660, 221),
        row("ELEVEN MONTHS", "2024-04"),
    ]
    assert_same_rows(
        values(
            costs.year_over_year_drift(
                fact(spark, *prior_year_rows, *current_year_rows)
            )
        ),
        [
            ("EQUAL", "2024-05", 2.0, 1.1, 1.1, False),
            (None, "2024-05", 2.0, 1.1, 1.105, True),
        ],
    )


def test_regions_are_indexed_against_entire_portfolio(spark):
    rows = [
        row(vidas=25, receita=500, custo=400, regiao="SUL"),
        row(vidas=75, receita=500, custo=None, regiao=None),
    ]
    assert_same_rows(
        values(comparisons.regional_diagnosis(fact(spark, *rows))),
        [
            ("2024-01", "SUL", 25.0, 200.0, 400.0, 200.0, 200.0),
            ("2024-01", None, 75.0, 200 / 3, None, 200 / 3, None),
        ],
    )


def test_contract_types_with_equal_rates_and_different_mixes_compare_as_equal(spark):
    segments = [
        ("CHEAP", "COLETIVO", 90, 10),
        ("CHEAP", "INDIVIDUAL", 10, 10),
        ("ALONE", "COLETIVO", 5, 999),
    ]
    segments += [(None, "COLETIVO", 100, 50), (None, "INDIVIDUAL", 200, 50)]
    rows = [
        row(product, "2024-01", lives, lives * 80, lives * rate, tipo=contract_type)
        for product, contract_type, lives, rate in segments
    ]
    assert_same_rows(
        values(comparisons.mix_adjusted_contract_comparison(fact(spark, *rows))),
        [
            ("2024-01", "COLETIVO", 2, 190, 80.0, 40.0, 50.0),
            ("2024-01", "INDIVIDUAL", 2, 210, 80.0, 40.0, 50.0),
        ],
    )


def test_cube_distinguishes_totals_from_null_groups(spark):
    cube_df = kpis.kpi_cube(fact(spark, row("A", vidas=1), row(None, vidas=2)))
    actual = values(
        cube_df.filter("regiao IS NULL AND tipo IS NULL"),
        "level",
        "produto",
        "total_vidas",
    )
    assert_same_rows(actual, [(3, "A", 1), (3, None, 2), (7, None, 3)])
    assert cube_df.count() == 4 * 2 + 4


def test_watchlist_does_not_flag_values_exactly_at_threshold(spark):
    rows = [
        row("limits", "2024-01", 22, 1000, 600),
        row("limits", "2024-03", 30, 1000, 900),
    ]
    rows += [
        row("over", "2024-01", 22, 1000, 600),
        row("over", "2024-03", 30, 1000, 900.01),
    ]
    rows += [
        row("even", "2024-03", custo=1000),
        row(None, "2024-03", 29, custo=1000.01),
        row("gone", vidas=1),
    ]
    result_df = dashboard.watchlist(
        dashboard.sheet_totals(sheet_df(spark, *rows), "produto")
    )
    assert_same_rows(
        values(
            result_df,
            "produto",
            "deficitario",
            "low_volume",
            "cost_spike",
            "risky_growth",
        ),
        [("OVER", False, False, True, True), ("NAN", True, True, False, False)],
    )


def test_all_eight_charts_are_written_even_when_empty(spark, tmp_path):
    points_df = publishing.refresh_charts(
        fact(spark, *make_monthly_rows("A", [800, 880])), str(tmp_path)
    )
    assert_same_rows(
        values(points_df, "chart", "label", "value"),
        [
            (1, None, 88),
            (2, None, 80),
            (2, None, 88),
            (3, "COLETIVO", 17.6),
            (4, "A", 88),
            (5, "SUDESTE", 88),
        ],
    )
    for chart in (6, 7, 8):
        assert (
            values(
                spark.read.parquet(str(tmp_path / "charts" / f"chart={chart}")),
                "label",
                "value",
            )
            == []
        )


def test_duplicate_detection_is_null_safe_and_sums_only_extra_copies(spark):
    fact_df = fact(spark, row(custo=800.01), *[row(None, vidas=None)] * 3, row())
    assert values(checks.find_duplicate_rows(fact_df)) == [
        (2, "2024-01", None, 3, None, 2000, 1600)
    ]


def test_missing_month_gap_can_span_year_boundary(spark):
    fact_df = fact(
        spark,
        *make_monthly_rows(None, [1, None, None, 1, None, 1], start=11),
        *make_monthly_rows("LATE", [1, 1], start=14),
    )
    assert sorted(values(checks.missing_product_months(fact_df).drop("produto"))) == [
        ("2024-12", "2025-01", 2),
        ("2025-03", "2025-03", 1),
    ]


def test_reload_diff_detects_one_cent_change_and_treats_null_as_zero(spark):
    stored_df = fact(spark, row(None), row("SAME", vidas=None), row("GONE"))
    extract_df = fact(spark, row(None, custo=800.01), row("SAME", vidas=0), row("NEW"))
    status_by_product = dict(
        values(checks.reload_differences(stored_df, extract_df), "produto", "status")
    )
    assert status_by_product == {None: "changed", "GONE": "removed", "NEW": "added"}


def test_margin_bridge_components_sum_to_total_change(spark):
    # A goes from a margin of 2 per life on 10 lives to revenue of 15 and cost of 9 per life on 20. B exits with a margin of 7; C enters with 1.
    rows = [row("A", "2024-12", 10, 100, 80), row("B", "2024-12", 1, 9, 2)]
    rows += [row("A", "2025-01", 20, 300, 180), row("C", "2025-01", 1, 3, 2)]
    assert values(results.margin_bridge(fact(spark, *rows))) == [
        ("2025-01", 94, 20.0, 100.0, -20.0, -6.0)
    ]


def test_alert_persistence_is_measured_against_pre_alert_baseline(spark):
    rows = (
        make_monthly_rows("LASTS", [800, 1200, 1001])
        + make_monthly_rows("PASSES", [800, 1200, 880])
        + make_monthly_rows("TINY", [2000, 1], vidas=9)
    )
    assert_same_rows(
        values(reliability.alert_persistence(fact(spark, *rows))),
        [
            ("deficit", 30, 2, 1, 50.0),
            ("cost_rise", 30, 2, 1, 50.0),
            ("deficit", 1, 1, 0, 0.0),
        ],
    )


def test_late_cost_development_counts_each_line_once(spark):
    late_line = sent_line(
        1, row(periodo="2024-12", receita=None, custo=200), sent="2025-02-01 00:00"
    )
    incoming_df = lines_df(
        spark, late_line, late_line, sent_line(2, row(periodo="2024-12"), replaces=1)
    )
    assert_same_rows(
        values(
            results.late_cost_development(
                fact(spark, row(periodo="2024-12")), incoming_df
            )
        ),
        [("2024-12", None, 800, 80.0, 80.0), ("2024-12", 2, 200, 100.0, 100.0)],
    )


def test_loss_ratio_trend_requires_significant_slope(spark):
    rows = make_monthly_rows(
        "UP", [500, 520, 540, 560, 580, 600], regiao="SUL"
    ) + make_monthly_rows("SHORT", [1, 2, 3, 4, 5], regiao="NORTE")
    rows += make_monthly_rows(
        "DOWN", [600, 590, 580, 570, 560, 550], regiao="SUL"
    ) + make_monthly_rows(None, [500, 850] * 3, regiao=None)
    noisy_trend = (None, 6, 3.0, "steady")
    by_product_df, by_region_df = (
        reliability.loss_ratio_trend(fact(spark, *rows), dimension)
        for dimension in ("produto", "regiao")
    )
    assert_same_rows(
        values(by_product_df),
        [("UP", 6, 2.0, "worsening"), ("DOWN", 6, -1.0, "improving"), noisy_trend],
    )
    assert_same_rows(values(by_region_df), [("SUL", 6, 0.5, "worsening"), noisy_trend])


def test_spelling_variants_differ_only_in_accents_or_whitespace(spark):
    names = [
        "SÃO JOSÉ",
        "SÃO JOSÉ",
        "SAO JOSE",
        "SÃO  JOSÉ",
        "SÃOJOSÉ",
        "PÉ",
        "PE",
        None,
    ]
    actual = values(
        quality.spelling_variants(fact(spark, *map(row, names))),
        "produto",
        "usual_produto",
    )
    assert_same_rows(
        actual, [(names[2], "SÃO JOSÉ"), (names[3], "SÃO JOSÉ"), ("PÉ", "PE")]
    )


def test_region_mismatches_ignore_missing_region_or_state(spark):
    locations = [("SP", "SUDESTE")] * 2 + [
        ("SP", "SUL"),
        ("SP", ""),
        ("SP", None),
        ("NAN", "SUL"),
        ("NAN", "NORTE"),
    ]
    fact_df = fact(
        spark,
        *(
            row(uf=state, regiao=region)
            for state, region in locations + [("SP", "NAN")] * 3
        ),
    )
    assert values(
        quality.region_mismatches(fact_df), "uf", "regiao", "usual_regiao"
    ) == [("SP", "SUL", "SUDESTE")]


def test_one_row_can_have_several_anomalies(spark):
    fact_df = fact(
        spark,
        row(vidas=10),
        row(vidas=0, receita=None),
        row(custo=-1),
        row(vidas=None, receita=0, custo=0),
    )
    assert values(quality.measure_anomalies(fact_df)) == [("2024-01", 4, 2, 1, 1, 1, 1)]


def test_cohort_starts_at_first_month_with_lives_and_includes_inactive_months(spark):
    rows = [row("OLD", "2024-11", 10, 100, 50), row("OLD", "2025-01", 5, 100, 250)]
    rows += [
        row("NEW", "2024-11", 0, 0, 999),
        row("NEW", "2025-01", 4, 0, 10),
        row("NAN", "2025-02"),
    ]
    assert_same_rows(
        values(cohorts.entry_cohort_performance(fact(spark, *rows))),
        [
            ("2024-11", "2024-11", 0, True, 1, 10, 100, 50, 100.0, 50.0),
            ("2024-11", "2024-12", 1, True, 0, 0, 0, 0, 0.0, 50.0),
            ("2024-11", "2025-01", 2, True, 1, 5, 100, 250, 50.0, 150.0),
            ("2024-11", "2025-02", 3, True, 0, 0, 0, 0, 0.0, 150.0),
            ("2025-01", "2025-01", 0, False, 1, 4, 0, 10, 100.0, None),
            ("2025-01", "2025-02", 1, False, 0, 0, 0, 0, 0.0, None),
        ],
    )
