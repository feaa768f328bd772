"""Test approximate and iterative estimates against brute-force reference implementations."""

from collections import defaultdict
from decimal import ROUND_HALF_UP, Decimal
from fractions import Fraction
from math import ceil, floor

import numpy as np
import pandas as pd
import pytest

from planledger.analysis.comparisons import approx_distinct_coverage
from planledger.analysis.costs import approx_cost_quantiles
from planledger.analysis.reliability import credibility_loss_ratio
from planledger.models.intervals import loss_ratio_interval
from planledger.models.relativities import FACTORS, fit_cost_relativities
from planledger.models.trimming import trimmed_cost_level
from planledger.plans.publishing import store_relativities
from planledger.sources.tables import read_fact
from tests.builders import fact, row
from tests.compare import assert_same_rows, run_sql, values

parametrize_data_dirs = pytest.mark.parametrize("tables", ["data_dir", "awkward_dir"])


@pytest.fixture(scope="module")
def one_large_group(spark):
    return spark.range(120_000, numPartitions=6).selectExpr(
        "'2024-01' AS ano_mes",
        "'SUL' AS regiao",
        "string(id % 50000) AS produto",
        "string(id % 7) AS uf",
        "string(id % 1000) AS cidade",
        "1 AS vidas",
        "id * 7919 % 120000 AS custo",
    )


def group_rows(rows, num_key_columns: int) -> dict[tuple, list]:
    groups = defaultdict(list)
    for record in rows:
        groups[record[:num_key_columns]].append(record[num_key_columns:])
    return groups


def assert_quantiles_within_rank_error(df) -> None:
    groups = group_rows(
        values(
            df.where("vidas > 0 AND custo IS NOT NULL"),
            "ano_mes",
            "regiao",
            "custo",
            "vidas",
        ),
        2,
    )
    estimates = values(approx_cost_quantiles(df))
    assert len(estimates) == len(groups)
    for month, region, count, *quantiles in estimates:
        sorted_costs = sorted(
            float(cost) / lives for cost, lives in groups[month, region]
        )
        assert count == len(sorted_costs)
        for level, estimate in zip((0.5, 0.9, 0.99), quantiles):
            min_rank = max(floor((level - 0.002) * count), 1)
            max_rank = min(ceil((level + 0.002) * count) + 1, count)
            assert sorted_costs[min_rank - 1] <= estimate <= sorted_costs[max_rank - 1]


def test_approx_quantiles_are_within_rank_error(
    spark, data_dir, awkward_dir, one_large_group
):
    for df in (
        read_fact(spark, data_dir),
        read_fact(spark, awkward_dir),
        one_large_group,
    ):
        assert_quantiles_within_rank_error(df)


@parametrize_data_dirs
def test_small_distinct_counts_are_exact(spark, request, tables):
    input_dir = request.getfixturevalue(tables)
    exact_sql = """SELECT ano_mes, regiao, sum(vidas), count(DISTINCT produto), count(DISTINCT uf || '|' || cidade),
        count(DISTINCT produto || '|' || uf || '|' || cidade) FROM fato_assistencial WHERE vidas > 0 GROUP BY ALL"""
    assert_same_rows(
        values(approx_distinct_coverage(read_fact(spark, input_dir))),
        run_sql(input_dir, exact_sql)[1],
    )


def test_large_distinct_counts_are_within_tolerance_and_ignore_duplicates(
    one_large_group,
):
    count_columns = ("products", "cities", "markets")
    (estimates,) = values(approx_distinct_coverage(one_large_group), *count_columns)
    assert estimates == pytest.approx((50_000, 7_000, 120_000), rel=0.05)
    for repartitioned_df in (
        one_large_group.union(one_large_group).repartition(5),
        one_large_group.coalesce(1),
    ):
        assert values(approx_distinct_coverage(repartitioned_df), *count_columns) == [
            estimates
        ]


@parametrize_data_dirs
def test_intervals_match_larger_bootstrap_and_are_deterministic(spark, request, tables):
    input_dir = request.getfixturevalue(tables)
    query = """SELECT produto, coalesce(sum(custo), 0)::DOUBLE, sum(receita)::DOUBLE FROM fato_assistencial
        GROUP BY produto, ano_mes HAVING sum(receita) > 0"""
    series = {
        product: np.array(months)
        for (product,), months in group_rows(run_sql(input_dir, query)[1], 1).items()
    }
    intervals = values(loss_ratio_interval(read_fact(spark, input_dir)))

    assert {product for product, *_ in intervals} == {
        product for product, months in series.items() if len(months) >= 6
    }
    rng = np.random.default_rng(0)
    for product, num_months, ratio, lower, upper in intervals:
        cost, revenue = (
            series[product][rng.integers(num_months, size=(20_000, num_months))]
            .sum(axis=1)
            .T
        )
        bounds = np.percentile(cost / revenue * 100, [2, 8, 92, 98])
        assert ratio == pytest.approx(
            series[product][:, 0].sum() / series[product][:, 1].sum() * 100
        )
        assert (
            bounds[0] - 1e-9 <= lower <= bounds[1] + 1e-9
            and bounds[2] - 1e-9 <= upper <= bounds[3] + 1e-9
        )
    assert set(
        values(loss_ratio_interval(read_fact(spark, input_dir).repartition(7)))
    ) == set(intervals)


def reference_trim(product, rows: list[tuple]) -> tuple:
    sample = [
        (Fraction((cost / lives).quantize(Decimal("0.01"), ROUND_HALF_UP)), cost, lives)
        for cost, lives in rows
    ]
    iterations = 0
    while True:
        mean = sum(x for x, _, _ in sample) / len(sample)
        variance = sum((x - mean) ** 2 for x, _, _ in sample) / len(sample)
        inliers = [
            item
            for item in sample
            if item[0] <= mean or (item[0] - mean) ** 2 <= 9 * variance
        ]
        if len(inliers) == len(sample):
            break
        sample, iterations = inliers, iterations + 1
    cost = sum(item[1] for item in sample)
    lives = sum(item[2] for item in sample)
    return (
        product,
        iterations,
        len(sample),
        len(rows) - len(sample),
        sum(item[0] for item in rows) - cost,
        float(cost) / lives,
    )


@parametrize_data_dirs
@pytest.mark.parametrize(
    "options", [{}, {"tail_per_slice": 1}], ids=["one pass", "many passes"]
)
def test_trimming_matches_brute_force(spark, request, tables, options):
    df = read_fact(spark, request.getfixturevalue(tables))
    rows_by_product = group_rows(
        values(
            df.where("vidas > 0 AND custo IS NOT NULL"), "produto", "custo", "vidas"
        ),
        1,
    )
    expected = [
        reference_trim(product, rows) for (product,), rows in rows_by_product.items()
    ]
    assert_same_rows(values(trimmed_cost_level(df, **options)), expected)


def test_trimming_keeps_row_at_exactly_three_standard_deviations(spark):
    inliers = [row(name, vidas=1, custo=0.1) for name in ["ON"] * 9 + ["OVER"] * 10]
    df = fact(
        spark, *inliers, row("ON", vidas=1, custo=7.7), row("OVER", vidas=1, custo=7.7)
    )
    assert sorted(
        values(trimmed_cost_level(df), "produto", "rounds", "rows_removed")
    ) == [
        ("ON", 0, 0),
        ("OVER", 1, 1),
    ]


def reference_balance(cells: pd.DataFrame) -> np.ndarray:
    cost = cells["total_custo"].to_numpy(float)
    fitted = cells["member_months"].to_numpy(float)
    factor_codes = [pd.factorize(cells[name])[0] for name in FACTORS]
    for codes in factor_codes * 3000:
        fitted = fitted * (np.bincount(codes, cost) / np.bincount(codes, fitted))[codes]
    return fitted / cells["member_months"].to_numpy()


@parametrize_data_dirs
def test_relativities_match_balanced_solution_and_stored_factors(
    spark, request, tables, tmp_path
):
    model = store_relativities(
        read_fact(spark, request.getfixturevalue(tables)), str(tmp_path)
    )
    cells = model.fitted().toPandas()
    assert cells["fitted_per_life"].to_numpy() == pytest.approx(
        reference_balance(cells), rel=1e-6
    )
    assert model.rounds < 10 and model.imbalance <= 1e-8

    factors = {
        (name, value): factor
        for name, value, factor in values(
            spark.read.parquet(str(tmp_path / "cost_factors"))
        )
    }
    factor_products = [
        np.prod([factors[name, cell[name]] for name in FACTORS])
        for cell in cells.to_dict("records")
    ]
    assert cells["fitted_per_life"].to_numpy() == pytest.approx(factor_products)


def test_relativities_handle_disconnected_and_skewed_cells(spark):
    cells = [
        ("A", "SUL", 1, 9e9),
        ("A", "NORTE", 10**6, 1),
        ("B", "SUL", 10**6, 1),
        ("B", "NORTE", 5, 7),
        ("C", "ILHA", 3, 30),
    ]
    df = fact(
        spark,
        *(
            row(product, vidas=lives, custo=cost, regiao=region)
            for product, region, lives, cost in cells
        ),
    )
    fitted = fit_cost_relativities(df).fitted().toPandas()
    fitted["cost"] = fitted["fitted_per_life"] * fitted["member_months"]
    for name in FACTORS:
        marginals = (
            fitted.astype({"total_custo": float})
            .groupby(name)[["cost", "total_custo"]]
            .sum()
        )
        assert marginals["cost"].to_numpy() == pytest.approx(
            marginals["total_custo"].to_numpy(), rel=1e-6
        )


def test_relativities_converge_quickly_on_long_chain_of_weakly_linked_markets(spark):
    # Each product has many lives in one region and one life in the next, so the model can fit every cell exactly.
    cells = [
        (n, n + offset, lives)
        for n in range(450)
        for offset, lives in ((0, 10_000), (1, 1))
    ]
    rows = [
        row(f"P{p}", vidas=n, custo=n * (10 + p % 7) * (1 + r % 5), regiao=f"R{r}")
        for p, r, n in cells
    ]
    model = fit_cost_relativities(fact(spark, *rows))
    cost, lives, fitted = np.array(
        values(model.fitted(), "total_custo", "member_months", "fitted_per_life"), float
    ).T
    assert fitted == pytest.approx(cost / lives, rel=1e-4) and model.rounds < 20


@pytest.mark.parametrize(
    ("months", "expected"),
    [
        pytest.param([("A", 1, 70), ("A", 2, 90)], [(0.0, 80.0)], id="one product"),
        pytest.param(
            [("A", 1, 70), ("B", 1, 90)], [(0.0, 80.0)] * 2, id="one month each"
        ),
        pytest.param(
            [("A", 1, 70), ("A", 2, 70), ("B", 1, 70)],
            [(0.0, 70.0)] * 2,
            id="no differences",
        ),
        pytest.param(
            [("A", 1, 70), ("A", 2, 70), ("B", 1, 90)],
            [(1.0, 70.0), (1.0, 90.0)],
            id="no noise",
        ),
    ],
)
def test_credibility_edge_cases(spark, months, expected):
    df = fact(
        spark,
        *(
            row(product, f"2024-0{month}", receita=100, custo=cost)
            for product, month, cost in months
        ),
    )
    assert_same_rows(
        values(credibility_loss_ratio(df), "credibility", "blended_pct"), expected
    )
