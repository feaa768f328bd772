"""Test the ML models for holdout accuracy, data leakage from the holdout month, and degenerate input."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from planledger.models.next_month import (
    forecast_cost_per_life,
    next_month_outlook,
    predict_product_deficit,
)
from planledger.models.row_cost import expected_row_cost
from planledger.plans.publishing import store_peer_groups
from planledger.sources.tables import read_fact
from tests.builders import fact, row
from tests.compare import assert_same_rows, run_sql, values

parametrize_data_dirs = pytest.mark.parametrize("tables", ["data_dir", "awkward_dir"])


def held_out_sql(target_expr: str, having_condition: str) -> str:
    return f"""SELECT produto, ano_mes, {target_expr}, lag({target_expr}) OVER series FROM fato_assistencial
        WHERE produto IS NOT NULL GROUP BY produto, ano_mes HAVING {having_condition} AND count(custo) > 0
        WINDOW series AS (PARTITION BY produto ORDER BY ano_mes)
        QUALIFY row_number() OVER series > 3 AND ano_mes = (SELECT max(ano_mes) FROM fato_assistencial)"""


def with_latest_month_changed(df, *measures: str):
    is_latest = F.col("ano_mes") == df.agg(F.max("ano_mes")).first()[0]
    dtypes = dict(df.dtypes)
    factors = {
        name: F.when(is_latest, F.col("id") % (3 + n) + 1).otherwise(1)
        for n, name in enumerate(measures)
    }
    return df.withColumns(
        {
            name: (F.col(name) * factor).cast(dtypes[name])
            for name, factor in factors.items()
        }
    )


def constant_monthly_rows(product: str, num_months: int = 6, **measures) -> list[dict]:
    return [
        row(product, f"2024-{month:02d}", **measures)
        for month in range(1, num_months + 1)
    ]


@parametrize_data_dirs
def test_models_score_expected_products_and_rows(spark, request, tables):
    input_dir = request.getfixturevalue(tables)
    df = read_fact(spark, input_dir)

    forecasts = values(forecast_cost_per_life(df).rows)
    assert_same_rows(
        [item[:4] for item in forecasts],
        run_sql(input_dir, held_out_sql("sum(custo) / sum(vidas)", "sum(vidas) > 0"))[
            1
        ],
    )
    deficits = values(predict_product_deficit(df).rows)
    outcomes = run_sql(
        input_dir, held_out_sql("sum(custo) > sum(receita)", "sum(receita) > 0")
    )[1]
    assert_same_rows([item[:3] for item in deficits], [item[:3] for item in outcomes])
    costs = values(expected_row_cost(df).rows)
    baseline_sql = """WITH usable AS (SELECT *, ano_mes = (SELECT max(ano_mes) FROM fato_assistencial) AS scored
            FROM fato_assistencial WHERE vidas > 0 AND custo >= 0)
        SELECT id, vidas, custo, vidas * (SELECT sum(custo) / sum(vidas) FROM usable WHERE NOT scored)
        FROM usable WHERE scored"""
    assert_same_rows([item[:4] for item in costs], run_sql(input_dir, baseline_sql)[1])

    assert all(0 <= item[-1] < np.inf for item in forecasts + costs)
    assert all(0 <= item[-1] <= 1 for item in deficits)


def test_forecast_outperforms_last_value_baseline(spark, data_dir):
    predictions_df, metrics = forecast_cost_per_life(read_fact(spark, data_dir))
    actual, last_known, forecast = np.array(
        values(predictions_df, "actual", "last_known", "forecast")
    ).T
    assert metrics == pytest.approx(
        {
            "forecast_mae": abs(forecast - actual).mean(),
            "last_known_mae": abs(last_known - actual).mean(),
        }
    )
    assert metrics["forecast_mae"] < 0.85 * metrics["last_known_mae"]


def test_deficit_probabilities_meet_auc_threshold_and_are_calibrated(spark, data_dir):
    predictions_df, metrics = predict_product_deficit(read_fact(spark, data_dir))
    label, probability = np.array(
        values(predictions_df, "deficitario", "probability")
    ).T
    auc = (
        np.sign(probability[label == 1][:, None] - probability[label == 0]).mean() + 1
    ) / 2
    assert metrics["area_under_roc"] == pytest.approx(auc)
    assert auc > 0.75 and abs(probability.mean() - label.mean()) < 0.1


def test_expected_row_cost_outperforms_flat_cost_per_life_baseline(spark, data_dir):
    predictions_df, metrics = expected_row_cost(read_fact(spark, data_dir))
    actual, baseline, predicted = np.array(
        values(predictions_df, "custo", "flat_cost", "expected_cost"), float
    ).T
    assert metrics == pytest.approx(
        {
            "expected_error": abs(predicted - actual).sum(),
            "flat_error": abs(baseline - actual).sum(),
        }
    )
    assert metrics["expected_error"] < 0.5 * metrics["flat_error"]


@pytest.mark.parametrize(
    ("model", "prediction", "unseen"),
    [
        (
            forecast_cost_per_life,
            ("produto", "forecast"),
            ("vidas", "receita", "custo", "usuarios", "procedimentos"),
        ),
        (
            predict_product_deficit,
            ("produto", "probability"),
            ("vidas", "receita", "custo", "usuarios", "procedimentos"),
        ),
        (
            expected_row_cost,
            ("id", "expected_cost"),
            ("receita", "custo", "usuarios", "procedimentos"),
        ),
    ],
)
def test_holdout_measures_do_not_leak_into_predictions(
    spark, data_dir, model, prediction, unseen
):
    df = read_fact(spark, data_dir)
    assert_same_rows(
        values(model(with_latest_month_changed(df, *unseen)).rows, *prediction),
        values(model(df).rows, *prediction),
    )


def test_outlook_from_previous_month_matches_holdout_predictions(spark, data_dir):
    df = read_fact(spark, data_dir)
    latest_month = df.agg(F.max("ano_mes")).first()[0]
    outlook_df = next_month_outlook(df.filter(F.col("ano_mes") < latest_month))
    assert set(values(outlook_df, "ano_mes")) == {(latest_month,)}

    for column, expected in (
        (
            "forecast",
            dict(values(forecast_cost_per_life(df).rows, "produto", "forecast")),
        ),
        (
            "deficit_probability",
            dict(values(predict_product_deficit(df).rows, "produto", "probability")),
        ),
    ):
        predicted = dict(values(outlook_df.dropna(subset=[column]), "produto", column))
        common_keys = sorted(predicted.keys() & expected.keys())
        assert len(common_keys) > 150
        assert [predicted[key] for key in common_keys] == pytest.approx(
            [expected[key] for key in common_keys]
        )


def test_outlook_includes_current_products_without_predictions(spark):
    df = fact(
        spark,
        *constant_monthly_rows("A"),
        *constant_monthly_rows("YOUNG")[-2:],
        *constant_monthly_rows("NO COST", custo=None),
        *constant_monthly_rows("ENDED", 5),
    )
    assert sorted(
        values(
            next_month_outlook(df),
            "produto",
            "ano_mes",
            "forecast",
            "deficit_probability",
        )
    ) == [
        ("A", "2024-07", 16.0, 0.0),
        ("NO COST", "2024-07", None, None),
        ("YOUNG", "2024-07", None, None),
    ]


def test_row_cost_fits_trend_on_short_history_and_bounds_extrapolation(spark):
    history = [
        row("A", f"2024-{month:02d}", custo=1000 + 50 * month) for month in range(1, 12)
    ]
    holdout = [row("A", period, ano_mes="2024-12") for period in ("2024-12", "9999-12")]
    (_, near_term), (_, long_term) = sorted(
        values(
            expected_row_cost(fact(spark, *history, *holdout)).rows,
            "id",
            "expected_cost",
        )
    )
    assert near_term == pytest.approx(1600, rel=0.05) and near_term < long_term < 5000


def test_constant_history_yields_constant_predictions(spark):
    df = fact(spark, *constant_monthly_rows("A"), *constant_monthly_rows("YOUNG")[-3:])
    assert values(forecast_cost_per_life(df).rows, "produto", "forecast") == [
        ("A", 16.0)
    ]
    assert values(predict_product_deficit(df).rows, "produto", "probability") == [
        ("A", 0.0)
    ]
    assert values(
        predict_product_deficit(
            fact(spark, *constant_monthly_rows("A", custo=2000))
        ).rows,
        "probability",
    ) == [(1.0,)]


def test_row_cost_handles_unseen_categories_and_is_null_without_training_data(spark):
    unseen_rows = [
        row("NEW", "2024-06", cidade="ELSEWHERE"),
        row(None, "2024-06", tipo=None, vertical=None, uf=None, cidade=None),
    ]
    assert (
        values(
            expected_row_cost(
                fact(spark, *constant_monthly_rows("A"), *unseen_rows)
            ).rows,
            "expected_cost",
        )
        == [(800.0,)] * 3
    )
    assert values(
        expected_row_cost(fact(spark, *constant_monthly_rows("A", custo=0))).rows,
        "flat_cost",
        "expected_cost",
    ) == [(0.0, 0.0)]
    assert values(
        expected_row_cost(fact(spark, row())).rows, "flat_cost", "expected_cost"
    ) == [(None, None)]


def test_peer_groups_are_compact_and_centroids_are_stored(spark, data_dir, tmp_path):
    products = values(
        store_peer_groups(read_fact(spark, data_dir), str(tmp_path)).products
    )
    features_sql = """SELECT produto, sum(vidas) / count(DISTINCT ano_mes), sum(receita) / sum(vidas),
            sum(custo) / sum(receita) * 100, sum(usuarios) / sum(vidas)
        FROM fato_assistencial WHERE produto IS NOT NULL GROUP BY produto
        HAVING count(DISTINCT ano_mes) >= 6
            AND sum(vidas) > 0 AND sum(receita) > 0 AND sum(custo) > 0 AND sum(usuarios) > 0"""
    assert_same_rows(
        [item[:5] for item in products], run_sql(data_dir, features_sql)[1]
    )

    log_features = np.log([item[1:5] for item in products])
    clusters = np.array([item[5] for item in products])
    scaled_features = (log_features - log_features.mean(axis=0)) / log_features.std(
        axis=0
    )
    centroids = np.array(
        [scaled_features[clusters == cluster].mean(axis=0) for cluster in range(5)]
    )
    distances = ((scaled_features[:, None] - centroids) ** 2).sum(axis=2)
    assert (distances.argmin(axis=1) == clusters).mean() >= 0.98
    assert (
        distances[np.arange(len(clusters)), clusters].sum()
        <= 0.6 * (scaled_features**2).sum()
    )
    expected = [
        (cluster, int((clusters == cluster).sum()), *centroids[cluster].tolist())
        for cluster in range(5)
    ]
    assert_same_rows(
        values(spark.read.parquet(str(tmp_path / "peer_groups"))), expected
    )
