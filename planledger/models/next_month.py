"""Next-month predictions per product, using a single Spark ML model trained across all products.

Features are computed only from a product's earlier months, so the holdout month's measures cannot
leak into its prediction.
"""

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F

from planledger.functions.indicators import TOTAL
from planledger.functions.months import label_of_month_number, month_number
from planledger.models.holdout import (
    MONTH_ANGLE,
    Predictions,
    held_out_month,
    report_predictions,
)
from planledger.operators.kpis import sum_measures
from planledger.operators.periods import product_window
from planledger.runtime import checkpoint

MIN_HISTORY = 3

# Product-months with at least this many lives get full weight in the cost model; smaller ones are noisier.
_FULL_WEIGHT_LIVES = 100
_REGULARISATION = 1e-3


def _product_monthly_totals(fact: DataFrame) -> DataFrame:
    """Aggregate totals by non-null product and month, flagging the table's latest month as `held_out`."""
    month = month_number(F.min("periodo")).alias("month")
    totals = sum_measures(
        fact.filter("produto IS NOT NULL"), ["produto", "ano_mes"], month
    )
    return totals.withColumn("held_out", F.col("ano_mes") == held_out_month(fact))


def _trailing_window(months: int) -> WindowSpec:
    return product_window().rowsBetween(-months, -1)


def _recent_median(column: str, months: int) -> Column:
    return F.percentile(column, 0.5).over(_trailing_window(months))


def _clip(value: Column, limit: float) -> Column:
    return F.greatest(F.lit(-limit), F.least(F.lit(limit), value))


def _seasonal_features() -> list[Column]:
    return [F.sin(F.col("month") * MONTH_ANGLE), F.cos(F.col("month") * MONTH_ANGLE)]


def _train_test_split(
    monthly_df: DataFrame, features: list[Column], *extra_columns: Column | str
) -> tuple[DataFrame, DataFrame]:
    """Split into training months with any history and holdout months with at least `MIN_HISTORY` prior months."""
    history_length = (F.row_number().over(product_window()) - 1).alias("history")
    features_df = monthly_df.select(
        "produto",
        "ano_mes",
        "held_out",
        history_length,
        F.array(*features).alias("features"),
        *extra_columns,
    )
    examples = checkpoint(
        features_df.filter(f"history >= if(held_out, {MIN_HISTORY}, 1)")
    )
    return examples.filter("NOT held_out"), examples.filter("held_out")


def _fit_glm(train_df: DataFrame, family: str) -> Column:
    """Fit a generalised linear model of `label` and return its prediction as a native Spark expression."""
    min_label, max_label = train_df.agg(F.min("label"), F.max("label")).first()
    if min_label == max_label:
        return F.lit(min_label or 0.0)
    regression = GeneralizedLinearRegression(
        family=family, weightCol="weight", regParam=_REGULARISATION, tol=1e-3
    )
    model = regression.fit(train_df.withColumn("features", array_to_vector("features")))
    terms = (
        f"features[{index}] * {weight!r}D"
        for index, weight in enumerate(model.coefficients.toArray().tolist())
    )
    score = F.expr(" + ".join(terms)) + model.intercept
    return 1 / (1 + F.exp(-score)) if family == "binomial" else score


def _forecast_costs(product_months: DataFrame) -> DataFrame:
    """Forecast cost per life for the holdout month.

    The baseline is the product's trailing 12-month median, which is robust to a single outlier month. A
    log-scale regression adjusts it for recent months, seasonality and the age of that history.
    """
    monthly_df = (
        product_months.filter("total_vidas > 0 AND total_custo IS NOT NULL")
        .withColumn("actual", TOTAL.cost_per_life.value())
        .withColumn("level", F.expr("log1p(greatest(actual, 0))"))
        .withColumns(
            {
                "base": _recent_median("level", 12),
                "lives": F.lag("total_vidas").over(product_window()),
            }
        )
    )
    features = [
        *(
            _clip(_recent_median("level", window_size) - F.col("base"), 1.0)
            for window_size in (1, 3, 6)
        ),
        _clip(F.col("month") - F.avg("month").over(_trailing_window(12)), 24.0),
        F.log("lives"),
        *_seasonal_features(),
    ]
    train_df, test_df = _train_test_split(
        monthly_df,
        features,
        "actual",
        "base",
        F.lag("actual").over(product_window()).alias("last_known"),
        _clip(F.col("level") - F.col("base"), 1.0).alias("label"),
        F.least("lives", F.lit(_FULL_WEIGHT_LIVES)).alias("weight"),
    )
    forecast = F.greatest(
        F.expm1(F.col("base") + _clip(_fit_glm(train_df, "gaussian"), 1.0)), F.lit(0.0)
    )
    return test_df.select(
        "produto",
        "ano_mes",
        "actual",
        "last_known",
        F.round(forecast, 2).alias("forecast"),
    )


def _predict_deficit_probabilities(product_months: DataFrame) -> DataFrame:
    """Predict the holdout month's deficit probability by logistic regression, with the actual outcome as `label`.

    Features cover recent loss ratios, deficit history and seasonality. Size interacts with the loss
    ratio because small products vary more from month to month.
    """
    monthly_df = product_months.filter(
        "total_receita > 0 AND total_custo IS NOT NULL"
    ).withColumns(
        {
            "label": F.expr("double(total_custo > total_receita)"),
            "level": _clip(
                F.log(F.greatest(TOTAL.loss_ratio.value() / 100, F.lit(0.01))), 1.5
            ),
            "size": F.expr("log1p(greatest(total_vidas, 0))"),
        }
    )
    monthly_df = monthly_df.withColumns(
        {
            "base": _recent_median("level", 12),
            "size": F.max("size").over(_trailing_window(3)),
        }
    )
    features = [
        F.col("base"),
        F.col("size"),
        F.col("base") * F.col("size"),
        F.avg("level").over(_trailing_window(3)),
        F.avg("label").over(_trailing_window(12)),
        *_seasonal_features(),
    ]
    train_df, test_df = _train_test_split(
        monthly_df, features, "label", F.lit(1.0).alias("weight")
    )
    return test_df.withColumn("probability", F.round(_fit_glm(train_df, "binomial"), 6))


def forecast_cost_per_life(fact: DataFrame) -> Predictions:
    """Evaluate the cost forecast on the latest month against a last-known-value baseline."""
    predictions = _forecast_costs(_product_monthly_totals(fact))
    errors = predictions.selectExpr(
        "avg(abs(forecast - actual)) AS forecast_mae",
        "avg(abs(last_known - actual)) AS last_known_mae",
    )
    return report_predictions("cost forecast", predictions, errors.first().asDict())


def predict_product_deficit(fact: DataFrame) -> Predictions:
    """Evaluate the deficit prediction on the latest month."""
    scored_df = _predict_deficit_probabilities(_product_monthly_totals(fact))
    metrics = (
        scored_df.selectExpr(
            "avg(label) AS deficit_share", "avg(probability) AS mean_probability"
        )
        .first()
        .asDict()
    )
    has_both_classes = 0 < (metrics["deficit_share"] or 0) < 1
    evaluator = BinaryClassificationEvaluator(rawPredictionCol="probability", numBins=0)
    auc = evaluator.evaluate(scored_df) if has_both_classes else None
    predictions = scored_df.selectExpr(
        "produto", "ano_mes", "label = 1 AS deficitario", "probability"
    )
    return report_predictions(
        "deficit prediction", predictions, metrics | {"area_under_roc": auc}
    )


def next_month_outlook(fact: DataFrame) -> DataFrame:
    """Train on all months and predict the next one for the products present in the latest month.

    A prediction is null if the product's latest month or its history doesn't meet that model's requirements.
    """
    history_df = checkpoint(_product_monthly_totals(fact))
    next_month_df = history_df.filter("held_out").withColumn(
        "month", F.col("month") + 1
    )
    series = history_df.withColumn("held_out", F.lit(False)).unionByName(
        next_month_df.withColumn("ano_mes", label_of_month_number("month"))
    )
    costs = _forecast_costs(series).select(
        "produto", "ano_mes", "last_known", "forecast"
    )
    deficits = _predict_deficit_probabilities(series).selectExpr(
        "produto", "ano_mes", "probability AS deficit_probability"
    )
    join_keys = ["produto", "ano_mes"]
    return (
        series.filter("held_out")
        .select(join_keys)
        .join(costs, join_keys, "left")
        .join(deficits, join_keys, "left")
    )
