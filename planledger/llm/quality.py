"""A document quality classifier trained on trusted and unlabelled documents, with no negative examples.

A few features are extracted from each text in a single pass. The model is fitted on those features and applied as a
SQL expression.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from planledger.llm.batches import as_list_array, as_matrix, decode_utf8, map_texts
from planledger.llm.corpus import bounded_sample
from planledger.llm.positive_unlabelled import estimate_prior, minimise_risk
from planledger.llm.text_shape import FEATURES, extract_shape_features
from planledger.runtime import checkpoint

MAX_TRUSTED_ROWS = 20_000
BLOCK_ROWS = 10_000

_DEFAULT_PRIOR = 0.5
_PRIOR_RANGE = (0.01, 0.99)
_MIN_SPREAD = 0.01


@dataclass(frozen=True)
class QualityModel:
    """A logistic model over `FEATURES` and its class prior, the assumed fraction of good documents in the corpus."""

    weights: tuple[float, ...]
    intercept: float
    prior: float


def quality_features(docs: DataFrame) -> DataFrame:
    """Return `doc_id` and the `features` of the full `text` for each row of `docs`. Other columns are ignored."""

    def extract_batch(texts: list[bytes]) -> list[pa.Array]:
        return [as_list_array(extract_shape_features(decode_utf8(texts)))]

    return map_texts(docs, extract_batch, "features array<float>", keep=["doc_id"])


def _has_words() -> Column:
    return F.array_max("features") > 0


class _Examples:
    """Trusted rows and one unlabelled block, standardised by the block's statistics, with a bias column appended."""

    def __init__(self, trusted: np.ndarray, block: np.ndarray):
        self._centre = block.mean(axis=0)
        self._spread = np.maximum(block.std(axis=0), _MIN_SPREAD)
        self.positives, self.unlabelled = (
            np.column_stack([(rows - self._centre) / self._spread, np.ones(len(rows))])
            for rows in (trusted, block)
        )

    def prior(self) -> list[float]:
        return [estimate_prior(self.positives, self.unlabelled)]

    def coefficients(self, prior: float) -> list[float]:
        """Return the risk-minimising weights on the original feature scale, followed by the intercept."""
        *standardised_weights, intercept = minimise_risk(
            self.positives, self.unlabelled, prior
        )
        weights = standardised_weights / self._spread
        return [*weights, intercept - weights @ self._centre]


def _fit_and_average_blocks(
    blocks: GroupedData, trusted: np.ndarray, fit: Callable[[_Examples], list[float]]
) -> list[float]:
    """Fit each block in its own task and average the results, using decimals so summation order has no effect."""

    def fit_block(block: pa.Table) -> pa.Table:
        features = as_matrix(block["features"], len(FEATURES)).astype(np.float64)
        params = fit(_Examples(trusted, features[np.lexsort(features.T)]))
        return pa.table({"place": range(len(params)), "value": params})

    block_params = blocks.applyInArrow(fit_block, "place bigint, value double")
    means = block_params.groupBy("place").agg(
        F.avg(F.col("value").cast("decimal(24,12)"))
    )
    return [float(mean) for _, mean in sorted(means.collect())]


def fit_quality_model(
    trusted: DataFrame,
    unlabelled: DataFrame,
    *,
    prior: float | None = None,
    max_trusted: int = MAX_TRUSTED_ROWS,
    block_rows: int = BLOCK_ROWS,
) -> QualityModel:
    """Fit a quality model on `quality_features` rows by minimising the non-negative risk.

    Training uses at most `max_trusted` trusted rows and all unlabelled rows. The unlabelled rows are hash-partitioned
    into blocks of about `block_rows`, each a representative sample, and the per-block coefficients are averaged.
    `prior` is the fraction of good documents in the unlabelled rows. If omitted, it is also estimated per block and
    averaged.

    Texts without words are excluded, and unlabelled rows are deduplicated. If either input is then empty, the model
    predicts a constant: `prior` if given, otherwise 0.5.
    """
    trusted, unlabelled = (
        df.select("doc_id", "features").filter(_has_words())
        for df in (trusted, unlabelled)
    )
    positives = as_matrix(
        bounded_sample(trusted, max_trusted).toArrow()["features"], len(FEATURES)
    )
    unlabelled = checkpoint(unlabelled.distinct())
    block_count = math.ceil(unlabelled.count() / block_rows)
    if not len(positives) or not block_count:
        prior = float(
            np.clip(_DEFAULT_PRIOR if prior is None else prior, *_PRIOR_RANGE)
        )
        return QualityModel(
            (0.0,) * len(FEATURES), math.log(prior / (1 - prior)), prior
        )

    blocks = unlabelled.withColumn(
        "block", F.pmod(F.xxhash64("doc_id", "features"), block_count)
    ).groupBy("block")
    if prior is None:
        (prior,) = _fit_and_average_blocks(blocks, positives, _Examples.prior)
    prior = float(np.clip(prior, *_PRIOR_RANGE))
    *weights, intercept = _fit_and_average_blocks(
        blocks, positives, lambda examples: examples.coefficients(prior)
    )
    return QualityModel(tuple(weights), intercept, prior)


def score_quality(features: DataFrame, model: QualityModel) -> DataFrame:
    """Return `doc_id` and a quality `score` from 0 to 1 (higher is better) for each `quality_features` row.

    Null, empty or blank text scores 0. Identical texts get the same score. Null and duplicate ids pass through, and
    empty input returns an empty result.
    """
    logit = sum(
        (F.col("features")[i] * weight for i, weight in enumerate(model.weights)),
        F.lit(model.intercept),
    )
    score = F.when(_has_words(), 0.5 + 0.5 * F.tanh(logit / 2)).otherwise(0.0)
    return features.select("doc_id", score.alias("score"))
