"""Train a random forest with Spark ML and compile it to a SQL expression for inference."""

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from planledger.llm.corpus import bounded_sample
from planledger.runtime import checkpoint

_SPLIT_PATTERN = re.compile(r"If \(feature (\d+) <= (\S+)\)")


def _subtree_to_sql(lines: Iterator[str], feature_cols: Sequence[str]) -> str:
    """Convert the next `toDebugString` subtree to SQL: a leaf, or a split, left branch, `Else` and right branch."""
    line = next(lines)
    if not (split := _SPLIT_PATTERN.fullmatch(line)):
        return str(int(float(line.removeprefix("Predict: "))))
    left = _subtree_to_sql(lines, feature_cols)
    _ = next(lines)
    right = _subtree_to_sql(lines, feature_cols)
    return (
        f"if(`{feature_cols[int(split[1])]}` <= {float(split[2])!r}D, {left}, {right})"
    )


@dataclass(frozen=True)
class Forest:
    """Decision trees stored as SQL strings for easy persistence. Each maps named feature columns to 0 or 1."""

    trees: tuple[str, ...]

    def votes(self) -> Column:
        """Return the fraction of trees that predict 1."""
        return F.expr(" + ".join(self.trees)) / len(self.trees)


def fit_forest(
    examples: DataFrame,
    *,
    max_rows: int,
    n_trees: int = 25,
    max_depth: int = 8,
    seed: int = 1,
) -> Forest:
    """Train a forest on up to `max_rows` of `examples`, which need a 0/1 `label` and non-null numeric features.

    The sample is ordered by a hash of its values, so the model doesn't depend on input partitioning.
    """
    feature_cols = [name for name in examples.columns if name != "label"]
    sample = checkpoint(bounded_sample(checkpoint(examples), max_rows, seed))
    if sample.select("label").distinct().count() < 2:
        raise ValueError("a forest needs examples of both labels")
    vectors = VectorAssembler(inputCols=feature_cols, outputCol="features").transform(
        sample
    )
    model = RandomForestClassifier(
        numTrees=n_trees, maxDepth=max_depth, minInstancesPerNode=2, seed=seed
    ).fit(vectors)
    tree_dumps = (
        map(str.strip, tree.toDebugString.splitlines()[1:]) for tree in model.trees
    )
    return Forest(tuple(_subtree_to_sql(lines, feature_cols) for lines in tree_dumps))
