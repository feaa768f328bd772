"""Star schema: a narrow fact table with time, product, contract, location and vertical dimensions.

Surrogate keys are hashes of the dimension attributes, so they are assigned in one pass without a skewed join
on product. The low bits of each hash are reserved for a collision index; only members with a nonzero index
need a lookup join.
"""

from functools import reduce
from operator import and_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from planledger.runtime import checkpoint, map_concurrently
from planledger.schema import CALENDAR_COLUMNS, FACT_COLUMNS, MEASURES, ddl
from planledger.sources.storage import claim_output_folder

_FREE_BITS = 4


class ReferentialIntegrityError(RuntimeError):
    """A foreign key in the fact table does not match exactly one dimension row."""


class Dimension(NamedTuple):
    """A dimension's table name, surrogate key column and attribute columns."""

    table: str
    key: str
    attributes: tuple[str, ...]

    def read(self, spark: SparkSession, folder: str) -> DataFrame:
        return spark.read.schema(f"{self.key} bigint, {ddl(*self.attributes)}").parquet(
            f"{folder}/{self.table}"
        )

    def hashed(self, free_bits: int) -> Column:
        """Return the hash of the attributes with the lowest `free_bits` bits cleared."""
        # xxhash64 skips nulls, so hash the null flags too; otherwise (null, 'X') and ('X', null) would collide.
        digest = F.xxhash64(*self.attributes, *map(F.isnull, self.attributes))
        return F.shiftleft(F.shiftright(digest, free_bits), free_bits)


DIMENSIONS = (
    Dimension("dim_tempo", "tempo_key", CALENDAR_COLUMNS),
    Dimension("dim_produto", "produto_key", ("produto",)),
    Dimension("dim_contrato", "contrato_key", ("tipo",)),
    Dimension("dim_local", "local_key", ("cidade", "uf", "regiao")),
    Dimension("dim_vertical", "vertical_key", ("vertical",)),
)
KEYS = tuple(dimension.key for dimension in DIMENSIONS)


def _write_dimension(
    fact: DataFrame, dimension: Dimension, folder: str, free_bits: int
) -> DataFrame | None:
    """Write a dimension table and return the members whose key was offset by a hash collision, or None."""
    hash_key = dimension.hashed(free_bits)
    offset = (
        F.row_number().over(Window.partitionBy(hash_key).orderBy(*dimension.attributes))
        - 1
    )
    dim_df = (
        fact.select(*dimension.attributes)
        .distinct()
        .select((hash_key + offset).alias(dimension.key), "*")
    )
    dim_df.write.parquet(f"{folder}/{dimension.table}", mode="overwrite")
    collisions_df = dimension.read(fact.sparkSession, folder).filter(
        F.col(dimension.key) != hash_key
    )
    return None if collisions_df.isEmpty() else checkpoint(collisions_df)


def _with_key(
    fact: DataFrame,
    dimension: Dimension,
    collisions_df: DataFrame | None,
    free_bits: int,
) -> DataFrame:
    hash_key = dimension.hashed(free_bits)
    if collisions_df is None:
        return fact.withColumn(dimension.key, hash_key)
    join_condition = reduce(
        and_,
        (fact[name].eqNullSafe(collisions_df[name]) for name in dimension.attributes),
    )
    joined_df = fact.join(collisions_df, join_condition, "left").select(
        fact["*"], dimension.key
    )
    return joined_df.withColumn(dimension.key, F.coalesce(dimension.key, hash_key))


def read_star_fact(spark: SparkSession, folder: str) -> DataFrame:
    """Read the star schema's fact table of ids, foreign keys and measures."""
    keys_ddl = ", ".join(f"{key} bigint" for key in ("id", *KEYS))
    return spark.read.schema(f"{keys_ddl}, {ddl(*MEASURES)}").parquet(f"{folder}/fato")


def check_keys(spark: SparkSession, folder: str) -> None:
    """Raise `ReferentialIntegrityError` unless every stored foreign key matches exactly one dimension row."""
    fact_keys = (
        read_star_fact(spark, folder)
        .unpivot([], list(KEYS), "dimension", "key")
        .withColumn("rows", F.lit(0))
    )
    dim_keys = (
        dim.read(spark, folder).selectExpr(f"'{dim.key}'", dim.key, "1")
        for dim in DIMENSIONS
    )
    matches = (
        reduce(DataFrame.union, dim_keys, fact_keys)
        .groupBy("dimension", "key")
        .agg(F.sum("rows").alias("rows"))
    )
    if violation := matches.filter("rows <> 1").first():
        raise ReferentialIntegrityError(
            f"{violation.dimension} {violation.key} finds {violation.rows} dimension rows"
        )


def build_star_schema(
    fact: DataFrame, output: str, *, free_bits: int = _FREE_BITS
) -> str:
    """Write the five dimensions and the fact table, check referential integrity, and return the output folder."""
    spark = fact.sparkSession
    folder = claim_output_folder(spark, output, "star")
    collisions = map_concurrently(
        spark, lambda dim: _write_dimension(fact, dim, folder, free_bits), DIMENSIONS
    )
    keyed_df = fact
    for dimension, collisions_df in zip(DIMENSIONS, collisions):
        keyed_df = _with_key(keyed_df, dimension, collisions_df, free_bits)
    keyed_df.select("id", *KEYS, *MEASURES).write.parquet(
        f"{folder}/fato", mode="overwrite"
    )
    check_keys(spark, folder)
    return folder


def read_star(spark: SparkSession, folder: str) -> DataFrame:
    """Read the fact table joined to its dimensions. Spark broadcasts a dimension only if its files are small."""
    star_df = read_star_fact(spark, folder)
    for dimension in DIMENSIONS:
        star_df = star_df.join(dimension.read(spark, folder), dimension.key)
    return star_df.select("id", *KEYS, *FACT_COLUMNS)
