"""Conform the fact table's six text columns: null for missing values, one spelling per name, one region per state.

Repairs are computed from the distinct values and their row counts. Only mappings that change a value are joined back,
so the fact table isn't shuffled unless the mappings are too large to broadcast.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from planledger.functions.text import fold_accents_and_whitespace, is_present
from planledger.runtime import checkpoint, prepare_lookup_join, map_concurrently
from planledger.schema import TEXT_COLUMNS

_LOCATION_COLUMNS = ("cidade", "uf", "regiao")
_REPAIR_COLUMN_GROUPS = (("tipo",), ("vertical",), _LOCATION_COLUMNS, ("produto",))


def _replace_with_group_mode(value_counts: DataFrame, column: str) -> DataFrame:
    """Replace `column` with the most frequent value in its `group`, unless the group is null or has only nulls."""
    counts = (
        value_counts.dropna(subset=[column])
        .groupBy("group", column)
        .agg(F.sum("rows").alias("rows"))
    )
    modes = prepare_lookup_join(
        counts.groupBy("group").agg(
            F.expr(f"min_by({column}, struct(-rows, {column})) AS usual")
        )
    )
    return (
        value_counts.join(modes, "group", "left")
        .withColumn(column, F.coalesce("usual", column))
        .drop("group", "usual")
    )


def _standardize_spelling(
    value_counts: DataFrame, column: str, *group_keys: str
) -> DataFrame:
    cleaned_df = value_counts.withColumn(
        column, F.when(is_present(column), F.col(column))
    )
    return _replace_with_group_mode(
        checkpoint(
            cleaned_df.withColumn(
                "group", F.struct(fold_accents_and_whitespace(column), *group_keys)
            )
        ),
        column,
    )


def _build_repair_mapping(fact: DataFrame, columns: tuple[str, ...]) -> DataFrame:
    """Build a lookup of `old` and `new` structs for each combination of `columns` that needs repair."""
    value_counts = (
        fact.groupBy(*columns)
        .agg(F.count("*").alias("rows"))
        .withColumn("old", F.struct(*columns))
    )
    if columns == _LOCATION_COLUMNS:
        value_counts = _standardize_spelling(
            _standardize_spelling(_standardize_spelling(value_counts, "uf"), "regiao"),
            "cidade",
            "uf",
        )
        value_counts = _replace_with_group_mode(
            value_counts.withColumn("group", F.col("uf")), "regiao"
        )
    else:
        value_counts = _standardize_spelling(value_counts, *columns)
    return prepare_lookup_join(
        value_counts.select("old", F.struct(*columns).alias("new")).filter("old != new")
    )


def conform_dimensions(fact: DataFrame) -> DataFrame:
    """Conform the text columns and add a `changes` array of (`column`, `old_value`, `new_value`) structs.

    Names that differ only in accents or whitespace get the most frequent spelling (per state, for cities). Every row
    with a state then gets that state's most frequent region. Ties go to the lexicographically smallest value.
    """
    mappings = map_concurrently(
        fact.sparkSession,
        lambda columns: _build_repair_mapping(fact, columns),
        _REPAIR_COLUMN_GROUPS,
    )
    conformed_df = fact.withColumn("source", F.struct(*TEXT_COLUMNS))
    for columns, mapping in zip(_REPAIR_COLUMN_GROUPS, mappings):
        joined_df = conformed_df.withColumn("old", F.struct(*columns)).join(
            mapping, "old", "left"
        )
        conformed_df = joined_df.withColumns(
            {name: F.coalesce("new", "old")[name] for name in columns}
        ).drop("old", "new")
    comparisons = (
        F.struct(
            F.lit(name).alias("column"),
            F.col("source")[name].alias("old_value"),
            F.col(name).alias("new_value"),
        )
        for name in TEXT_COLUMNS
    )
    changes = F.filter(
        F.array(*comparisons),
        lambda change: ~change["old_value"].eqNullSafe(change["new_value"]),
    )
    return conformed_df.select(*fact.columns, changes.alias("changes"))
