import pytest

from planledger.plans.star_schema import (
    DIMENSIONS,
    ReferentialIntegrityError,
    build_star_schema,
    check_keys,
    read_star,
)
from planledger.sources.tables import read_fact
from tests.compare import assert_same_rows, values


@pytest.mark.parametrize(
    "options", [{}, {"free_bits": 62}], ids=["whole hashes", "colliding hashes"]
)
def test_star_schema_round_trips_with_unique_deterministic_surrogate_keys(
    spark, awkward_dir, tmp_path, options
):
    fact_df = read_fact(spark, awkward_dir)
    star_df = read_star(
        spark, build_star_schema(fact_df, str(tmp_path / "first"), **options)
    )
    assert_same_rows(values(star_df, *fact_df.columns), values(fact_df))
    for dimension in DIMENSIONS:
        members = set(values(star_df, dimension.key, *dimension.attributes))
        assert (
            len(members)
            == len({member[0] for member in members})
            == len({member[1:] for member in members})
        )

    rebuilt_df = read_star(
        spark,
        build_star_schema(fact_df.repartition(5), str(tmp_path / "second"), **options),
    )
    assert_same_rows(values(rebuilt_df), values(star_df))


@pytest.mark.parametrize(("mode", "found"), [("append", 2), ("overwrite", 0)])
def test_duplicate_or_missing_dimension_row_fails_integrity_check(
    spark, awkward_dir, tmp_path, mode, found
):
    star_dir = build_star_schema(read_fact(spark, awkward_dir), str(tmp_path))
    contracts_df = spark.read.parquet(f"{star_dir}/dim_contrato")
    spark.createDataFrame(contracts_df.limit(1).toArrow()).write.parquet(
        f"{star_dir}/dim_contrato", mode=mode
    )
    with pytest.raises(
        ReferentialIntegrityError, match=f"contrato_key .* finds {found} "
    ):
        check_keys(spark, star_dir)
