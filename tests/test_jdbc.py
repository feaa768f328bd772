"""Test JDBC publishing against Spark's bundled Derby database, which runs embedded and opens no port."""

import uuid

import duckdb
import pytest
from py4j.protocol import Py4JJavaError

from planledger.operators.views import VIEWS
from planledger.sources import jdbc
from planledger.sources.database_schema import build_ddl_statements
from planledger.sources.tables import read_fact
from tests.builders import fact, row
from tests.compare import assert_same_rows, values


@pytest.fixture
def database() -> jdbc.Database:
    return jdbc.Database(
        f"jdbc:derby:memory:test_{uuid.uuid4().hex};create=true", connections=3
    )


def test_copy_matches_source_and_overwrites_existing_rows(spark, awkward_dir, database):
    jdbc.copy_fact(fact(spark, row("OLD")), database, "fato")
    source_df = read_fact(spark, awkward_dir).repartition(3)
    target_df, row_count = jdbc.copy_fact(source_df, database, "fato")
    assert_same_rows(values(target_df), values(source_df))
    assert row_count == source_df.count()


@pytest.mark.parametrize("doubled_attempts", [1, 3])
def test_copy_detects_duplicates_from_task_retries(
    spark, database, monkeypatch, doubled_attempts
):
    original_overwrite = jdbc._overwrite
    duplicate_flags = iter([True] * doubled_attempts + [False])
    monkeypatch.setattr(
        jdbc,
        "_overwrite",
        lambda df, *args: original_overwrite(
            df.union(df) if next(duplicate_flags) else df, *args
        ),
    )
    if doubled_attempts == 1:
        target_df, row_count = jdbc.copy_fact(fact(spark, row()), database, "fato")
        assert target_df.count() == row_count == 1
    else:
        with pytest.raises(jdbc.IncompleteCopyError):
            jdbc.copy_fact(fact(spark, row()), database, "fato")


def test_constraint_violation_fails_without_retry(spark, database, monkeypatch):
    connection = spark._jvm.java.sql.DriverManager.getConnection(database.url)
    connection.createStatement().execute(
        'CREATE TABLE fato ("id" bigint PRIMARY KEY, "vidas" int)'
    )
    connection.close()

    original_overwrite, attempts = jdbc._overwrite, []
    monkeypatch.setattr(
        jdbc,
        "_overwrite",
        lambda *args: attempts.append(1) or original_overwrite(*args),
    )
    with pytest.raises(Py4JJavaError, match="duplicate key"):
        jdbc.copy_fact(
            fact(spark, row(id=1), row(id=1)).select("id", "vidas"), database, "fato"
        )
    assert len(attempts) == 1


def test_aggregate_pushdown_returns_monthly_totals(spark, database):
    jdbc.copy_fact(
        fact(spark, *[row(receita=9e12, custo=None)] * 3, row(periodo="2024-02")),
        database,
        "fato",
    )
    assert sorted(values(database.monthly_money(spark, "fato"))) == [
        ("2024-01", 27e12, None),
        ("2024-02", 1000, 800),
    ]


def test_database_error_fails_job(spark):
    with pytest.raises(Py4JJavaError, match="not found"):
        jdbc.copy_fact(
            fact(spark, row()), jdbc.Database("jdbc:derby:memory:absent"), "fato"
        )


def test_database_repr_omits_credentials():
    # The URL and password are dummy test values.
    assert "made-up" not in repr(
        jdbc.Database("jdbc:x://host?password=made-up", {"password": "made-up"})
    )


def test_ddl_creates_equivalent_views_in_duckdb(spark, awkward_dir):
    with duckdb.connect() as connection:
        for statement in build_ddl_statements("fato"):
            connection.execute(statement)
        connection.read_parquet(f"{awkward_dir}/fato_assistencial.parquet").insert_into(
            "fato"
        )
        for view in VIEWS:
            assert_same_rows(
                values(view.of(read_fact(spark, awkward_dir))),
                connection.table(view.name).fetchall(),
            )
