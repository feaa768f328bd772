"""Tests for fact row version history and the conformed fact table with standardized text values."""

from datetime import datetime

from planledger.operators.conforming import conform_dimensions
from planledger.operators.versions import find_overlapping_versions
from planledger.plans import repairs, version_history
from planledger.schema import STORED_FACT_COLUMNS
from tests.builders import fact, sent_line, lines_df, row
from tests.compare import assert_same_rows, values


def day(day_of_month: int) -> datetime:
    return datetime(2024, 6, day_of_month)


def test_corrections_open_close_and_reopen_versions(spark, warehouse):
    corrections = [
        sent_line(1, row("alfa"), replaces=1, sent="2024-06-01"),
        sent_line(2, row("loses the tie"), replaces=1, sent="2024-06-02"),
        sent_line(3, row("beta"), replaces=1, sent="2024-06-02"),
        sent_line(4, row("invalid", None), replaces=1, sent="2024-06-02"),
        *(
            sent_line(
                line_id, row(receita=0, custo=0), replaces=1, sent=f"2024-06-0{line_id}"
            )
            for line_id in (5, 6)
        ),
        sent_line(7, row("beta"), replaces=1, sent="2024-06-07"),
        sent_line(8, row(receita=0, custo=0), replaces=8, sent="2024-06-01"),
        sent_line(9, row("unknown"), replaces=8, sent="2024-06-09"),
    ]
    history_table = version_history.store_history(
        lines_df(spark, *corrections[::-1] * 2),
        fact(spark, row(), row("KEPT")),
        warehouse,
    )
    assert sorted(
        values(
            history_table.read(),
            "id",
            "version",
            "valid_from",
            "valid_to",
            "linha_id",
            "produto",
        )
    ) == [
        (1, 1, None, day(2), None, "ALFA"),
        (1, 2, day(2), day(5), 3, "BETA"),
        (1, 3, day(7), None, 7, "BETA"),
        (2, 1, None, None, None, "KEPT"),
        (8, 1, day(9), None, 9, "UNKNOWN"),
    ]
    assert values(
        warehouse.read_aside(version_history.REJECTED_VERSIONS), "linha_id"
    ) == [(4,)]
    snapshots = [
        sorted(values(version_history.fact_as_of(warehouse, day(n)), "produto"))
        for n in (1, 2, 5)
    ]
    assert snapshots == [[("ALFA",), ("KEPT",)], [("BETA",), ("KEPT",)], [("KEPT",)]]


def test_detects_overlapping_versions(spark):
    rows = [
        (1, 1, None, day(3)),
        (1, 2, day(2), None),
        (2, 1, None, None),
        (2, 2, day(2), None),
    ]
    rows += [(3, 1, None, day(2)), (3, 2, day(2), None), (4, 1, day(2), day(2))]
    versions_df = spark.createDataFrame(
        rows, "id bigint, version int, valid_from timestamp_ntz, valid_to timestamp_ntz"
    )
    assert sorted(values(find_overlapping_versions(versions_df), "id", "version")) == [
        (1, 2),
        (2, 2),
        (4, 1),
    ]


def test_dimensions_conform_to_most_frequent_value_and_every_change_is_logged(
    spark, warehouse
):
    rows = [
        *[row("AÇAÍ", cidade="SÃO JOSÉ")] * 2,
        row("ACAI", cidade="SAO  JOSE", regiao="SUL"),
        row("NAN", cidade="SAO JOSE", uf="SC", regiao=" "),
        row("PÉ", regiao=None),
        row("PE", uf=None, regiao="SUL"),
    ]
    conformed_table = repairs.store_conformed_fact(fact(spark, *rows), warehouse)
    assert sorted(
        values(conformed_table.read(), "id", "produto", "cidade", "regiao", "changed")
    )[1:] == [
        (2, "AÇAÍ", "SÃO JOSÉ", "SUDESTE", ""),
        (3, "AÇAÍ", "SÃO JOSÉ", "SUDESTE", "cidade,regiao,produto"),
        (4, None, "SAO JOSE", None, "regiao,produto"),
        (5, "PE", "VILA NOVA", "SUDESTE", "regiao,produto"),
        (6, "PE", "VILA NOVA", "SUL", ""),
    ]
    change_log_df = spark.read.parquet(f"{warehouse.folder}/{repairs.CHANGE_LOG}")
    assert_same_rows(
        values(change_log_df.filter("id = 5")),
        [(5, "regiao", None, "SUDESTE"), (5, "produto", "PÉ", "PE")],
    )
    assert change_log_df.count() == 7
    assert (
        conform_dimensions(conformed_table.read().select(*STORED_FACT_COLUMNS))
        .filter("size(changes) > 0")
        .isEmpty()
    )
