"""Generate a synthetic test dataset that is far dirtier than production data.

Values are sampled from short lists of edge cases, so that ties, zero divisors, exact thresholds, rounding midpoints,
all-null groups, gaps and duplicates all occur many times.
"""

import random
from datetime import date
from decimal import Decimal
from pathlib import Path

from tests.builders import sent_line, row, write_tables

_MONTHS = [
    f"{year}-{month:02d}" for year in (2023, 2024) for month in (1, 2, 3, 4, 10, 11, 12)
] + ["2024-03-10", "2025-02"]
_PRODUCTS = [
    None,
    "",
    "NAN",
    "007",
    "TAVURÃ ESSENCIAL",
    'A "B", C\\',
    "LINHA\r\nDUPLA",
    "\U0001d400",
    "Ａ",
    "WEIß",
]
_MISSPELT_PRODUCTS = ["TAVURA ESSENCIAL", "TAVURA\N{COMBINING TILDE}\xa0 ESSENCIAL"]
_INCONSISTENT_FIELDS = [
    *({"ano_mes": label} for label in ("2024-12", "2024/1", "2023-01-15", "1 '%ã{}")),
    {"ano": 0},
    {"mes": 13},
    {"uf": "NAN"},
]
_PADDING = ["", "", " ", "\t", "\n", "\xa0", "\N{EM SPACE}"]


def _random_fact_row(choice) -> dict:
    return row(
        choice([*_PRODUCTS, *_MISSPELT_PRODUCTS, *(f"P{i}" for i in range(40))]),
        choice(_MONTHS),
        choice([None, -1, 0, 0, 8, 10, 29, 30, 30, 40, 100, 2000]),
        choice([None, -200, 0, 0, 100.10, 400, 1000, 1000, 2000, 10000, 10000]),
        choice([None, -300, 0, 1, 90.09, 100.10, 900, 990, 1000, 1100, 1210, 10004]),
        tipo=choice(["COLETIVO", "COLETIVO", "INDIVIDUAL", "INDIVIDUAL", "", None]),
        vertical=choice(["HOSPITALAR", "HOSPITALAR", None]),
        cidade=choice(["VILA NOVA", "SP", None]),
        uf=choice(["SP", "SP", None]),
        regiao=choice(["NORTE", "NORTE", "SUL", None]),
        usuarios=choice([None, 0, 1, 5, 5, 120]),
        procedimentos=choice([None, 0, 7, 7, 30]),
    )


def _random_sheet_row(choice) -> dict:
    record = _random_fact_row(choice)
    for name in ("tipo", "vertical", "cidade", "uf", "regiao", "produto"):
        if record[name] is not None:
            record[name] = (
                choice(_PADDING)
                + choice([str.lower, str.title, str])(record[name])
                + choice(_PADDING)
            )
    return record | choice(
        [{}] * 20
        + [
            {"periodo": None},
            {"uf": "sß"},
            {"produto": "x" * 121},
            {"produto": "x" * 120},
        ]
    )


def _with_boundary_values(record: dict, choice) -> dict:
    """Randomly override some fields with boundary values for their types."""
    counts = [
        {name: limit}
        for name in ("vidas", "usuarios", "procedimentos")
        for limit in (2**31 - 1, -(2**31))
    ]
    limits = ("9999999999999.99", "-9999999999999.99", "0.01")
    amounts = [
        {name: Decimal(limit)} for name in ("receita", "custo") for limit in limits
    ]
    periods = [{"periodo": date(1900, 1, 31)}, {"periodo": date(1500, 12, 1)}]
    for overrides in (counts, amounts, periods):
        record = record | choice([{}] * 12 + overrides)
    return record


def write_edge_case_tables(
    folder: Path, seed: int = 1, *, extreme: bool = False
) -> str:
    """Write the edge-case dataset. With `extreme`, also include boundary values and inconsistent fact rows."""
    rng = random.Random(seed)
    choice = rng.choice
    fact_rows = [_random_fact_row(choice) for _ in range(1200)]
    sheet_rows = [_random_sheet_row(choice) for _ in range(1200)]
    sent_lines = [
        sent_line(
            line_id,
            _random_sheet_row(choice),
            replaces=choice(
                [None, None, rng.randrange(1, 60), rng.randrange(5000, 5010)]
            ),
            sent=choice(["2024-12-31 23:59", "2025-01-01 00:00", "2025-02-01 08:00"]),
        )
        for line_id in range(600)
    ]
    if extreme:
        fact_rows, sheet_rows, sent_lines = (
            [_with_boundary_values(record, choice) for record in rows]
            for rows in (fact_rows, sheet_rows, sent_lines)
        )
        fact_rows = [
            record | choice([{}] * 40 + _INCONSISTENT_FIELDS) for record in fact_rows
        ]
    sent_lines += rng.choices(sent_lines, k=150)
    rng.shuffle(sent_lines)
    return write_tables(
        folder,
        sheet_rows + sheet_rows[:60],
        fact_rows + fact_rows[:60] + fact_rows[:10],
        sent_lines,
    )
