"""Column names, types and limits of the tables that the library reads and writes.

Column names are in Portuguese to match the operator's published data model.
"""

CALENDAR_COLUMNS = ("periodo", "ano", "mes", "ano_mes")
TEXT_COLUMNS = ("tipo", "vertical", "cidade", "uf", "regiao", "produto")
MEASURES = ("vidas", "receita", "custo", "usuarios", "procedimentos")
MONEY_MEASURES = ("receita", "custo")

SHEET_COLUMNS = ("periodo", *TEXT_COLUMNS, *MEASURES)
FACT_COLUMNS = (*CALENDAR_COLUMNS, *TEXT_COLUMNS, *MEASURES)
STORED_FACT_COLUMNS = ("id", *FACT_COLUMNS)
SENT_LINE_COLUMNS = ("linha_id", "enviado_em", "fato_id", *SHEET_COLUMNS)

# A segment is the finest reporting grain: all dimensions except city and day.
SEGMENT_KEYS = ("ano_mes", "ano", "mes", "tipo", "vertical", "regiao", "uf", "produto")

MONEY = "decimal(15,2)"
MONEY_TOTAL = "decimal(25,2)"

COLUMN_TYPES = {
    "id": "bigint",
    "linha_id": "bigint",
    "fato_id": "bigint",
    "enviado_em": "timestamp_ntz",
    "arquivo": "string",
    "linha": "int",
    "periodo": "date",
    "ano": "int",
    "mes": "int",
    "ano_mes": "string",
    **dict.fromkeys(TEXT_COLUMNS, "string"),
    **{name: MONEY if name in MONEY_MEASURES else "int" for name in MEASURES},
    **{
        f"total_{name}": MONEY_TOTAL if name in MONEY_MEASURES else "bigint"
        for name in MEASURES
    },
}

# Maximum length, in characters, of each text column in the typed fact table.
TEXT_LIMITS = {
    "ano_mes": 7,
    "tipo": 50,
    "vertical": 50,
    "cidade": 120,
    "uf": 2,
    "regiao": 50,
    "produto": 120,
}

# Placeholder for missing text in the CSV export and the dashboard.
MISSING_TEXT = "NAN"


def ddl(*columns: str) -> str:
    """Return the DDL schema string for the given columns."""
    return ", ".join(f"{name} {COLUMN_TYPES[name]}" for name in columns)
