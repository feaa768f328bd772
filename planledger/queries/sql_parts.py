"""Shared fragments for the DuckDB reference SQL that the tests compare the Spark queries against.

This module imports nothing from the package and implements its own exact arithmetic on cents as 128-bit
integers, so that bugs in the Spark code are not reproduced here.
"""

TEXT_COLUMNS = ("tipo", "vertical", "cidade", "uf", "regiao", "produto")
MEASURES = "vidas, receita, custo, usuarios, procedimentos"
FACT_COLUMNS = f"periodo, ano, mes, ano_mes, {', '.join(TEXT_COLUMNS)}, {MEASURES}"
SEGMENT_KEYS = "ano_mes, ano, mes, tipo, vertical, regiao, uf, produto"
MAIN_TOTALS = "total_vidas, total_receita, total_custo"

PERIOD_MONTH = "strftime(periodo, '%Y-%m')"
CALENDAR = (
    f"year(periodo)::INT AS ano, month(periodo)::INT AS mes, {PERIOD_MONTH} AS ano_mes"
)
ACTIVE = "NOT coalesce(receita = 0 AND custo = 0, false)"
TEXT_LIMITS = {
    "tipo": 50,
    "vertical": 50,
    "cidade": 120,
    "uf": 2,
    "regiao": 50,
    "produto": 120,
}
_WITHIN_TEXT_LIMITS = " AND ".join(
    f"coalesce(length({name}), 0) <= {limit}" for name, limit in TEXT_LIMITS.items()
)
VALID = f"periodo IS NOT NULL AND {_WITHIN_TEXT_LIMITS}"


def normalize_text(column: str) -> str:
    whitespace = r"[\s\p{Z}\x{0B}\x{85}]+"
    return f"upper(replace(regexp_replace({column}, '^{whitespace}|{whitespace}$', '', 'g'), 'ß', 'SS'))"


def fold_accents_and_spaces(column: str) -> str:
    return rf"trim(regexp_replace(strip_accents({column}), '[\s\pZ\x{{0B}}\x{{85}}]+', ' ', 'g'))"


def normalize_text_columns(fill_value: str = "NULL") -> str:
    return ", ".join(
        f"coalesce({normalize_text(name)}, {fill_value}) AS {name}"
        for name in TEXT_COLUMNS
    )


def standardize(table: str, fill_value: str = "NULL") -> str:
    return f"(SELECT * REPLACE ({normalize_text_columns(fill_value)}), {CALENDAR} FROM {table})"


def to_cents(amount: str) -> str:
    return f"(({amount}) * 100)::HUGEINT"


def safe_divide(numerator: str, denominator: str, scale: int = 1) -> str:
    return f"(({numerator})::DOUBLE / nullif(({denominator})::DOUBLE, 0) * {scale})"


def rounded(numerator: str, denominator: str, scale: int, decimals: int) -> str:
    dividend = f"{to_cents(numerator)} * {scale * 10**decimals}"
    divisor = f"nullif({to_cents(denominator)}, 0)"
    quotient = f"sign({dividend}) * sign({divisor}) * ((2 * abs({dividend}) + abs({divisor})) // (2 * abs({divisor})))"
    return f"(({quotient})::DOUBLE / {10**decimals})"


def ratio_exceeds(numerator: str, denominator: str, scale: int, threshold: int) -> str:
    return f"(({to_cents(numerator)} * {scale} - {to_cents(denominator)} * {threshold}) * sign({denominator}) > 0)"


# Each ratio is a (numerator, denominator, scale) tuple.
REVENUE_PER_LIFE = ("total_receita", "total_vidas", 1)
COST_PER_LIFE = ("total_custo", "total_vidas", 1)
LOSS_RATIO = ("total_custo", "total_receita", 100)
MARGIN = ("total_receita - total_custo", "total_receita", 100)
UTILISATION = ("total_usuarios", "total_vidas", 1)
PRIOR_COST_PER_LIFE = ("prior_custo", "prior_vidas", 1)
COST_PER_LIFE_CHANGE = (
    "total_custo * nullif(prior_vidas, 0) - prior_custo * total_vidas",
    "prior_custo * total_vidas",
    100,
)
LIVES_GROWTH = ("total_vidas - prior_vidas", "prior_vidas", 100)

INDICATORS = {
    "receita_media_por_vida": REVENUE_PER_LIFE,
    "custo_medio_por_vida": COST_PER_LIFE,
    "sinistralidade_pct": LOSS_RATIO,
    "margem_operacional_pct": MARGIN,
    "frequencia_utilizacao": UTILISATION,
}


def indicator_columns_sql(fill_value: str = "NULL") -> str:
    return ", ".join(
        f"coalesce({safe_divide(*ratio)}, {fill_value}) AS {name}"
        for name, ratio in INDICATORS.items()
    )


def totals(keys: str, source: str = "fato_assistencial", empty: str = "NULL") -> str:
    """Build a subquery that sums the five measures by `keys`, which may also include aggregate expressions."""
    sql_types = {
        name: "DECIMAL(25, 2)" if name in ("receita", "custo") else "BIGINT"
        for name in MEASURES.split(", ")
    }
    sum_exprs = ", ".join(
        f"coalesce(sum({name}), {empty})::{sql_type} AS total_{name}"
        for name, sql_type in sql_types.items()
    )
    return f"(SELECT {keys}, {sum_exprs} FROM {source} GROUP BY ALL)"


def with_prior_month(product_months: str) -> str:
    lag_exprs = ", ".join(
        f"lag(total_{name}) OVER series AS prior_{name}"
        for name in MEASURES.split(", ")
    )
    return f"""(SELECT *, lag(ano_mes) OVER series AS previous_month, {lag_exprs} FROM {product_months}
        WINDOW series AS (PARTITION BY produto ORDER BY ano_mes))"""


def latest(source: str) -> str:
    return f"(SELECT * FROM {source} QUALIFY ano_mes = max(ano_mes) OVER ())"


def ranked_query(query: str, order_by: str, limit: int | None = None) -> str:
    limit_clause = f"LIMIT {limit}" if limit else ""
    return f"SELECT (row_number() OVER (ORDER BY {order_by}))::INT AS position, * FROM ({query}) ORDER BY position {limit_clause}"


CLEANED_ROWS = (
    f"(SELECT {FACT_COLUMNS} FROM {standardize('base_bruta')} WHERE {ACTIVE})"
)
CLEANED_DATED_ROWS = f"(SELECT * FROM {CLEANED_ROWS} WHERE periodo IS NOT NULL)"
FACT_BY_PERIOD = (
    f"(SELECT * REPLACE ({PERIOD_MONTH} AS ano_mes) FROM fato_assistencial)"
)

NEW_LINES = f"""(SELECT DISTINCT linha_id, {FACT_COLUMNS} FROM {standardize("remessas")}
    WHERE fato_id IS NULL AND {ACTIVE} AND {VALID})"""

_LATEST_CORRECTIONS = f"""(SELECT fato_id AS id, {FACT_COLUMNS} FROM {standardize("remessas")}
    WHERE fato_id IS NOT NULL AND {VALID}
    QUALIFY row_number() OVER (PARTITION BY fato_id ORDER BY enviado_em DESC, linha_id DESC) = 1)"""

CORRECTED_FACT = f"""(SELECT * FROM fato_assistencial WHERE id NOT IN (SELECT id FROM {_LATEST_CORRECTIONS})
    UNION ALL BY NAME SELECT * FROM {_LATEST_CORRECTIONS} WHERE {ACTIVE})"""
