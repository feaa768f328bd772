"""DuckDB reference SQL for the queries in `dashboard`."""

from planledger.queries import sql_parts as sql

_CLEANED_ROWS = f"""(SELECT * FROM {sql.standardize("base_bruta", "'NAN'")} WHERE periodo IS NOT NULL AND {sql.ACTIVE})"""


def _table(keys: str) -> str:
    return f"(SELECT *, {sql.indicator_columns_sql('0')} FROM {sql.totals(keys, _CLEANED_ROWS, '0')})"


def _ratio_sort_key(numerator: str, denominator: str, scale: int) -> str:
    """Build a two-part integer sort key: the ratio in millionths, then its next seven decimal digits."""
    dividend = f"{sql.to_cents(numerator)} * {scale * 10**6}"
    divisor = f"nullif({sql.to_cents(denominator)}, 0)"
    return f"[coalesce({dividend} // {divisor}, 0), coalesce({dividend} % {divisor} * {10**7} // {divisor}, 0)]"


def _format_thousands(integer_expr: str) -> str:
    return f"replace(format('{{:,}}', ({integer_expr})::BIGINT), ',', '.')"


def _format_currency(amount: str) -> str:
    abs_cents = f"abs({sql.to_cents(amount)})"
    fraction = f"printf(',%02d', ({abs_cents} % 100)::INT)"
    return f"'R$ ' || if({amount} < 0, '-', '') || {_format_thousands(f'{abs_cents} // 100')} || {fraction}"


def _format_percent(value: str) -> str:
    return f"replace(printf('%.1f%%', coalesce({value}, 0)), '.', ',')"


_FORMATS = f"""
    {_format_thousands("total_vidas")} AS vidas_fmt,
    {_format_currency("total_receita")} AS receita_fmt,
    {_format_currency("total_custo")} AS custo_fmt,
    {_format_percent("sinistralidade_pct")} AS sinistralidade_fmt,
    {_format_percent(sql.safe_divide("total_receita::DOUBLE - total_custo::DOUBLE", "total_receita", 100))} AS margem_fmt,
    printf('%.3f', frequencia_utilizacao) AS frequencia_fmt
"""

_PRODUCTS = _table("ano_mes, produto")
_SERIES = sql.with_prior_month(_PRODUCTS)
_LATEST_PRODUCTS = f"(SELECT *, {sql.ratio_exceeds(*sql.LOSS_RATIO, 100)} AS deficitario FROM {sql.latest(_PRODUCTS)})"
_LOSS_ORDER = _ratio_sort_key(*sql.LOSS_RATIO)
_COST_SPIKE = (
    f"total_vidas >= 30 AND {sql.ratio_exceeds(*sql.COST_PER_LIFE_CHANGE, 10)}"
)
_RISKY_GROWTH = f"total_vidas > prior_vidas AND prior_vidas > 0 AND {sql.ratio_exceeds(*sql.LOSS_RATIO, 90)}"
_ALERT_COLUMNS = f"""
    position, ano_mes, produto, {sql.MAIN_TOTALS}, total_usuarios, total_procedimentos, {", ".join(sql.INDICATORS)},
    coalesce({sql.safe_divide(*sql.PRIOR_COST_PER_LIFE)}, 0) AS custo_mes_anterior,
    {sql.safe_divide(*sql.COST_PER_LIFE_CHANGE)} AS variacao_custo_pct
"""

AGGREGATE_KPIS = f"SELECT * FROM {_table('ano_mes, uf, cidade')}"

PRODUCT_MONTHLY = f"SELECT * FROM {_PRODUCTS}"

REGION_MONTHLY = f"SELECT * FROM {_table('ano_mes, regiao')}"

CONTRACT_MONTHLY = f"SELECT * FROM {_table('ano_mes, tipo')}"

LIVES_TREND = f"""
SELECT produto, ano_mes, total_vidas, prior_vidas AS vidas_anterior,
    {sql.safe_divide(*sql.LIVES_GROWTH)} AS crescimento_vidas_pct
FROM {_SERIES}
"""

FORMAT_KPI_TABLE = f"SELECT ano_mes, produto, {_FORMATS} FROM {_PRODUCTS}"

DASH_META = f"SELECT max(ano_mes) AS latestMonth, 'base_bruta' AS generatedFrom FROM {_CLEANED_ROWS} HAVING count(*) > 0"

DASH_CARDS = f"""
SELECT unnest([1, 2, 3, 4, 5, 6]) AS position,
    unnest(['Vidas', 'Receita total', 'Custo total', 'Sinistralidade', 'Margem operacional', 'Frequencia']) AS label,
    unnest([vidas_fmt, receita_fmt, custo_fmt, sinistralidade_fmt, margem_fmt, frequencia_fmt]) AS value,
    unnest([
        'Competencia ' || ano_mes, 'Premios/receitas no periodo', 'Eventos assistenciais',
        'Custo / Receita', '(Receita - Custo) / Receita', 'Usuarios / Vidas'
    ]) AS hint
FROM (SELECT ano_mes, {_FORMATS} FROM {sql.latest(_table("ano_mes"))})
"""

DASH_MONTHLY = f"SELECT * FROM {_table('ano_mes')} ORDER BY ano_mes"

DASH_PRODUCT_LATEST = (
    f"SELECT * FROM {_LATEST_PRODUCTS} ORDER BY {_LOSS_ORDER} DESC, produto"
)

DASH_REGION_LATEST = f"SELECT * FROM {sql.latest(_table('ano_mes, regiao'))} ORDER BY {_LOSS_ORDER} DESC, regiao"

DASH_CONTRACT_LATEST = (
    f"SELECT * FROM {sql.latest(_table('ano_mes, tipo'))} ORDER BY tipo"
)

DASH_DEFICIT_PRODUCTS = f"SELECT * FROM {_LATEST_PRODUCTS} WHERE deficitario ORDER BY {_LOSS_ORDER} DESC, produto"

DASH_LOW_LIVES = sql.ranked_query(
    f"SELECT * FROM {_LATEST_PRODUCTS} WHERE total_vidas < 30",
    f"total_vidas, {_LOSS_ORDER} DESC, produto",
    10,
)

_TOP_COST_SPIKES = sql.ranked_query(
    f"SELECT * FROM {_SERIES} WHERE {_COST_SPIKE}",
    f"{_ratio_sort_key(*sql.COST_PER_LIFE_CHANGE)} DESC, ano_mes, produto",
    10,
)

DASH_COST_ALERTS = f"SELECT {_ALERT_COLUMNS} FROM ({_TOP_COST_SPIKES})"

_TOP_RISKY_GROWTH = sql.ranked_query(
    f"SELECT * FROM {_SERIES} WHERE {_RISKY_GROWTH}",
    f"{_LOSS_ORDER} DESC, ano_mes, produto",
    10,
)

DASH_GROWTH_ALERTS = f"""
SELECT {_ALERT_COLUMNS}, prior_vidas AS vidas_anterior, {sql.safe_divide(*sql.LIVES_GROWTH)} AS crescimento_vidas_pct
FROM ({_TOP_RISKY_GROWTH})
"""

DASH_TOP_PRODUCTS = sql.ranked_query(
    f"SELECT * FROM {_LATEST_PRODUCTS} WHERE total_vidas >= 30 ORDER BY {_LOSS_ORDER} DESC, produto LIMIT 12",
    f"{_LOSS_ORDER}, produto DESC",
)

PRODUCT_WATCHLIST = f"""
SELECT * FROM (
    SELECT produto, ano_mes, total_vidas, sinistralidade_pct,
        {sql.ratio_exceeds(*sql.LOSS_RATIO, 100)} AS deficitario,
        total_vidas < 30 AS low_volume,
        coalesce({_COST_SPIKE}, false) AS cost_spike,
        coalesce({_RISKY_GROWTH}, false) AS risky_growth
    FROM {sql.latest(_SERIES)}
)
WHERE deficitario OR low_volume OR cost_spike OR risky_growth
"""
