"""DuckDB reference SQL for the queries in `jobs` that read tables rather than files."""

from planledger.queries import reports_sql
from planledger.queries import sql_parts as sql

_COUNTS = "ano_mes, count(*) AS total_linhas"
_LOSS_RATIO = sql.safe_divide(*sql.LOSS_RATIO)

_VIOLATIONS = ", ".join(
    f"count(*) FILTER (length({name}) > {limit})"
    for name, limit in sql.TEXT_LIMITS.items()
)

ENFORCE_FACT_CONTRACT = f"""
SELECT unnest({["periodo", *sql.TEXT_LIMITS]}) AS rule, unnest(counts) AS violations,
    rows_checked, list_sum(counts) = 0 AS load_allowed
FROM (SELECT [count(*) - count(periodo), {_VIOLATIONS}] AS counts, count(*) AS rows_checked FROM {sql.CLEANED_ROWS})
"""

REPLACE_FACT_TABLE = f"""
SELECT * FROM {sql.totals(f"{_COUNTS}, count(DISTINCT produto) AS products", sql.CLEANED_DATED_ROWS)}
"""

REBUILD_SERVING_LAYER = f"""
SELECT sent.ano_mes, loaded_rows, quarantined_rows, total_vidas,
    {sql.rounded(*sql.LOSS_RATIO, 2)} AS sinistralidade_pct, {sql.rounded(*sql.MARGIN, 2)} AS margem_pct
FROM (
    SELECT ano_mes, count(*) FILTER ({sql.VALID}) AS loaded_rows, count(*) - loaded_rows AS quarantined_rows
    FROM {sql.CLEANED_ROWS} GROUP BY ano_mes
) sent LEFT JOIN {sql.totals("ano_mes", f"{sql.CLEANED_ROWS} WHERE {sql.VALID}")} USING (ano_mes)
"""

FACT_LOOKUP = """
SELECT lookup, id, periodo, ano_mes, tipo, regiao, produto, vidas, receita, custo
FROM (
    SELECT *, unnest(['periodo', 'ano_mes', 'produto', 'regiao', 'tipo']) AS lookup,
        unnest([
            periodo >= DATE '2024-03-10' AND periodo <= DATE '2024-04-01',
            ano_mes = '2025-02', produto = 'TAVURÃ ESSENCIAL', regiao = 'NORTE', tipo = 'INDIVIDUAL'
        ]) AS found
    FROM fato_assistencial
)
WHERE found
"""

UPSERT_FACT_CORRECTIONS = f"SELECT id, {sql.FACT_COLUMNS} FROM {sql.CORRECTED_FACT}"

_EXTENDED_FACT = (
    f"(SELECT * FROM fato_assistencial UNION ALL BY NAME SELECT * FROM {sql.NEW_LINES})"
)
_ADDED = """ano_mes, count(id) AS rows_before, count(linha_id) AS rows_added,
    coalesce(sum(custo) FILTER (id IS NULL), 0)::DECIMAL(25, 2) AS custo_added"""

APPEND_LATE_ROWS = f"""
SELECT * EXCLUDE (total_usuarios, total_procedimentos) FROM {sql.totals(_ADDED, _EXTENDED_FACT, "0")}
"""

_RELOADED_FACT = f"""(
    SELECT *, false AS reloaded FROM fato_assistencial
    WHERE ano_mes NOT IN (SELECT {sql.PERIOD_MONTH} FROM base_bruta WHERE periodo IS NOT NULL)
    UNION ALL BY NAME SELECT *, true AS reloaded FROM {sql.CLEANED_DATED_ROWS}
)"""

RELOAD_MONTHS = f"""
SELECT ano_mes, reloaded, total_linhas, {sql.MAIN_TOTALS} FROM {sql.totals(f"reloaded, {_COUNTS}", _RELOADED_FACT)}
"""

KEEP_FACT_HISTORY = f"""
WITH sent AS (
    SELECT fato_id AS id, enviado_em AS valid_from, linha_id, {sql.FACT_COLUMNS}, {sql.ACTIVE} AS opens
    FROM {sql.standardize("remessas")} WHERE fato_id IS NOT NULL AND {sql.VALID}
    QUALIFY row_number() OVER (PARTITION BY fato_id, enviado_em ORDER BY linha_id DESC) = 1
), events AS (
    SELECT *, if(opens, to_json(struct_pack({sql.FACT_COLUMNS}))::VARCHAR, '') AS content
    FROM (SELECT *, true AS opens FROM fato_assistencial UNION ALL BY NAME SELECT * FROM sent)
), changes AS (
    SELECT * FROM events QUALIFY content <> lag(content, 1, '') OVER (PARTITION BY id ORDER BY valid_from NULLS FIRST)
)
SELECT id, (sum(opens::INT) OVER in_time)::INT AS version, valid_from, lead(valid_from) OVER in_time AS valid_to,
    linha_id, {sql.FACT_COLUMNS}
FROM changes WINDOW in_time AS (PARTITION BY id ORDER BY valid_from NULLS FIRST) QUALIFY opens
"""


def _replace_with_group_mode(
    rows: str, column: str, partition_by: str, condition: str
) -> str:
    """Build a subquery over `rows` that replaces `column` with its mode per `partition_by` where `condition` holds."""
    mode_expr = f"first_value({column}) OVER (PARTITION BY {partition_by} ORDER BY n DESC, {column})"
    counts_query = f"SELECT *, count({column}) OVER (PARTITION BY {partition_by}, {column}) AS n FROM {rows}"
    return f"(SELECT * EXCLUDE (n) REPLACE (if({condition}, {mode_expr}, {column}) AS {column}) FROM ({counts_query}))"


def _build_conformed_query() -> str:
    missing_to_null = ", ".join(
        f"if({sql.fold_accents_and_spaces(name)} IN ('', 'NAN'), NULL, {name}) AS {name}"
        for name in sql.TEXT_COLUMNS
    )
    query = f"(SELECT * REPLACE ({missing_to_null}) FROM fato_assistencial)"
    for name in ("tipo", "vertical", "uf", "regiao", "produto"):
        query = _replace_with_group_mode(
            query, name, sql.fold_accents_and_spaces(name), "true"
        )
    return _replace_with_group_mode(
        _replace_with_group_mode(
            query, "cidade", f"uf, {sql.fold_accents_and_spaces('cidade')}", "true"
        ),
        "regiao",
        "uf",
        "uf IS NOT NULL",
    )


_CHANGED = ", ".join(
    f"if(repaired.{name} IS DISTINCT FROM source.{name}, '{name}', NULL)"
    for name in sql.TEXT_COLUMNS
)

CONFORM_FACT_DIMENSIONS = f"""
SELECT repaired.*, concat_ws(',', {_CHANGED}) AS changed
FROM {_build_conformed_query()} repaired JOIN fato_assistencial source USING (id)
"""

REFRESH_INDICATORS_INCREMENTALLY = f"""
SELECT *, {_LOSS_RATIO} AS sinistralidade_pct FROM {sql.totals(sql.SEGMENT_KEYS, _EXTENDED_FACT)}
"""

EXPORT_FACT_CSV = f"""
SELECT periodo, ano, mes, ano_mes, {", ".join(f"nullif({name}, '') AS {name}" for name in sql.TEXT_COLUMNS)}, {sql.MEASURES}
FROM {sql.standardize("base_bruta", "'NAN'")} WHERE {sql.ACTIVE}
"""

REFRESH_BI_CHARTS = f"""
WITH months AS {sql.totals("ano_mes")}, products AS {sql.totals("ano_mes, produto")},
    regions AS {sql.totals("ano_mes, regiao")}, contracts AS {sql.totals("ano_mes, tipo")}
SELECT 1 AS chart, ano_mes, NULL::VARCHAR AS label, {_LOSS_RATIO} AS value FROM {sql.latest("months")}
UNION ALL SELECT 2, ano_mes, NULL, {_LOSS_RATIO} FROM months
UNION ALL SELECT 3, ano_mes, tipo, {sql.safe_divide(*sql.COST_PER_LIFE)} FROM {sql.latest("contracts")}
UNION ALL (
    SELECT 4, ano_mes, produto, {_LOSS_RATIO} FROM {sql.latest("products")} WHERE total_vidas >= 30
    ORDER BY {sql.rounded(*sql.LOSS_RATIO, 2)} DESC NULLS FIRST, produto NULLS LAST LIMIT 12
)
UNION ALL SELECT 5, ano_mes, regiao, {_LOSS_RATIO} FROM {sql.latest("regions")}
UNION ALL SELECT 6, ano_mes, produto, {_LOSS_RATIO} FROM {sql.latest("products")}
    WHERE {sql.ratio_exceeds(*sql.LOSS_RATIO, 100)}
UNION ALL SELECT 7, ano_mes, produto, {sql.safe_divide(*sql.COST_PER_LIFE_CHANGE)} FROM {sql.with_prior_month("products")}
    WHERE total_vidas >= 30 AND {sql.ratio_exceeds(*sql.COST_PER_LIFE_CHANGE, 10)}
UNION ALL SELECT 8, ano_mes, produto, {_LOSS_RATIO} FROM {sql.latest("products")} WHERE total_vidas < 30
"""

_STORED_REPORTS = {
    "base_indicators": reports_sql.BASE_INDICATORS,
    "low_volume_segments": reports_sql.LOW_VOLUME_SEGMENTS,
    "deficit_segments": reports_sql.DEFICIT_SEGMENTS,
    "regional_performance": reports_sql.REGIONAL_PERFORMANCE,
    "contract_comparison": reports_sql.CONTRACT_COMPARISON,
    "product_loss_ratio": reports_sql.PRODUCT_LOSS_RATIO,
    "cost_increases": reports_sql.COST_INCREASES,
    "growth_with_high_loss": reports_sql.GROWTH_WITH_HIGH_LOSS,
}

RUN_INDICATOR_REPORTS = " UNION ALL ".join(
    f"""SELECT '{name}' AS report, count(*) AS row_count, count(DISTINCT ano_mes) AS months,
        min(ano_mes) AS first_month, max(ano_mes) AS last_month FROM ({query})"""
    for name, query in _STORED_REPORTS.items()
)

PUBLISH_JDBC = f"SELECT *, ({reports_sql.CHECK_ROW_COUNT}) AS total_linhas FROM ({reports_sql.CHECK_FIRST_MONTHS})"
