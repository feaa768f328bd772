"""DuckDB reference SQL for the queries in `reports`."""

from planledger.queries import sql_parts as sql

_SEGMENTS = sql.totals(sql.SEGMENT_KEYS)
_REGIONS = sql.totals("ano_mes, regiao")
_CONTRACTS = sql.totals("ano_mes, tipo")
_PRODUCTS = sql.totals("ano_mes, produto")
_PRODUCTS_BY_PERIOD = sql.totals("ano_mes, produto", sql.FACT_BY_PERIOD)

_LOSS_RATIO = f"{sql.safe_divide(*sql.LOSS_RATIO)} AS sinistralidade_pct"
_LOSS_RATIO_1 = f"{sql.rounded(*sql.LOSS_RATIO, 1)} AS sinistralidade_pct"
_LOSS_RATIO_2 = f"{sql.rounded(*sql.LOSS_RATIO, 2)} AS sinistralidade_pct"

VIEW_INDICATORS = f"SELECT *, {sql.indicator_columns_sql()} FROM {_SEGMENTS}"

VIEW_REGIONAL = f"""
SELECT ano_mes, regiao, {sql.MAIN_TOTALS}, {_LOSS_RATIO}, {sql.safe_divide(*sql.MARGIN)} AS margem_pct FROM {_REGIONS}
"""

VIEW_CONTRACT_TYPE = f"""
SELECT ano_mes, tipo, {sql.MAIN_TOTALS},
    sinistralidade_pct, receita_media_por_vida, custo_medio_por_vida, frequencia_utilizacao
FROM (SELECT *, {sql.indicator_columns_sql()} FROM {_CONTRACTS})
"""

REGISTER_VIEWS = f"""
SELECT view_name, ano_mes, row_count, {sql.MAIN_TOTALS}
FROM (
    SELECT 'vw_indicadores' AS view_name, ano_mes, count(*) AS row_count FROM {_SEGMENTS} GROUP BY ALL
    UNION ALL SELECT 'vw_resumo_regional', ano_mes, count(*) FROM {_REGIONS} GROUP BY ALL
    UNION ALL SELECT 'vw_tipo_contrato', ano_mes, count(*) FROM {_CONTRACTS} GROUP BY ALL
) JOIN {sql.totals("ano_mes")} USING (ano_mes)
"""

REAGGREGATE_KPIS = f"SELECT *, {sql.indicator_columns_sql()} FROM {sql.totals('ano_mes, vertical, uf')}"

KPI_CUBE = f"""
SELECT *, {sql.safe_divide(*sql.COST_PER_LIFE)} AS custo_medio_por_vida, {_LOSS_RATIO}
FROM (
    SELECT grouping(produto, regiao, tipo)::INT AS level, ano_mes, produto, regiao, tipo,
        sum(vidas)::BIGINT AS total_vidas,
        sum(receita)::DECIMAL(25, 2) AS total_receita,
        sum(custo)::DECIMAL(25, 2) AS total_custo
    FROM fato_assistencial GROUP BY ano_mes, CUBE (produto, regiao, tipo)
)
"""

LATEST_PERIOD = f"SELECT * FROM {sql.latest('fato_assistencial')}"

FLAG_DEFICIT = f"SELECT *, coalesce({sql.ratio_exceeds(*sql.LOSS_RATIO, 100)}, false) AS deficitario FROM {_PRODUCTS}"

COST_TREND = f"""
SELECT *, {sql.safe_divide("custo_por_vida - custo_mes_anterior", "custo_mes_anterior", 100)} AS variacao_pct
FROM (
    SELECT produto, ano_mes, {sql.safe_divide(*sql.COST_PER_LIFE)} AS custo_por_vida,
        {sql.safe_divide(*sql.PRIOR_COST_PER_LIFE)} AS custo_mes_anterior
    FROM {sql.with_prior_month(_PRODUCTS)}
)
"""

BASE_INDICATORS = f"""
SELECT ano_mes, produto, total_vidas,
    {sql.rounded(*sql.REVENUE_PER_LIFE, 2)} AS receita_media_por_vida,
    {sql.rounded(*sql.COST_PER_LIFE, 2)} AS custo_medio_por_vida,
    {_LOSS_RATIO_1},
    {sql.rounded(*sql.MARGIN, 1)} AS margem_operacional_pct,
    {sql.rounded(*sql.UTILISATION, 4)} AS frequencia_utilizacao
FROM {_SEGMENTS} ORDER BY ano_mes, sinistralidade_pct DESC NULLS LAST
"""

LOW_VOLUME_SEGMENTS = f"""
SELECT produto, ano_mes, total_vidas, {_LOSS_RATIO_1}
FROM {_SEGMENTS} WHERE total_vidas < 30 AND total_receita <> 0 AND total_custo IS NOT NULL
ORDER BY total_vidas, sinistralidade_pct DESC
"""

DEFICIT_SEGMENTS = f"""
SELECT produto, ano_mes, {sql.MAIN_TOTALS}, {_LOSS_RATIO_1}, {sql.rounded(*sql.MARGIN, 1)} AS margem_operacional_pct
FROM {_SEGMENTS} WHERE {sql.ratio_exceeds(*sql.LOSS_RATIO, 100)} ORDER BY sinistralidade_pct DESC
"""

REGIONAL_PERFORMANCE = f"""
SELECT regiao, ano_mes, {sql.MAIN_TOTALS}, {_LOSS_RATIO_1}, {sql.rounded(*sql.MARGIN, 1)} AS margem_pct
FROM {_REGIONS} ORDER BY ano_mes, sinistralidade_pct DESC NULLS LAST
"""

CONTRACT_COMPARISON = f"""
SELECT tipo, ano_mes, total_vidas,
    {sql.rounded(*sql.REVENUE_PER_LIFE, 2)} AS receita_media_por_vida,
    {sql.rounded(*sql.COST_PER_LIFE, 2)} AS custo_medio_por_vida,
    {_LOSS_RATIO_1},
    {sql.rounded(*sql.UTILISATION, 4)} AS frequencia_utilizacao
FROM {_CONTRACTS} ORDER BY ano_mes, tipo NULLS LAST
"""

PRODUCT_LOSS_RATIO = f"""
SELECT ano_mes, produto, total_receita AS receita_total, total_custo AS custo_total, {_LOSS_RATIO}
FROM {_PRODUCTS_BY_PERIOD} ORDER BY ano_mes, sinistralidade_pct DESC NULLS LAST
"""

PRODUCT_LOSS_RATIO_ROUNDED = f"""
SELECT produto, ano_mes, total_receita AS receita_total, total_custo AS custo_total, {_LOSS_RATIO_2}
FROM {_PRODUCTS_BY_PERIOD} ORDER BY ano_mes, produto NULLS LAST
"""

COST_INCREASES = f"""
SELECT produto, ano_mes,
    {sql.rounded(*sql.COST_PER_LIFE, 2)} AS custo_por_vida,
    {sql.rounded(*sql.PRIOR_COST_PER_LIFE, 2)} AS custo_mes_anterior,
    {sql.rounded(*sql.COST_PER_LIFE_CHANGE, 1)} AS variacao_pct
FROM {sql.with_prior_month(_PRODUCTS)} WHERE {sql.ratio_exceeds(*sql.COST_PER_LIFE_CHANGE, 10)} ORDER BY variacao_pct DESC
"""

GROWTH_WITH_HIGH_LOSS = f"""
SELECT produto, ano_mes, total_vidas, prior_vidas AS vidas_anterior,
    {sql.rounded(*sql.LIVES_GROWTH, 1)} AS crescimento_vidas_pct, {_LOSS_RATIO_1}
FROM (
    SELECT *, lag(total_vidas) OVER series AS prior_vidas FROM {_SEGMENTS}
    WINDOW series AS (PARTITION BY produto ORDER BY ano_mes, tipo, vertical, regiao, uf, ano, mes)
)
WHERE total_vidas > prior_vidas AND {sql.ratio_exceeds(*sql.LOSS_RATIO, 90)} ORDER BY sinistralidade_pct DESC
"""

BI_MONTHLY_EVOLUTION = f"""
SELECT ano_mes AS competencia, {_LOSS_RATIO_2}, {sql.rounded(*sql.MARGIN, 2)} AS margem_pct
FROM {sql.totals("ano_mes")} ORDER BY competencia
"""

BI_TOP_PRODUCTS = sql.ranked_query(
    f"SELECT produto, total_vidas AS vidas, {_LOSS_RATIO_2} FROM {sql.latest(_PRODUCTS)} WHERE total_vidas >= 30",
    "sinistralidade_pct DESC NULLS FIRST, produto NULLS LAST",
    12,
)

BI_REGIONAL_LATEST = sql.ranked_query(
    f"""SELECT regiao, total_vidas AS vidas, {_LOSS_RATIO_2}, {sql.rounded(*sql.MARGIN, 2)} AS margem_pct
    FROM {sql.latest(_REGIONS)}""",
    "sinistralidade_pct DESC NULLS FIRST, regiao NULLS LAST",
)

CHECK_TOP_SEGMENTS = sql.ranked_query(
    f"SELECT produto, ano_mes, {_LOSS_RATIO_1} FROM {sql.latest(_SEGMENTS)} WHERE total_vidas >= 10",
    "sinistralidade_pct DESC NULLS LAST, produto NULLS LAST",
    5,
)

CHECK_CONTRACT_TYPES = sql.ranked_query(
    f"""SELECT tipo, ano_mes, {_LOSS_RATIO_1}, {sql.rounded(*sql.REVENUE_PER_LIFE, 2)} AS receita_media_por_vida
    FROM {_CONTRACTS}""",
    "ano_mes, tipo NULLS LAST",
    10,
)

CHECK_ROW_COUNT = "SELECT count(*) AS total_linhas FROM fato_assistencial"

CHECK_FIRST_MONTHS = f"SELECT ano_mes, {_LOSS_RATIO_2} FROM {sql.totals('ano_mes')} ORDER BY ano_mes LIMIT 5"

REPEATED_ROWS_REPORT = f"""
SELECT min(id) AS first_id, ano_mes, produto, count(*) AS copies,
    (sum(vidas) - vidas)::BIGINT AS extra_vidas,
    (sum(receita) - receita)::DECIMAL(25, 2) AS extra_receita,
    (sum(custo) - custo)::DECIMAL(25, 2) AS extra_custo
FROM fato_assistencial GROUP BY {sql.FACT_COLUMNS} HAVING count(*) > 1
"""

MISSING_PRODUCT_MONTHS = """
SELECT produto,
    strftime(present + INTERVAL 1 MONTH, '%Y-%m') AS first_missing,
    strftime(next_present - INTERVAL 1 MONTH, '%Y-%m') AS last_missing,
    (date_diff('month', present, next_present) - 1)::INT AS months_missing
FROM (
    SELECT *, lead(present) OVER (PARTITION BY produto ORDER BY present) AS next_present
    FROM (SELECT DISTINCT produto, date_trunc('month', periodo) AS present FROM fato_assistencial)
)
WHERE date_diff('month', present, next_present) > 1
"""

RELOAD_DIFFERENCES = f"""
SELECT coalesce(o.produto, n.produto) AS produto, coalesce(o.ano_mes, n.ano_mes) AS ano_mes,
    CASE WHEN o.ano_mes IS NULL THEN 'added' WHEN n.ano_mes IS NULL THEN 'removed' ELSE 'changed' END AS status,
    o.total_vidas AS old_vidas, n.total_vidas AS new_vidas,
    o.total_receita AS old_receita, n.total_receita AS new_receita,
    o.total_custo AS old_custo, n.total_custo AS new_custo
FROM {sql.totals("ano_mes, produto", sql.FACT_BY_PERIOD, "0")} o
FULL JOIN {sql.totals("ano_mes, produto", sql.CLEANED_DATED_ROWS, "0")} n
    ON o.ano_mes = n.ano_mes AND o.produto IS NOT DISTINCT FROM n.produto
WHERE NOT coalesce(
    o.total_vidas = n.total_vidas AND o.total_receita = n.total_receita AND o.total_custo = n.total_custo, false
)
"""

SPELLING_VARIANTS = f"""
SELECT produto, first_value(produto) OVER same_name AS usual_produto, total_linhas, {sql.MAIN_TOTALS}
FROM {sql.totals("produto, count(*) AS total_linhas")}
WINDOW same_name AS (PARTITION BY {sql.fold_accents_and_spaces("produto")} ORDER BY total_linhas DESC, produto)
QUALIFY produto <> usual_produto
"""

REGION_MISMATCHES = f"""
SELECT uf, regiao, first_value(regiao) OVER (PARTITION BY uf ORDER BY total_linhas DESC, regiao) AS usual_regiao,
    total_linhas, {sql.MAIN_TOTALS}
FROM {sql.totals("uf, regiao, count(*) AS total_linhas")}
WHERE {sql.fold_accents_and_spaces("uf")} NOT IN ('', 'NAN') AND {sql.fold_accents_and_spaces("regiao")} NOT IN ('', 'NAN')
QUALIFY regiao <> usual_regiao
"""

MEASURE_ANOMALIES = f"""
SELECT ano_mes, count(*) AS total_linhas,
    count(*) FILTER (list_count([{sql.MEASURES}]) < 5) AS missing_measure,
    count(*) FILTER (list_min([{sql.MEASURES}]) < 0) AS negative_measure,
    count(*) FILTER (usuarios > vidas) AS more_users_than_lives,
    count(*) FILTER (custo > 0 AND (receita IS NULL OR receita = 0)) AS cost_without_revenue,
    count(*) FILTER (custo > 0 AND (vidas IS NULL OR vidas = 0)) AS cost_without_lives
FROM fato_assistencial GROUP BY ano_mes
"""

_INTEGRITY_CHECKS = {
    **{
        f"{name} is missing": f"{name} IS NULL"
        for name in ("id", "periodo", "ano", "mes")
    },
    "ano_mes is missing": "coalesce(ano_mes, '') = ''",
    **{
        f"{name} is longer than {limit} characters": f"length({name}) > {limit}"
        for name, limit in (sql.TEXT_LIMITS | {"ano_mes": 7}).items()
    },
    "ano disagrees with periodo": "ano <> year(periodo)",
    "mes disagrees with periodo": "mes <> month(periodo)",
    "ano_mes disagrees with periodo": f"ano_mes <> {sql.PERIOD_MONTH}",
    **{
        f"{name} is not stripped and upper-case": f"{name} <> {sql.normalize_text(name)}"
        for name in sql.TEXT_COLUMNS
    },
    "receita and custo are both 0": "receita = 0 AND custo = 0",
    "id is repeated": "id IN (SELECT id FROM fato_assistencial GROUP BY id HAVING count(*) > 1)",
}

FACT_INTEGRITY = "\nUNION ALL ".join(
    f"SELECT '{check_name}' AS flaw, count(*) AS violations FROM fato_assistencial WHERE {condition}"
    for check_name, condition in _INTEGRITY_CHECKS.items()
)
