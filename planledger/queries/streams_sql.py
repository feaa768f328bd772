"""DuckDB reference SQL for the final output of the queries in `streams` that consume submitted lines."""

from planledger.queries import sql_parts as sql

_LOSS_RATIO = f"{sql.safe_divide(*sql.LOSS_RATIO)} AS sinistralidade_pct"

STREAM_FACT_INGEST = f"SELECT * FROM {sql.NEW_LINES}"

STREAM_REGIONAL_KPIS = f"""
SELECT ano_mes, regiao, {sql.MAIN_TOTALS}, {_LOSS_RATIO}, {sql.safe_divide(*sql.MARGIN)} AS margem_pct
FROM {sql.totals("ano_mes, regiao", sql.NEW_LINES)}
"""

_EXTENDED_FACT = f"(SELECT * FROM {sql.FACT_BY_PERIOD} UNION ALL BY NAME SELECT * FROM {sql.NEW_LINES})"

STREAM_COST_ALERTS = f"""
SELECT produto, ano_mes, total_vidas,
    {sql.safe_divide(*sql.COST_PER_LIFE)} AS custo_por_vida,
    {sql.safe_divide(*sql.PRIOR_COST_PER_LIFE)} AS custo_mes_anterior,
    {sql.safe_divide(*sql.COST_PER_LIFE_CHANGE)} AS variacao_pct
FROM {sql.with_prior_month(sql.totals("produto, ano_mes", _EXTENDED_FACT, "0"))}
WHERE total_vidas >= 30 AND {sql.ratio_exceeds(*sql.COST_PER_LIFE_CHANGE, 10)}
"""

STREAM_CORRECTED_TOTALS = f"""
SELECT period_month AS ano_mes, tipo, total_linhas, {sql.MAIN_TOTALS}, {_LOSS_RATIO}
FROM {sql.totals(f"{sql.PERIOD_MONTH} AS period_month, tipo, count(*) AS total_linhas", sql.CORRECTED_FACT, "0")}
"""

STREAM_ARRIVAL_MONITOR = f"""
SELECT sent_on, state AS uf,
    count(DISTINCT linha_id) AS lines,
    count(*) - count(DISTINCT linha_id) AS redelivered,
    count(DISTINCT linha_id) FILTER (fato_id IS NOT NULL) AS corrections,
    count(DISTINCT linha_id) FILTER (periodo IS NULL) AS undated,
    count(DISTINCT linha_id) FILTER (date_diff('month', periodo, sent_on) >= 2) AS late
FROM (SELECT *, enviado_em::DATE AS sent_on, {sql.normalize_text("uf")} AS state FROM remessas)
GROUP BY sent_on, state
"""
