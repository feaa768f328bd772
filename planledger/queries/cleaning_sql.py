"""DuckDB SQL reference implementations of the queries in `cleaning`."""

from planledger.queries import sql_parts as sql

ADD_CALENDAR = f"SELECT *, {sql.CALENDAR} FROM base_bruta"

NORMALIZE_TEXT = f"SELECT * REPLACE ({sql.normalize_text_columns()}) FROM base_bruta"

NORMALIZE_TEXT_STRINGIFIED = (
    f"""SELECT * REPLACE ({sql.normalize_text_columns("'NAN'")}) FROM base_bruta"""
)

DROP_INACTIVE_ROWS = f"SELECT * FROM base_bruta WHERE {sql.ACTIVE}"

CLEAN_FACT = f"SELECT * FROM {sql.CLEANED_ROWS}"

ROW_KPIS = f"""
SELECT periodo, {", ".join(sql.TEXT_COLUMNS)}, {sql.MEASURES}, ano, mes, ano_mes,
    nullif(vidas, 0) AS vidas_safe,
    nullif(receita, 0) AS receita_safe,
    {sql.safe_divide("receita", "vidas")} AS receita_media_por_vida,
    {sql.safe_divide("custo", "vidas")} AS custo_medio_por_vida,
    {sql.safe_divide("custo", "receita", 100)} AS sinistralidade_pct,
    {sql.safe_divide("receita - custo", "receita", 100)} AS margem_operacional_pct,
    {sql.safe_divide("usuarios", "vidas")} AS frequencia_utilizacao
FROM {sql.CLEANED_ROWS}
"""

CLEANING_AUDIT = f"""
SELECT count(*) AS rows_read,
    count(*) FILTER (receita = 0 AND custo = 0) AS rows_removed,
    count(*) FILTER ({sql.ACTIVE}) AS rows_kept,
    coalesce(sum(vidas) FILTER (receita = 0 AND custo = 0), 0)::BIGINT AS lives_removed
FROM base_bruta
"""
