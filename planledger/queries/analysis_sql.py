"""DuckDB SQL reference implementations of the exact (non-approximate) queries in `analysis`."""

from planledger.queries import sql_parts as sql

_PRODUCTS = sql.totals("produto, ano_mes", empty="0")
_MONTH_INDEX = "year(periodo) * 12 + month(periodo) AS serial"
_CALENDAR_KEYS = f"produto, ano_mes, {_MONTH_INDEX}"
_PRODUCT_CALENDAR = sql.totals(_CALENDAR_KEYS, sql.FACT_BY_PERIOD, "0")
_LAST_YEAR = f"(SELECT * FROM {sql.FACT_BY_PERIOD} QUALIFY date_diff('month', periodo, max(periodo) OVER ()) < 12)"
_LOSS_RATIO = f"{sql.safe_divide(*sql.LOSS_RATIO)} AS sinistralidade_pct"
_LOSS = "(total_custo - total_receita)::DECIMAL(25, 2)"
_RISKY_GROWTH_MONTHS = f"""(SELECT * FROM {sql.with_prior_month(_PRODUCTS)}
    WHERE total_vidas > prior_vidas AND prior_vidas > 0 AND {sql.ratio_exceeds(*sql.LOSS_RATIO, 90)})"""


def _factor(numerator: str, denominator: str) -> str:
    current, prior = (
        sql.safe_divide(f"{p}_{numerator}", f"{p}_{denominator}")
        for p in ("total", "prior")
    )
    return sql.safe_divide(current, prior)


def _portfolio_index(numerator: str, denominator: str) -> str:
    ratio, baseline = (
        sql.safe_divide(f"{t}.total_{numerator}", f"{t}.total_{denominator}")
        for t in ("own", "whole")
    )
    return sql.safe_divide(ratio, baseline, 100)


MOVING_LOSS_RATIO = f"""
SELECT own.produto, own.ano_mes, own.total_vidas, count(*)::INT AS months_present,
    {sql.safe_divide("own.total_custo", "own.total_receita", 100)} AS sinistralidade_pct,
    {sql.safe_divide("sum(near.total_custo)", "sum(near.total_receita)", 100)} AS moving_pct,
    count(*) = 3 AND min(near.total_vidas) >= 30 AS reliable
FROM {_PRODUCT_CALENDAR} own JOIN {_PRODUCT_CALENDAR} near
    ON own.produto IS NOT DISTINCT FROM near.produto AND own.serial - near.serial BETWEEN 0 AND 2
GROUP BY ALL
"""

COST_OUTLIER_MONTHS = f"""
SELECT produto, ano_mes, cents / 100 AS custo_por_vida, low / 100 AS q1, high / 100 AS q3,
    if(cents > high, 'high', 'low') AS side
FROM (
    SELECT *, count(*) OVER product AS months,
        quantile_cont(cents, 0.25) OVER product AS low, quantile_cont(cents, 0.75) OVER product AS high
    FROM (SELECT *, {sql.rounded("total_custo", "total_vidas", 100, 0)} AS cents FROM {_PRODUCTS} WHERE total_vidas > 0)
    WINDOW product AS (PARTITION BY produto)
)
WHERE months >= 6 AND 2 * greatest(cents - high, low - cents) > 3 * (high - low)
"""

CREDIBILITY_LOSS_RATIO = f"""
WITH kept AS (
    SELECT produto, total_receita, total_custo, total_receita::DOUBLE AS w, {sql.safe_divide(*sql.LOSS_RATIO)} AS x
    FROM {_PRODUCTS} WHERE total_receita > 0
), products AS (
    SELECT produto, sum(total_receita)::DECIMAL(25, 2) AS total_receita, sum(w) AS weight, count(*) AS months,
        {sql.safe_divide("sum(total_custo)", "sum(total_receita)", 100)} AS own_pct,
        sum(w * x * x) - sum(w * x) ^ 2 / sum(w) AS scatter
    FROM kept GROUP BY produto
), pooled AS (
    SELECT *, count(*) OVER () AS p, sum(weight) OVER () AS t, sum(weight * own_pct) OVER () / sum(weight) OVER () AS m,
        sum(scatter) OVER () / nullif(sum(months - 1) OVER (), 0) AS s
    FROM products
), spread AS (
    SELECT *, (sum(weight * (own_pct - m) ^ 2) OVER () - (p - 1) * s) / nullif(t - sum(weight ^ 2) OVER () / t, 0) AS a
    FROM pooled
)
SELECT produto, total_receita, own_pct, if(p > 1 AND a > 0, weight / (weight + s / a), 0) AS credibility,
    credibility * own_pct + (1 - credibility) * m AS blended_pct
FROM spread
"""

RECURRING_DEFICIT_RUNS = f"""
WITH losing AS (
    SELECT *, serial - 1 IS DISTINCT FROM lag(serial) OVER (PARTITION BY produto ORDER BY serial) AS starts_run
    FROM {_PRODUCT_CALENDAR} WHERE total_vidas >= 30 AND total_receita > 0 AND total_custo > total_receita
)
SELECT produto, min(ano_mes) AS first_month, max(ano_mes) AS last_month, count(*)::INT AS months,
    sum({_LOSS})::DECIMAL(25, 2) AS loss, max(ano_mes) = (SELECT max(ano_mes) FROM {sql.FACT_BY_PERIOD}) AS ongoing
FROM (SELECT *, sum(starts_run::INT) OVER (PARTITION BY produto ORDER BY serial) AS run FROM losing)
GROUP BY produto, run HAVING count(*) >= 3
"""

HIDDEN_DEFICITS = f"""
SELECT produto, ano_mes, {sql.MAIN_TOTALS}, {_LOSS} AS loss,
    CASE WHEN unknown_revenue THEN 'missing_revenue' WHEN total_receita < 0 THEN 'negative_revenue'
        ELSE 'zero_revenue' END AS cause
FROM {sql.totals("produto, ano_mes, bool_and(receita IS NULL) AS unknown_revenue", empty="0")}
WHERE total_receita <= 0 AND total_custo > total_receita
"""

STRUCTURAL_OR_ONE_OFF = f"""
SELECT produto, count(*)::INT AS months, (count(*) FILTER ({_LOSS} > 0))::INT AS deficit_months,
    max(ano_mes) FILTER (worst) AS worst_month,
    {sql.safe_divide("sum(total_custo)", "sum(total_receita)", 100)} AS sinistralidade_pct,
    {sql.safe_divide("sum(if(worst, 0, total_custo))", "sum(if(worst, 0, total_receita))", 100)} AS without_worst_pct,
    if(sum(if(worst, 0, {_LOSS})) > 0, 'structural', 'one_off') AS verdict
FROM (
    SELECT *, row_number() OVER (PARTITION BY produto ORDER BY {_LOSS} DESC, ano_mes) = 1 AS worst
    FROM {sql.totals("produto, ano_mes", _LAST_YEAR, "0")}
)
GROUP BY produto HAVING sum(total_receita) > 0 AND sum({_LOSS}) > 0
"""

PRICE_ADJUSTMENT_NEEDED = f"""
SELECT produto, tipo, total_vidas AS member_months, total_receita, total_custo, {_LOSS_RATIO},
    (sinistralidade_pct / 90 - 1) * 100 AS increase_pct, total_custo::DOUBLE / 0.9 / total_vidas AS needed_per_life
FROM {sql.totals("produto, tipo, count(DISTINCT ano_mes) AS months", _LAST_YEAR, "0")}
WHERE total_receita > 0 AND total_custo * 10 > total_receita * 9 AND total_vidas >= 30 * months
"""

LOSS_CONCENTRATION = f"""
SELECT row_number() OVER ranking AS position, produto, uf, cidade, loss,
    (sum(loss) OVER ranking)::DECIMAL(25, 2) AS cumulative_loss,
    {sql.safe_divide("sum(loss) OVER ranking", "sum(loss) OVER ()", 100)} AS cumulative_pct
FROM (SELECT *, {_LOSS} AS loss FROM {sql.totals("produto, uf, cidade", _LAST_YEAR, "0")})
WHERE loss > 0 WINDOW ranking AS (ORDER BY loss DESC, produto, uf, cidade)
"""

GROWTH_SOURCES_BY_REGION = f"""
SELECT produto, ano_mes, regiao, previous_month, lives AS vidas, lives_before AS vidas_anterior,
    {sql.safe_divide("lives - lives_before", "gain", 100)} AS share_pct
FROM (
    SELECT r.produto, r.ano_mes, f.regiao, r.previous_month, r.total_vidas - r.prior_vidas AS gain,
        coalesce(sum(f.vidas) FILTER (f.ano_mes = r.ano_mes), 0)::BIGINT AS lives,
        coalesce(sum(f.vidas) FILTER (f.ano_mes = r.previous_month), 0)::BIGINT AS lives_before
    FROM {_RISKY_GROWTH_MONTHS} r JOIN fato_assistencial f
        ON r.produto IS NOT DISTINCT FROM f.produto AND f.ano_mes IN (r.ano_mes, r.previous_month)
    GROUP BY ALL
)
"""

COST_CHANGE_DRIVERS = f"""
SELECT produto, ano_mes, previous_month,
    {_factor("custo", "vidas")} AS cost_factor,
    {_factor("usuarios", "vidas")} AS frequency_factor,
    {_factor("procedimentos", "usuarios")} AS intensity_factor,
    {_factor("custo", "procedimentos")} AS unit_cost_factor
FROM {sql.with_prior_month(_PRODUCTS)}
WHERE total_vidas >= 30 AND {sql.ratio_exceeds(*sql.COST_PER_LIFE_CHANGE, 10)}
    AND least(total_custo, total_usuarios, total_procedimentos) > 0
    AND least(prior_vidas, prior_custo, prior_usuarios, prior_procedimentos) > 0
"""

YEAR_OVER_YEAR_DRIFT = f"""
WITH sound AS (SELECT * FROM {_PRODUCT_CALENDAR} WHERE total_vidas >= 30 AND total_receita > 0 AND total_custo > 0)
SELECT produto, ano_mes, total_vidas / prior_vidas AS lives_factor,
    {_factor("receita", "vidas")} AS price_factor,
    {_factor("custo", "vidas")} AS cost_factor,
    {sql.to_cents("total_custo")} * {sql.to_cents("prior_receita")}
        > {sql.to_cents("prior_custo")} * {sql.to_cents("total_receita")} AS deteriorating
FROM (
    SELECT own.*, ago.total_vidas AS prior_vidas, ago.total_receita AS prior_receita, ago.total_custo AS prior_custo
    FROM sound own JOIN sound ago ON own.produto IS NOT DISTINCT FROM ago.produto AND own.serial = ago.serial + 12
)
"""


def _build_trend_query(key: str) -> str:
    return f"""
    SELECT {key}, months, points_per_month,
        CASE WHEN points_per_month ^ 2 * spread <= 4 * residual / (months - 2) THEN 'steady'
            WHEN points_per_month > 0 THEN 'worsening' ELSE 'improving' END AS verdict
    FROM (
        SELECT {key}, count(*)::INT AS months, var_pop(serial) AS spread,
            covar_pop(sinistralidade_pct, serial) / spread AS points_per_month,
            var_pop(sinistralidade_pct) - points_per_month ^ 2 * spread AS residual
        FROM (
            SELECT *, {sql.rounded(*sql.LOSS_RATIO, 11)} AS sinistralidade_pct
            FROM {sql.totals(f"{key}, {_MONTH_INDEX}", _LAST_YEAR, "0")} WHERE total_receita > 0
        )
        GROUP BY {key} HAVING count(*) >= 6
    )
    """


LOSS_RATIO_TREND = _build_trend_query("produto")

REGIONAL_TREND = _build_trend_query("regiao")

REGIONAL_DIAGNOSIS = f"""
SELECT ano_mes, regiao, {sql.safe_divide("own.total_vidas", "whole.total_vidas", 100)} AS lives_share_pct,
    {_portfolio_index("receita", "vidas")} AS price_index,
    {_portfolio_index("custo", "vidas")} AS cost_index,
    {_portfolio_index("usuarios", "vidas")} AS use_index,
    {_portfolio_index("custo", "receita")} AS loss_index
FROM {sql.totals("ano_mes, regiao")} own JOIN {sql.totals("ano_mes")} whole USING (ano_mes)
"""

MIX_ADJUSTED_CONTRACT_COMPARISON = f"""
WITH shared AS (
    SELECT *, sum(total_vidas) OVER stratum AS weight
    FROM {sql.totals("ano_mes, produto, regiao, tipo", empty="0")}
    WHERE tipo IN ('COLETIVO', 'INDIVIDUAL') AND total_vidas > 0
    WINDOW stratum AS (PARTITION BY ano_mes, produto, regiao) QUALIFY count(*) OVER stratum = 2
)
SELECT *, {sql.safe_divide("custo_por_vida", "receita_por_vida", 100)} AS sinistralidade_pct
FROM (
    SELECT ano_mes, tipo, count(*) AS strata, sum(total_vidas)::BIGINT AS total_vidas,
        sum(weight * {sql.safe_divide(*sql.REVENUE_PER_LIFE)}) / sum(weight) AS receita_por_vida,
        sum(weight * {sql.safe_divide(*sql.COST_PER_LIFE)}) / sum(weight) AS custo_por_vida
    FROM shared GROUP BY ano_mes, tipo
)
"""

_LASTING_RISE = (
    "next_custo * prior_vidas - prior_custo * next_vidas",
    "prior_custo * next_vidas",
    100,
)

ALERT_PERSISTENCE = f"""
WITH series AS (
    SELECT *, lead(total_vidas) OVER w AS next_vidas, lead(total_receita) OVER w AS next_receita,
        lead(total_custo) OVER w AS next_custo,
        CASE WHEN total_vidas < 10 THEN 1 WHEN total_vidas < 30 THEN 10 WHEN total_vidas < 100 THEN 30
            WHEN total_vidas < 1000 THEN 100 ELSE 1000 END AS min_lives
    FROM {sql.with_prior_month(_PRODUCTS)} WINDOW w AS (PARTITION BY produto ORDER BY ano_mes)
    QUALIFY total_vidas > 0 AND next_vidas IS NOT NULL
)
SELECT alert, min_lives, count(*) AS alerts, count(*) FILTER (holds) AS lasted, lasted / alerts * 100 AS lasted_pct
FROM (
    SELECT 'deficit' AS alert, min_lives, {sql.ratio_exceeds("next_custo", "next_receita", 100, 100)} AS holds
    FROM series WHERE {sql.ratio_exceeds(*sql.LOSS_RATIO, 100)}
    UNION ALL SELECT 'cost_rise', min_lives, {sql.ratio_exceeds(*_LASTING_RISE, 10)}
    FROM series WHERE {sql.ratio_exceeds(*sql.COST_PER_LIFE_CHANGE, 10)}
)
GROUP BY alert, min_lives
"""

MARGIN_BRIDGE = f"""
WITH months AS (
    SELECT ano_mes, serial, sum(total_receita - total_custo) AS result FROM {_PRODUCT_CALENDAR} GROUP BY ALL
), covered AS (
    SELECT produto, serial, total_vidas AS v, total_receita AS r, total_custo AS c FROM {_PRODUCT_CALENDAR} WHERE v > 0
), continuing AS (
    SELECT own.serial, sum(own.r - own.c - ago.r + ago.c) AS change,
        sum({sql.safe_divide("(own.v - ago.v) * (ago.r - ago.c)", "ago.v")}) AS volume,
        sum({sql.safe_divide("own.r * ago.v - ago.r * own.v", "ago.v")}) AS price,
        sum({sql.safe_divide("ago.c * own.v - own.c * ago.v", "ago.v")}) AS cost
    FROM covered own JOIN covered ago ON own.produto IS NOT DISTINCT FROM ago.produto AND own.serial = ago.serial + 1
    GROUP BY ALL
)
SELECT own.ano_mes, (own.result - ago.result)::DECIMAL(25, 2) AS result_change,
    coalesce(volume, 0) AS volume_effect, coalesce(price, 0) AS price_effect, coalesce(cost, 0) AS cost_effect,
    (result_change - coalesce(change, 0))::DOUBLE AS turnover_effect
FROM months own JOIN months ago ON own.serial = ago.serial + 1 LEFT JOIN continuing ON continuing.serial = own.serial
"""

LATE_COST_DEVELOPMENT = f"""
WITH known AS (
    SELECT * FROM {sql.FACT_BY_PERIOD}
    UNION ALL BY NAME SELECT *, date_diff('month', periodo, enviado_em::DATE)::INT AS months_late
    FROM {sql.NEW_LINES} JOIN (SELECT DISTINCT linha_id, enviado_em FROM remessas) USING (linha_id)
)
SELECT ano_mes, months_late, total_custo AS custo_added,
    {sql.safe_divide("sum(total_custo) OVER so_far", "sum(total_receita) OVER so_far", 100)} AS sinistralidade_pct,
    {sql.safe_divide("sum(total_custo) OVER so_far", "sum(total_custo) OVER whole", 100)} AS completion_pct
FROM {sql.totals("ano_mes, months_late", "known", "0")}
WINDOW whole AS (PARTITION BY ano_mes), so_far AS (PARTITION BY ano_mes ORDER BY months_late NULLS FIRST)
"""

HIGH_COST_EVENTS = f"""
WITH marked AS (
    SELECT r.*, receita, custo,
        vidas > 0 AND prior_custo > 0
            AND {sql.to_cents("custo")} * prior_vidas > 3 * {sql.to_cents("prior_custo")} * vidas AS dear
    FROM {_RISKY_GROWTH_MONTHS} r JOIN fato_assistencial f ON r.produto IS NOT DISTINCT FROM f.produto AND r.ano_mes = f.ano_mes
), months AS (
    SELECT produto, ano_mes, total_receita, total_custo, count(*) AS total_linhas, count(*) FILTER (dear) AS events,
        coalesce(sum(custo) FILTER (dear), 0)::DECIMAL(25, 2) AS event_cost,
        total_receita - coalesce(sum(receita) FILTER (dear), 0) AS other_revenue
    FROM marked GROUP BY produto, ano_mes, total_receita, total_custo
)
SELECT produto, ano_mes, total_linhas, events, event_cost, {_LOSS_RATIO},
    {sql.safe_divide("total_custo - event_cost", "other_revenue", 100)} AS without_events_pct,
    if(other_revenue > 0 AND (total_custo - event_cost) * 10 <= other_revenue * 9, 'events', 'broad') AS cause
FROM months
"""

SALES_PRIORITIES = f"""
WITH offers AS (
    SELECT produto, regiao, tipo, count(total_custo)::INT AS months, max(ano_mes) AS last_month,
        (count(*) FILTER (total_vidas >= 30 AND total_receita > 0 AND total_custo * 10 <= total_receita * 9))::INT
            AS sound_months,
        (sum(total_vidas) FILTER (total_custo IS NOT NULL))::BIGINT AS member_months,
        sum(total_receita) FILTER (total_custo IS NOT NULL) AS revenue, sum(total_custo) AS cost
    FROM {sql.totals("produto, regiao, tipo, ano_mes", _LAST_YEAR)} GROUP BY ALL
), priced AS (
    SELECT produto, regiao, tipo, months, sound_months, member_months,
        {sql.safe_divide("cost", "revenue", 100)} AS sinistralidade_pct,
        {sql.rounded("revenue - cost", "member_months", 1, 2)} AS margin_per_life
    FROM offers
    WHERE last_month = (SELECT max(last_month) FROM offers) AND months >= 6 AND sound_months * 4 > months * 3
        AND member_months > 0 AND revenue > cost
)
SELECT row_number() OVER (ORDER BY margin_per_life DESC, produto, regiao, tipo) AS position, * FROM priced
"""

ENTRY_COHORT_PERFORMANCE = f"""
WITH monthly AS (
    SELECT * FROM {sql.totals("produto, uf, cidade, date_trunc('month', periodo)::DATE AS month", empty="0")}
    WHERE produto NOT IN ('', 'NAN') AND uf NOT IN ('', 'NAN') AND cidade NOT IN ('', 'NAN')
), entries AS (
    SELECT produto, uf, cidade, min(month) AS entered FROM monthly WHERE total_vidas > 0 GROUP BY ALL
), ages AS (
    SELECT entered, unnest(range(date_diff('month', entered, (SELECT max(periodo) FROM fato_assistencial)) + 1)) AS age
    FROM (SELECT DISTINCT entered FROM entries)
), cells AS (
    SELECT ages.*, total_vidas AS vidas, total_receita AS receita, total_custo AS custo, 0 AS usuarios,
        0 AS procedimentos
    FROM ages LEFT JOIN (
        SELECT *, date_diff('month', entered, month) AS age FROM monthly JOIN entries USING (produto, uf, cidade)
    ) USING (entered, age)
)
SELECT strftime(entered, '%Y-%m') AS cohort, strftime(entered + to_months(age::INT), '%Y-%m') AS ano_mes,
    age::INT AS age, entered = (SELECT date_trunc('month', min(periodo)) FROM fato_assistencial) AS opening,
    markets, {sql.MAIN_TOTALS},
    {sql.safe_divide("total_vidas", "first_value(total_vidas) OVER so_far", 100)} AS lives_index,
    {sql.safe_divide("sum(total_custo) OVER so_far", "sum(total_receita) OVER so_far", 100)} AS cumulative_pct
FROM {sql.totals("entered, age, count(*) FILTER (vidas > 0) AS markets", "cells", "0")}
WINDOW so_far AS (PARTITION BY entered ORDER BY age)
"""
