"""The three standard views over the fact table, available as DataFrames and as SQL definitions."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame

from planledger.functions.indicators import TOTAL
from planledger.functions.ratio import Ratio
from planledger.operators.kpis import MAIN_TOTALS, TOTALS, sum_measures
from planledger.schema import MEASURES, SEGMENT_KEYS


@dataclass(frozen=True)
class View:
    """An aggregate view of totals grouped by `keys`, followed by unrounded ratios of those totals."""

    name: str
    keys: tuple[str, ...]
    totals: tuple[str, ...]
    ratios: dict[str, Ratio]

    def of(self, rows: DataFrame) -> DataFrame:
        """Build the view from a batch or streaming DataFrame of fact rows or finer-grained totals."""
        return sum_measures(rows, self.keys).selectExpr(*self._columns())

    def register(self, fact: DataFrame) -> DataFrame:
        """Create or replace the temporary view in this session and return its DataFrame."""
        view = self.of(fact)
        view.createOrReplaceTempView(self.name)
        return view

    def definition(self, table_name: str, *, standard: bool = False) -> str:
        """Return the view's SELECT statement over `table_name` in Spark SQL, or `standard` SQL for other databases."""
        keys = ", ".join(self.keys)
        sums = ", ".join(
            f"sum({measure}) AS {total}" for measure, total in zip(MEASURES, TOTALS)
        )
        columns = ", ".join(
            self._columns(Ratio.standard_sql if standard else Ratio.sql)
        )
        return f"SELECT {columns} FROM (SELECT {keys}, {sums} FROM {table_name} GROUP BY {keys}) totals"

    def _columns(self, to_sql: Callable[[Ratio], str] = Ratio.sql) -> list[str]:
        return [
            *self.keys,
            *self.totals,
            *(f"{to_sql(ratio)} AS {name}" for name, ratio in self.ratios.items()),
        ]


SEGMENT_VIEW = View("vw_indicadores", SEGMENT_KEYS, TOTALS, TOTAL.by_column())

REGIONAL_VIEW = View(
    "vw_resumo_regional",
    ("ano_mes", "regiao"),
    MAIN_TOTALS,
    {"sinistralidade_pct": TOTAL.loss_ratio, "margem_pct": TOTAL.margin},
)

CONTRACT_VIEW = View(
    "vw_tipo_contrato",
    ("ano_mes", "tipo"),
    MAIN_TOTALS,
    {
        "sinistralidade_pct": TOTAL.loss_ratio,
        "receita_media_por_vida": TOTAL.revenue_per_life,
        "custo_medio_por_vida": TOTAL.cost_per_life,
        "frequencia_utilizacao": TOTAL.utilisation,
    },
)

VIEWS = (SEGMENT_VIEW, REGIONAL_VIEW, CONTRACT_VIEW)


def register_views(fact: DataFrame) -> None:
    """Register all three views over `fact` as temporary views in this session."""
    for view in VIEWS:
        view.register(fact)
