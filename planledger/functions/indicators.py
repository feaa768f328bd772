"""Portfolio indicator definitions, shared by rows, totals and any other set of measure columns."""

from planledger.functions.ratio import Ratio
from planledger.schema import MEASURES


class Indicators:
    """Indicators computed from the measure columns whose names start with `prefix`."""

    def __init__(self, prefix: str):
        lives, revenue, cost, users, procedures = (prefix + name for name in MEASURES)
        self.revenue_per_life = Ratio(revenue, lives)
        self.cost_per_life = Ratio(cost, lives)
        self.loss_ratio = Ratio(cost, revenue).percent()
        self.margin = Ratio(f"{revenue} - {cost}", revenue).percent()
        self.utilisation = Ratio(users, lives)
        self.procedures_per_user = Ratio(procedures, users)
        self.procedures_per_life = Ratio(procedures, lives)
        self.cost_per_procedure = Ratio(cost, procedures)

    def by_column(self) -> dict[str, Ratio]:
        """Return the five published indicators, keyed by output column name."""
        return {
            "receita_media_por_vida": self.revenue_per_life,
            "custo_medio_por_vida": self.cost_per_life,
            "sinistralidade_pct": self.loss_ratio,
            "margem_operacional_pct": self.margin,
            "frequencia_utilizacao": self.utilisation,
        }


ROW = Indicators("")
TOTAL = Indicators("total_")
PREVIOUS = Indicators("previous_")

COST_CHANGE = TOTAL.cost_per_life.over(PREVIOUS.cost_per_life).change()
LIVES_GROWTH = Ratio("total_vidas", "previous_vidas").change()
