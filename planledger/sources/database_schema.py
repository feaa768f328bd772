"""DDL that prepares a relational database for the BI tool: typed table, indexes and views.

An administrator runs it once. Publishing only truncates and reloads the table, so these objects are preserved.
"""

from planledger.operators.views import VIEWS
from planledger.sources.tables import FACT
from planledger.sources.warehouse import FACT_COLUMNS_DDL

# The columns that the BI tool filters by.
_INDEXED_COLUMNS = ("periodo", "ano_mes", "produto", "regiao", "tipo")


def build_ddl_statements(table: str = FACT) -> list[str]:
    """Return standard SQL statements that create the table, its indexes and its views."""
    return [
        f"CREATE TABLE {table} ({FACT_COLUMNS_DDL}, PRIMARY KEY (id))",
        *(
            f"CREATE INDEX {table}_by_{column} ON {table} ({column})"
            for column in _INDEXED_COLUMNS
        ),
        *(
            f"CREATE VIEW {view.name} AS {view.definition(table, standard=True)}"
            for view in VIEWS
        ),
    ]
