"""Map the services' logical tables to physical locations, table names and column names."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import SparkSession
from pyspark.sql.types import StructField, StructType

from epitally.operators import targets
from epitally.operators.quarantine import REDRIVEN_LAYOUT, REJECTS_LAYOUT
from epitally.schemas import LEDGER_LAYOUT, OFFSETS_LAYOUT, Layout
from epitally.sinks.jdbc import Database, JdbcTable
from epitally.sinks.parquet import ParquetTable
from epitally.sinks.table import KeyedTable
from epitally.sinks.views import RenamedTable

# Table layouts keyed by role. The role is also the default table name.
LAYOUTS = {
    **{name: target.layout for name, target in targets.BY_NAME.items()},
    "ledger": LEDGER_LAYOUT,
    "offsets": OFFSETS_LAYOUT,
    "report_rejects": REJECTS_LAYOUT,
    "supply_rejects": REJECTS_LAYOUT,
    "redriven": REDRIVEN_LAYOUT,
}


@dataclass(frozen=True)
class TableCatalog:
    """A catalog of tables in a database or a Parquet directory. All mappings are keyed by role.

    `column_names` maps logical column names to physical ones where they differ, and
    `read_splits` holds the SQL predicates that partition a JDBC read across tasks.
    """

    spark: SparkSession
    home: Database | str
    table_names: Mapping[str, str] = field(default_factory=dict)
    column_names: Mapping[str, Mapping[str, str]] = field(default_factory=dict)
    read_splits: Mapping[str, Sequence[str]] = field(default_factory=dict)

    def __post_init__(self) -> None:
        if (
            unknown := {*self.table_names, *self.column_names, *self.read_splits}
            - LAYOUTS.keys()
        ):
            raise ValueError(
                f"no such tables: {sorted(unknown)}; there are {list(LAYOUTS)}"
            )

    def table(self, role: str) -> KeyedTable:
        """Return the table with the logical column names that the jobs use."""
        if role not in self.column_names:
            return self.stored(role)
        return RenamedTable(self.stored(role), LAYOUTS[role], self.column_names[role])

    def stored(self, role: str) -> JdbcTable | ParquetTable:
        """Return the underlying table with its physical column names."""
        name = self.table_names.get(role, role)
        layout = _rename_layout_columns(LAYOUTS[role], self.column_names.get(role, {}))
        if isinstance(self.home, Database):
            return JdbcTable(
                self.spark, self.home, name, layout, self.read_splits.get(role, ())
            )
        return ParquetTable(self.spark, f"{self.home}/{name}", layout)


def _rename_layout_columns(layout: Layout, renames: Mapping[str, str]) -> Layout:
    schema = StructType.fromDDL(layout.schema)
    if unknown := renames.keys() - schema.names:
        raise ValueError(
            f"no such columns: {sorted(unknown)}; there are {schema.names}"
        )
    fields = [
        StructField(renames.get(col.name, col.name), col.dataType) for col in schema
    ]
    return Layout(
        StructType(fields).toDDL(), tuple(renames.get(key, key) for key in layout.keys)
    )
