"""Export the warehouse for reporting tools."""

from freightmart.model.dimensional import WAREHOUSE_TABLES
from freightmart.operators.counting import count_rows
from freightmart.sources.exports import Export
from freightmart.sources.store import TableStore


def export_tables(
    warehouse: TableStore, export_path: str, file_format: str = "parquet"
) -> dict[str, int]:
    """Export the thirteen warehouse tables, excluding the reject log, as Parquet or CSV datasets.

    Each table overwrites the dataset at `<export_path>/<table>`. Returns the row counts read back
    from the exported data, which are also recorded in the export manifest.
    """
    export = Export(warehouse.spark, export_path, file_format)
    export.write({name: warehouse[name] for name in WAREHOUSE_TABLES})
    row_counts = count_rows(
        {
            name: export.read(name, table.schema)
            for name, table in WAREHOUSE_TABLES.items()
        }
    )
    export.publish(row_counts)
    return row_counts
