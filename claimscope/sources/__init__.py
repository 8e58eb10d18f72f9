"""Sources and sinks: Parquet tables, CSV exports and the stored warehouse layout."""
from claimscope.sources.warehouse import (
    load_retail_warehouse,
    read_warehouse,
    replace_tables,
    write_fact_layout,
)

__all__ = [
    "read_warehouse",
    "replace_tables",
    "write_fact_layout",
]
