"""Readers and writers for the till feed, the masters and exported tables."""

from tillsight.sources.tables import (
    TableSet,
    read_product_master,
    read_product_master_raw,
    read_receipt_lines,
    read_store_master,
    read_store_master_raw,
    read_table,
)
from tillsight.sources.sinks import export_csv, write_table

__all__ = [
    "TableSet",
    "export_csv",
    "read_product_master",
    "read_product_master_raw",
    "read_receipt_lines",
    "read_store_master",
    "read_store_master_raw",
    "read_table",
    "write_table",
]
