"""Reading tables: Parquet folders, JDBC sources, change sets and JSON extracts."""

from ledgerline.sources.parquet import Tables, read_table, table_path

__all__ = ["Tables", "read_table", "table_path"]
