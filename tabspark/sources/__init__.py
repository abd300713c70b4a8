"""Table schemas and readers."""

from tabspark.sources.tables import SCHEMAS, read_table, table_path
