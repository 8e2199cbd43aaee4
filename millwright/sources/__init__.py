"""Sources and sinks: typed table scans, the demand file, JDBC and versioned writes."""

from millwright.sources.schemas import BASE_TABLES, KEYS, SCHEMAS
from millwright.sources.tables import SchemaMismatch, Tables, load_tables, read_table

__all__ = ["BASE_TABLES", "KEYS", "SCHEMAS", "SchemaMismatch", "Tables", "load_tables", "read_table"]
