from cohortflow.sources.tables import KEY, SCHEMAS, Tables, read_table, tables, typed

__all__ = ["KEY", "SCHEMAS", "Tables", "read_table", "tables", "typed"]
