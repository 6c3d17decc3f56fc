import duckdb


def query_sorted_rows(sql: str, data_dir: str, table: str) -> list[tuple]:
    """Run a DuckDB query against one table and return the sorted rows."""
    connection = duckdb.connect()
    connection.execute(
        f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{data_dir}/{table}.parquet')"
    )
    return sorted(connection.execute(sql).fetchall())
