"""Built-in jobs for a travel shop's sale documents, change feeds and index dumps.

Each job takes a SparkSession and the directory containing the input tables (see `tables`), and
returns a DataFrame. Inputs are never modified: jobs that write create a new store under
`spark.checkpoint.dir` and return the data read back from it.
"""

from importlib import resources


def equivalent_sql(job_name: str) -> str | None:
    """Return the job's independent DuckDB reference query, or None if it has no SQL equivalent."""
    sql_file = resources.files(__name__) / "sql" / f"{job_name}.sql"
    return sql_file.read_text(encoding="utf-8") if sql_file.is_file() else None
