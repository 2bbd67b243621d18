"""DataFrame operators: validation, keyed mutation, revenue, checks, reports
and feed derivation.  Each is a pure DataFrame -> DataFrame function."""

from importlib import resources as _resources


def reference_sql(name: str) -> str:
    """Plain SQL (DuckDB dialect, tables as views under their own names) that
    states what the job of that name returns; used to test the Spark plans."""
    return (_resources.files("ledgerlake.operators") / "sql" / f"{name}.sql").read_text("utf-8")


def reference_sql_names() -> list[str]:
    folder = _resources.files("ledgerlake.operators") / "sql"
    return sorted(p.name[:-4] for p in folder.iterdir() if p.name.endswith(".sql"))
