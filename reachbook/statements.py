"""Reference SQL statements that define the expected query results.

Each package keeps them in its ``sql`` folder. They are written for DuckDB and favor clarity over
scalability. The tests compare the output of the Spark jobs against them.
"""

from importlib.resources import files


def load_sql_statement(package: str, name: str) -> str:
    """The text of ``sql/<name>.sql`` in a package such as ``reachbook.plans``."""
    return (files(package) / "sql" / f"{name}.sql").read_text(encoding="utf-8")
