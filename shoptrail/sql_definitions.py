"""Reference SQL definitions of the queries, in DuckDB's dialect.

Each is stored in ``sql/<query>.sql`` next to the query's module and is written for ease of review rather than
scalability. The tests compare the Spark results against them.
"""

from collections.abc import Callable
from importlib.resources import files


def with_typed_inputs(statement: str) -> str:
    """Prepend the shared common table expressions, such as ``ad_clicks``, to ``statement``."""
    shared_ctes = (files("shoptrail.plans") / "sql" / "typed_inputs.sql").read_text(
        "utf-8"
    )
    return f"{shared_ctes}SELECT * FROM (\n{statement})"


def get_sql_definition(query: Callable) -> str | None:
    """Return the reference SQL for ``query``, or None if it has no SQL equivalent.

    The statement reads from views named after the input tables.
    """
    sql_file = (
        files(query.__module__.rpartition(".")[0]) / "sql" / f"{query.__name__}.sql"
    )
    return (
        with_typed_inputs(sql_file.read_text("utf-8")) if sql_file.is_file() else None
    )
