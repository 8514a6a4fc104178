"""Reference DuckDB SQL for each query, used by the tests to validate the Spark implementation.

A query's SQL is in ``sql/<query name>.sql`` in its package and favours clarity over speed. A
``{name}`` placeholder expands to another statement as a subquery. The ``dated`` CTE holds the
transactions with a non-null date; a statement can shadow it to filter them further.
"""

import re
from collections.abc import Callable
from pathlib import Path

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.rglob("*.sql")}


def get_sql_definition(query: Callable) -> str | None:
    """Return the query's SQL over the raw tables, or None if it has no exact expected result."""
    return (
        expand_sql(f"FROM {{{query.__name__}}}")
        if query.__name__ in _SQL_FILES
        else None
    )


def expand_sql(statement: str) -> str:
    """Return executable SQL with the ``dated`` CTE added and all placeholders expanded."""
    return _substitute_placeholders(
        f"WITH dated AS {{dated_transactions}} SELECT * FROM ({statement})"
    )


def _substitute_placeholders(statement: str) -> str:
    def render_subquery(match: re.Match) -> str:
        return f"(\n{_substitute_placeholders(_SQL_FILES[match[1]].read_text(encoding='utf-8'))})"

    return re.sub(r"\{([a-z_]+)\}", render_subquery, statement)
