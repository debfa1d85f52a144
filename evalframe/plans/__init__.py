"""Predefined queries over a directory of input tables.

Each query is a function of ``(spark, tables)`` that returns a DataFrame. Queries that write data also take an
``output`` directory, which defaults to a new one in the shared scratch space. Queries that need a model or a
judge use the offline stubs.

``sql/`` contains independent DuckDB reference implementations of most queries.
"""

import re
from importlib import resources

_INCLUDE = re.compile(r"\$\{(\w+)\}")


def equivalent_sql(name: str) -> str:
    """Load ``sql/<name>.sql``, replacing each ``${part}`` with the contents of ``sql/shared/<part>.sql``."""
    statement = (
        resources.files(__name__)
        .joinpath(f"sql/{name}.sql")
        .read_text(encoding="utf-8")
        .strip()
    )
    return _INCLUDE.sub(lambda match: equivalent_sql(f"shared/{match[1]}"), statement)
