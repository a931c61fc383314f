"""Reference DuckDB SQL that the tests use to verify query results."""

import inspect
from collections.abc import Callable
from pathlib import Path


def load_reference_sql(query: Callable) -> str | None:
    """Load the reference SQL for ``query`` from the ``sql`` directory next to its module.

    Return None if there is no such file, as is the case for queries that SQL cannot express.
    """
    path = Path(inspect.getfile(query)).parent / "sql" / f"{query.__name__}.sql"
    return path.read_text(encoding="utf-8") if path.exists() else None
