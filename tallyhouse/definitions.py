"""Reference SQL definitions of the named queries.

Each query with an exactly specified result has a file of the same name in the adjacent ``sql``
directory. The files use DuckDB's dialect and are written for clarity, not for scale; the tests check
each query against its file. ``{{package/name}}`` includes the contents of another SQL file.
"""

import re
from collections.abc import Callable
from importlib import resources

_INCLUDE_PATTERN = re.compile(r"\{\{(\w+)/(\w+)\}\}")


def sql_definition(query: Callable) -> str | None:
    """Return the reference SQL for a named query, or None if its result is approximate or model-based."""
    package = query.__module__.removeprefix("tallyhouse.").split(".")[0]
    return (
        _expand_includes(package, query.__name__)
        if _get_sql_path(package, query.__name__).is_file()
        else None
    )


def _get_sql_path(package: str, name: str):
    return resources.files("tallyhouse") / package / "sql" / f"{name}.sql"


def _expand_includes(package: str, name: str) -> str:
    sql = _get_sql_path(package, name).read_text(encoding="utf-8")
    return _INCLUDE_PATTERN.sub(lambda match: _expand_includes(*match.groups()), sql)
