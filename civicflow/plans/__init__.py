"""The reports and snapshot jobs.

Every public job takes ``(spark, tables_dir)`` plus keyword parameters and
returns a lazy DataFrame; the caller's action runs it. Where a report can be
stated in plain SQL, an independent DuckDB formulation sits beside the module
as ``<report>.sql`` and the test suite compares the two.
"""

from __future__ import annotations

import datetime as _dt
from importlib import resources


_SQL_PACKAGES = ("civicflow.plans", "civicflow.streaming")


def _sql_file(name: str):
    for pkg in _SQL_PACKAGES:
        f = resources.files(pkg).joinpath(f"{name}.sql")
        if f.is_file():
            return f
    raise FileNotFoundError(f"no SQL statement for {name}")


def reference_sql(name: str, as_of: _dt.datetime | None = None, **params) -> str:
    """The plain-SQL statement of report ``name`` (DuckDB dialect), with
    ``{as_of}`` and other parameters filled in. Statements live beside the
    code of their job (plans or streaming)."""
    text = _sql_file(name).read_text()
    if as_of is not None:
        params["as_of"] = as_of.strftime("%Y-%m-%d %H:%M:%S")
    for key, value in params.items():
        text = text.replace("{" + key + "}", str(value))
    return text


def reference_sql_names() -> list[str]:
    return sorted(
        p.name[:-4]
        for pkg in _SQL_PACKAGES
        for p in resources.files(pkg).iterdir()
        if p.name.endswith(".sql")
    )
