"""Reference SQL kept beside the jobs it describes.

Several jobs ship a ``.sql`` file next to their module stating, in plain
DuckDB SQL over the raw tables (``users``, ``conversation``,
``billing_accounts``, ``persona``), what the job returns. The test suite
runs each statement in DuckDB and compares it with the Spark job. The token
``:as_of`` stands for the reporting date.
"""

from __future__ import annotations

import datetime as dt
import re
from importlib import resources


_INCLUDE = re.compile(r":sql\((\w+)\)")


def reference_sql(module: str, name: str) -> str:
    """Text of ``{name}.sql`` stored beside ``usagelens.{module}``.

    A ``:sql(other)`` token is replaced by the text of ``other.sql`` from the
    same folder, so one statement can build on another as a subquery.
    """
    pkg = f"usagelens.{module}".rsplit(".", 1)[0]
    text = resources.files(pkg).joinpath(f"{name}.sql").read_text(encoding="utf-8")
    return _INCLUDE.sub(lambda m: reference_sql(module, m.group(1)), text)


def render(sql: str, as_of: dt.date | str | None) -> str:
    """Replace the ``:as_of`` token by a DuckDB date literal (``None``: today)."""
    return sql.replace(":as_of", "current_date" if as_of is None else f"DATE '{as_of}'")
