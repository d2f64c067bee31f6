"""Reference SQL (DuckDB dialect) for queries whose result plain SQL can state.

Each ``<query>.sql`` file reads the tables as views named after them and
returns the query's columns. Tests compare the Spark query with it.
"""

from __future__ import annotations

import os

_HERE = os.path.dirname(__file__)


def reference_sql() -> dict[str, str]:
    out = {}
    for name in sorted(os.listdir(_HERE)):
        if name.endswith(".sql"):
            with open(os.path.join(_HERE, name), encoding="utf-8") as fh:
                out[name[:-4]] = fh.read()
    return out
