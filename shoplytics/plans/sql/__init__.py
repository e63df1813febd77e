"""Reference SQL for the reports, in DuckDB's dialect.

Each ``<report>.sql`` file states, independently of the Spark code, what
the report of the same name returns over the raw tables ``shop_users``,
``shop_orders`` and ``order_items``. The test suite runs them in DuckDB and
compares the results with the Spark jobs. A file may include another one as
a sub-query with ``{{name}}``.
"""

from __future__ import annotations

import re
from functools import cache
from importlib import resources

_INCLUDE = re.compile(r"\{\{(\w+)\}\}")


@cache
def load(name: str) -> str:
    """The SQL text of ``name`` with its includes expanded."""
    text = resources.files(__package__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
    body = "\n".join(line for line in text.splitlines() if not line.lstrip().startswith("--"))
    return _INCLUDE.sub(lambda m: load(m.group(1)), body).strip()


def available() -> list[str]:
    """Names of all reference queries."""
    return sorted(
        p.name[:-4] for p in resources.files(__package__).iterdir() if p.name.endswith(".sql")
    )


#: Building blocks that are included by other files rather than reports themselves.
FRAGMENTS = frozenset({"monthly_measures", "shipped_order_rows"})


def reports() -> dict[str, str]:
    """Report name to expanded SQL, for every report with a reference query."""
    return {name: load(name) for name in available() if name not in FRAGMENTS}
