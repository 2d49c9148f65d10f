"""Oracle SQL (DuckDB dialect) stating what several queries return.

Each ``sql/<query>.sql`` is a standalone query over the raw tables registered
as views under their own names, for the default snapshot date 2024-06-30.
Shared common table expressions live in ``sql/<part>.sql`` files and are
pasted where a query names them in braces.  The tests run these next to the
Spark queries and compare results.
"""

from __future__ import annotations

import re
from pathlib import Path

SQL_DIR = Path(__file__).parent / "sql"
# Shared blocks of common table expressions, not queries of their own.
PARTS = ("staged_subscribers", "usage_features", "retention_inputs")


def oracle_sql(name: str) -> str:
    text = (SQL_DIR / f"{name}.sql").read_text()
    pattern = r"\{(" + "|".join(PARTS) + r")\}"
    return re.sub(pattern, lambda m: (SQL_DIR / f"{m.group(1)}.sql").read_text().strip(), text)


def all_oracle_sql() -> dict[str, str]:
    return {p.stem: oracle_sql(p.stem) for p in sorted(SQL_DIR.glob("*.sql")) if p.stem not in PARTS}
