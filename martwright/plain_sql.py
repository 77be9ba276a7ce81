"""Reference implementations of the jobs in plain SQL for DuckDB.

Each query is stored next to its job as `sql/<job>.sql`. It is not optimized for scale, so it serves as the job's
specification, and tests compare the Spark output against it. A `{name}` placeholder includes another query.
"""

import re
from pathlib import Path

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}


def has_plain_sql(name: str) -> bool:
    return name in _SQL_FILES


def read_plain_sql(name: str) -> str:
    """Read a query and expand its placeholders. It expects the source tables as views under their own names."""
    sql = _SQL_FILES[name].read_text(encoding="utf-8")
    return re.sub(
        r"\{([a-z_]+)\}", lambda match: f"(\n{read_plain_sql(match[1])})", sql
    )
