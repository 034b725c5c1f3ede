"""Reference SQL definitions of the expected query results.

Each ``.sql`` file is stored next to the code it describes and is written for DuckDB, so that tests can
validate a Spark job against an independent engine. ``${folder/name}`` includes another file as a subquery.
"""

from __future__ import annotations

import re
from pathlib import Path

_PACKAGE_DIR = Path(__file__).parent


def load_sql_definition(name: str, root: Path = _PACKAGE_DIR) -> str:
    """Read ``<root>/<name>.sql`` and recursively inline the SQL definitions it references."""
    sql = (root / f"{name}.sql").read_text(encoding="utf-8")
    return re.sub(
        r"\$\{([\w/]+)\}", lambda match: f"(\n{load_sql_definition(match[1])})", sql
    )
