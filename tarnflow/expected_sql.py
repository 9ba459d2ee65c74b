"""DuckDB reference queries that the tests use to verify job output.

The queries live in each package's `sql` directory and read the named input tables. They are
written for clarity rather than scale. `${name}` includes the contents of another SQL file.
"""

import re
from pathlib import Path

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}


def load_expected_sql(name: str) -> str:
    sql = _SQL_FILES[name].read_text(encoding="utf-8")
    return re.sub(r"\$\{(\w+)}", lambda match: load_expected_sql(match[1]), sql)


def has_expected_sql(name: str) -> bool:
    return name in _SQL_FILES
