"""Named jobs over a folder of tables.

Each function takes a session and the folder holding the Parquet tables
(``post_records.parquet``, ``trend_records.parquet``, ...) and returns the
result as a lazy DataFrame.

Reference SQL for checking a job, where its result can be stated in SQL, sits
beside the code in ``sql/<job>.sql`` (DuckDB dialect, tables as views under
their own names).  Shared definitions live in ``sql/_<name>.sql`` and are
pulled in with a ``{{name}}`` marker.
"""

import re
from pathlib import Path

_SQL_DIR = Path(__file__).parent / "sql"
_MARKER = re.compile(r"\{\{(\w+)\}\}")


def reference_sql(name: str) -> str | None:
    """The reference SQL of a job with shared definitions expanded, or None."""
    path = _SQL_DIR / f"{name}.sql"
    if not path.exists():
        return None
    text = path.read_text()
    return _MARKER.sub(lambda m: (_SQL_DIR / f"_{m.group(1)}.sql").read_text().strip(), text)


def reference_sql_names() -> list[str]:
    return sorted(p.stem for p in _SQL_DIR.glob("*.sql") if not p.stem.startswith("_"))
