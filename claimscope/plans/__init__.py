"""Named jobs: each reads the claims tables under a root folder and returns a DataFrame.

Reference SQL for a job, where its result can be stated in SQL, lives beside the
job as ``<job>.sql`` and reads the same tables as views of the same names.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def reference_sql(name: str) -> str:
    """The reference SQL text of job ``name``."""
    return (_HERE / "sql" / f"{name}.sql").read_text()


def reference_sql_names() -> list[str]:
    return sorted(p.stem for p in (_HERE / "sql").glob("*.sql"))
