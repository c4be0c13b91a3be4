"""The jobs. Each module holds DataFrame functions plus ``*_job(spark, root)`` table runners.

Some queries also ship a reference statement in plain SQL (``<name>.sql`` beside the code) that
states the same result as independent joins; the tests compare the two.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def reference_sql(name: str) -> str:
    """The plain-SQL statement of query ``name`` shipped beside its code."""
    return (_HERE / f"{name}.sql").read_text()


def reference_sql_names() -> list[str]:
    return sorted(p.stem for p in _HERE.glob("*.sql"))
