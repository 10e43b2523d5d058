"""Named jobs over the payment tables. Each is ``job(spark, data_dir) -> DataFrame``.

Where a job's result can be stated in SQL, the statement lives beside its module as ``<job>.sql`` (DuckDB
dialect, one view per table); :func:`job_sql` returns it for tests.
"""

from __future__ import annotations

import os

_HERE = os.path.dirname(os.path.abspath(__file__))


def job_sql(name: str) -> str | None:
    """The SQL statement of job ``name`` if one exists beside the jobs, else None."""
    path = os.path.join(_HERE, f"{name}.sql")
    if not os.path.exists(path):
        return None
    with open(path) as fh:
        return fh.read()


def job_sql_names() -> list[str]:
    return sorted(f[:-4] for f in os.listdir(_HERE) if f.endswith(".sql"))
