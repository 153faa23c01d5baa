"""End-to-end jobs, one per named query, each a function of ``(spark, tables_dir)``.

``tables_dir`` is a folder holding the project's Parquet tables (``build_manifest.parquet``,
``signing_keys.parquet``, ...). Every job returns a DataFrame; jobs that write (receipt
stores, ledgers, quarantines, stream state) write under a fresh folder below the session's
checkpoint folder and return what they wrote, read back.

Reference SQL for a job, where its result can be stated in SQL, sits beside the module in
a ``.sql`` file named after the job; :func:`reference_sql` returns it.
"""

from __future__ import annotations

from importlib import resources


def reference_sql(name: str) -> str:
    return resources.files(__package__).joinpath(f"{name}.sql").read_text()
