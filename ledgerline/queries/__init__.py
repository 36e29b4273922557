"""Named jobs, each a function of (spark, tables_dir) returning a DataFrame.

``tables_dir`` is a folder holding the tables as ``<name>.parquet``. Jobs that
write append to layers in a workspace under the shared work root and never
modify the folder.
"""

from __future__ import annotations

from importlib import resources


def result_sql(name: str) -> str | None:
    """The DuckDB SQL that states a job's result over the same tables, if there is one."""
    f = resources.files(__package__).joinpath("sql", f"{name}.sql")
    return f.read_text() if f.is_file() else None
