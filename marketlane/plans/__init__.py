"""Named jobs over a folder of shop tables, each ``job(spark, tables_dir) -> DataFrame``.

Some jobs ship a reference SQL text (``<job>.sql`` beside the modules) that
states the same result over the tables registered as views; ``reference_sql``
returns it.
"""

from __future__ import annotations

from importlib import resources


def reference_sql(job: str) -> str | None:
    """The reference SQL of a job, or None when the job has none."""
    f = resources.files(__name__).joinpath(f"{job}.sql")
    return f.read_text() if f.is_file() else None


def reference_sql_jobs() -> list[str]:
    """Names of all jobs with a reference SQL text."""
    return sorted(
        p.name[: -len(".sql")] for p in resources.files(__name__).iterdir() if p.name.endswith(".sql")
    )
