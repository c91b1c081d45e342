"""Reference SQL, one file per job, stating what the job returns.

Each file is plain SQL over the input tables registered as views under their
own names (``click_events``, ``click_log_lines``, ...).  The test suite runs
them on DuckDB and compares with the Spark jobs.  They are specifications
for testing, not used by the jobs themselves.
"""

from __future__ import annotations

from importlib import resources


def names() -> list[str]:
    return sorted(p.name[:-4] for p in resources.files(__name__).iterdir() if p.name.endswith(".sql"))


def load(name: str) -> str:
    return resources.files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
