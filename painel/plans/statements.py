"""Reference SQL of the queries whose result SQL can state.

Each query's SQL sits in a ``.sql`` file beside its plan.  A file whose first
line is ``-- after: <prefix>`` continues the ``WITH`` clause of that prefix
file (the revenue star, or a Silver table), so the shared layers are written
once.  The SQL is standard enough for DuckDB over the source tables
registered as views under their own names.
"""

from __future__ import annotations

from importlib import resources

_FOLDERS = ["revenue", "labour", "survey"]


def _find(name: str) -> str | None:
    for folder in _FOLDERS:
        res = resources.files(f"painel.plans.{folder}").joinpath(f"{name}.sql")
        if res.is_file():
            return res.read_text(encoding="utf-8")
    return None


def reference_sql(name: str) -> str | None:
    """The complete SQL statement of query ``name``, or None if it has none."""
    text = _find(name)
    if text is None:
        return None
    first, _, rest = text.partition("\n")
    if first.startswith("-- after:"):
        prefix = reference_sql(first.split(":", 1)[1].strip())
        if prefix is None:
            raise FileNotFoundError(f"prefix of {name} not found")
        return prefix.rstrip().rstrip(";") + "\n" + rest
    return text
