"""Job discovery and reference SQL lookup."""

import inspect
from importlib import import_module, resources
from pathlib import Path
from pkgutil import iter_modules

from pyspark.sql import DataFrame

from stubline import loads, models, plans, streaming
from stubline.sources.tables import Job

_USES_PREFIX = "-- uses: "


def _is_job(candidate: object) -> bool:
    return (
        inspect.isfunction(candidate)
        and list(inspect.signature(candidate).parameters)[:2] == ["spark", "source"]
        and inspect.signature(candidate).return_annotation is DataFrame
    )


def all_jobs() -> dict[str, Job]:
    """Return all ``job(spark, source, ...) -> DataFrame`` functions by name, in module order."""
    modules = [
        import_module(module_info.name)
        for package in (plans, loads, streaming, models)
        for module_info in iter_modules(package.__path__, f"{package.__name__}.")
    ]
    return {
        name: job
        for module in modules
        for name, job in vars(module).items()
        if _is_job(job) and job.__module__ == module.__name__
    }


def _with_shared_subqueries(sql: str) -> str:
    first_line, _, query = sql.partition("\n")
    if not first_line.startswith(_USES_PREFIX):
        return sql
    shared_dir = resources.files(__package__) / "sql"
    ctes = (
        f"{name} AS (\n{_with_shared_subqueries((shared_dir / f'{name}.sql').read_text())})"
        for name in first_line.removeprefix(_USES_PREFIX).split(", ")
    )
    return f"WITH {', '.join(ctes)}\nSELECT * FROM (\n{query})\n"


def get_reference_sql(job: Job) -> str | None:
    """Return the DuckDB SQL equivalent of a job with default options, or None if there is none.

    The query is stored in the ``sql`` directory next to the job's module, and its first line lists
    the shared CTEs it uses from ``stubline/sql``. It favours simplicity over scalability, so it
    serves as both documentation and an independent check.
    """
    sql_path = Path(inspect.getfile(job)).parent / "sql" / f"{job.__name__}.sql"
    return _with_shared_subqueries(sql_path.read_text()) if sql_path.is_file() else None
