"""Job discovery and the reference SQL that defines each job's expected result."""

import inspect
import pkgutil
from collections.abc import Callable
from importlib import import_module, resources

from pyspark.sql import DataFrame

from sondeline import plans

Job = Callable[..., DataFrame]

# CTEs shared by several jobs' reference queries, each defined in the SQL file of the same name.
_SHARED_RELATIONS = (
    "parsed_messages",
    "decoded_messages",
    "tidied_samples",
    "finite_readings",
    "finite_windows",
)


def all_jobs() -> dict[str, Job]:
    """Return all jobs, keyed by name."""
    subpackages = (
        module_info.name
        for module_info in pkgutil.iter_modules(plans.__path__)
        if module_info.ispkg
    )
    modules = (
        import_module(f"{plans.__name__}.{subpackage}.jobs")
        for subpackage in subpackages
    )
    return {
        name: job
        for module in modules
        for name, job in vars(module).items()
        if inspect.isfunction(job)
        and job.__module__ == module.__name__
        and not name.startswith("_")
    }


def expected_sql(job: Job) -> str | None:
    """Return the job's reference DuckDB query, or None if it has none.

    The query reads the data directory's tables and produces the job's expected result with default parameters.
    """
    package = inspect.getmodule(job).__package__
    if (
        not package
        or not (sql_file := resources.files(package) / f"{job.__name__}.sql").is_file()
    ):
        return None
    query = sql_file.read_text(encoding="utf-8")
    ctes = []
    for name in reversed(_SHARED_RELATIONS):
        if any(name in sql for sql in (query, *ctes)):
            ctes.insert(
                0,
                f"{name} AS (\n{(resources.files(plans) / f'{name}.sql').read_text()})",
            )
    return f"WITH {', '.join(ctes)}\nSELECT * FROM (\n{query})" if ctes else query
