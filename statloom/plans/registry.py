"""Job registry used by the CLI to look up jobs by name."""

import importlib
import pkgutil
from collections.abc import Callable
from typing import TypeVar

from pyspark.sql import DataFrame

from statloom import plans

Job = Callable[..., DataFrame]
SomeJob = TypeVar("SomeJob", bound=Job)

_JOBS: dict[str, Job] = {}


def job(function: SomeJob) -> SomeJob:
    """Register a job under its function name. It must accept a session and a data directory."""
    _JOBS[function.__name__] = function
    return function


def all_jobs() -> dict[str, Job]:
    """Import all job modules and return the registered jobs, sorted by name."""
    for module in pkgutil.iter_modules(plans.__path__, f"{plans.__name__}."):
        if not module.name.endswith("_sql"):
            importlib.import_module(module.name)
    return dict(sorted(_JOBS.items()))
