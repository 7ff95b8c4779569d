"""Job registry. A job takes a SparkSession and simple arguments and returns a DataFrame."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame

Job = Callable[..., DataFrame]

_JOB_PACKAGES = (
    "assessment",
    "bronze",
    "deliveries",
    "estimates",
    "gold",
    "history",
    "models",
    "monitoring",
    "plans",
    "reports",
    "silver",
    "streaming",
)

_JOBS: dict[str, Job] = {}


def job(function: Job) -> Job:
    """Register a function as a CLI job under its own name."""
    _JOBS[function.__name__] = function
    return function


def get_all_jobs() -> dict[str, Job]:
    """Import the order and lake job modules and return all registered jobs, sorted by name."""
    for name in _JOB_PACKAGES:
        package = importlib.import_module(f"tillhouse.{name}")
        for module in pkgutil.iter_modules(package.__path__, f"{package.__name__}."):
            importlib.import_module(module.name)
    return dict(sorted(_JOBS.items()))


def get_source_folder_jobs() -> dict[str, Job]:
    """Return the jobs that require only a directory of source tables (``source_dir``)."""
    return {
        name: function
        for name, function in get_all_jobs().items()
        if "source_dir" in inspect.signature(function).parameters
    }
