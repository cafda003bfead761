"""Job discovery."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame

from fleetbell import plans


def all_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return all jobs by name. Any public function defined in a :mod:`fleetbell.plans` module is a job."""
    jobs = {}
    for module_info in pkgutil.iter_modules(plans.__path__, f"{plans.__name__}."):
        if module_info.ispkg:
            continue
        for name, member in vars(importlib.import_module(module_info.name)).items():
            if (
                inspect.isfunction(member)
                and member.__module__ == module_info.name
                and not name.startswith("_")
            ):
                jobs[name] = member
    return jobs
