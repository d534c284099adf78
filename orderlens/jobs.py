"""Registry of runnable jobs, keyed by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame

from orderlens.plans import (
    audits,
    customers,
    daily,
    incremental,
    learned,
    loading,
    marts,
    models,
    monitoring,
    outliers,
    quality,
    reconciliation,
    remediation,
    streams,
)

Job = Callable[..., DataFrame]

JOB_MODULES = (
    daily,
    loading,
    models,
    quality,
    outliers,
    audits,
    reconciliation,
    remediation,
    incremental,
    monitoring,
    marts,
    customers,
    streams,
    learned,
)


def discover_jobs(module: ModuleType) -> dict[str, Job]:
    """Return a module's public functions whose first parameters are ``spark`` and ``data_dir``."""
    return {
        name: member
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and not name.startswith("_")
        and list(inspect.signature(member).parameters)[:2] == ["spark", "data_dir"]
    }


JOBS = {
    name: job for module in JOB_MODULES for name, job in discover_jobs(module).items()
}
