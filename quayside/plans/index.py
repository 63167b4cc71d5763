"""Plan discovery for the command-line interface."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from quayside.plans import (
    change_data,
    dispatching,
    estimates,
    landing_checks,
    monitoring,
    publishing,
    registration,
    replays,
    steps,
    tables,
)

type Plan = Callable[[SparkSession, str], DataFrame]

_PLAN_MODULES = (
    registration,
    dispatching,
    publishing,
    steps,
    replays,
    landing_checks,
    monitoring,
    tables,
    change_data,
    estimates,
)


def discover_plans() -> dict[str, Plan]:
    """Return all public functions defined in the plan modules, keyed by name."""
    return {
        name: plan
        for module in _PLAN_MODULES
        for name, plan in inspect.getmembers(module, inspect.isfunction)
        if plan.__module__ == module.__name__ and not name.startswith("_")
    }
