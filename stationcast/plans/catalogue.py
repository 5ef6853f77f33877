"""Registry of all plans, keyed by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from stationcast.plans import (
    datasets,
    diagnostics,
    exploration,
    ingestion,
    modelling,
    serving,
    streams,
)

PLANS: dict[str, Callable[..., DataFrame]] = {
    name: plan
    for module in (
        ingestion,
        datasets,
        exploration,
        modelling,
        diagnostics,
        serving,
        streams,
    )
    for name, plan in vars(module).items()
    if inspect.isfunction(plan)
    and plan.__module__ == module.__name__
    and not name.startswith("_")
}
