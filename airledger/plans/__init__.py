"""Predefined analyses. Each plan takes a SparkSession and an input source and returns a DataFrame.

``data`` is either an input directory or an `Inputs` that specifies each input. Plans that write
output take its path as ``out``, which defaults to a new directory under
``spark.checkpoint.dir``.
"""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from airledger.plans import (
    air,
    fault_models,
    feeds,
    forecasts,
    instruments,
    publishing,
    streams,
)


def catalog() -> dict[str, Callable[..., DataFrame]]:
    """Return all plans, keyed by name."""
    return {
        name: plan
        for module in (
            publishing,
            feeds,
            air,
            instruments,
            forecasts,
            fault_models,
            streams,
        )
        for name, plan in vars(module).items()
        if inspect.isfunction(plan)
        and plan.__module__ == module.__name__
        and name[0] != "_"
    }
