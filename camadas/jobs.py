"""The runnable jobs by name, for the command line.

A job is a public function of the modules below that takes a session and a
data folder, needs nothing else and returns a DataFrame.
"""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from camadas.plans import (
    appointments, bookings, classify, daily_build, employees, forecast, models, patients, people, postings, star_schema, warehouse,
)
from camadas.streaming import ingest

MODULES = (
    appointments, bookings, classify, daily_build, employees, forecast, models, patients, people, postings, star_schema, warehouse, ingest,
)


def _is_job(function: Callable, module) -> bool:
    if not inspect.isfunction(function) or function.__module__ != module.__name__ or function.__name__.startswith("_"):
        return False
    signature = inspect.signature(function)
    needed = [p.name for p in signature.parameters.values() if p.default is p.empty]
    return needed == ["spark", "data_dir"] and signature.return_annotation in (DataFrame, "DataFrame")


def available() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Job name -> function of (spark, data_dir)."""
    return {name: f for module in MODULES for name, f in vars(module).items() if _is_job(f, module)}
