"""Shipping pandas-side code to Python workers."""

from __future__ import annotations

from types import ModuleType

from pyspark import cloudpickle


def ship_by_value(module: ModuleType) -> None:
    """Pickle functions of ``module`` by value, so executors run them without
    having this package installed."""
    cloudpickle.register_pickle_by_value(module)
