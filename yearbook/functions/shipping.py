"""Serialization of Python helpers for executors that do not have this package installed."""

import sys

from pyspark import cloudpickle


def register_module_by_value(module_name: str) -> None:
    """Pickle a module's functions by value so executors do not need to import it.

    Task code may then use that module and third-party packages, but no other module of
    this package.
    """
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
