"""Serialization of the small amount of Python code that runs on executors."""

import sys

from pyspark import cloudpickle


def pickle_module_by_value(module_name: str) -> None:
    """Register a module so that its functions and classes are serialized with the tasks that use them.

    By default they are pickled by reference, which requires the package to be installed on executors.
    """
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
