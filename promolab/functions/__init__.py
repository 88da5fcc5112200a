"""Column expressions and vectorised helpers shared by the operators."""

import sys

from pyspark import cloudpickle


def ship_with_tasks(module_name: str) -> None:
    """Serialise a module's functions by value into the tasks that use them.

    Pandas UDFs defined in this package then run on executors where the
    package is not installed.
    """
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
