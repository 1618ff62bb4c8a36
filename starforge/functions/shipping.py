"""Make the Python code of Arrow-batched UDFs available on executors.

Functions from an importable module are normally pickled by reference, which fails
on executors where this package is not installed. Registering the module with
cloudpickle ships the function code itself with each task instead.
"""

from __future__ import annotations

import sys

from pyspark import cloudpickle


def ship_with_tasks(module_name: str) -> None:
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
