"""Shipping of the few Python functions that run on executors.

Modules registered here are pickled by value, so Python workers need no installed copy
of this package: the functions travel with the task.
"""

from __future__ import annotations

import sys


def ship_by_value(module_name: str) -> None:
    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(sys.modules[module_name])
