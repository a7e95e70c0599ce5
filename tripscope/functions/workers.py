"""Getting task-side Python code to executors.

Functions that run inside Spark tasks (pandas UDFs, ``mapInPandas`` and
state functions) are pickled by value, so executors need not have this
package on their import path.
"""

from __future__ import annotations

import sys


def ship_by_value(*module_names: str) -> None:
    from pyspark import cloudpickle
    for name in module_names:
        cloudpickle.register_pickle_by_value(sys.modules[name])
