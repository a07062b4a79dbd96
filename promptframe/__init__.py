"""Synthetic text generation and retrieval-augmented text-to-SQL as Spark jobs.

The subpackages are layered; each depends only on those listed before it:

- ``functions``: column expressions for lists, prompts, response bodies, SQL text and vectors
- ``models``: language model and embedding clients, and their request policy
- ``operators``: reusable DataFrame transformations such as sampling and nearest-neighbour joins
- ``sources``: input datasets, catalog tables, the vector index and external databases
- ``plans``: batch jobs
- ``streaming``: streaming jobs
- ``queries``: jobs bound to an input data directory, runnable by name
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
