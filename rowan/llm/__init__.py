"""Preparing text corpora for language-model training, as Spark jobs.

Each module holds one operator that takes and returns DataFrames; ``jobs`` applies
them to the tables of a folder. The code that runs in Python workers is shipped with
the job, so the executors need NumPy, pandas and PyArrow but not this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
