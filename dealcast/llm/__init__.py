"""Corpus preparation for language models: extraction, archiving, filtering, deduplication, mixing and tokenization.

Nothing else in dealcast imports this subpackage. Its executor-side functions are pickled by value, so executors
need NumPy, PyArrow and pyahocorasick, but do not need dealcast installed.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
