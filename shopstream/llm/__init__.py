"""Preparing text corpora for training language models: counting tokens, scoring, language,
quality, page text, encoding, duplicates, licences and benchmark passages."""

import sys

from pyspark import cloudpickle

# Functions of this package travel with the tasks that run them, so executors need no copy of it.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
