"""Operators that prepare text corpora for LLM training. The rest of the library doesn't use them."""

from pyspark import cloudpickle

import matchlake

# Pickle the library by value so executors don't need it installed.
cloudpickle.register_pickle_by_value(matchlake)
