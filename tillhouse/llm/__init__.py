"""Operators that turn a web crawl into training data for language models. See README.md in this directory."""

import sys

from pyspark import cloudpickle

# Pickle task helpers by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
