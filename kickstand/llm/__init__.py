"""Operators that turn a text corpus into training data for language models.

Each takes a DataFrame of documents with a long `doc_id` and a string `text`, and reads no other
column unless documented, so additional columns may have any name. In all operators, null text is
treated as empty, invalid UTF-8 bytes are treated as U+FFFD, texts are never truncated, and empty
input produces empty output.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
