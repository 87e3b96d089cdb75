"""Operators that turn a document corpus into training data for language models.

Crawled text often contains invalid UTF-8, such as truncated multi-byte characters. Operators decode
these bytes as U+FFFD, and their offsets, counts and output text refer to the decoded form.
Archiving, sharding and mixing only move text, so they preserve the original bytes.
"""

import sys

from pyspark import cloudpickle

# Pickle by value to ship this code with each task, so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
