"""Access shared storage from Python workers, where Hadoop's classes are unavailable."""

from __future__ import annotations

import re
import sys
from urllib.parse import quote

from pyarrow import fs
from pyspark import cloudpickle

# Pickle this module by value so the package does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Hadoop-style URI to a PyArrow file system and the path within it."""
    return fs.FileSystem.from_uri(quote(re.sub(r"^s3[an]:", "s3:", uri), safe="/:@"))
