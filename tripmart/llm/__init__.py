"""Operators that turn web pages, documents and chats into training data for language models.

Each operator selects only the columns it needs, so extra columns never cause name collisions. Null
text is treated as empty. Ids may be null or duplicated, and empty input produces empty output.
Each operator's docstring describes how it handles ties and duplicate rows.
"""

import sys

from pyspark import cloudpickle

# Pickle by value to ship the code with each task, so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
