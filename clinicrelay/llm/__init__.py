"""Operators that turn a web crawl into a training corpus for language models.

All operators handle edge cases as follows; see each operator's docstring for additional rules.

- Null text is treated as empty, and invalid UTF-8 is read as U+FFFD. Text is never truncated.
- IDs should be unique, but behaviour is defined for null IDs, duplicate IDs and duplicate rows.
- An empty input produces an empty result with the usual schema.
- An output column overwrites any input column with the same name. Other columns are unchanged.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
