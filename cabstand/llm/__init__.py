"""Prepare text corpora for language model training: filtering, scanning, deduplication, archiving and mixing.

A corpus is a DataFrame with a ``doc_id`` and a ``text`` column. Unless an operator documents otherwise:

- null text is treated as an empty string, and texts are never truncated;
- rows with a null ``doc_id`` are kept, and sort last when selecting the smallest id;
- extra columns are passed through, except that an output column replaces an input column of the same name;
- an empty corpus produces an empty result with the usual schema.
"""

import sys

from pyspark import cloudpickle

# Serialize this package's functions by value, so it need not be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
