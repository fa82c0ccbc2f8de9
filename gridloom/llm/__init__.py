"""Operators that prepare text, conversations and embeddings for training language models.

Nothing else in the library imports this package. Document operators read the columns `doc_id` (an integer) and
`text`. Unless documented otherwise:

- null text is treated as empty, and text is never truncated;
- rows with the same `doc_id` and text are treated as one document, and each row receives that document's result;
- other columns pass through unchanged, except that a result column overwrites an input column of the same name;
- empty input produces an empty result with the usual schema.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so that executors need numpy, pyarrow and xxhash installed, but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
