"""Preparing text corpora for language-model training.

- Filtering: ``quality``, ``toxicity``, ``licenses``, ``decontamination``.
- Removing repeats: ``near_duplicates``, ``repeated_lines``, ``repeated_words``, ``repeated_bytes``.
- Shaping examples: ``chat``, ``packing``.
- ``queries`` applies each of them to a folder of tables.
- ``arrays`` holds the NumPy routines that their tasks run on bounded slices of the data.

Documents are rows with a unique integer ``doc_id`` and a ``text``. A null text counts as an empty one.
Other columns are never read, whatever their names: functions that report on documents leave them out, and
functions that filter documents pass them through.
"""

import sys

from pyspark import cloudpickle

# Tasks carry the code they need, so executors work without an installed copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
