"""Prepare a text corpus as training data for language models.

Filtering:     `url_filter`, `toxicity`, `quality`, `near_duplicates` and `simhash`
Tokenization:  `bpe`, `token_counts`, `packing` and `token_files`
Partitioning:  `sharding`
Search:        `vector_search`, `lexical_search` and `spelling`

Operators take DataFrames and read only their documented columns, so other columns can have any
name. `queries` applies each operator to a folder of tables. Nothing else in the library depends on
this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package's code by value, so executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
