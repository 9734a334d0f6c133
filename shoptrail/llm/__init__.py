"""Text corpus preprocessing for language model training.

* ``main_text``        main content extraction from web pages using a maximum-scoring subsequence
* ``languages``        language identification by cross-parsing against suffix automata
* ``quality``          quality scoring by compression with high- and low-quality dictionaries
* ``near_duplicates``  near-duplicate clustering using min-max hashing
* ``repeats``          removal of passages duplicated from earlier documents using prefix doubling
* ``leaks``            benchmark decontamination using q-gram filtering and banded alignment
* ``tokens``           token counting
* ``mixing``           source upsampling to match target weights
* ``shards``           stratified sharding that preserves the mixture in each shard
* ``neighbours``       nearest neighbour search over embeddings using NN-descent and graph search

Nothing else in the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package's functions by value, so executors only need the third-party libraries installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
