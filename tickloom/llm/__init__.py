"""Operators that prepare a text corpus for training language models.

=====================  ====================================================================
``url_filter``         Allowlist and blocklist filtering with a Bloom filter cascade
``html_extraction``    Main content extraction from web pages with per-site style trees
``language_id``        Nearest-centroid language identification, with rejection
``jaccard_join``       Exact near-duplicate classes via a metric-space join of shingle sets
``decontamination``    Benchmark overlap detection with an Aho-Corasick automaton
``pii``                PII detection with weak supervision in Spark SQL
``lm_scoring``         N-gram probabilities from a log-frequency Bloom filter
``vector_search``      Exact top-k search with segment-statistics bounds
``packing``            Sequence packing with power-of-two chunks, bucketed by length
``token_counts``       Document lengths in flat token files
=====================  ====================================================================

``queries`` applies these operators to a directory of tables. The rest of the library does not
depend on this package.

Unless documented otherwise, an operator preserves all input rows and columns and adds its own
columns, replacing any with the same name. Duplicate rows get identical results, and empty input
produces empty output. Texts are never truncated; task memory is bounded by a fixed-size slice of
the input or by the longest single text, whichever is larger.
"""

import sys

from pyspark import cloudpickle

# Ship this package's code with each task so executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
