"""Text preprocessing for language-model training: filtering, deduplication, formatting and packing.

- ``url_filter``: rule-based filtering, and trust and distrust propagation over the host link graph.
- ``quality`` and ``toxicity``: document classifiers.
- ``line_dedup`` and ``jaccard``: near-duplicate detection for lines and documents.
- ``decontamination``: benchmark overlap detection.
- ``search``: exact BM25 top-k retrieval.
- ``chat``, ``packing`` and ``token_files``: training input formats.
- ``queries``: entry points that run each of these on a directory of tables.

A document table has an integer ``doc_id`` and a ``text`` column. Either may be null or duplicated.
"""

import sys

from pyspark import cloudpickle

# Serialise this package's code with each task so executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
