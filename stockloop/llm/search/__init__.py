"""Exact BM25 top-k search.

- ``block_max``: per-task inverted index with block-max WAND pruning.
- ``bm25``: global corpus statistics, per-shard search, and merging of shard results.
"""
