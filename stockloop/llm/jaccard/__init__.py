"""Exact Jaccard self-join on documents' word shingles, using set-relation skipping.

Implements the method of Wang, Qin, Lin, Zhang and Chang (2017) as four steps of Spark jobs:

- ``shingles``: reduce each distinct set to the shingles that also occur in another set.
- ``families``: group highly similar sets and delta-encode them against an anchor set.
- ``index``: find candidate family pairs, skipping index blocks by size and position.
- ``join``: derive each member's overlaps from its anchor's, then find connected components.

No step enumerates the document pairs within a group of duplicates or near-duplicates.
"""
