"""Block-max WAND (Ding and Suel, 2011) over one segment of a shard, using arrays, not cursors.

Blocks are fixed ranges of documents (Dimopoulos, Nepomnyachiy and Suel, 2013). Long posting lists
are never scanned: their block maxima give upper bounds, and they are probed only for *pivots*, the
documents whose summed bounds exceed the top-k threshold. In short lists each posting is its own
block. Pivots are scored by descending upper bound, and the rising threshold prunes the rest.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

BLOCK_SIZE = 8
# A posting list is long if it contains at least this fraction of the segment's documents.
LONG_SHARE = 1 / 8
# Round scores before ranking so that floating-point summation order cannot break a tie.
SCORE_DECIMALS = 6
_SCORE_MARGIN = 10.0**-SCORE_DECIMALS


class TopHits(NamedTuple):
    """The top documents so far, ordered by descending score and then ascending id."""

    scores: np.ndarray = np.zeros(0)
    doc_ids: np.ndarray = np.zeros(0, np.int64)

    def to_beat(self, k: int) -> float:
        """Return the score threshold a document must exceed to enter the top ``k``."""
        return (
            max(0.0, self.scores[-1] - _SCORE_MARGIN) if len(self.scores) == k else 0.0
        )

    def merged(self, scores: np.ndarray, doc_ids: np.ndarray, k: int) -> TopHits:
        """Merge these hits with the given candidates and return the top ``k``."""
        scores = np.concatenate([self.scores, scores.round(SCORE_DECIMALS)])
        doc_ids = np.concatenate([self.doc_ids, doc_ids])
        top_indices = np.lexsort([doc_ids, -scores])[:k]
        return TopHits(scores[top_indices], doc_ids[top_indices])


class Segment:
    """An inverted index built from (term, document, impact) postings.

    Terms are integers below ``n_terms``, and documents are indices into ``doc_ids``.
    """

    def __init__(
        self,
        doc_ids: np.ndarray,
        terms: np.ndarray,
        documents: np.ndarray,
        impacts: np.ndarray,
        n_terms: int,
    ) -> None:
        self.doc_ids = doc_ids
        self.width = -(-len(doc_ids) // BLOCK_SIZE) * BLOCK_SIZE
        self.lengths = np.bincount(terms, minlength=n_terms)
        long_terms = np.flatnonzero(self.lengths >= LONG_SHARE * self.width)
        self.long_rows = np.full(n_terms, -1, np.int32)
        self.long_rows[long_terms] = np.arange(len(long_terms))

        rows = self.long_rows[terms]
        is_long = rows >= 0
        self.long_impacts = np.zeros((self.width, len(long_terms)))
        self.long_impacts[documents[is_long], rows[is_long]] = impacts[is_long]
        by_block = self.long_impacts.reshape(
            self.width // BLOCK_SIZE, BLOCK_SIZE, len(long_terms)
        )
        self.block_maxima = np.ascontiguousarray(by_block.max(axis=1).T)

        short_idx = np.flatnonzero(~is_long)
        short_idx = short_idx[np.argsort(terms[short_idx])]
        self.documents = documents[short_idx].astype(np.intp)
        self.impacts = impacts[short_idx]
        self.lengths[long_terms] = 0
        self.ends = np.cumsum(self.lengths)

    def search(self, terms: np.ndarray, hits: TopHits, k: int) -> TopHits:
        """Search for a query of distinct ``terms`` and return the matches merged with ``hits``."""
        rows = self.long_rows[terms]
        rows = rows[rows >= 0]
        partial_scores = self._short_scores(terms)
        upper_bounds = partial_scores + self.block_maxima[rows].sum(axis=0).repeat(
            BLOCK_SIZE
        )
        pivots = (upper_bounds > hits.to_beat(k)).nonzero()[0]
        pivots = pivots[upper_bounds[pivots].argsort()[::-1]]
        batch_size = 4 * k
        while len(pivots):
            batch = pivots[:batch_size]
            pivots = pivots[batch_size:]
            scores = partial_scores[batch] + self.probe(batch, rows)
            is_competitive = scores > hits.to_beat(k)
            if is_competitive.any():
                hits = hits.merged(
                    scores[is_competitive], self.doc_ids[batch[is_competitive]], k
                )
                pivots = pivots[upper_bounds[pivots] > hits.to_beat(k)]
            batch_size *= 4
        return hits

    def probe(self, documents: np.ndarray, rows: np.ndarray) -> np.ndarray:
        """Sum the impacts of the long posting lists in ``rows`` for each of ``documents``."""
        flat_indices = documents[:, None] * self.long_impacts.shape[1] + rows
        return self.long_impacts.take(flat_indices).sum(axis=1)

    def _short_scores(self, terms: np.ndarray) -> np.ndarray:
        lengths = self.lengths[terms]
        indices = (self.ends[terms] - lengths.cumsum()).repeat(lengths)
        indices += np.arange(len(indices))
        return np.bincount(
            self.documents.take(indices), self.impacts.take(indices), self.width
        )
