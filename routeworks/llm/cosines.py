"""Exact cosine similarity between two blocks of vectors. Scores do not depend on how the vectors are partitioned."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from routeworks.llm.words import to_binary_array, positions_in_runs

HIT_SCHEMA = "query_id long, vec_id long, score double"
# Limit on the number of array elements a task computes or gathers per batch.
_MAX_BATCH_ELEMENTS = 1 << 20


@dataclass(frozen=True)
class Vectors:
    """Float64 embeddings. Each is scaled by a power of two, which keeps cosines exact and its squared norm finite."""

    ids: np.ndarray
    values: np.ndarray
    norms: np.ndarray

    @classmethod
    def of(cls, batch: pa.Table | pa.RecordBatch) -> "Vectors":
        embeddings = pa.chunked_array(pa.table(batch)["embedding"]).combine_chunks()
        lengths = embeddings.value_lengths().to_numpy()
        values = np.zeros((len(lengths), lengths.max(initial=1)))
        values[np.arange(values.shape[1]) < lengths[:, None]] = (
            embeddings.flatten().to_numpy()
        )
        values = np.ldexp(
            values, -np.frexp(np.abs(values).max(axis=1, keepdims=True))[1]
        )
        return cls(
            batch["vec_id"].to_numpy(), values, np.sqrt(_rowwise_dot(values, values))
        )

    def units(self) -> np.ndarray:
        return self.values / self.norms[:, None]

    def first_copies(self, max_copies: int) -> np.ndarray:
        """Return the row indices of the `max_copies` lowest IDs for each distinct vector."""
        serialized = to_binary_array(
            self.values.ravel(), np.arange(len(self.ids) + 1) * self.values.shape[1]
        )
        group_ids = serialized.dictionary_encode().indices.to_numpy()
        order = np.lexsort((self.ids, group_ids))
        return order[positions_in_runs(group_ids[order]) < max_copies]


def _rowwise_dot(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute row-wise dot products, summing left to right so that identical vectors score the same in any block."""
    return (left * right).cumsum(axis=1)[:, -1]


def nearest(
    queries: Vectors, offered: pa.Table | pa.RecordBatch, k: int
) -> pa.RecordBatch:
    """Return each query's `k` nearest neighbours in `offered` as a batch matching `HIT_SCHEMA`.

    A matrix product shortlists the candidates, and `_rowwise_dot` reranks them.
    """
    corpus = Vectors.of(offered)
    candidates = corpus.first_copies(k + 1)
    dim = min(queries.values.shape[1], corpus.values.shape[1])
    unit_queries = queries.units()[:, :dim]
    unit_candidates = corpus.units()[candidates, :dim]
    hits = [(np.zeros(0, int), np.zeros(0, int), np.zeros(0))]
    batch_size = max(_MAX_BATCH_ELEMENTS // max(len(candidates), 1), 1)
    for start in range(0, len(unit_queries) if len(candidates) else 0, batch_size):
        not_self = (
            queries.ids[start : start + batch_size, None] != corpus.ids[candidates]
        )
        approx_scores = np.where(
            not_self, unit_queries[start : start + batch_size] @ unit_candidates.T, -2
        )
        kth = -min(k, len(candidates))
        query_idx, corpus_idx = np.nonzero(
            not_self
            & (
                approx_scores
                >= np.partition(approx_scores, kth, axis=1)[:, [kth]] - 1e-9
            )
        )
        query_idx, corpus_idx = query_idx + start, candidates[corpus_idx]
        pair_batches = zip(
            *(
                np.array_split(
                    indices, len(corpus_idx) * dim // _MAX_BATCH_ELEMENTS + 1
                )
                for indices in (query_idx, corpus_idx)
            )
        )
        dot_products = np.concatenate(
            [
                _rowwise_dot(
                    queries.values[q_idx, :dim], corpus.values[c_idx, :dim]
                ).copy()
                for q_idx, c_idx in pair_batches
            ]
        )
        scores = dot_products / (queries.norms[query_idx] * corpus.norms[corpus_idx])
        order = np.lexsort((corpus.ids[corpus_idx], -scores, query_idx))
        top_k = order[positions_in_runs(query_idx[order]) < k]
        hits.append((query_idx[top_k], corpus_idx[top_k], scores[top_k]))
    query_idx, corpus_idx, scores = map(np.concatenate, zip(*hits))
    return pa.record_batch(
        {
            "query_id": queries.ids[query_idx],
            "vec_id": corpus.ids[corpus_idx],
            "score": scores,
        }
    )
