"""Latent semantic analysis on Spark, using a randomized SVD of the passage TF-IDF matrix.

The matrix has one row per passage and is never materialized. Each pass over the texts recomputes its rows
one chunk at a time and multiplies them by a tall-and-skinny matrix (Halko, Martinsson and Tropp, 2011).
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.llm.words import TokenizedTexts
from shelfcast.llm.workers import as_strings, sum_chunks

_PADDING_TERM = 0
_OVERSAMPLING = 16
_CELLS_PER_BATCH = 1024


@dataclass(frozen=True)
class LatentSpaceSettings:
    """Latent space parameters. Passages span `2 * stride` words, and words are hashed into `n_terms` buckets."""

    rank: int = 112
    n_terms: int = 1 << 14
    stride: int = 16
    power_iterations: int = 0
    seed: int = 42


class Passages:
    """Sliding word windows that cover each text with 50% overlap. Texts without words produce no passages.

    Terms are deduplicated within each half-window, so a passage's row is the sum of two sparse binary rows
    and a repeated word cannot dominate it.
    """

    def __init__(self, words: TokenizedTexts, settings: LatentSpaceSettings):
        stride = settings.stride
        halves_per_text = np.where(
            words.counts > 0, np.maximum(-(-words.counts // stride), 2), 0
        )
        text_starts = np.cumsum(halves_per_text) - halves_per_text
        positions = np.arange(len(words)) + np.repeat(
            text_starts * stride - words.bounds[:-1], words.counts
        )
        terms = np.full(halves_per_text.sum() * stride, _PADDING_TERM, np.int32)
        terms[positions] = 1 + ((words.hashes >> 32) * (settings.n_terms - 1) >> 32)
        self.halves = np.sort(terms.reshape(-1, stride), axis=1)
        self.halves[:, 1:] *= self.halves[:, 1:] != self.halves[:, :-1]
        self.half_text = np.repeat(np.arange(len(halves_per_text)), halves_per_text)
        self.first_half = np.flatnonzero(self.half_text[:-1] == self.half_text[1:])
        self.text = self.half_text[self.first_half]
        self.first_word = (self.first_half - text_starts[self.text]) * stride

    def terms(self, indices: np.ndarray | slice = slice(None)) -> np.ndarray:
        """Return a sorted row of terms for each selected passage. A term present in both halves appears twice."""
        first_half = self.first_half[indices]
        return np.sort(
            np.hstack([self.halves[first_half], self.halves[first_half + 1]]), axis=1
        )


class TfIdf:
    """The passages' TF-IDF matrix A, supporting products with A and A.T. Non-empty rows are L2-normalized.

    Callers apply the IDF weights to the dense matrix, so they are applied once instead of once per chunk.
    """

    def __init__(self, passages: Passages, idf: np.ndarray):
        self._passages = passages
        self._first = passages.first_half
        self._halves = passages.halves
        self._idf = idf
        weights = idf.take(passages.halves)
        self._counted = weights > 0
        self._terms = passages.halves[self._counted]
        self._squares = np.einsum("ij,ij->i", weights, weights)

    @cached_property
    def _inverse_lengths(self) -> np.ndarray:
        terms = self._passages.terms()
        is_duplicate = (terms[:, 1:] == terms[:, :-1]) & (terms[:, 1:] != _PADDING_TERM)
        rows, cols = np.divmod(np.flatnonzero(is_duplicate), is_duplicate.shape[1])
        dot_products = np.bincount(rows, self._idf[terms[rows, cols]] ** 2, len(terms))
        squared_norms = (
            self._squares[self._first]
            + self._squares[self._first + 1]
            + 2 * dot_products
        )
        return (1 / np.sqrt(np.where(squared_norms > 0, squared_norms, 1))).astype(
            np.float32
        )[:, None]

    def times(self, idf_weighted: np.ndarray) -> np.ndarray:
        """Return A @ M, where `idf_weighted` is M with each row scaled by its term's IDF."""
        half_products = np.zeros((len(self._halves), idf_weighted.shape[1]), np.float32)
        _accumulate_sparse_product(
            half_products, self._counted.sum(axis=1), self._terms, idf_weighted
        )
        product = (half_products[:-1] + half_products[1:])[self._first]
        product *= self._inverse_lengths
        return product

    def add_transposed_times(self, acc: np.ndarray, dense: np.ndarray) -> None:
        """Add A.T @ dense to `acc` in place. The caller must still scale each row by its term's IDF."""
        scaled = np.zeros((len(self._halves) + 1, dense.shape[1]), np.float32)
        scaled[self._first + 1] = dense * self._inverse_lengths
        order = np.argsort(
            self._terms.astype(np.min_scalar_type(len(acc))), kind="stable"
        )
        halves_by_term = np.repeat(
            np.arange(len(self._halves)), self._counted.sum(axis=1)
        )[order]
        _accumulate_sparse_product(
            acc,
            np.bincount(self._terms, minlength=len(acc)),
            halves_by_term,
            scaled[:-1] + scaled[1:],
        )


@dataclass(frozen=True)
class LatentSpace:
    """A fitted latent space. `projection` holds the top right singular vectors, each row scaled by its term's IDF."""

    settings: LatentSpaceSettings
    idf: np.ndarray
    projection: np.ndarray
    singular_values: np.ndarray

    def embed(self, passages: Passages) -> np.ndarray:
        """Project each passage's unit TF-IDF vector. The embedding's norm shows how much of it the space captures."""
        return TfIdf(passages, self.idf).times(self.projection)


def fit_latent_space(
    docs: DataFrame,
    queries: DataFrame,
    settings: LatentSpaceSettings = LatentSpaceSettings(),
) -> LatentSpace:
    """Fit on the `text` of all documents and all queries, in two passes plus one per power iteration.

    Query passages get the same total weight as corpus passages, so the space represents the queries
    regardless of corpus size.
    """
    texts = docs.select("text", F.lit(0).alias("side")).union(
        queries.select("text", F.lit(1))
    )
    idf, side_weights = _compute_term_statistics(texts, settings)
    sketch_size = settings.rank + _OVERSAMPLING

    def apply_gram_matrix(probe: np.ndarray) -> np.ndarray:
        """Compute A.T @ A @ probe in one pass."""
        weighted_probe = idf[:, None] * probe

        def accumulate(acc: np.ndarray, chunk: pa.RecordBatch) -> None:
            passages = Passages(TokenizedTexts(as_strings(chunk["text"])), settings)
            matrix = TfIdf(passages, idf)
            weights = side_weights[chunk["side"].to_numpy()[passages.text], None]
            matrix.add_transposed_times(acc, matrix.times(weighted_probe) * weights)

        return idf[:, None] * sum_chunks(
            texts, accumulate, weighted_probe.shape, np.float32
        )

    probe = np.random.default_rng(settings.seed).standard_normal(
        (settings.n_terms, sketch_size), np.float32
    )
    for _ in range(settings.power_iterations):
        probe = _thin_svd(apply_gram_matrix(probe))[0]
    sketch = apply_gram_matrix(probe)
    # Nystrom approximation: A.T @ A is close to F @ F.T for this thin factor F, avoiding the usual final pass over A.
    vectors, values = _thin_svd(sketch @ _inverse_sqrt_factor(probe.T @ sketch)[0])
    return LatentSpace(
        settings,
        idf,
        idf[:, None] * vectors[:, : settings.rank],
        values[: settings.rank],
    )


def _compute_term_statistics(
    texts: DataFrame, settings: LatentSpaceSettings
) -> tuple[np.ndarray, np.ndarray]:
    """Return each term's IDF over half-windows, and the per-passage weight for each side (corpus, queries)."""

    def accumulate(acc: np.ndarray, chunk: pa.RecordBatch) -> None:
        passages = Passages(TokenizedTexts(as_strings(chunk["text"])), settings)
        acc[:-2] += np.bincount(passages.halves.ravel(), minlength=settings.n_terms)
        acc[-2:] += np.bincount(
            chunk["side"].to_numpy()[passages.half_text], minlength=2
        )

    counts = sum_chunks(texts, accumulate, (settings.n_terms + 2,), np.int64)
    frequencies = counts[:-2]
    halves_per_side = counts[-2:]
    idf = 1 + np.log((1 + halves_per_side.sum()) / (1 + frequencies))
    idf[_PADDING_TERM] = 0
    return idf.astype(np.float32), (1 / np.maximum(halves_per_side, 1)).astype(
        np.float32
    )


def _thin_svd(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return a thin matrix's left singular vectors and singular values, largest first, zero-padded beyond its rank."""
    whitening, singular_values = _inverse_sqrt_factor(matrix.T @ matrix)
    return matrix @ whitening, singular_values


def _inverse_sqrt_factor(gram: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return eigenvectors / sqrt(eigenvalues) and sqrt(eigenvalues) of a symmetric matrix, largest first."""
    eigenvalues, eigenvectors = (part[..., ::-1] for part in np.linalg.eigh(gram))
    roots = np.sqrt(np.where(eigenvalues > 1e-6 * eigenvalues[0], eigenvalues, 0))
    return eigenvectors / np.where(roots > 0, roots, np.inf), roots


def _accumulate_sparse_product(
    acc: np.ndarray, counts: np.ndarray, indices: np.ndarray, dense: np.ndarray
) -> None:
    """Add S @ dense to `acc` in place, where S is a sparse binary matrix.

    `counts` holds the number of nonzeros per row of S, and `indices` their columns in row order. Rows with
    equal counts are processed together in cache-sized batches.
    """
    starts = np.cumsum(counts) - counts
    order = np.argsort(counts, kind="stable")
    lengths, group_starts = np.unique(counts[order], return_index=True)
    for length, rows in zip(lengths.tolist(), np.split(order, group_starts[1:])):
        batch_size = _CELLS_PER_BATCH // max(length, 1) + 1
        for start in range(0, len(rows) if length else 0, batch_size):
            batch = rows[start : start + batch_size]
            acc[batch] += dense.take(
                indices[starts[batch] + np.arange(length)[:, None]], axis=0
            ).sum(axis=0)
