"""Tag toxic words with a conditional random field (CRF), and derive scores and spans from its marginals."""

from __future__ import annotations

from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.llm.crf import ChainCrf, fit_crf, minimise_lbfgs
from shelfcast.llm.documents import with_struct_fields
from shelfcast.llm.weak_labels import (
    SPANS_TYPE,
    STEM_LENGTHS,
    label_tokens,
    tags_to_spans,
)
from shelfcast.llm.words import TokenizedTexts, mix
from shelfcast.llm.workers import Columns, as_strings, map_chunks, make_text_udf
from shelfcast.sources.scratch import materialize

_FEATURE_BITS = 20
_NUM_FEATURE_TEMPLATES = len(STEM_LENGTHS) + 3
_SNIPPET_WORDS = 16
_RESULT_SCHEMA = f"score double, toxic_words double, spans {SPANS_TYPE}"
# Before calibration, the score is 0.5 at 1.5 toxic words, regardless of document length.
_PRIOR_CALIBRATION = (-6 * np.log1p(1.5), 6.0, 0.0)


@dataclass(frozen=True)
class ToxicityTagger:
    """Scores document toxicity. The log odds are linear in the logs of the expected toxic and total word counts."""

    crf: ChainCrf
    calibration: tuple[float, ...] = _PRIOR_CALIBRATION

    def score(self, docs: DataFrame) -> DataFrame:
        """Add a `score` from 0 to 1, the expected `toxic_words` count and the toxic `spans` to each document.

        A span is a run of words that each have a toxic probability above 0.5, given as code-point `start` and
        exclusive `end`. `toxic_words` sums those words' marginals. Empty or null text gets no spans and a low score.
        """
        return with_struct_fields(
            docs, make_text_udf(docs.sparkSession, self._assess, _RESULT_SCHEMA)("text")
        )

    def drop_toxic(self, docs: DataFrame, threshold: float = 0.5) -> DataFrame:
        """Return the documents that score below `threshold`, unchanged."""
        return docs.filter(
            make_text_udf(docs.sparkSession, self._assess, _RESULT_SCHEMA)("text")[
                "score"
            ]
            < threshold
        )

    def _assess(self, texts: pa.Array) -> Columns:
        words = TokenizedTexts(as_strings(texts))
        tags, toxic_words = self._tag(words)
        scores = _sigmoid(
            _calibration_features(toxic_words, words.counts) @ self.calibration
        )
        return [scores, toxic_words, tags_to_spans(words, tags)]

    def _tag(self, words: TokenizedTexts) -> tuple[np.ndarray, np.ndarray]:
        probabilities = self.crf.marginals(
            _extract_features(words), words.position == 0
        ).tagged
        tags = probabilities > 0.5
        return tags, np.bincount(
            words.text[tags], probabilities[tags], len(words.counts)
        )

    def _calibrated(self, labelled_docs: DataFrame) -> ToxicityTagger:
        """Calibrate the score on document counts binned by toxic words and length, keeping the collected data small."""

        def compute_binned_features(chunk: pa.RecordBatch) -> Columns:
            words = TokenizedTexts(as_strings(chunk["text"]))
            return [
                chunk["toxic"],
                *_calibration_features(self._tag(words)[1], words.counts).round(1).T,
            ]

        schema = "toxic int, one double, found double, words double"
        binned = map_chunks(
            labelled_docs.select("text", "toxic"), compute_binned_features, schema
        )
        histogram = np.array(
            sorted(binned.groupBy(*binned.columns).count().collect()), float
        ).reshape(-1, 5)
        labels = histogram[:, 0]
        features = histogram[:, 1:4]
        counts = histogram[:, 4]
        prior = np.array(_PRIOR_CALIBRATION)

        def loss_and_gradient(delta: np.ndarray) -> tuple[float, np.ndarray]:
            log_odds = features @ (prior + delta)
            loss = (
                counts @ (np.logaddexp(0, log_odds) - labels * log_odds)
                + delta @ delta / 2
            )
            return loss, (counts * (_sigmoid(log_odds) - labels)) @ features + delta

        return replace(
            self,
            calibration=tuple(prior + minimise_lbfgs(loss_and_gradient, np.zeros(3))),
        )


def fit_from_document_labels(
    docs: DataFrame, labels: DataFrame, docs_per_class: int = 5000
) -> ToxicityTagger:
    """Train a tagger from `labels` (`doc_id`, 0/1 `toxic`), sampling at most `docs_per_class` ids per class.

    Token labels are derived by `label_tokens`. Null ids and labels are ignored, ids with conflicting labels
    are treated as toxic, and identical texts are deduplicated.
    """
    valid_labels = labels.filter("toxic IN (0, 1)").join(
        docs.select("doc_id").distinct(), "doc_id", "semi"
    )
    labels_by_id = valid_labels.groupBy("doc_id").agg(
        F.max("toxic").cast("int").alias("toxic")
    )
    clean, toxic = (
        labels_by_id.filter(F.col("toxic") == label).orderBy(F.xxhash64("doc_id"))
        for label in (0, 1)
    )
    sampled_labels = F.broadcast(
        clean.limit(docs_per_class).union(toxic.limit(docs_per_class))
    )
    sample = (
        docs.select("doc_id", "text")
        .join(sampled_labels, "doc_id")
        .groupBy("text")
        .agg(F.max("toxic").alias("toxic"))
    )
    # Materialize between the two steps so that no task needs two Python workers at once.
    return fit_tagger(
        materialize(label_tokens(materialize(sample, "toxicity-sample")), "toxic-spans")
    )


def fit_tagger(
    labelled_docs: DataFrame, snippets_per_class: int = 10_000, penalty: float = 0.1
) -> ToxicityTagger:
    """Train a tagger on documents with `text`, a 0/1 `toxic` label and the code-point `spans` of toxic words.

    The CRF is fitted on at most `snippets_per_class` 16-word snippets containing a toxic word, with the same
    limit for clean snippets. If no word is labelled toxic, the model tags nothing.
    """
    labelled_docs = labelled_docs.filter("toxic IN (0, 1)")
    schema = "priority bigint, has_toxic boolean, features binary, tags binary"
    snippets = materialize(
        map_chunks(
            labelled_docs.select("text", "toxic", "spans"), _extract_snippets, schema
        ),
        "snippets",
    )
    toxic, clean = (
        snippets.filter(F.col("has_toxic") == label)
        .orderBy("priority", "features")
        .limit(snippets_per_class)
        .toArrow()
        for label in (True, False)
    )
    if not toxic.num_rows:
        return ToxicityTagger(
            ChainCrf(np.zeros(1 << _FEATURE_BITS, np.float32), -np.inf, 0.0)
        )
    training_data = pa.concat_tables([toxic, clean]).to_pydict()
    features = (
        np.frombuffer(b"".join(training_data["features"]), np.int32)
        .reshape(-1, _NUM_FEATURE_TEMPLATES)
        .T
    )
    is_start = np.concatenate(
        [np.arange(len(tags)) == 0 for tags in training_data["tags"]]
    )
    crf = fit_crf(
        features,
        is_start,
        np.frombuffer(b"".join(training_data["tags"]), bool),
        1 << _FEATURE_BITS,
        penalty,
    )
    return ToxicityTagger(crf)._calibrated(labelled_docs)


def _extract_features(words: TokenizedTexts) -> np.ndarray:
    """Return one row of hashed feature indices per template: the word, its stems, and the previous and next words."""
    stems = [words.stem_hashes(length) for length in STEM_LENGTHS]
    hashes = np.stack(
        [words.hashes, *stems, words.neighbours(-1), words.neighbours(1)]
    ).view(np.int64)
    hashes += 2 * np.arange(_NUM_FEATURE_TEMPLATES)[:, None]
    hashes &= (1 << _FEATURE_BITS) - 1
    return hashes


def _extract_snippets(chunk: pa.RecordBatch) -> Columns:
    """Extract snippets with features and tags. Skip untagged snippets of toxic texts as possible false negatives."""
    words = TokenizedTexts(as_strings(chunk["text"]))
    starts, ends = words.span(np.arange(len(words)), np.arange(len(words)))
    tags = np.zeros(len(words), bool)
    for first, last, spans in zip(
        words.bounds, words.bounds[1:], chunk["spans"].to_pylist()
    ):
        for span in spans or ():
            word_offset = np.searchsorted(ends[first:last], span["start"], "right")
            tags[
                first
                + word_offset : first
                + np.searchsorted(starts[first:last], span["end"])
            ] = True
    features = _extract_features(words).T.astype(np.int32)
    is_clean = chunk["toxic"].to_numpy() == 0
    snippet_starts = np.flatnonzero(words.position % _SNIPPET_WORDS == 0)
    priorities = mix(np.add.reduceat(words.hashes, snippet_starts)).view(np.int64)
    has_toxic = np.logical_or.reduceat(tags, snippet_starts)
    keep_mask = has_toxic | is_clean[words.text[snippet_starts]]
    slices = [
        slice(*bounds)
        for bounds in np.stack(
            [snippet_starts, np.r_[snippet_starts, len(words)][1:]], axis=1
        )[keep_mask].tolist()
    ]
    packed = (
        [values[snippet].tobytes() for snippet in slices] for values in (features, tags)
    )
    return [priorities[keep_mask], has_toxic[keep_mask], *packed]


def _calibration_features(toxic_words: np.ndarray, n_words: np.ndarray) -> np.ndarray:
    """Build calibration features. Length is zeroed for texts with no toxic words, so it cannot raise their score."""
    return np.stack(
        [
            np.ones(len(n_words)),
            np.log1p(toxic_words),
            np.log1p(n_words) * (toxic_words > 0),
        ],
        axis=1,
    )


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(log_odds / 2)) / 2
