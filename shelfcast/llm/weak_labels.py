"""Derive weak token labels from document labels, using words and stems overrepresented in toxic documents."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.llm.documents import with_struct_fields
from shelfcast.llm.words import TokenizedTexts, mix
from shelfcast.llm.workers import (
    CHUNK_BYTES,
    Columns,
    as_strings,
    map_chunks,
    make_text_udf,
)
from shelfcast.sources.scratch import checkpoint

SPANS_TYPE = "array<struct<start:bigint,end:bigint>>"
STEM_LENGTHS = (4, 6)


def label_tokens(
    labelled_docs: DataFrame,
    min_lift: float = 25.0,
    min_llr: float = 9.0,
    max_cues: int = 100_000,
) -> DataFrame:
    """Add the `spans` of cue words to documents with `text` and a 0/1 `toxic` label. Clean documents get no spans.

    A word or stem is a cue if it is at least `min_lift` times as frequent in toxic documents as in clean ones,
    with a log-likelihood ratio of at least `min_llr`. A stem is counted once for each distinct word that has it
    in a text, so an insult with many inflections can be learned from few texts. In toxic documents, a cue is
    counted once per distinct pair of neighbouring words, so duplicates and boilerplate do not inflate its
    count. The lexicon contains the top `max_cues` cues by log-likelihood ratio.
    """
    schema = "cue bigint, context bigint, clean bigint"
    occurrences_by_cue = map_chunks(
        labelled_docs.select("text", "toxic"),
        _extract_cue_occurrences,
        schema,
        2 * CHUNK_BYTES,
    ).groupBy("cue")
    counts = checkpoint(
        occurrences_by_cue.agg(
            F.count_distinct("context").alias("toxic"), F.sum("clean").alias("clean")
        )
    )
    total_toxic, total_clean = (
        max(total or 0, 1)
        for total in counts.agg(F.sum("toxic"), F.sum("clean")).first()
    )
    toxic = F.col("toxic")
    clean = F.col("clean")
    toxic_share = total_toxic / (total_toxic + total_clean)
    llr = sum(
        F.coalesce(observed * F.log(observed / ((toxic + clean) * share)), F.lit(0.0))
        for observed, share in ((toxic, toxic_share), (clean, 1 - toxic_share))
    )
    significant_cues = counts.filter(
        (toxic / total_toxic >= min_lift * clean / total_clean) & (llr >= min_llr)
    )
    cues = (
        significant_cues.orderBy(llr.desc(), "cue")
        .limit(max_cues)
        .toArrow()["cue"]
        .to_numpy()
        .view(np.uint64)
    )

    def find_cue_spans(texts: pa.Array) -> Columns:
        words = TokenizedTexts(as_strings(texts))
        return [tags_to_spans(words, np.isin(_cue_hashes(words), cues).any(axis=0))]

    spans_udf = make_text_udf(
        labelled_docs.sparkSession, find_cue_spans, f"spans {SPANS_TYPE}"
    )
    return with_struct_fields(
        labelled_docs, spans_udf(F.when(F.col("toxic") == 1, F.col("text")))
    )


def tags_to_spans(words: TokenizedTexts, tags: np.ndarray) -> pa.Array:
    """Return the code-point `start` and `end` of each run of tagged words, grouped by text."""
    is_continuation = tags & np.roll(tags, 1) & (words.position > 0)
    first_indices = np.flatnonzero(tags & ~is_continuation)
    last_indices = np.flatnonzero(tags & ~np.roll(is_continuation, -1))
    spans = pa.StructArray.from_arrays(
        words.span(first_indices, last_indices), ["start", "end"]
    )
    return pa.ListArray.from_arrays(np.searchsorted(first_indices, words.bounds), spans)


def _cue_hashes(words: TokenizedTexts) -> np.ndarray:
    return np.stack(
        [words.hashes, *(words.stem_hashes(length) for length in STEM_LENGTHS)]
    )


def _extract_cue_occurrences(chunk: pa.RecordBatch) -> Columns:
    """Extract cues from each text's distinct words, with first-occurrence contexts if toxic and counts if clean."""
    words = TokenizedTexts(as_strings(chunk["text"]))
    cue_hashes = _cue_hashes(words)
    _, first_indices = np.unique(
        cue_hashes + mix(words.hashes + words.text.astype(np.uint64)), return_index=True
    )
    cues = cue_hashes.ravel()[first_indices].view(np.int64)
    word_indices = first_indices % max(len(words), 1)
    is_toxic = (chunk["toxic"].to_numpy() == 1)[words.text[word_indices]]
    contexts = (mix(words.neighbours(-1)) ^ words.neighbours(1)).view(np.int64)
    clean_cues, clean_counts = np.unique(cues[~is_toxic], return_counts=True)
    return [
        np.r_[cues[is_toxic], clean_cues],
        pa.concat_arrays(
            [
                pa.array(contexts[word_indices[is_toxic]]),
                pa.nulls(len(clean_cues), pa.int64()),
            ]
        ),
        np.r_[np.zeros(is_toxic.sum(), np.int64), clean_counts],
    ]
