"""License detection by diagonal voting, using only built-in DataFrame functions.

Each word n-gram in a document is joined to its positions in the templates. Each hit votes for a diagonal,
defined as document position minus template position. An exact copy of a template puts all its votes on one
diagonal, while word insertions or deletions shift subsequent votes to a nearby diagonal.
"""

from __future__ import annotations

import re
import string
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfcast.llm.documents import DOC_KEY_COLUMNS, select_doc_keys, text_or_empty
from shelfcast.llm.license_templates import TEMPLATES, Template
from shelfcast.operators.lookup import join_lookup

# A word is a run of ASCII letters, digits and non-ASCII characters. Delimiters are listed individually so
# Java can test them with a single table lookup, which is several times faster than using ranges.
WORD_PATTERN = (
    "[^"
    + "".join(f"\\x{code:02x}" for code in range(128) if not chr(code).isalnum())
    + "]+"
)

# Sizes are capped because templates are broadcast and each word is encoded as one of 20,000 CJK ideographs.
_MAX_TOTAL_WORDS = 200_000
_MAX_WORDS_PER_TEMPLATE = 20_000
_FIRST_IDEOGRAPH = 0x4E00
_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
_MATCHES_TYPE = "array<struct<first_word:int,last_word:int,template:int,label:string,similarity:double>>"


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[Template] = TEMPLATES,
    gram_size: int = 3,
    max_drift: int = 8,
) -> DataFrame:
    """Return each row's `doc_id`, `n_words`, verified `matches` in text order, distinct `labels` and `score`.

    Each match has a zero-based `first_word` and `last_word`, a `template` index, a `label`, and a
    `similarity` of 1 - word edit distance / template length. The score is the highest similarity, or 0
    without matches. Matching is case-insensitive for ASCII letters only. Diagonals are merged when they are
    at most `max_drift` apart and the template allows that many edits. Matches may overlap.
    """
    template_words = [
        re.findall(WORD_PATTERN, template.text.translate(_LOWERCASE_TABLE))
        for template in templates
    ]
    lengths = [len(words) for words in template_words]
    if not 0 < sum(lengths) <= _MAX_TOTAL_WORDS or not all(
        0 < length <= _MAX_WORDS_PER_TEMPLATE for length in lengths
    ):
        raise ValueError(
            f"Templates need 1 to {_MAX_WORDS_PER_TEMPLATE} words each, and at most {_MAX_TOTAL_WORDS} in all"
        )
    templates_df = _build_template_table(
        docs.sparkSession, templates, template_words, gram_size
    )
    hits = _find_ngram_hits(
        docs, templates_df, sorted({min(length, gram_size) for length in lengths})
    )
    verified = _verify_spans(
        _build_candidate_spans(hits, templates_df, max_drift), templates_df
    )
    match = F.struct("first_word", "last_word", "template", "label", "similarity")
    doc_matches = verified.groupBy(*DOC_KEY_COLUMNS).agg(
        F.sort_array(F.collect_list(match)).alias("matches")
    )

    word_counts = select_doc_keys(
        docs,
        F.regexp_count(text_or_empty(), F.lit(WORD_PATTERN))
        .cast("long")
        .alias("n_words"),
    )
    matches = F.coalesce("matches", F.array().cast(_MATCHES_TYPE))
    return join_lookup(word_counts, doc_matches, DOC_KEY_COLUMNS).select(
        "doc_id",
        "n_words",
        matches.alias("matches"),
        F.array_sort(F.array_distinct(matches["label"])).alias("labels"),
        F.coalesce(F.array_max(matches["similarity"]), F.lit(0.0)).alias("score"),
    )


def _build_template_table(
    spark: SparkSession,
    templates: Sequence[Template],
    template_words: list[list[str]],
    k: int,
) -> DataFrame:
    """Build one row per template. `spelling` encodes each word as one character, so `levenshtein` counts word edits."""
    rows = []
    for index, (template, words) in enumerate(zip(templates, template_words)):
        encoded = "".join(chr(_FIRST_IDEOGRAPH + words.index(word)) for word in words)
        values = (
            index,
            template.label,
            float(template.min_similarity),
            " ".join(words),
            encoded,
            min(k, len(words)),
        )
        rows.append(F.struct(*map(F.lit, values)))
    raw_df = spark.range(1, numPartitions=1).select(F.inline(F.array(*rows)))
    templates_df = raw_df.toDF(
        "template", "label", "min_similarity", "words", "spelling", "k"
    )
    return templates_df.withColumns(
        {"words": F.split("words", " "), "length": F.length("spelling")}
    )


def _explode_ngrams(
    df: DataFrame, passthrough_cols: Sequence[str], gram_sizes: Sequence[int]
) -> DataFrame:
    """Explode `words` into one row per `position` and n-gram `size`, with its `hash` and lookahead `window`."""
    names = [f"word_{offset}" for offset in range(max(gram_sizes))]
    shifted = [
        F.slice("words", offset + 1, F.size("words")).alias(name)
        for offset, name in enumerate(names)
    ]
    windows = df.select(
        *passthrough_cols,
        F.posexplode_outer(F.arrays_zip(*shifted)).alias("position", "window"),
    )
    window_words = [F.col("window")[name] for name in names]
    ngrams = [
        F.struct(
            F.lit(n).alias("size"),
            F.xxhash64(F.lit(n), *window_words[:n]).alias("hash"),
        )
        for n in gram_sizes
    ]
    hashed = windows.select("*", F.inline(F.array(*ngrams)))
    return hashed.select(*passthrough_cols, "position", "size", "hash", "window")


def _find_ngram_hits(
    docs: DataFrame, templates_df: DataFrame, gram_sizes: Sequence[int]
) -> DataFrame:
    """Return one row per word of each n-gram shared with a template, with its `position` and `diagonal`."""
    template_ngrams = _explode_ngrams(
        templates_df, ["template", "k"], gram_sizes
    ).filter(F.col("size") == F.col("k"))
    window_words = F.array(
        *(F.col("window")[f"word_{offset}"] for offset in range(max(gram_sizes)))
    )
    complete_ngrams = template_ngrams.filter(
        F.get(window_words, F.col("k") - 1).isNotNull()
    )
    ngram_index = complete_ngrams.select(
        "hash", "template", F.col("position").alias("template_position")
    )

    lowercased = F.translate(
        text_or_empty(), string.ascii_uppercase, string.ascii_lowercase
    )
    tokenized = select_doc_keys(
        docs, F.regexp_extract_all(lowercased, F.lit(WORD_PATTERN), 0).alias("words")
    )
    hits = _explode_ngrams(tokenized, DOC_KEY_COLUMNS, gram_sizes).join(
        F.broadcast(ngram_index), "hash"
    )
    word_hits = hits.select(
        "*",
        F.posexplode(F.slice(window_words, 1, F.col("size"))).alias("offset", "word"),
    )
    return word_hits.selectExpr(
        *DOC_KEY_COLUMNS,
        "template",
        "position - template_position AS diagonal",
        "position + offset AS position",
        "word",
    )


def _build_candidate_spans(
    hits: DataFrame, templates_df: DataFrame, max_drift: int
) -> DataFrame:
    """Group hits by diagonal and merge nearby diagonals into spans, collecting the matched words in `voters`."""
    votes = hits.groupBy(*DOC_KEY_COLUMNS, "template", "diagonal").agg(
        F.collect_set(F.struct("position", "word")).alias("voters")
    )
    allowed_drift = F.least(
        F.floor(F.col("length") * (1 - F.col("min_similarity"))), F.lit(max_drift)
    )
    votes = votes.join(
        F.broadcast(templates_df.select("template", allowed_drift.alias("drift"))),
        "template",
    )
    window = Window.partitionBy(*DOC_KEY_COLUMNS, "template").orderBy("diagonal")
    is_new_span = F.col("diagonal") - F.lag("diagonal").over(window) > F.col("drift")
    with_span_ids = votes.withColumn("apart", is_new_span).withColumn(
        "bundle", F.count_if("apart").over(window)
    )
    matched_words = F.array_sort(F.array_distinct(F.flatten(F.collect_list("voters"))))
    return with_span_ids.groupBy(*DOC_KEY_COLUMNS, "template", "bundle").agg(
        matched_words.alias("voters")
    )


def _verify_spans(spans: DataFrame, templates_df: DataFrame) -> DataFrame:
    """Keep spans whose words meet their template's `min_similarity`. Words without an n-gram hit count as edits."""
    matched_words = F.col("voters")

    def encode_word(hit: Column, index: Column) -> Column:
        gap_size = hit.position - F.coalesce(
            F.get(matched_words, index - 1).position + 1, hit.position
        )
        template_position = F.array_position("words", hit.word).cast("int")
        char = F.when(
            template_position > 0, F.substring("spelling", template_position, 1)
        ).otherwise("?")
        return F.concat(F.repeat(F.lit("?"), gap_size), char)

    joined = spans.join(F.broadcast(templates_df), "template")
    candidates = joined.filter(
        F.size(matched_words) / F.col("length") >= F.col("min_similarity")
    )
    edit_distance = F.levenshtein(
        F.array_join(F.transform(matched_words, encode_word), ""), "spelling"
    )
    scored = candidates.withColumns(
        {
            "similarity": (F.col("length") - edit_distance) / F.col("length"),
            "first_word": F.array_min(matched_words["position"]),
            "last_word": F.array_max(matched_words["position"]),
        }
    )
    return scored.filter(F.col("similarity") >= F.col("min_similarity"))
