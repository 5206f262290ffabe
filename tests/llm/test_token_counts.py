"""Test that token counts match the reference tokenizer libraries and that cached texts are not re-encoded."""

import os
import random
from pathlib import Path

import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from shelfcast.llm import jobs
from shelfcast.llm.token_counts import TokenizerFile, count_tokens, update_cache
from tests.llm.corpus import write_data_dir, documents, make_edge_case_documents, prose
from tests.support import column

TEXT_FRAGMENTS = [
    " ",
    " ",
    "  ",
    "\n",
    "\t",
    "\xa0",
    "\u3000",
    "\x1c",
    "\x85",
    "it",
    "'s",
    "Été",
    "42",
    "?!",
    "😀",
    "<|endoftext|>",
]
TEXTS = [
    "".join(random.Random(n).choices(TEXT_FRAGMENTS, k=n % 30)) for n in range(600)
] + [prose(1, 2000)]


def get_tokenizer_path(filename):
    return str(Path(os.environ["TOKENIZER_DIR"], filename))


def reference_token_counts(filename, texts):
    if filename.endswith(".model"):
        return list(
            map(
                len,
                sentencepiece.SentencePieceProcessor(
                    model_file=get_tokenizer_path(filename)
                ).encode(texts),
            )
        )
    tokenizer = Tokenizer.from_file(get_tokenizer_path(filename))
    return [len(tokenizer.encode(text, add_special_tokens=False)) for text in texts]


def test_token_report_matches_full_text_encoding(spark, tmp_path):
    report_df = jobs.token_report(
        spark, write_data_dir(tmp_path, documents=documents(spark, TEXTS))
    )
    counts = reference_token_counts("byte_bpe_50k.json", TEXTS)
    expected = [
        (doc_id, len(TEXTS[doc_id].encode()), count, count > 1024)
        for doc_id, count in enumerate(counts)
    ]
    assert sorted(report_df.collect()) == expected


def test_word_bpe_and_sentencepiece_tokenizers_can_share_a_cache(spark, tmp_path):
    for filename in ("word_bpe_49k.json", "piece_bpe_32k.model"):
        counts_df = count_tokens(
            documents(spark, TEXTS),
            TokenizerFile.read(get_tokenizer_path(filename)),
            str(tmp_path),
        )
        assert column(counts_df, "n_tokens", "doc_id") == reference_token_counts(
            filename, TEXTS
        )


def test_encodes_only_distinct_cache_misses(spark, tmp_path):
    tokenizer = TokenizerFile.read(get_tokenizer_path("byte_bpe_50k.json"))
    cache_dir = str(tmp_path / "cache")
    assert (
        update_cache(documents(spark, ["one", "one", None, ""]), tokenizer, cache_dir)
        == 2
    )
    assert update_cache(documents(spark, ["two", "one"]), tokenizer, cache_dir) == 1
    assert (
        update_cache(
            documents(spark, ["TWO", "One"]), tokenizer, cache_dir, normalise=F.lower
        )
        == 0
    )
    assert spark.read.parquet(cache_dir).count() == 3


def test_count_tokens_handles_edge_case_rows_and_empty_input(
    spark, tmp_path, as_if_huge
):
    tokenizer = TokenizerFile.read(get_tokenizer_path("byte_bpe_50k.json"))
    docs_df = make_edge_case_documents(spark, "two words")
    assert count_tokens(
        documents(spark, []), tokenizer, str(tmp_path / "cache")
    ).isEmpty()
    rows = count_tokens(
        docs_df.withColumn("N_Tokens", F.lit(-1)), tokenizer, str(tmp_path / "cache")
    ).collect()
    assert len(rows) == 11 and rows[0].__fields__ == [*docs_df.columns, "n_tokens"]
    assert [row.n_tokens for row in rows] == reference_token_counts(
        "byte_bpe_50k.json", [row.text or "" for row in rows]
    )


def test_rejects_unsupported_tokenizer_file_extension():
    with pytest.raises(ValueError, match="json or .model"):
        TokenizerFile.read("vocabulary.txt")
