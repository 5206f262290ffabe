"""Token counting with a cache keyed by content digest and tokenizer digest."""

from __future__ import annotations

import hashlib
import json
import re
from collections.abc import Callable
from dataclasses import dataclass, field
from functools import lru_cache
from pathlib import Path

import sentencepiece
import tokenizers
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.llm.documents import text_or_empty, unpack_row, pack_row
from shelfcast.llm.ledger import Backlog, Ledger, digest
from shelfcast.llm.workers import as_strings, map_chunks
from shelfcast.operators.lookup import join_lookup

_CACHE_SCHEMA = "tokenizer string, content binary, n_tokens bigint"
_WORD_CACHE_SIZE = 600_000
_MAX_CACHED_WORD_LENGTH = 40
_SPACE_AFTER_WORD = re.compile(r" (?<=\S )")


@dataclass(frozen=True)
class TokenizerFile:
    """A `tokenizers` .json file or a `sentencepiece` .model file, read once and serialised with the tasks."""

    suffix: str
    version: str
    content: bytes = field(repr=False, compare=False)

    @classmethod
    def read(cls, path: str | Path) -> TokenizerFile:
        """Load a tokenizer file. Its version is a digest of the file contents and the tokenizer library version."""
        path = Path(path)
        libraries = {".json": tokenizers, ".model": sentencepiece}
        if path.suffix not in libraries:
            raise ValueError(
                f"Expected a .json or .model tokenizer file, not {path.name}"
            )
        content = path.read_bytes()
        library_version = (
            f"{path.suffix} {libraries[path.suffix].__version__}\n".encode()
        )
        return cls(
            path.suffix, hashlib.sha256(library_version + content).hexdigest(), content
        )


def count_tokens(
    docs: DataFrame,
    tokenizer: TokenizerFile,
    cache_dir: str,
    normalise: Callable[[Column], Column] | None = None,
) -> DataFrame:
    """Update the cache in `cache_dir` and return the documents with an `n_tokens` column.

    Null text is treated as empty, and `normalise`, if given, is applied before both hashing and counting.
    No BOS or EOS token is added, truncation and padding are disabled, and special tokens in the text get the
    tokenizer library's default handling. All rows are returned, including duplicates.
    """
    update_cache(docs, tokenizer, cache_dir, normalise)
    counts = (
        _read_cached_counts(docs, tokenizer, cache_dir)
        .groupBy("content")
        .agg(F.min("n_tokens").alias("n_tokens"))
    )
    keyed_docs = docs.select(
        pack_row(), "doc_id", digest(_normalised_text(normalise)).alias("content")
    )
    return unpack_row(
        join_lookup(keyed_docs, counts, ["content"]), {"n_tokens": F.col("n_tokens")}
    )


def update_cache(
    docs: DataFrame,
    tokenizer: TokenizerFile,
    cache_dir: str,
    normalise: Callable[[Column], Column] | None = None,
) -> int:
    """Append token counts for distinct uncached texts to the cache, and return the number of cache misses.

    Misses are identified by digest alone. The text is then read from only one document per digest.
    """
    cached_digests = (
        _read_cached_counts(docs, tokenizer, cache_dir)
        .selectExpr("content AS digest", "boolean(NULL) AS pending")
        .distinct()
    )
    misses = Backlog(
        docs, _normalised_text(normalise), cached_digests, everything=F.lit(True)
    )
    if misses.size:
        counts = map_chunks(
            misses.texts(),
            lambda chunk: [
                chunk["digest"],
                list(map(_get_token_counter(tokenizer), as_strings(chunk["text"]))),
            ],
            "content binary, n_tokens bigint",
        )
        entries = counts.select(F.lit(tokenizer.version).alias("tokenizer"), "*")
        Ledger(docs.sparkSession, cache_dir, _CACHE_SCHEMA).append(entries.distinct())
    return misses.size


def _read_cached_counts(
    docs: DataFrame, tokenizer: TokenizerFile, cache_dir: str
) -> DataFrame:
    return (
        Ledger(docs.sparkSession, cache_dir, _CACHE_SCHEMA)
        .read()
        .filter(F.col("tokenizer") == tokenizer.version)
    )


def _normalised_text(normalise: Callable[[Column], Column] | None) -> Column:
    return normalise(text_or_empty()) if normalise else text_or_empty()


@lru_cache(maxsize=1)
def _get_token_counter(tokenizer: TokenizerFile) -> Callable[[str], int]:
    """Return a function that counts the tokens in a text, built once per worker."""
    if tokenizer.suffix == ".model":
        processor = sentencepiece.SentencePieceProcessor(model_proto=tokenizer.content)
        return lambda text: len(processor.encode(text))
    encoder = tokenizers.Tokenizer.from_buffer(tokenizer.content)
    encoder.no_truncation()
    encoder.no_padding()

    def count(text: str) -> int:
        return len(encoder.encode(text, add_special_tokens=False))

    return (
        _WordTokenCountCache(count).total
        if _never_merges_words(json.loads(tokenizer.content))
        else count
    )


def _never_merges_words(config: dict) -> bool:
    """Return whether a space after a word always starts a new token, as in plain byte-level BPE."""
    pre_tokenizer = config["pre_tokenizer"] or {}
    return (
        config["normalizer"] is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and not any(
            " " in token["content"] or token["rstrip"]
            for token in config["added_tokens"]
        )
    )


class _WordTokenCountCache(dict):
    """Caches token counts for recent words. Most words recur, and a lookup is far cheaper than encoding."""

    def __init__(self, count_fn: Callable[[str], int]):
        super().__init__()
        self._count = count_fn

    def total(self, text: str) -> int:
        first, *rest = _SPACE_AFTER_WORD.split(text)
        return self._count(first) + sum(map(self.__getitem__, rest))

    def __missing__(self, word: str) -> int:
        if len(self) >= _WORD_CACHE_SIZE:
            self.clear()
        n_tokens = self._count(" " + word)
        if len(word) <= _MAX_CACHED_WORD_LENGTH:
            self[word] = n_tokens
        return n_tokens
