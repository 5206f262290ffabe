"""Mix sources to target weights with Pareto order sampling, using only built-in DataFrame functions."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.functions.values import array_literal
from shelfcast.llm.documents import text_or_empty, unpack_row, pack_row
from shelfcast.operators.lookup import LookupTable, join_lookup
from shelfcast.operators.ordering import with_global_row_index
from shelfcast.sources.scratch import checkpoint

# In Java regexes, this pattern treats only ASCII whitespace as a word delimiter.
_WORD_PATTERN = r"\S+"
_STRATUM_COLUMNS = ("source", "band")
_BANDS_PER_DOUBLING = 2
# Sums of decimals, unlike sums of doubles, do not depend on row order.
_DECIMAL_TYPE = "decimal(28,9)"


def assign_round_robin_weights(docs: DataFrame, weights: Sequence[float]) -> DataFrame:
    """Assign each `source` a `weight` by cycling through `weights`, with sources in code-point order, nulls last."""
    sources = with_global_row_index(
        docs.select("source").distinct(), [F.asc_nulls_last("source")], "place"
    )
    weight = array_literal(weights, "double")[
        (F.col("place") % len(weights)).cast("int")
    ]
    return sources.select("source", weight.alias("weight"))


def with_source_targets(
    sources: DataFrame, budget: float, max_copies: int
) -> DataFrame:
    """Add each source's `target` word count, given its `source_size` and `weight`.

    `budget` times the total word count is allocated by weight. Each target is capped at `max_copies` times
    the source's size, and the excess is redistributed to the other sources until none exceeds its cap.
    """
    sources = checkpoint(sources)
    capacity = (max_copies * F.col("source_size")).cast("double")
    words_per_weight, prev_n_capped = 0.0, -1
    while True:
        is_capped = capacity < words_per_weight * F.col("weight")
        total_words, n_capped, capped_words, uncapped_weight = sources.agg(
            F.sum("source_size"),
            F.count_if(is_capped),
            F.sum(F.when(is_capped, capacity)),
            _decimal_sum(F.when(~is_capped, F.col("weight"))),
        ).first()
        if n_capped <= prev_n_capped or not uncapped_weight:
            return sources.withColumn(
                "target", F.least(capacity, words_per_weight * F.col("weight"))
            )
        words_per_weight = (
            budget * total_words - (capped_words or 0)
        ) / uncapped_weight
        prev_n_capped = n_capped


@dataclass(frozen=True)
class ParetoMixer:
    """Computes how many copies of each document to include in a mix.

    A source with a sampling rate of 1.4 contributes one guaranteed copy of every document, plus a sample for
    the remaining 0.4. Documents are ranked by their random odds divided by their inclusion odds, and a fixed
    number with the lowest ratios is selected. Sampling is stratified by length band, with rounding error
    carried over to the next band, so the fixed sample sizes also approximate the target word count.

    Inclusion probability increases with document length, with half the effect reached at `stub_words`, so
    full texts are favored over stubs; 0 gives equal probabilities. Sources without a positive weight and
    documents without words get no copies. Null is treated as a regular source. Rows with the same id, source
    and text are sampled together. Results are deterministic for a given seed and input, regardless of row
    order or partitioning.
    """

    weights: DataFrame
    budget: float = 1.0
    max_copies: int = 3
    stub_words: int = 100
    seed: int = 42

    def plan(self, docs: DataFrame) -> DataFrame:
        """Return each row's `doc_id`, `source`, `size`, `source_size`, `target`, `chance` and `copies`.

        `chance` is the probability of an extra copy.
        """
        doc_sizes = checkpoint(self._sized(docs, "doc_id"))
        with_copies = self._decide(doc_sizes, doc_sizes)
        return with_copies.select(
            "doc_id", "source", "size", "source_size", "target", "chance", "copies"
        )

    def mix(self, docs: DataFrame) -> DataFrame:
        """Return the mixed dataset, with one row per document copy and a zero-based `copy` index.

        Documents are joined to per-band cutoffs, which avoids a join on document id.
        """
        with_copies = self._decide(
            checkpoint(self._sized(docs)), self._sized(docs, pack_row())
        )
        exploded = with_copies.select(
            "row",
            F.posexplode(F.array_repeat(F.lit(0), F.col("copies"))).alias(
                "copy", "unused"
            ),
        )
        return unpack_row(exploded, {"copy": F.col("copy")})

    def _sized(self, docs: DataFrame, *passthrough_cols: Column | str) -> DataFrame:
        row_hash = F.shiftrightunsigned(
            F.xxhash64(F.lit(self.seed), "doc_id", "source", "text"), 12
        )
        n_words = F.regexp_count(text_or_empty(), F.lit(_WORD_PATTERN)).cast("long")
        doc_sizes = docs.select(
            *passthrough_cols,
            "source",
            n_words.alias("size"),
            ((row_hash + 0.5) / 2.0**52).alias("uniform"),
        )
        return doc_sizes.withColumn(
            "preference", F.try_divide("size", F.col("size") + self.stub_words)
        )

    def _decide(self, doc_sizes: DataFrame, docs: DataFrame) -> DataFrame:
        """Compute sampling cutoffs on the narrow `doc_sizes` table and add `copies` to the same documents in `docs`."""
        sources = self._sources(doc_sizes)
        cutoffs = _compute_band_cutoffs(_with_pareto_ranks(sources.attach(doc_sizes)))
        with_cutoffs = join_lookup(
            _with_pareto_ranks(sources.attach(docs)), cutoffs, _STRATUM_COLUMNS
        )
        is_sampled = F.coalesce(F.col("odds_ratio") <= F.col("cut_off"), F.lit(False))
        return with_cutoffs.withColumn(
            "copies", F.col("certain") + is_sampled.cast("int")
        )

    def _sources(self, doc_sizes: DataFrame) -> LookupTable:
        source_stats = doc_sizes.groupBy("source").agg(
            F.sum("size").alias("source_size"),
            F.try_divide(
                _decimal_sum(F.col("size") * F.col("preference")), F.sum("size")
            ).alias("mean_preference"),
        )
        weights = self.weights.groupBy("source").agg(
            F.max("weight").cast("double").alias("weight")
        )
        weighted = join_lookup(source_stats, weights, ["source"]).withColumn(
            "weight", F.greatest("weight", F.lit(0.0))
        )
        return LookupTable(
            with_source_targets(weighted, self.budget, self.max_copies), ["source"]
        )


def _with_pareto_ranks(df: DataFrame) -> DataFrame:
    """Add guaranteed copies (`certain`), inclusion probability (`chance`), length `band` and `odds_ratio`.

    Probabilities are adjusted by `preference` while staying in [0, 1] and preserving each source's expected
    word count.
    """
    rate = F.when(F.col("size") > 0, F.col("target") / F.col("source_size")).otherwise(
        0.0
    )
    fraction = rate - F.floor(rate)
    adjustment = F.least(fraction, 1 - fraction) * (
        F.col("preference") - F.col("mean_preference")
    )
    df = df.withColumns(
        {
            "certain": F.floor(rate).cast("int"),
            "chance": fraction + F.coalesce(adjustment, F.lit(0.0)),
        }
    )
    random_odds = F.col("uniform") / (1 - F.col("uniform"))
    return df.withColumns(
        {
            "band": F.floor(_BANDS_PER_DOUBLING * F.log2("size")),
            "odds_ratio": F.try_divide(random_odds * (1 - F.col("chance")), "chance"),
        }
    )


def _compute_band_cutoffs(ranked: DataFrame) -> DataFrame:
    """Return the largest sampled odds ratio per band. The sort is range-partitioned to avoid skew from large sources."""
    candidates = ranked.filter("chance > 0").select(
        *_STRATUM_COLUMNS, "odds_ratio", "chance", "size"
    )
    ordered = with_global_row_index(
        candidates, [*_STRATUM_COLUMNS, "odds_ratio"], "place"
    )
    cutoff_rows = (
        _compute_sample_sizes(ordered)
        .filter("drawn > 0")
        .selectExpr("first + drawn - 1 AS place", "drawn")
    )
    return (
        join_lookup(ordered, cutoff_rows, ["place"])
        .filter("drawn > 0")
        .selectExpr(*_STRATUM_COLUMNS, "odds_ratio AS cut_off")
    )


def _compute_sample_sizes(ordered: DataFrame) -> DataFrame:
    """Return each band's `first` row index and sample size (`drawn`), allocating from longest documents to shortest."""
    bands = ordered.groupBy(*_STRATUM_COLUMNS).agg(
        F.min("place").alias("first"),
        F.count("*").alias("members"),
        _decimal_sum(F.col("chance") * F.col("size")).alias("words"),
        _decimal_sum(F.col("chance")).alias("expected"),
    )

    def allocate(acc: Column, band: Column) -> Column:
        target_words = band.words + acc.owed
        avg_doc_size = F.coalesce(F.try_divide(band.words, band.expected), F.lit(1.0))
        sample_size = F.least(
            F.greatest(F.round(target_words / avg_doc_size).cast("long"), F.lit(0)),
            band.members,
        )
        sizes = F.array_append(
            acc.sizes,
            F.struct(band["first"].alias("first"), sample_size.alias("drawn")),
        )
        return F.struct(
            (target_words - sample_size * avg_doc_size).alias("owed"),
            sizes.alias("sizes"),
        )

    empty_sizes = F.array().cast("array<struct<first:bigint,drawn:bigint>>")
    initial_acc = F.struct(F.lit(0.0).alias("owed"), empty_sizes.alias("sizes"))
    bands_desc = F.sort_array(
        F.collect_list(F.struct("band", "first", "members", "words", "expected")),
        asc=False,
    )
    allocations = bands.groupBy("source").agg(
        F.aggregate(bands_desc, initial_acc, allocate)["sizes"].alias("sizes")
    )
    return allocations.select(F.inline("sizes"))


def _decimal_sum(values: Column) -> Column:
    return F.sum(values.cast(_DECIMAL_TYPE)).cast("double")
