"""Text scoring with a hidden Markov language model trained on the corpus itself.

States emit symbols, and symbols emit words. The most frequent words each have their own symbol. Every other word maps
to the symbol for its word shape, with probability proportional to its smoothed count; shape symbols also cover
out-of-vocabulary words. This keeps the HMM parameters a fixed size, while the full word counts stay in a distributed
table that grows with the corpus.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemill.llm.batches import (
    TokenizedTexts,
    lengths_to_bounds,
    chunk_batches,
    pack_rows,
    span_hashes,
    unpack_rows,
)
from tidemill.llm.documents import select_keyed_texts
from tidemill.llm.hidden_markov import HiddenMarkovModel
from tidemill.llm.staging import staging, materialize_to_parquet
from tidemill.operators.joins import join_on
from tidemill.runtime import materialize, create_literal_df
from tidemill.sources.tables import repartition_if_needed

STATES, ITERATIONS = 12, 6
SMOOTHING = 0.1
WORD_SYMBOLS, SHAPE_SYMBOLS = 2048, 2048

# Limits on the number and byte length of common words whose counts are broadcast. Other words are looked up by join.
BROADCAST_WORDS = 300_000
_BROADCAST_WORD_BYTES = 64

# End-of-text token. It cannot collide with a word because words are never empty.
_END_TOKEN = ""
_SYMBOL_DTYPE = "<u2"
_HMM_SCHEMA = "start array<double>, transitions array<array<double>>, emissions array<array<double>>"


@dataclass(frozen=True)
class _Lexicon:
    """Common ``words`` and their ``counts``, most frequent first, and the total smoothed count (mass) per symbol."""

    words: list[str]
    counts: np.ndarray
    masses: np.ndarray
    tokens: int
    distinct: int

    @property
    def shares(self) -> np.ndarray:
        return self.masses / self.masses.sum()


@dataclass(frozen=True)
class LanguageModel:
    """A model stored in ``folder``, trained once on a trusted corpus and reused to score other corpora."""

    spark: SparkSession
    folder: str

    @classmethod
    def train(
        cls,
        docs: DataFrame,
        folder: str,
        states: int = STATES,
        iterations: int = ITERATIONS,
    ) -> LanguageModel:
        """Train on all rows, as in ``score_texts``, and write the word counts and probabilities to a new folder."""
        spark = docs.sparkSession
        texts = _prepare_texts(docs, held_out=F.lit(False))
        lexicon = _build_lexicon(
            materialize_to_parquet(_build_vocabulary(texts), f"{folder}/vocabulary"),
            BROADCAST_WORDS,
        )
        with staging(spark) as stage:
            model = baum_welch(
                stage(_encode(texts, lexicon).select("symbols")),
                lexicon.shares,
                states,
                iterations,
            )
        probabilities = [
            table.tolist()
            for table in (model.start, model.transitions, model.emissions)
        ]
        materialize_to_parquet(
            create_literal_df(spark, [probabilities], _HMM_SCHEMA),
            f"{folder}/probabilities",
        )
        return cls(spark, folder)

    def score(self, docs: DataFrame) -> DataFrame:
        """Score every row the same way ``score_texts`` scores held-out rows."""
        model = HiddenMarkovModel(
            *map(
                np.array,
                self.spark.read.parquet(f"{self.folder}/probabilities").first(),
            )
        )
        vocabulary = self.spark.read.parquet(f"{self.folder}/vocabulary")
        lexicon = _build_lexicon(vocabulary, BROADCAST_WORDS)
        with staging(self.spark) as stage:
            encoded = stage(
                _encode(_prepare_texts(docs, held_out=F.lit(True)), lexicon)
            )
            return materialize(
                _compute_scores(encoded, vocabulary, lexicon, model).drop("held_out")
            )


def score_texts(
    docs: DataFrame,
    held_out: Column,
    states: int = STATES,
    iterations: int = ITERATIONS,
    broadcast_words: int = BROADCAST_WORDS,
) -> DataFrame:
    """Train on the rows where ``held_out`` is false or null, then score every row.

    Texts are tokenized into ASCII-lowercased words followed by an end token; an empty text has only the end token.
    Duplicate rows are counted each time. If there are no training rows, all tokens are out of vocabulary.

    Returns ``doc_id``, ``held_out``, ``n_tokens``, ``n_known`` (tokens seen in training), ``train_tokens``, and two
    log10 likelihoods: ``base_score`` from a unigram model with add-0.1 smoothing, and ``score`` from the HMM.
    """
    texts = _prepare_texts(docs, held_out)
    with staging(docs.sparkSession) as stage:
        vocabulary = stage(_build_vocabulary(texts))
        lexicon = _build_lexicon(vocabulary, broadcast_words)
        encoded = stage(_encode(texts, lexicon))
        model = baum_welch(
            encoded.filter("NOT held_out"), lexicon.shares, states, iterations
        )
        return materialize(_compute_scores(encoded, vocabulary, lexicon, model))


def baum_welch(
    sequences: DataFrame, symbol_probs: np.ndarray, states: int, iterations: int
) -> HiddenMarkovModel:
    """Fit an HMM to the ``symbols`` column (little-endian uint16), given the overall distribution ``symbol_probs``.

    Each iteration computes expected counts per partition, then sums them element-wise in Spark.
    """
    model = HiddenMarkovModel.initial(symbol_probs, states)
    for _ in range(iterations):
        model = HiddenMarkovModel.from_counts(
            _sum_expected_counts(sequences, model), symbol_probs
        )
    return model


def _prepare_texts(docs: DataFrame, held_out: Column) -> DataFrame:
    return repartition_if_needed(
        select_keyed_texts(
            docs, F.coalesce(held_out, F.lit(False)).alias("held_out")
        ).drop("text_hash")
    )


def _build_vocabulary(texts: DataFrame) -> DataFrame:
    partial_counts = (
        texts.filter("NOT held_out")
        .select("text")
        .mapInArrow(_count_tokens, "word string, shape int, n bigint")
    )
    return partial_counts.groupBy("word", "shape").agg(F.sum("n").alias("n"))


def _compute_scores(
    encoded: DataFrame,
    vocabulary: DataFrame,
    lexicon: _Lexicon,
    model: HiddenMarkovModel,
) -> DataFrame:
    """Score texts by combining symbol likelihoods with word counts. ``encoded`` must already be materialized."""
    # Log10 ratio of a known word's weight to an unknown word's, both in the unigram baseline and within its symbol.
    gain = F.log10(1 + F.col("n") / SMOOTHING)
    rare_words = join_on(
        encoded.select("row", F.explode("rare_words").alias("word")),
        vocabulary,
        ["word"],
    )
    rare_stats = rare_words.groupBy("row").agg(
        F.count("*").alias("rare_known"), F.sum(gain).alias("rare_gain")
    )
    scored = _forward_scores(encoded.drop("rare_words"), model, lexicon.masses).join(
        rare_stats, "row", "left"
    )

    n_tokens = F.col("n_tokens")
    log_weight = (
        F.col("common_gain")
        + F.coalesce("rare_gain", F.lit(0.0))
        + n_tokens * math.log10(SMOOTHING)
    )
    total_weight = lexicon.tokens + SMOOTHING * (lexicon.distinct + 1)
    return scored.select(
        "doc_id",
        "held_out",
        "n_tokens",
        (F.col("n_common") + F.coalesce("rare_known", F.lit(0))).alias("n_known"),
        F.lit(lexicon.tokens).cast("long").alias("train_tokens"),
        (log_weight - n_tokens * math.log10(total_weight)).alias("base_score"),
        (log_weight + F.col("symbol_score")).alias("score"),
    )


def _sum_expected_counts(sequences: DataFrame, model: HiddenMarkovModel) -> np.ndarray:
    def compute_partition_counts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        counts = model.no_counts()
        for batch in batches:
            counts += model.expected_counts(
                *unpack_rows(batch["symbols"], _SYMBOL_DTYPE)
            )
        nonzero_cells = np.flatnonzero(counts)
        yield pa.record_batch({"cell": nonzero_cells, "n": counts.flat[nonzero_cells]})

    partial_counts = sequences.select("symbols").mapInArrow(
        compute_partition_counts, "cell bigint, n double"
    )
    sums = partial_counts.groupBy("cell").agg(F.sum("n").alias("n")).toArrow()
    totals = model.no_counts()
    totals.flat[sums["cell"].to_numpy()] = sums["n"].to_numpy()
    return totals


def _tokenize(texts: pa.Array) -> TokenizedTexts:
    words = TokenizedTexts.of(texts)
    vocabulary = pa.concat_arrays(
        [words.vocabulary, pa.array([_END_TOKEN], words.vocabulary.type)]
    )
    codes = np.insert(words.codes, words.bounds[1:], len(words.vocabulary))
    return TokenizedTexts(
        vocabulary, codes, words.bounds + np.arange(len(words.bounds))
    )


def _word_shapes(words: pa.Array) -> np.ndarray:
    """Bucket words by their first character and last two, which best indicate language, suffix and punctuation."""
    affixes = pc.utf8_replace_slice(words, 1, -2, "")
    data, bounds = unpack_rows(affixes, "u1")
    return (span_hashes(data, bounds[:-1], bounds[1:]) % SHAPE_SYMBOLS).astype(np.int32)


def _count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in chunk_batches(batches):
        tokens = _tokenize(batch["text"])
        counts = np.bincount(tokens.codes)
        yield pa.record_batch(
            {
                "word": tokens.vocabulary,
                "shape": _word_shapes(tokens.vocabulary),
                "n": counts,
            }
        )


def _build_lexicon(vocabulary: DataFrame, broadcast_words: int) -> _Lexicon:
    short_words = vocabulary.filter(F.octet_length("word") <= _BROADCAST_WORD_BYTES)
    count_histogram = (
        short_words.groupBy("n")
        .count()
        .orderBy(F.desc("n"))
        .limit(broadcast_words)
        .collect()
    )
    cumulative_words = accumulate(n_words for _, n_words in count_histogram)
    eligible_counts = [
        n
        for (n, _), n_words in zip(count_histogram, cumulative_words, strict=True)
        if n_words <= broadcast_words
    ]
    common_words = short_words.filter(
        F.col("n") >= min(eligible_counts) if eligible_counts else F.lit(False)
    ).toArrow()
    common_words = common_words.sort_by([("n", "descending"), ("word", "ascending")])

    shape_stats = (
        vocabulary.groupBy("shape")
        .agg(F.sum("n").alias("n"), F.count("*").alias("words"))
        .toArrow()
    )
    shapes, n_tokens, n_distinct = (column.to_numpy() for column in shape_stats.columns)
    word_masses = common_words["n"].to_numpy()[:WORD_SYMBOLS] + SMOOTHING
    shape_masses = SMOOTHING + np.bincount(
        shapes, n_tokens + SMOOTHING * n_distinct, SHAPE_SYMBOLS
    )
    shape_masses -= np.bincount(
        common_words["shape"].to_numpy()[:WORD_SYMBOLS], word_masses, SHAPE_SYMBOLS
    )
    masses = np.concatenate([shape_masses, word_masses])
    return _Lexicon(
        common_words["word"].to_pylist(),
        common_words["n"].to_numpy(),
        masses,
        int(n_tokens.sum()),
        int(n_distinct.sum()),
    )


def _encode(texts: DataFrame, lexicon: _Lexicon) -> DataFrame:
    """Encode each text as ``symbols``, aggregating its common words and listing its ``rare_words`` for a later join."""
    # Rare words have rank -1, which indexes the appended zero count and so contributes no gain.
    gain_by_rank = np.log10(1 + np.append(lexicon.counts, 0) / SMOOTHING)
    rank_by_word = {word: rank for rank, word in enumerate(lexicon.words)}
    broadcast_lookups = texts.sparkSession.sparkContext.broadcast(
        (rank_by_word, gain_by_rank)
    )

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ranks, gains = broadcast_lookups.value
        for batch in chunk_batches(batches):
            tokens = _tokenize(batch["text"])
            words = tokens.vocabulary.to_numpy(zero_copy_only=False)
            rank = np.fromiter(map(ranks.get, words, repeat(-1)), np.int64, len(words))
            symbols = np.where(
                (rank >= 0) & (rank < WORD_SYMBOLS),
                SHAPE_SYMBOLS + rank,
                _word_shapes(tokens.vocabulary),
            )
            is_rare = (rank < 0)[tokens.codes]
            rare_bounds = lengths_to_bounds(is_rare)[tokens.bounds]
            rare_words = tokens.vocabulary.take(tokens.codes[is_rare])
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "held_out": batch["held_out"],
                    "n_tokens": np.diff(tokens.bounds),
                    "n_common": np.diff(tokens.bounds - rare_bounds),
                    "common_gain": np.add.reduceat(
                        gains[rank][tokens.codes], tokens.bounds[:-1]
                    ),
                    "symbols": pack_rows(
                        symbols.astype(_SYMBOL_DTYPE)[tokens.codes], tokens.bounds
                    ),
                    "rare_words": pa.ListArray.from_arrays(
                        rare_bounds.astype(np.int32), rare_words
                    ),
                }
            )

    encoded = texts.mapInArrow(
        encode_batches,
        """doc_id bigint, held_out boolean, n_tokens bigint, n_common bigint, common_gain double, symbols binary,
        rare_words array<string>""",
    )
    return encoded.withColumn("row", F.monotonically_increasing_id())


def _forward_scores(
    encoded: DataFrame, model: HiddenMarkovModel, masses: np.ndarray
) -> DataFrame:
    """Replace ``symbols`` with ``symbol_score``: the sequence's log10 likelihood minus each symbol's log10 mass."""

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            symbols, bounds = unpack_rows(batch["symbols"], _SYMBOL_DTYPE)
            scores = model.log_likelihoods(symbols, bounds) - np.add.reduceat(
                np.log10(masses)[symbols], bounds[:-1]
            )
            yield batch.drop_columns("symbols").append_column(
                "symbol_score", pa.array(scores)
            )

    return encoded.mapInArrow(
        score_batches,
        encoded.drop("symbols")
        .withColumn("symbol_score", F.lit(0.0))
        .schema.toNullable(),
    )
