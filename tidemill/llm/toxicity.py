"""Detect toxic documents and sentences with multiple-instance learning.

A document is a bag of sentences and is toxic if any sentence is. Each sentence gets a logistic score from its features
(words and word stems), and the scores are combined by noisy-OR. Only document-level labels are needed: training
attributes each label to the sentences that best explain it.
"""

from __future__ import annotations

import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemill.llm.batches import (
    TokenizedTexts,
    lengths_to_bounds,
    flatten,
    chunk_batches,
    segment_ids,
    pack_rows,
    concat_ranges,
    span_hashes,
    unpack_rows,
)
from tidemill.llm.documents import select_keyed_texts, text_or_empty
from tidemill.llm.staging import staging, materialize_to_parquet
from tidemill.operators.joins import semi_join
from tidemill.runtime import create_literal_df

DOCUMENT_TOXICITY_THRESHOLD = 0.7
SENTENCE_TOXICITY_THRESHOLD = 0.5
TRAINING_DOCUMENTS = 20_000
TRAINING_HITS = 1_000_000
MAX_CUES = 4096

_SENTENCE_END_PATTERN = r"[.!?]+\s+|\n"
_STEM_BYTES = (4, 5, 6, 7)
_UNICODE_PUNCTUATION = "«»‘’“”„¡¿…–—"

# Intercept of the sentence logit. A sentence with no matching features scores 0, so length alone is not penalised.
_SENTENCE_BIAS = -6.0
_STEPS, _LEARNING_RATE = 400, 0.2

# A feature's strength is the log-likelihood ratio of its labels against chance. Weaker features are dropped as noise.
_MIN_FEATURE_STRENGTH = 8.0

_PREDICTION_SCHEMA = (
    "score double, sentences array<struct<number: int, text: string, score: double>>"
)


@dataclass(frozen=True)
class ToxicityModel:
    """Noisy-OR model: sorted feature hashes (``cues``), their ``weights`` and a baseline document hazard (``leak``)."""

    cues: np.ndarray
    weights: np.ndarray
    leak: float

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> ToxicityModel:
        """Load a model written by ``save``."""
        feature_hashes, weights, leak = spark.read.parquet(folder).first()
        return cls(
            np.array(feature_hashes, np.int64), np.array(weights, np.float64), leak
        )

    def save(self, spark: SparkSession, folder: str) -> None:
        """Save the model to a new folder so that later crawls can be scored with the same model."""
        row = (self.cues.tolist(), self.weights.tolist(), self.leak)
        materialize_to_parquet(
            create_literal_df(
                spark, [row], "cues array<bigint>, weights array<double>, leak double"
            ),
            folder,
        )

    def assess(self, text: Column) -> Column:
        """Return a struct with the text's toxicity ``score`` (0 to 1) and the ``sentences`` scoring at least 0.5.

        Each sentence has a zero-based ``number``, its ``text`` and its ``score``. Null or empty texts get the same
        baseline score as any text with no matching features.
        """

        def assess_texts(texts: pa.Array) -> pa.Array:
            batches = chunk_batches([pa.record_batch({"text": texts})])
            return pa.concat_arrays([self._assess(batch["text"]) for batch in batches])

        return F.arrow_udf(assess_texts, _PREDICTION_SCHEMA)(
            F.coalesce(text, F.lit(""))
        )

    def _assess(self, texts: pa.Array) -> pa.StructArray:
        sentences = _SentenceFeatures.of(texts)
        sentence_idx, feature_idx = sentences.hits(self.cues)
        hazards = _compute_hazards(
            np.bincount(sentence_idx, self.weights[feature_idx], len(sentences.texts))
        )
        doc_scores = -np.expm1(
            -self.leak - np.bincount(segment_ids(sentences.counts), hazards, len(texts))
        )

        sentence_scores = -np.expm1(-hazards)
        is_toxic = sentence_scores >= SENTENCE_TOXICITY_THRESHOLD
        sentence_numbers = concat_ranges(0, sentences.counts)[is_toxic].astype(np.int32)
        toxic_sentences = pa.StructArray.from_arrays(
            [
                sentence_numbers,
                sentences.texts.filter(is_toxic),
                sentence_scores[is_toxic],
            ],
            ["number", "text", "score"],
        )
        bounds = lengths_to_bounds(is_toxic)[
            lengths_to_bounds(sentences.counts)
        ].astype(np.int32)
        return pa.StructArray.from_arrays(
            [doc_scores, pa.ListArray.from_arrays(bounds, toxic_sentences)],
            ["score", "sentences"],
        )


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    max_documents: int = TRAINING_DOCUMENTS,
    max_hits: int = TRAINING_HITS,
    max_features: int = MAX_CUES,
) -> ToxicityModel:
    """Train a model on the documents labelled 0 or 1 in ``labels`` (``doc_id``, ``toxic``).

    Training samples at most ``max_documents`` labelled documents by id hash. Spark counts their words and stems and
    selects the ``max_features`` most associated with the toxic class. The driver then fits the weights on as many
    documents as stay within a total of ``max_hits`` feature matches.

    Null labels and ids are ignored. An id with conflicting labels is treated as toxic, and an id with several texts
    uses the last in sort order. Without toxic examples the model has no features and flags nothing as toxic.
    """
    valid_labels = labels.filter("doc_id IS NOT NULL AND toxic IS NOT NULL")
    doc_labels = valid_labels.groupBy("doc_id").agg(
        F.max(F.col("toxic").cast("boolean")).alias("toxic")
    )
    texts = select_keyed_texts(docs)
    sampled_labels = (
        semi_join(doc_labels, texts, ["doc_id"])
        .orderBy(F.xxhash64("doc_id"))
        .limit(max_documents)
    )
    examples = texts.join(F.broadcast(sampled_labels), "doc_id").groupBy(
        F.xxhash64("doc_id").alias("draw"), "toxic"
    )

    with staging(docs.sparkSession) as stage:
        sample = stage(examples.agg(F.max("text").alias("text")))
        feature_hashes, strengths = _select_features(sample, max_features)
        bags = stage(_build_feature_bags(sample, feature_hashes))
        cumulative_hits = bags.select(
            "draw", F.sum(F.size("cues")).over(Window.orderBy("draw")).alias("hits")
        )
        training_bags = bags.join(
            cumulative_hits.filter(F.col("hits") <= max_hits), "draw", "left_semi"
        )
        weights, leak = _fit_noisy_or(
            training_bags.toArrow().sort_by("draw"), _MIN_FEATURE_STRENGTH / strengths
        )
    return ToxicityModel(feature_hashes[weights > 0], weights[weights > 0], leak)


def drop_toxic(
    docs: DataFrame,
    model: ToxicityModel,
    threshold: float = DOCUMENT_TOXICITY_THRESHOLD,
) -> DataFrame:
    """Keep rows that score below ``threshold``. Preserves all columns and does not shuffle."""
    return docs.filter(model.assess(text_or_empty())["score"] < threshold)


@dataclass(frozen=True)
class _SentenceFeatures:
    """Sentences of a batch of texts, with sentence ``counts`` per text and hashed ``features`` per distinct word."""

    texts: pa.Array
    counts: np.ndarray
    words: TokenizedTexts
    features: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> _SentenceFeatures:
        sentences, counts = flatten(
            pc.split_pattern_regex(texts, _SENTENCE_END_PATTERN)
        )
        data, bounds = unpack_rows(sentences, "u1")
        punct_to_space = bytes.maketrans(
            string.punctuation.encode(), b" " * len(string.punctuation)
        )
        words = TokenizedTexts.of(
            pack_rows(
                np.frombuffer(data.tobytes().translate(punct_to_space), "u1"), bounds
            ).view(pa.string())
        )

        # A trailing space distinguishes a whole word from a stem with the same spelling.
        normalized_words = pc.utf8_lower(
            pc.utf8_trim(words.vocabulary, _UNICODE_PUNCTUATION)
        )
        data, bounds = unpack_rows(
            pc.binary_join_element_wise(normalized_words, "", " "), "u1"
        )
        starts, ends = bounds[:-1, None], bounds[1:, None]
        features = span_hashes(
            data, starts, np.hstack([np.minimum(starts + _STEM_BYTES, ends), ends])
        )
        return cls(sentences, counts, words, features)

    def hits(self, feature_hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return distinct matches as arrays of sentence indices and ``feature_hashes`` indices, in sentence order."""
        feature_lookup = pc.index_in(
            self.features.ravel(), pa.array(feature_hashes)
        ).fill_null(-1)
        feature_lookup = feature_lookup.to_numpy().reshape(self.features.shape)
        positions = np.flatnonzero((feature_lookup >= 0).any(axis=1)[self.words.codes])
        sentence_idx = np.searchsorted(self.words.bounds, positions, side="right") - 1
        feature_idx = feature_lookup[self.words.codes[positions]]
        return np.divmod(
            np.unique(
                (sentence_idx[:, None] * len(feature_hashes) + feature_idx)[
                    feature_idx >= 0
                ]
            ),
            max(len(feature_hashes), 1),
        )


def _count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in chunk_batches(batches):
        sentences = _SentenceFeatures.of(batch["text"])
        features, feature_idx = np.unique(sentences.features, return_inverse=True)
        toxic_counts, clean_counts = np.zeros((2, len(features)), np.int64)
        codes_by_text = np.split(
            sentences.words.codes,
            sentences.words.bounds[lengths_to_bounds(sentences.counts)[1:-1]],
        )
        for is_toxic, codes in zip(
            batch["toxic"].to_pylist(), codes_by_text, strict=True
        ):
            (toxic_counts if is_toxic else clean_counts)[feature_idx[codes]] += 1
        yield pa.record_batch(
            {"feature": features, "toxic": toxic_counts, "clean": clean_counts}
        )


def _select_features(
    sample: DataFrame, max_features: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes and strengths of the top features that are over four times as frequent in toxic documents."""
    n_toxic, n_clean = (
        n + 1
        for n in sample.agg(F.count_if("toxic"), F.count_if(~F.col("toxic"))).first()
    )
    partial_counts = sample.mapInArrow(
        _count_features, "feature bigint, toxic bigint, clean bigint"
    )
    feature_counts = partial_counts.groupBy("feature").agg(
        F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")
    )

    toxic, clean = F.col("toxic"), F.col("clean")
    pooled_rate = (toxic + clean) / (n_toxic + n_clean)
    strength = toxic * F.log(toxic / n_toxic / pooled_rate) + clean * F.zeroifnull(
        F.log(clean / n_clean / pooled_rate)
    )
    candidates = feature_counts.filter(toxic / n_toxic > 4 * clean / n_clean).select(
        "feature", strength.alias("strength")
    )
    ranked = candidates.filter(F.col("strength") >= _MIN_FEATURE_STRENGTH).orderBy(
        F.desc("strength"), "feature"
    )
    top_features = ranked.limit(max_features).toArrow().sort_by("feature")
    return top_features["feature"].to_numpy(), top_features["strength"].to_numpy()


def _build_feature_bags(sample: DataFrame, feature_hashes: np.ndarray) -> DataFrame:
    """Convert each example to its feature matches, as parallel arrays of sentence indices and feature indices."""

    def match_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunk_batches(batches):
            sentences = _SentenceFeatures.of(batch["text"])
            sentence_idx, feature_idx = sentences.hits(feature_hashes)
            bounds = np.searchsorted(
                sentence_idx, lengths_to_bounds(sentences.counts)
            ).astype(np.int32)
            index_lists = [
                pa.ListArray.from_arrays(bounds, values)
                for values in (sentence_idx, feature_idx)
            ]
            yield pa.record_batch(
                [batch["draw"], batch["toxic"], *index_lists],
                names=["draw", "toxic", "sentences", "cues"],
            )

    return sample.mapInArrow(
        match_features,
        "draw bigint, toxic boolean, sentences array<bigint>, cues array<bigint>",
    )


def _compute_hazards(weight_sums: np.ndarray) -> np.ndarray:
    """Convert each sentence's summed feature weights to its hazard, -log(1 - score), which is additive in noisy-OR."""
    return np.logaddexp(0, _SENTENCE_BIAS + weight_sums) - np.logaddexp(
        0, _SENTENCE_BIAS
    )


def _fit_noisy_or(bags: pa.Table, l1_penalties: np.ndarray) -> tuple[np.ndarray, float]:
    """Maximise the likelihood of the labels with Adam; return the non-negative weights and the leak.

    Each weight has its own L1 penalty, so a weak feature shrinks to 0 once stronger features explain its documents.
    """
    is_toxic = bags["toxic"].to_numpy()
    n_features = len(l1_penalties)
    flat_features, hit_counts = flatten(bags["cues"].combine_chunks())
    doc_sentence_pairs = np.column_stack(
        [
            segment_ids(hit_counts),
            bags["sentences"].combine_chunks().flatten().to_numpy(),
        ]
    )
    instances, sentence_idx = np.unique(doc_sentence_pairs, axis=0, return_inverse=True)
    feature_idx = flat_features.to_numpy()
    sentence_idx = sentence_idx.ravel()
    doc_idx = instances[:, 0]

    # The last parameter is log(leak).
    parameters = np.append(np.full(n_features, -_SENTENCE_BIAS), -5.0)
    first_moment, second_moment = np.zeros((2, n_features + 1))
    for step in range(1, _STEPS + 1):
        weights = parameters[:-1]
        leak = np.exp(parameters[-1])
        weight_sums = np.bincount(sentence_idx, weights[feature_idx], len(doc_idx))
        hazard = leak + np.bincount(
            doc_idx, _compute_hazards(weight_sums), len(is_toxic)
        )
        hazard_grad = np.where(is_toxic, np.exp(-hazard) / np.expm1(-hazard), 1.0)
        logit_grad = hazard_grad[doc_idx] / (1 + np.exp(-_SENTENCE_BIAS - weight_sums))
        weight_grad = (
            np.bincount(feature_idx, logit_grad[sentence_idx], n_features)
            + l1_penalties
        )
        gradient = np.append(weight_grad, leak * hazard_grad.sum())

        first_moment = 0.9 * first_moment + 0.1 * gradient
        second_moment = 0.99 * second_moment + 0.01 * gradient**2
        direction = (
            first_moment
            / (1 - 0.9**step)
            / (np.sqrt(second_moment / (1 - 0.99**step)) + 1e-9)
        )
        parameters -= _LEARNING_RATE * (1 - step / _STEPS) * direction
        parameters[:-1] = np.maximum(parameters[:-1], 0)
    return parameters[:-1], float(np.exp(parameters[-1]))
