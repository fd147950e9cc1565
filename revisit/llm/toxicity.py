"""Toxicity scoring of deobfuscated text.

Training selects features: within-word character n-grams that are many times more frequent in deobfuscated toxic
texts than in clean ones. They match inflections and compounds in any language that has labels. A logistic
calibration curve then maps the proportion and log-odds of a text's matched words to a probability. It is fitted
out of fold, using features selected on the other folds, so that probabilities are calibrated for unseen texts.
"""

from __future__ import annotations

import heapq
import math
from collections import Counter
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from functools import cached_property

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revisit.llm.batches import (
    Batches,
    map_batches_to_rows,
    prepare_workers,
    iter_text_rows,
)
from revisit.llm.corpus import wrap_with_document_key, sanitise_utf8
from revisit.llm.deobfuscation import (
    Deobfuscator,
    count_character_ngrams,
    mask_non_letters,
)
from revisit.llm.hashing import hash_windows, hash_words
from revisit.schema import require_columns
from revisit.sources.workspace import materialize

_NUM_FOLDS = 5
_NGRAM_LENGTHS = (4, 5, 6)
_MAX_WORD_LENGTH = 40
# Minimum toxic-to-clean frequency ratio and log-likelihood ratio for an n-gram to be selected as a feature.
_MIN_RATIO = 10.0
_MIN_LOG_LIKELIHOOD_RATIO = 9.0
_MAX_NGRAM_FEATURES = 100_000
# Pseudocount of clean words added to every text, so that one spurious match cannot flag a short text as toxic.
_PRIOR_WORDS = 50
_L2_PENALTY = 0.05
_WORDS_PER_FLUSH = 100_000


@dataclass
class ToxicityModel:
    """A character language model, n-gram features with their log-odds, and the calibration intercept and slopes."""

    grams: Mapping[int, int]
    cues: Mapping[str, float]
    weights: tuple[float, ...] = (-math.inf, 0.0, 0.0, 0.0)

    @cached_property
    def deobfuscator(self) -> Deobfuscator:
        return Deobfuscator(self.grams)

    @cached_property
    def _automaton(self) -> ahocorasick.Automaton:
        automaton = ahocorasick.Automaton()
        for ngram, log_odds in self.cues.items():
            automaton.add_word(ngram, log_odds)
        automaton.make_automaton()
        return automaton

    def measures(self, deobfuscated: str) -> tuple[float, ...]:
        """Return the calibration inputs: 1, the square root of the matched-word percentage and the top two log-odds."""
        padded_text = f" {mask_non_letters(deobfuscated)} "
        word_log_odds = {}
        for end, log_odds in self._automaton.iter(padded_text) if self.cues else ():
            start = padded_text.rfind(" ", 0, end)
            word_log_odds[start] = max(log_odds, word_log_odds.get(start, 0.0))
        match_rate = len(word_log_odds) / (deobfuscated.count(" ") + _PRIOR_WORDS)
        return (
            1.0,
            math.sqrt(100 * match_rate),
            *heapq.nlargest(2, [0.0, 0.0, *word_log_odds.values()]),
        )

    def score(self, deobfuscated: str) -> float:
        return (
            1 + math.tanh(math.sumprod(self.weights, self.measures(deobfuscated)) / 2)
        ) / 2


def _build_training_sample(
    docs: DataFrame, labels: DataFrame, ngram_counts: Mapping[int, int], max_rows: int
) -> DataFrame:
    """Sample labelled documents as deobfuscated ``text``, ``toxic`` and ``fold``, dropping near-duplicates per label."""
    texts = wrap_with_document_key(docs).select(
        "doc_id", sanitise_utf8("row.text").alias("text")
    )
    valid_labels = labels.select(
        F.col("doc_id").cast("long"), F.col("toxic").cast("int")
    ).filter("toxic IN (0, 1)")
    valid_labels = (
        valid_labels.groupBy("doc_id")
        .agg(F.max("toxic").alias("toxic"))
        .join(texts, "doc_id", "left_semi")
    )
    sample = texts.join(
        F.broadcast(valid_labels.orderBy(F.xxhash64("doc_id")).limit(max_rows)),
        "doc_id",
    )
    sample = sample.groupBy("doc_id", "toxic").agg(F.min("text").alias("text"))
    model_broadcast = docs.sparkSession.sparkContext.broadcast(
        ToxicityModel(ngram_counts, {})
    )

    def deobfuscate_and_hash(batches: Batches) -> Iterator[tuple]:
        for text, toxic in iter_text_rows(batches):
            deobfuscated = model_broadcast.value.deobfuscator.restore(text)
            if words := deobfuscated.encode().split():
                # Near-duplicates almost always share a MinHash. Without deduplication, all their words become features.
                yield int(
                    hash_windows(hash_words(words), min(5, len(words)))
                    .view(np.int64)
                    .min()
                ), toxic, deobfuscated

    hashed_docs = map_batches_to_rows(
        sample.select("text", "toxic"),
        deobfuscate_and_hash,
        "family long, toxic int, text string",
    )
    deduplicated = hashed_docs.groupBy("family", "toxic").agg(
        F.min("text").alias("text")
    )
    return materialize(
        deduplicated.selectExpr(
            "text", "toxic", f"int(pmod(family, {_NUM_FOLDS})) AS fold"
        )
    )


def _count_document_frequencies(batches: Batches) -> Iterator[tuple]:
    """Yield partial document frequencies of each word, by fold and label."""
    counts = {
        (fold, toxic): Counter() for fold in range(_NUM_FOLDS) for toxic in (0, 1)
    }
    for text, toxic, fold in iter_text_rows(batches):
        doc_freqs = counts[fold, toxic]
        doc_freqs.update(set(mask_non_letters(text).split()))
        if len(doc_freqs) > _WORDS_PER_FLUSH:
            yield fold, toxic, list(doc_freqs), list(doc_freqs.values())
            doc_freqs.clear()
    yield from (
        (*key, list(doc_freqs), list(doc_freqs.values()))
        for key, doc_freqs in counts.items()
    )


def _extract_character_ngrams(words: pa.Array) -> pa.Array:
    """Return each space-padded word's candidate features: its n-grams and, unless too long, the word itself."""

    def extract_ngrams(word: str) -> list[str]:
        padded = f" {word} "
        ngrams = {
            padded[start : start + size]
            for size in _NGRAM_LENGTHS
            for start in range(len(padded) - size + 1)
        }
        return list(ngrams if len(word) > _MAX_WORD_LENGTH else ngrams | {padded})

    return pa.array(map(extract_ngrams, words.to_pylist()), pa.list_(pa.string()))


def _log_likelihood_ratio(
    toxic: Column, clean: Column, toxic_total: int, clean_total: int
) -> Column:
    """Return an n-gram's log-likelihood ratio (LLR) against chance, or 0 unless it is far more frequent in toxic texts."""
    if not toxic_total or not clean_total:
        return F.lit(0.0)
    prior = toxic_total / (toxic_total + clean_total)
    total = toxic + clean
    llr = toxic * F.log(toxic / (total * prior)) + clean * F.log(
        F.greatest(clean, F.lit(1)) / (total * (1 - prior))
    )
    return F.when(
        (toxic > 0) & (toxic / toxic_total >= _MIN_RATIO * clean / clean_total), llr
    ).otherwise(0.0)


def _select_ngram_features(sample: DataFrame) -> list[dict[str, float]]:
    """Map selected n-grams to their log-odds of toxic use, with each fold held out in turn and finally on all folds."""
    partial_counts = map_batches_to_rows(
        sample,
        _count_document_frequencies,
        "fold int, toxic int, word array<string>, n array<long>",
    )
    count_columns = {
        (fold, toxic): f"n_{fold}_{toxic}"
        for fold in range(_NUM_FOLDS)
        for toxic in (0, 1)
    }
    sum_exprs = (
        F.expr(f"sum(if((fold, toxic) = {key}, n, 0)) AS {name}")
        for key, name in count_columns.items()
    )
    doc_freqs = materialize(
        partial_counts.selectExpr("fold", "toxic", "inline(arrays_zip(word, n))")
        .groupBy("word")
        .agg(*sum_exprs)
    )
    totals = doc_freqs.agg(
        *(F.sum(name).alias(name) for name in count_columns.values())
    ).first()

    def score_ngrams(held_out_fold: int) -> tuple[Column, Column]:
        columns_by_label = [
            [
                count_columns[fold, label]
                for fold in range(_NUM_FOLDS)
                if fold != held_out_fold
            ]
            for label in (1, 0)
        ]
        toxic, clean = (F.expr(" + ".join(columns)) for columns in columns_by_label)
        llr = _log_likelihood_ratio(
            toxic,
            clean,
            *(
                sum(totals[name] or 0 for name in columns)
                for columns in columns_by_label
            ),
        )
        return llr, F.when(
            llr >= _MIN_LOG_LIKELIHOOD_RATIO, F.log1p(toxic / (clean + 1))
        )

    ngrams = doc_freqs.withColumn(
        "gram",
        F.explode(F.arrow_udf(_extract_character_ngrams, "array<string>")("word")),
    ).groupBy("gram")
    ngrams = ngrams.agg(*(F.sum(name).alias(name) for name in count_columns.values()))
    llrs, log_odds = zip(*map(score_ngrams, range(_NUM_FOLDS + 1)))
    features = ngrams.select(
        "gram",
        F.greatest(*llrs).alias("evidence"),
        F.array(*log_odds).alias("strengths"),
    )
    features = (
        features.filter(F.col("evidence") >= _MIN_LOG_LIKELIHOOD_RATIO)
        .orderBy(F.desc("evidence"), "gram")
        .take(_MAX_NGRAM_FEATURES)
    )
    return [
        {row.gram: row.strengths[fold] for row in features if row.strengths[fold]}
        for fold in range(_NUM_FOLDS + 1)
    ]


def _fit_logistic_weights(inputs: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Fit L2-regularised logistic regression by Newton's method, dropping inputs with negative coefficients."""
    weights = np.zeros(inputs.shape[1])
    for _ in range(50):
        probs = (1 + np.tanh(inputs @ weights / 2)) / 2
        hessian = (inputs.T * (probs * (1 - probs))) @ inputs + _L2_PENALTY * np.eye(
            len(weights)
        )
        step = np.linalg.solve(
            hessian, inputs.T @ (probs - labels) + _L2_PENALTY * weights
        )
        weights -= step / max(1.0, np.abs(step).max())
    min_index = 1 + weights[1:].argmin()
    return (
        weights
        if weights[min_index] >= 0
        else _fit_logistic_weights(
            inputs * (np.arange(len(weights)) != min_index), labels
        )
    )


def _fit_calibration_curve(
    sample: DataFrame, out_of_fold_features: list[dict[str, float]]
) -> tuple[float, ...]:
    """Fit the calibration curve on the driver, collecting four inputs per row of the size-limited sample."""
    features_broadcast = sample.sparkSession.sparkContext.broadcast(
        out_of_fold_features
    )

    def compute_inputs(batches: Batches) -> Iterator[tuple]:
        models = [ToxicityModel({}, features) for features in features_broadcast.value]
        return (
            (toxic, list(models[fold].measures(text)))
            for text, toxic, fold in iter_text_rows(batches)
        )

    labels, inputs = zip(
        *sorted(
            map_batches_to_rows(
                sample, compute_inputs, "toxic int, measures array<double>"
            ).collect()
        )
    )
    return tuple(_fit_logistic_weights(np.array(inputs), np.array(labels)).tolist())


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, max_rows: int = 20_000
) -> ToxicityModel:
    """Fit the language model on all ``docs``, and the classifier on at most ``max_rows`` labelled documents.

    ``labels`` has ``doc_id`` and ``toxic`` (0 or 1). Sampling is deterministic, based on a hash of the id.
    Null ids, other label values and labels without a matching document are ignored. Conflicting labels
    resolve to 1, and duplicate ids resolve to the text that sorts first. If no features are selected,
    for example when a class is missing, every score is 0.
    """
    require_columns(labels, ("doc_id", "toxic"), "the labels")
    ngram_counts = count_character_ngrams(docs)
    sample = _build_training_sample(docs, labels, ngram_counts, max_rows)
    *out_of_fold_features, features = _select_ngram_features(sample)
    return (
        ToxicityModel(
            ngram_counts, features, _fit_calibration_curve(sample, out_of_fold_features)
        )
        if features
        else ToxicityModel(ngram_counts, features)
    )


def _score_column(docs: DataFrame, model: ToxicityModel) -> Column:
    require_columns(docs, ["text"], "the corpus")
    prepare_workers(docs.sparkSession)
    model_broadcast = docs.sparkSession.sparkContext.broadcast(
        ToxicityModel(model.grams, model.cues, model.weights)
    )

    @F.arrow_udf("double")
    def score_udf(texts: pa.Array) -> pa.Array:
        deobfuscated = map(
            model_broadcast.value.deobfuscator.restore, texts.to_pylist()
        )
        return pa.array(map(model_broadcast.value.score, deobfuscated), pa.float64())

    return score_udf(sanitise_utf8("text"))


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add or replace the ``score`` column (0 to 1), computed on each row's full deobfuscated ``text``.

    The score depends only on the text. Null and empty texts score the same as a text with no matches, and
    very long texts are scored on their proportion of matched words. Ids, duplicate rows and other columns
    pass through unchanged, and an empty input returns an empty DataFrame.
    """
    return docs.withColumn("score", _score_column(docs, model))


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.7
) -> DataFrame:
    """Return the rows that :func:`score_toxicity` scores below ``threshold``, keeping all their columns."""
    return docs.filter(_score_column(docs, model) < threshold)
