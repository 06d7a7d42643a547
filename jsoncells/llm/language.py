"""Span-level language identification for texts that may contain multiple languages.

A word's candidate languages are restricted to those that use its script. Each candidate scores the
word with naive Bayes over character n-grams. Viterbi decoding then finds the best label sequence for
the words of a text, applying a penalty for every language switch.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jsoncells.llm.batches import map_blocks, segment_sums
from jsoncells.llm.expressions import sanitize_text
from jsoncells.llm.scripts import (
    MAX_ORDER,
    N_SCRIPTS,
    NO_FEATURE,
    Alphabet,
    TokenizedTexts,
)

UNDETERMINED = "und"
# The model has a fixed size per language, so this bounds the data collected to the driver and sent to every task.
MAX_LANGUAGES = 256
# Minimum fraction of a language's words that must be in a script for the language to count as using it.
MIN_SCRIPT_SHARE = 0.02
# Interpolation weight of the cross-language mean n-gram frequency, so no single n-gram can rule out a language.
SMOOTHING = 0.01

# Scores are fixed-point integers in units of 1 / _UNITS_PER_NAT, so sums and ties are exact.
_UNITS_PER_NAT = 256
_EXCLUDED_SCORE = -(2**40)
_WINDOW_WORDS = 1024
_SCRIPT_FEATURE_OFFSET = NO_FEATURE + 1
_SPANS_TYPE = pa.list_(
    pa.struct({"lang": pa.string(), "start": pa.int64(), "end": pa.int64()})
)


@dataclass(frozen=True)
class LanguageModel:
    """Language identification model with one row of n-gram ``weights`` and one ``scripts`` mask per language."""

    languages: list[str]
    weights: np.ndarray
    scripts: np.ndarray
    alphabet: Alphabet


def train(labelled_df: DataFrame, docs_per_language: int = 20_000) -> LanguageModel:
    """Train a model on the full ``text`` of the rows with a non-null ``lang``.

    Languages with more than ``docs_per_language`` rows are downsampled to about that many by text hash.
    Texts without letters are ignored. If no text has letters, the model contains no languages.
    """
    training_df = labelled_df.where("lang IS NOT NULL").select(
        F.col("lang").cast("string"), sanitize_text()
    )
    doc_counts = sorted(training_df.groupBy("lang").count().take(MAX_LANGUAGES + 1))
    if len(doc_counts) > MAX_LANGUAGES:
        raise ValueError(f"a model holds at most {MAX_LANGUAGES} languages")
    languages = [name for name, _ in doc_counts]
    lang_idx = (
        F.array_position(F.lit(languages).cast("array<string>"), F.col("lang")) - 1
    ).cast("int")
    n_rows = F.get(F.lit([n for _, n in doc_counts]).cast("array<long>"), lang_idx)
    sampled_df = training_df.where(
        F.pmod(F.xxhash64("text"), n_rows) < docs_per_language
    ).select(lang_idx.alias("language"), "text")
    alphabet = Alphabet()
    block_counts_df = map_blocks(
        sampled_df,
        partial(_count_block_features, alphabet),
        "language int, feature int, n long",
    )
    totals = (
        block_counts_df.groupBy("language", "feature")
        .agg(F.expr("sum(n) AS n"))
        .toArrow()
    )
    counts = np.zeros((len(languages), _SCRIPT_FEATURE_OFFSET + N_SCRIPTS), np.float32)
    counts[totals["language"].to_numpy(), totals["feature"].to_numpy()] = totals[
        "n"
    ].to_numpy()
    has_features = counts.any(axis=1)
    return _fit_model(
        [name for name, keep in zip(languages, has_features) if keep],
        counts[has_features],
        alphabet,
    )


def identify_languages(
    documents: DataFrame, model: LanguageModel, switch_penalty: float = 20.0
) -> DataFrame:
    """Return ``doc_id, lang_pred, score, spans`` for each document, based only on its full ``text``.

    Each span has ``lang, start, end`` (code point offsets, end exclusive) and runs from its first letter to
    its last. ``switch_penalty`` is in nats. The prediction is the language with the most letters, with ties
    broken by name. The score, from 0 to 1, is that language's fraction of the letters times its probability
    on them; letters in a script it does not use contribute nothing. Null texts, texts without letters, and
    all texts if the model has no languages, get ``und`` with score 0. Null and duplicate ids pass through.
    """
    texts_df = documents.select(F.col("doc_id").cast("long"), sanitize_text())
    schema = "doc_id long, lang_pred string, score double, spans array<struct<lang: string, start: long, end: long>>"
    return map_blocks(
        texts_df,
        partial(_identify_block, model, round(switch_penalty * _UNITS_PER_NAT)),
        schema,
    )


def viterbi_spans(scores: np.ndarray, penalty: int) -> list[tuple[int, int, int]]:
    """Return the Viterbi path through integer ``scores[language, word]`` as (language, start word, end word) spans.

    The best path ending in a language scores its prefix sum (``cum_scores``) plus the best offset from
    entering that language at any earlier word (``entry_scores``). These offsets are running maxima, so a
    whole window of words is relaxed at once, repeating until no further switch improves the score. Ties
    are resolved in favour of not switching.
    """
    n_words = scores.shape[1]
    cum_scores = np.cumsum(scores, axis=1, dtype=np.int64)
    entry_scores = np.zeros_like(cum_scores)
    for start in range(0, n_words - 1, _WINDOW_WORDS):
        window_entry = entry_scores[:, start : start + _WINDOW_WORDS + 1]
        window_cum = cum_scores[:, start : start + _WINDOW_WORDS + 1]
        window_entry[:] = window_entry[:, :1]
        while True:
            switch_scores = (
                (window_entry + window_cum)[:, :-1].max(axis=0)
                - penalty
                - window_cum[:, :-1]
            )
            if (switch_scores <= window_entry[:, 1:]).all():
                break
            window_entry[:, 1:] = np.maximum(
                window_entry[:, 1:], np.maximum.accumulate(switch_scores, axis=1)
            )
    spans, end = [], n_words
    while end:
        language = int((entry_scores[:, end - 1] + cum_scores[:, end - 1]).argmax())
        start = int(
            np.searchsorted(
                entry_scores[language, :end], entry_scores[language, end - 1]
            )
        )
        spans.append((language, start, end))
        end = start
    return spans[::-1]


def _count_block_features(alphabet: Alphabet, block: pa.RecordBatch) -> pa.RecordBatch:
    """Count n-grams per language in a block, along with words per script as additional features."""
    batches = []
    for language in pc.unique(block["language"]):
        words = alphabet.words(
            block["text"].filter(pc.equal(block["language"], language))
        )
        word_counts = np.bincount(words.numbers, minlength=len(words.distinct))
        features, offsets = words.features()
        counts = np.bincount(
            np.append(
                features, _SCRIPT_FEATURE_OFFSET + words.scripts.astype(np.int32)
            ),
            np.append(
                np.tile(np.repeat(word_counts, np.diff(offsets)), MAX_ORDER),
                word_counts,
            ),
        )
        feature_ids = np.flatnonzero(counts).astype(np.int32)
        columns = [
            pa.repeat(language, len(feature_ids)),
            feature_ids,
            counts[feature_ids].astype(np.int64),
        ]
        batches.append(pa.record_batch(columns, ["language", "feature", "n"]))
    return pa.concat_batches(batches)


def _fit_model(
    languages: list[str], counts: np.ndarray, alphabet: Alphabet
) -> LanguageModel:
    ngram_freqs = counts[:, :NO_FEATURE]
    script_counts = counts[:, _SCRIPT_FEATURE_OFFSET:]
    ngram_freqs /= ngram_freqs.sum(axis=1, keepdims=True)
    mean_freqs = ngram_freqs.sum(axis=0) / max(len(languages), 1)
    observed = np.flatnonzero(mean_freqs)
    weights = np.zeros((len(languages), NO_FEATURE + 1), np.int16)
    for row, freqs in zip(weights, ngram_freqs):
        # N-gram orders overlap, so divide by MAX_ORDER to avoid counting each letter that many times.
        log_ratios = (
            np.log((1 - SMOOTHING) * freqs[observed] / mean_freqs[observed] + SMOOTHING)
            / MAX_ORDER
        )
        row[observed] = np.round(log_ratios * _UNITS_PER_NAT)
    return LanguageModel(
        languages,
        weights,
        script_counts >= MIN_SCRIPT_SHARE * script_counts.sum(axis=1, keepdims=True),
        alphabet,
    )


def _identify_block(
    model: LanguageModel, penalty: int, block: pa.RecordBatch
) -> pa.RecordBatch:
    words = model.alphabet.words(block["text"])
    features, offsets = words.features()
    is_candidate = model.scripts[:, words.scripts]
    word_scores = np.zeros(is_candidate.shape, np.int32)
    for language in np.flatnonzero(is_candidate.any(axis=1)):
        ngram_scores = (
            model.weights[language].take(features).sum(axis=0, dtype=np.int32)
        )
        word_scores[language] = segment_sums(ngram_scores, offsets).clip(
            -(2**31), 2**31 - 1
        )
    text_offsets = words.text_offsets.tolist()
    text_slices = (
        slice(start, end) for start, end in zip(text_offsets, text_offsets[1:])
    )
    languages, confidences, spans = zip(
        *(
            _identify_text(model, penalty, words, word_scores, text_slice)
            for text_slice in text_slices
        )
    )
    columns = [
        block["doc_id"],
        pa.array(languages),
        pa.array(confidences),
        pa.array(spans, _SPANS_TYPE),
    ]
    return pa.record_batch(columns, ["doc_id", "lang_pred", "score", "spans"])


def _identify_text(
    model: LanguageModel,
    penalty: int,
    words: TokenizedTexts,
    word_scores: np.ndarray,
    text_slice: slice,
) -> tuple:
    word_ids = words.numbers[text_slice]
    starts = words.starts[text_slice]
    lengths = words.lengths[text_slice]
    if not len(word_ids) or not model.languages:
        return UNDETERMINED, 0.0, []
    script_mask = model.scripts.take(words.scripts.take(word_ids), axis=1)
    candidates = (
        np.flatnonzero(script_mask.any(axis=1)) if script_mask.any() else np.arange(1)
    )
    script_mask = script_mask[candidates]
    scores = np.array(
        [word_scores[language].take(word_ids) for language in candidates], np.int64
    )
    if not script_mask.all():
        scores = np.where(
            script_mask, scores, np.where(script_mask.any(axis=0), _EXCLUDED_SCORE, 0)
        )
    path = viterbi_spans(scores, penalty)
    letter_counts = np.zeros(len(candidates))
    span_scores = np.zeros((len(candidates), len(candidates)))
    for label, start, end in path:
        letter_counts[label] += lengths[start:end] @ script_mask[label, start:end]
        span_scores[label] += scores[:, start:end].sum(axis=1)
    best = letter_counts.argmax()
    likelihoods = np.exp((span_scores[best] - span_scores[best].max()) / _UNITS_PER_NAT)
    names = [model.languages[language] for language in candidates]
    spans = [
        (names[label], starts[start], starts[end - 1] + lengths[end - 1])
        for label, start, end in path
    ]
    return (
        names[best],
        float(
            letter_counts[best] / lengths.sum() * likelihoods[best] / likelihoods.sum()
        ),
        spans,
    )
