"""License detection using a trained paragraph classifier, with predictions confirmed by template matching.

A logistic regression over sparse word n-grams classifies each paragraph as a license family, ``none``, or
``unknown`` (a notice of some other license). It is trained on augmented notices, with negative examples
sampled from the corpus itself, and calibrated on held-out examples. A predicted family is accepted only if
its probability is high enough and the paragraph matches one of its templates; otherwise the notice is
reported as ``unknown``.
"""

import logging
import random
import re
from collections.abc import Iterator, Sequence
from dataclasses import replace
from functools import partial
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import Vectors
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jsoncells.llm.batches import map_blocks
from jsoncells.llm.expressions import let, sanitize_text
from jsoncells.llm.license_model import (
    NONE,
    UNKNOWN,
    LicenseModel,
    LicenseTemplates,
    NgramVectorizer,
    split_paragraphs,
    softmax,
)
from jsoncells.llm.license_notices import (
    LICENSES,
    HARD_NEGATIVES,
    NOTICE_TEMPLATES,
    License,
)

# Longer lines are not sampled as negative examples, which bounds the size of the training set.
MAX_EXAMPLE_CHARS = 2000
# Every Nth example is held out for calibration.
HELD_OUT_EVERY = 5

_LOG = logging.getLogger("jsoncells")
_NOTICE_FIELDS = {
    "start": pa.int64(),
    "end": pa.int64(),
    "family": pa.string(),
    "license": pa.string(),
    "predicted": pa.string(),
    "probability": pa.float64(),
    "similarity": pa.float64(),
}
_SCHEMA = (
    "doc_id long, notices array<struct<start: long, end: long, family: string, license: string, "
    "predicted: string, probability: double, similarity: double>>"
)


def train(
    documents: DataFrame,
    licenses: Sequence[License] = LICENSES,
    n_negatives: int = 2000,
    n_per_family: int = 250,
) -> LicenseModel:
    """Train a model on ``n_per_family`` notices per family and at most ``n_negatives`` lines of ``text``.

    Lines are sampled by hash, one per document, so the same input always produces the same model. If the
    input is empty, only the built-in negative examples are used.
    """
    notices = [notice for license_ in licenses for notice in license_.notices()]
    vectorizer = NgramVectorizer([*notices, *HARD_NEGATIVES])
    templates = _build_templates(licenses, vectorizer)
    negatives = _filter_out_likely_notices(
        _sample_lines(documents, n_negatives), vectorizer, templates
    )
    classes = [NONE, UNKNOWN, *sorted({license_.family for license_ in licenses})]
    examples = [
        (text, classes.index(label))
        for text, label in _generate_examples(licenses, negatives, n_per_family)
    ]
    held_out = examples[::HELD_OUT_EVERY]
    del examples[::HELD_OUT_EVERY]
    model = LicenseModel(
        classes,
        vectorizer,
        *_fit_logistic_regression(documents.sparkSession, vectorizer, examples),
        templates
    )
    return _calibrate(model, held_out)


def scan(
    documents: DataFrame,
    model: LicenseModel,
    min_probability: float = 0.5,
    min_similarity: float = 0.8,
) -> DataFrame:
    """Scan each full ``text`` and return ``doc_id, families, notices``, with families sorted and notices in text order.

    Each notice has its paragraph's ``start, end`` (code point offsets, end exclusive); the ``predicted`` class
    and its ``probability``; the ``similarity`` to that family's closest template; and the final ``family`` and
    SPDX ``license``, which are ``unknown`` and null unless both scores meet their thresholds. Null and empty
    texts have no notices. Null and duplicate ids pass through. No shuffle is required.
    """
    texts_df = documents.select(F.col("doc_id").cast("long"), sanitize_text())
    notices_df = map_blocks(
        texts_df, partial(_scan_block, model, min_probability, min_similarity), _SCHEMA
    )
    return notices_df.selectExpr(
        "doc_id", "array_sort(array_distinct(notices.family)) AS families", "notices"
    )


def _scan_block(
    model: LicenseModel,
    min_probability: float,
    min_similarity: float,
    block: pa.RecordBatch,
) -> pa.RecordBatch:
    paragraphs, rows, starts = split_paragraphs(block["text"])
    features, offsets = model.grams.of(paragraphs)
    probabilities = softmax(model.logits(features, offsets))
    labels = probabilities.argmax(axis=1)
    notices = [[] for _ in range(len(block))]
    for i in np.flatnonzero(labels != model.classes.index(NONE)):
        predicted = model.classes[labels[i]]
        probability = probabilities[i, labels[i]]
        identifier, similarity = model.templates.closest(
            features[offsets[i] : offsets[i + 1]], predicted
        )
        is_confirmed = (
            predicted != UNKNOWN
            and probability >= min_probability
            and similarity >= min_similarity
        )
        family_and_license = (
            (predicted, identifier) if is_confirmed else (UNKNOWN, None)
        )
        end = starts[i] + len(paragraphs[i].as_py().rstrip())
        notices[rows[i]].append(
            (starts[i], end, *family_and_license, predicted, probability, similarity)
        )
    return pa.record_batch(
        {
            "doc_id": block["doc_id"],
            "notices": pa.array(notices, pa.list_(pa.struct(_NOTICE_FIELDS))),
        }
    )


def _extract_features(
    vectorizer: NgramVectorizer, texts: Sequence[str]
) -> list[np.ndarray]:
    features, offsets = vectorizer.of(pa.array(texts, pa.string()))
    return [features[start:end] for start, end in zip(offsets, offsets[1:])]


def _build_templates(
    licenses: Sequence[License], vectorizer: NgramVectorizer
) -> LicenseTemplates:
    """Weight template features by inverse family frequency. The last column holds each template's total weight."""
    template_licenses, texts = zip(
        *((license_, text) for license_ in licenses for text in license_.templates())
    )
    families = np.array([license_.family for license_ in template_licenses])
    has_feature = np.zeros((len(texts), vectorizer.size), bool)
    for row, features in zip(has_feature, _extract_features(vectorizer, texts)):
        row[features] = True
    n_families = sum(
        has_feature[families == family].any(axis=0) for family in set(families)
    )
    weights = has_feature / np.maximum(n_families, 1)
    return LicenseTemplates(
        [license_.identifier for license_ in template_licenses],
        families,
        np.column_stack([weights, weights.sum(axis=1)]),
    )


def _sample_lines(documents: DataFrame, n_lines: int) -> list[str]:
    texts_df = documents.select(sanitize_text(), F.xxhash64("text").alias("draw"))
    lines = F.filter(
        F.split("text", "\n"), lambda line: F.length(line).between(1, MAX_EXAMPLE_CHARS)
    )
    line = let(
        lines,
        lambda candidates: F.get(
            candidates,
            F.pmod("draw", F.greatest(F.size(candidates), F.lit(1))).cast("int"),
        ),
    )
    sampled_df = texts_df.where(
        F.pmod(F.xxhash64("draw"), F.lit(max(documents.count(), 1))) < 2 * n_lines
    )
    distinct_df = sampled_df.select("draw", line.alias("line")).distinct()
    return [
        row.line
        for row in distinct_df.orderBy("draw", "line").take(n_lines)
        if row.line
    ]


def _filter_out_likely_notices(
    lines: list[str], vectorizer: NgramVectorizer, templates: LicenseTemplates
) -> list[str]:
    """Drop lines that might be notices. The corpus is unlabelled, so they are unsafe to use as negative examples."""
    return [
        line
        for line, features in zip(lines, _extract_features(vectorizer, lines))
        if templates.closest(features)[1] < 0.5
        and not re.search("(?i)licen[cs]|copyright", line)
    ]


def _generate_examples(
    licenses: Sequence[License], negatives: list[str], n_per_family: int
) -> Iterator[tuple[str, str]]:
    """Yield (text, label) examples, augmented with word dropout and filler. Made-up names train the unknown class."""
    rng = random.Random(0)
    filler = [
        *negatives,
        "Copyright 2020 The Authors.",
        "See the file in this folder for a copy and more details.",
    ]

    def augment(notice: str) -> str:
        words = notice.split()
        if len(words) > 12:
            words = [word for word in words if rng.random() > 0.1]
        return " ".join(
            [
                *rng.sample(filler, rng.random() < 0.3),
                *words,
                *rng.sample(filler, rng.random() < 0.3),
            ]
        )

    for family in sorted({license_.family for license_ in licenses}):
        family_licenses = [
            license_ for license_ in licenses if license_.family == family
        ]
        notices = [
            notice
            for license_ in family_licenses
            for notice in (*license_.notices(), *license_.wording * 3)
        ]
        yield from (
            (augment(notice), family) for notice in rng.choices(notices, k=n_per_family)
        )
    suffixes = (
        "",
        " License",
        " Public License",
        " Software License",
        " License, Version 2.0",
        " License 1.0",
        " 3.0",
    )
    for _ in range(2 * n_per_family):
        template = rng.choice([*NOTICE_TEMPLATES, "SPDX-License-Identifier: {}"])
        yield augment(template.format("Unheardof" + rng.choice(suffixes))), UNKNOWN
    yield from (
        (augment(text), NONE)
        for text in rng.choices(HARD_NEGATIVES, k=2 * n_per_family)
    )
    yield from ((text, NONE) for text in [*negatives, *[""] * n_per_family])


def _fit_logistic_regression(
    spark: SparkSession, vectorizer: NgramVectorizer, examples: list[tuple[str, int]]
) -> tuple[np.ndarray, np.ndarray]:
    texts, labels = zip(*examples)
    vectors = (
        Vectors.sparse(vectorizer.size, features, np.ones(len(features)))
        for features in _extract_features(vectorizer, texts)
    )
    # The training set is bounded, and a single partition makes the gradient summation order deterministic.
    training_df = spark.createDataFrame(
        list(zip(map(float, labels), vectors)), ["label", "features"]
    ).coalesce(1)
    lr_model = LogisticRegression(
        family="multinomial", regParam=1e-4, standardization=False, maxIter=60
    ).fit(training_df)
    return (
        lr_model.coefficientMatrix.toArray().copy(order="C"),
        lr_model.interceptVector.toArray(),
    )


def _calibrate(model: LicenseModel, held_out: list[tuple[str, int]]) -> LicenseModel:
    """Calibrate the model by grid-searching the temperature and unknown-class offset that minimize held-out log loss."""
    texts, labels = zip(*held_out)
    logits = model.logits(*model.grams.of(pa.array(texts)))
    is_unknown = np.array(model.classes) == UNKNOWN
    # Smooth the targets as in Platt scaling; otherwise separable examples would drive the temperature to 0.
    label_smoothing = 1 / (np.bincount(labels)[list(labels), None] + 2)
    targets = np.eye(len(model.classes))[list(labels)] * (
        1 - label_smoothing
    ) + label_smoothing / len(model.classes)

    def compute_log_loss(params: tuple[float, float]) -> float:
        temperature, offset = params
        return (
            -(
                targets
                * np.log(softmax(logits / temperature + offset * is_unknown) + 1e-300)
            )
            .sum(axis=1)
            .mean()
        )

    temperature, offset = min(
        product(np.geomspace(0.25, 4, 17), np.linspace(-2, 2, 17)), key=compute_log_loss
    )
    accuracy = np.mean(
        (logits / temperature + offset * is_unknown).argmax(axis=1) == labels
    )
    _LOG.info(
        "licence model: held-out accuracy %.4f at temperature %.2f",
        accuracy,
        temperature,
    )
    intercepts = model.intercepts / temperature + offset * is_unknown
    return replace(model, weights=model.weights / temperature, intercepts=intercepts)
