"""Executor-side parts of the license classifier: paragraph splitting, n-gram features, scoring and template matching."""

from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from jsoncells.llm.batches import to_byte_buffer, lengths_to_offsets, to_binary_array

# Class labels that are not license families: non-notice text, and a notice of an unrecognized license.
NONE, UNKNOWN = "none", "unknown"

# Byte lookup table applied before tokenization: lowercases ASCII and maps non-alphanumeric ASCII to spaces.
_BYTE_NORMALIZATION_TABLE = np.arange(256, dtype=np.uint8)
_BYTE_NORMALIZATION_TABLE[:128] = [
    ord(character.lower() if character.isalnum() else " ")
    for character in map(chr, range(128))
]


def split_paragraphs(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Split texts into paragraphs, returned with their row indices and start offsets in code points.

    A paragraph ends at a line that ends a sentence or contains no words, so wrapped lines stay together.
    """
    data, offsets = to_byte_buffer(texts)
    line_offsets = np.union1d(np.flatnonzero(data == ord("\n")) + 1, offsets)
    lines = to_binary_array(data, line_offsets).view(pa.large_string())
    ends_paragraph = pc.or_(
        pc.match_substring_regex(lines, r"""[.!?]["')]?\s*$"""),
        pc.match_substring_regex(lines, r"^[^\pL\pN]*$"),
    )
    paragraph_offsets = np.union1d(
        line_offsets[1:][ends_paragraph.to_numpy(zero_copy_only=False)], offsets
    )
    paragraphs = to_binary_array(data, paragraph_offsets).view(pa.large_string())
    rows = np.searchsorted(offsets, paragraph_offsets[:-1], "right") - 1
    char_offsets = lengths_to_offsets(pc.utf8_length(paragraphs).to_numpy())
    return (
        paragraphs,
        rows,
        char_offsets[:-1]
        - char_offsets[np.searchsorted(paragraph_offsets, offsets[rows])],
    )


class NgramVectorizer:
    """Sparse word unigram and bigram features, with a vocabulary built from ``texts``. Ignores case and punctuation."""

    def __init__(self, texts: Iterable[str]):
        texts = pa.array(list(texts), pa.string())
        self._words = pa.array(
            sorted(
                {"license", *_tokenize(texts).flatten().to_pylist()} - {"", "licence"}
            )
        )
        self._pairs = np.unique(self._grams(texts)[3])
        self.size = len(self._words) + len(self._pairs)

    def of(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's sorted, distinct feature indices in CSR layout, as a flat array and row offsets."""
        rows, word_ids, bigram_rows, bigram_codes = self._grams(texts)
        bigram_ids = np.searchsorted(self._pairs, bigram_codes)
        in_vocabulary = self._pairs.take(bigram_ids, mode="clip") == bigram_codes
        bigram_flat_indices = (
            bigram_rows[in_vocabulary] * self.size
            + len(self._words)
            + bigram_ids[in_vocabulary]
        )
        flat_indices = np.sort(
            np.append(rows * self.size + word_ids, bigram_flat_indices)
        )
        flat_indices = flat_indices[np.diff(flat_indices, prepend=-1) > 0]
        return flat_indices % self.size, np.searchsorted(
            flat_indices, np.arange(len(texts) + 1) * self.size
        )

    def _grams(self, texts: pa.Array) -> tuple[np.ndarray, ...]:
        """Return the row indices and ids of in-vocabulary words, then the row indices and codes of their bigrams."""
        tokens = _tokenize(texts)
        vocabulary = pa.concat_arrays([self._words, pa.array(["licence", ""])]).cast(
            pa.large_string()
        )
        word_ids = pc.index_in(tokens.flatten(), vocabulary).fill_null(-1).to_numpy()
        is_word = word_ids != len(vocabulary) - 1
        word_ids = word_ids[is_word]
        rows = pc.list_parent_indices(tokens).to_numpy()[is_word]
        positions = np.flatnonzero(word_ids >= 0)
        word_ids = word_ids[positions].astype(np.int64)
        rows = rows[positions]
        word_ids[word_ids == len(self._words)] = self._words.index("license").as_py()
        is_bigram = (np.diff(positions) == 1) & (np.diff(rows) == 0)
        return (
            rows,
            word_ids,
            rows[1:][is_bigram],
            (word_ids[:-1] * len(self._words) + word_ids[1:])[is_bigram],
        )


@dataclass(frozen=True)
class LicenseTemplates:
    """The license identifier, family and feature weights of each template. Distinctive features weigh more."""

    identifiers: list[str]
    families: np.ndarray
    weights: np.ndarray

    def closest(
        self, features: np.ndarray, family: str | None = None
    ) -> tuple[str, float]:
        """Return the license identifier and containment score of the template that best matches a paragraph.

        Ties go to the template with more matched weight, so a versioned license wins when a version is present.
        """
        matched_weights = self.weights[:, features].sum(axis=1)
        containment = np.where(
            (self.families == family) | (family is None),
            matched_weights / self.weights[:, -1],
            0,
        ).round(6)
        best = np.lexsort((-matched_weights, -containment))[0]
        return self.identifiers[best], float(containment[best])


@dataclass(frozen=True)
class LicenseModel:
    """A calibrated multinomial logistic regression over ``grams``, with one row of weights per class."""

    classes: list[str]
    grams: NgramVectorizer
    weights: np.ndarray
    intercepts: np.ndarray
    templates: LicenseTemplates

    def logits(self, features: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Compute one row of class logits per text from the output of ``grams.of``."""
        n_texts = len(offsets) - 1
        rows = np.repeat(np.arange(n_texts), np.diff(offsets))
        class_scores = [
            np.bincount(rows, weights[features], n_texts) for weights in self.weights
        ]
        return np.stack(class_scores, axis=1) + self.intercepts


def softmax(logits: np.ndarray) -> np.ndarray:
    """Convert each row of logits to probabilities."""
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)


def _tokenize(texts: pa.Array) -> pa.Array:
    data, offsets = to_byte_buffer(texts)
    return pc.ascii_split_whitespace(
        to_binary_array(_BYTE_NORMALIZATION_TABLE[data], offsets).view(
            pa.large_string()
        )
    )
