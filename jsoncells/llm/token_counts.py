"""Token counting with a unigram vocabulary, without materializing the tokens.

An Aho-Corasick automaton finds every piece that occurs in a text, ordered by end position. A single
Viterbi pass over those matches tracks the best score and its token count, so no lattice or
backtracking is needed. The rules match those of unigram tokenizers:

- Ties between segmentations are broken in favour of the longer last piece.
- An out-of-vocabulary character is treated as unknown and scores ten less than the lowest score. With
  byte fallback it counts as one token per UTF-8 byte; otherwise consecutive unknowns fuse into one token.
- Scores are summed as doubles, as in the ``tokenizers`` library.

No piece crosses a word boundary, so each distinct word in a block is segmented only once.
"""

import math
import re
from collections.abc import Callable, Mapping
from dataclasses import dataclass

import ahocorasick
import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jsoncells.llm.batches import split_distinct_chunks, map_blocks, segment_sums
from jsoncells.llm.expressions import sanitize_text

# The marker that vocabularies use for the space at the start of a word.
WORD_START = "▁"
UNKNOWN_PENALTY = 10.0
# Larger blocks benefit more from word deduplication.
BLOCK_BYTES = 16 * 2**20


@dataclass(frozen=True)
class Vocabulary:
    """The log probability of each piece, and the normalization applied to text before segmentation."""

    scores: Mapping[str, float]
    byte_fallback: bool = False
    normalize: Callable[[str], str] = str


def read_vocabulary(path: str) -> Vocabulary:
    """Load the non-special pieces, scores and normalizer of a SentencePiece model as a unigram vocabulary."""
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    piece_ids = range(model.get_piece_size())
    special_checks = (
        model.is_control,
        model.is_unknown,
        model.is_byte,
        model.is_unused,
    )
    scores = {
        model.id_to_piece(i): model.get_score(i)
        for i in piece_ids
        if not any(check(i) for check in special_checks)
    }
    return Vocabulary(
        scores, any(map(model.is_byte, piece_ids)), lambda text: model.normalize(text)
    )


def count_tokens(documents: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Return ``doc_id, n_tokens, score`` for the best segmentation of each full ``text``.

    Null and empty texts have no tokens and score 0. Rows are processed independently, so null and
    duplicate ids pass through. No shuffle is required.
    """
    counter = TokenCounter(vocabulary)

    def count_block(block: pa.RecordBatch) -> pa.RecordBatch:
        n_tokens, scores = counter.count(block["text"].to_pylist())
        return pa.record_batch(
            {"doc_id": block["doc_id"], "n_tokens": n_tokens, "score": scores}
        )

    rows = documents.select(F.col("doc_id").cast("long"), sanitize_text())
    return map_blocks(
        rows, count_block, "doc_id long, n_tokens long, score double", BLOCK_BYTES
    )


class TokenCounter:
    """Counts tokens for one vocabulary using a Viterbi pass without backtracking."""

    def __init__(self, vocabulary: Vocabulary):
        self._vocabulary = vocabulary
        self._scores = {
            piece.replace(WORD_START, " "): score
            for piece, score in vocabulary.scores.items()
        }
        self._unknown_score = min(self._scores.values(), default=0.0) - UNKNOWN_PENALTY
        self._splits_at_words = " " in self._scores and not any(
            re.search("[^ ] ", piece) for piece in self._scores
        )

    def count(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Return the token count and score of each text."""
        normalize = self._vocabulary.normalize
        normalized = pa.array(
            (normalize(text).replace(WORD_START, " ") for text in texts),
            pa.large_string(),
        )
        words, word_indices, offsets = split_distinct_chunks(
            normalized, self._word_starts
        )
        automaton = self._automaton(set("".join(words)))
        word_results = np.fromiter(
            (self._solve(automaton, word) for word in words), "i4, f8", len(words)
        )
        return segment_sums(word_results["f0"][word_indices], offsets), segment_sums(
            word_results["f1"][word_indices], offsets
        )

    def _word_starts(self, data: np.ndarray) -> np.ndarray:
        starts = (data == ord(" ")) & self._splits_at_words
        starts[1:] &= ~starts[:-1]
        return starts

    def _automaton(self, characters: set[str]) -> ahocorasick.Automaton:
        """Build an automaton whose matches hold (length - 1, score, token count, whether to fuse with adjacent unknowns)."""
        automaton = ahocorasick.Automaton()
        fuse_unknown = not self._vocabulary.byte_fallback
        for piece, score in self._scores.items():
            automaton.add_word(piece, (len(piece) - 1, score, 1, False))
        for character in characters - self._scores.keys():
            automaton.add_word(
                character,
                (
                    0,
                    self._unknown_score,
                    1 if fuse_unknown else len(character.encode()),
                    fuse_unknown,
                ),
            )
        automaton.make_automaton()
        return automaton

    @staticmethod
    def _solve(automaton: ahocorasick.Automaton, word: str) -> tuple[int, float]:
        best_scores = [0.0] + [-math.inf] * len(word)
        token_counts = [0] * len(best_scores)
        unknown_end = -1
        # Matches with the same end index arrive longest first, so the strict comparison keeps the longest on ties.
        for end_index, (lookback, score, n_tokens, fuse_unknown) in automaton.iter(
            word
        ):
            candidate_score = best_scores[end_index - lookback] + score
            if candidate_score > best_scores[end_index + 1]:
                best_scores[end_index + 1] = candidate_score
                if fuse_unknown:
                    n_tokens = end_index != unknown_end
                    unknown_end = end_index + 1
                token_counts[end_index + 1] = (
                    token_counts[end_index - lookback] + n_tokens
                )
        return token_counts[-1], best_scores[-1]
