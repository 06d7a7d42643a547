"""Vectorized tokenization of text batches into single-script words, and character n-gram feature hashing."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex

from jsoncells.llm.batches import to_byte_buffer, lengths_to_offsets, to_binary_array

# Recognized Unicode scripts. Letters from any other script map to OTHER_SCRIPT.
SCRIPTS = (
    "Arabic Armenian Bengali Cyrillic Devanagari Ethiopic Georgian Greek Gujarati Gurmukhi Han Hangul Hebrew Hiragana "
    "Kannada Katakana Khmer Lao Latin Malayalam Mongolian Myanmar Oriya Sinhala Tamil Telugu Thaana Thai Tibetan"
).split()
NO_LETTER, MARK, OTHER_SCRIPT = range(3)
N_SCRIPTS = OTHER_SCRIPT + 1 + len(SCRIPTS)

MAX_ORDER = 4
FEATURE_BITS = 17
# Sentinel feature id for n-grams that are invalid because they cross a word boundary.
NO_FEATURE = 2**FEATURE_BITS

# All letters are in the first four Unicode planes.
_LETTER_CODE_POINT_LIMIT = 0x40000


@dataclass(frozen=True)
class TokenizedTexts:
    """The words in a batch of texts, dictionary-encoded as indices into the distinct lowercased words."""

    numbers: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    text_offsets: np.ndarray
    distinct: pa.Array
    scripts: np.ndarray

    def features(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the hashed n-grams of the distinct words (one row per order) and the word boundary offsets."""
        data, offsets = to_byte_buffer(self.distinct)
        offsets = offsets // 4
        # Pad each word with zeros so that n-grams distinguish prefixes and suffixes from the word's interior.
        code_points = np.insert(
            data.view(np.uint32), np.append(offsets, [offsets[-1]] * (MAX_ORDER - 2)), 0
        )
        n_positions = len(code_points) - MAX_ORDER + 1
        features = np.empty((MAX_ORDER, n_positions), np.int32)
        hashes = np.ones(n_positions, np.uint32)
        is_within_word = np.ones(n_positions, bool)
        for order in range(MAX_ORDER):
            last_chars = code_points[order : order + n_positions]
            hashes = ((hashes ^ (hashes >> 15)) + last_chars) * np.uint32(0x9E3779B1)
            features[order] = np.where(
                is_within_word if order else last_chars > 0,
                hashes >> (32 - FEATURE_BITS),
                NO_FEATURE,
            )
            if order:
                is_within_word &= last_chars > 0
        return features, offsets + np.arange(len(offsets))


class Alphabet:
    """Lookup tables from code point to script and lowercase form, built from Unicode character properties."""

    def __init__(self):
        all_chars = "".join(map(chr, range(_LETTER_CODE_POINT_LIMIT)))
        char_classes = [
            r"\p{M}",
            r"\p{L}",
            *(rf"[\p{{L}}&&\p{{Script={name}}}]" for name in SCRIPTS),
        ]
        self.script = np.zeros(_LETTER_CODE_POINT_LIMIT, np.uint8)
        for script_id, char_class in enumerate(char_classes, MARK):
            for match in regex.finditer(f"(?V1){char_class}+", all_chars):
                self.script[match.start() : match.end()] = script_id
        self.lower = np.array(
            [ord(character.lower()[0]) for character in all_chars], np.uint32
        )

    def words(self, texts: pa.Array) -> TokenizedTexts:
        """Split texts into words at non-letter characters and script changes."""
        code_points = np.frombuffer(
            "\n".join(["", *texts.to_pylist(), ""]).encode("utf-32-le"), "<u4"
        )
        text_starts = lengths_to_offsets(pc.utf8_length(texts).to_numpy() + 1) + 1
        scripts = self.script.take(code_points, mode="clip")
        # Combining marks inherit the script of the preceding base character.
        mark_indices = np.flatnonzero(scripts == MARK)
        scripts[mark_indices] = scripts[
            np.maximum.accumulate(
                np.where(scripts[mark_indices - 1] == MARK, 0, mark_indices - 1)
            )
        ]
        boundaries = np.flatnonzero(scripts[1:] != scripts[:-1]) + 1
        is_word = scripts[boundaries[:-1]] != NO_LETTER
        starts = boundaries[:-1][is_word]
        lengths = np.diff(boundaries)[is_word]
        words = to_binary_array(
            self.lower[code_points[scripts != NO_LETTER]], lengths_to_offsets(lengths)
        ).dictionary_encode()
        word_ids = words.indices.to_numpy()
        word_scripts = np.zeros(len(words.dictionary), np.uint8)
        word_scripts[word_ids] = scripts[starts]
        text_offsets = np.searchsorted(starts, text_starts)
        starts -= np.repeat(text_starts[:-1], np.diff(text_offsets))
        return TokenizedTexts(
            word_ids, starts, lengths, text_offsets, words.dictionary, word_scripts
        )
