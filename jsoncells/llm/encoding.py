"""Text encoding from a ``tokenizers`` file, using the fastest backend that produces identical token ids."""

import json
import os
from collections.abc import Callable
from functools import cache
from pathlib import Path

import numpy as np
import tiktoken
from tokenizers import Tokenizer

# Pre-tokenization pattern that byte-level BPE applies before merging bytes.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# tiktoken can overflow its stack or become very slow on long runs of whitespace or of text without spaces.
_LONG_RUN_CHARS = 4096


def get_tokenizer_path(name: str) -> str:
    """Return the path of a file in the directory set by the TOKENIZER_DIR environment variable."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


class Encoder:
    """Produces the same ids as ``Tokenizer.from_file(path).encode(text, add_special_tokens=False)``, untruncated.

    The file is read on the driver and serialized with the tasks. Plain byte-level BPE uses tiktoken,
    which is five times as fast. All other tokenizers, and texts with long runs, fall back to ``tokenizers``.
    """

    def __init__(self, path: str):
        self._definition = Path(path).read_text(encoding="utf-8")
        config = json.loads(self._definition)
        self._added = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        self._ranks = self._byte_ranks(config) if _is_plain_byte_level(config) else None

    def start(self) -> Callable[[str], np.ndarray]:
        """Create a function that encodes a text to token ids. Call this once per task."""
        get_fallback_tokenizer = cache(self._tokenizer)
        tiktoken_encoding = self._ranks and tiktoken.Encoding(
            "ranks",
            pat_str=SPLIT_PATTERN,
            mergeable_ranks=self._ranks,
            special_tokens=self._added,
        )

        def encode(text: str) -> np.ndarray:
            if tiktoken_encoding and not _has_long_run(text):
                return tiktoken_encoding.encode_to_numpy(
                    text, allowed_special="all", disallowed_special=()
                )
            return np.array(
                get_fallback_tokenizer().encode(text, add_special_tokens=False).ids,
                np.uint32,
            )

        return encode

    def _tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    def _byte_ranks(self, config: dict) -> dict[bytes, int] | None:
        """Map each token's bytes to its id, or return None if merging by id could differ from the listed merges.

        The two are equivalent when the ids follow the merge order and every token encodes to itself.
        """
        vocab = {
            token: token_id
            for token, token_id in config["model"]["vocab"].items()
            if token not in self._added
        }
        merge_ids = [
            vocab["".join(merge).replace(" ", "")]
            for merge in config["model"]["merges"]
        ]
        char_to_byte = _build_byte_alphabet()
        model = self._tokenizer().model
        if (
            merge_ids != sorted(set(merge_ids))
            or char_to_byte.keys() - vocab
            or any(len(model.tokenize(t)) != 1 for t in vocab)
        ):
            return None
        return {
            bytes(map(char_to_byte.get, token)): token_id
            for token, token_id in vocab.items()
        }


def _is_plain_byte_level(config: dict) -> bool:
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    unsupported_options = [
        config["normalizer"],
        pre_tokenizer.get("add_prefix_space"),
        *(
            model.get(option)
            for option in ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
        ),
        *(
            token[option]
            for token in config["added_tokens"]
            for option in ("single_word", "lstrip", "rstrip")
        ),
        len(config["added_tokens"]) > 1,
    ]
    is_byte_level = pre_tokenizer.get("type") == "ByteLevel" and pre_tokenizer.get(
        "use_regex", True
    )
    return model.get("type") == "BPE" and is_byte_level and not any(unsupported_options)


def _build_byte_alphabet() -> dict[str, int]:
    """Map vocabulary characters to bytes. Printable bytes represent themselves; the rest start at U+0100."""
    printable = [
        byte for byte in range(256) if chr(byte).isprintable() and chr(byte) != " "
    ]
    non_printable = sorted(set(range(256)) - set(printable))
    return {chr(byte): byte for byte in printable} | {
        chr(256 + i): byte for i, byte in enumerate(non_printable)
    }


def _has_long_run(text: str) -> bool:
    windows = (
        text[end - _LONG_RUN_CHARS : end]
        for end in range(_LONG_RUN_CHARS, len(text), _LONG_RUN_CHARS)
    )
    return any(" " not in window or window.isspace() for window in windows)
