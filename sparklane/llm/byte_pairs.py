"""Byte-level BPE tokenizers in the `tokenizers` library's JSON format.

Output matches that of `tokenizers`. Special tokens are not added, but are recognised when they appear in the text.
The library only processes 1-2 MB/s, so it is used only where there is no faster alternative.
"""

import json
import re
from functools import cache, cached_property
from itertools import pairwise
from pathlib import Path

import numpy as np
import tiktoken
from tokenizers import Tokenizer

DEFAULT_TOKENIZER_FILE = "byte_bpe_50k.json"

# The byte-level pre-tokenization pattern. BPE merges are applied within each pre-token.
CONTRACTIONS = ("'s", "'t", "'re", "'ve", "'m", "'ll", "'d")
PRE_TOKEN_PATTERN = (
    "|".join(CONTRACTIONS) + r"| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)

# One sample character for each class in `PRE_TOKEN_PATTERN`: letter, number, whitespace and other.
_CHAR_CLASS_SAMPLES = "a0\t!"
_WHITESPACE_CLASS = _CHAR_CLASS_SAMPLES.index("\t")
_UNKNOWN_CLASS = len(_CHAR_CLASS_SAMPLES)
_CONTRACTION_PATTERN = re.compile("|".join(CONTRACTIONS))

# tiktoken's regex engine overflows its stack on longer runs of whitespace.
_FAST_ENCODER_MAX_CHARS = 500_000


class ByteBpeTokenizer:
    """A tokenizer loaded from a file. Raises ValueError if it is not plain byte-level BPE."""

    def __init__(self, path: str):
        self._path = path
        self._library = Tokenizer.from_file(path)
        self._library.no_truncation()
        self._library.no_padding()
        added_tokens = self._library.get_added_tokens_decoder()
        config = (
            json.loads(self._library.pre_tokenizer.__getstate__())
            if self._library.pre_tokenizer
            else {}
        )
        is_plain_byte_level = (
            config.get("type") == "ByteLevel"
            and config["use_regex"]
            and not config["add_prefix_space"]
        )
        has_boundary_options = any(
            token.lstrip or token.rstrip or token.single_word
            for token in added_tokens.values()
        )
        if (
            self._library.normalizer is not None
            or not is_plain_byte_level
            or has_boundary_options
        ):
            raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")
        self._specials = {
            token.content: token_id for token_id, token in added_tokens.items()
        }
        self._special = re.compile(
            "|".join(map(re.escape, sorted(self._specials, key=len, reverse=True)))
            or "(?!)"
        )
        self._class_of = np.full(0x110000, _UNKNOWN_CLASS, np.uint8)

    def ids(self, text: str) -> np.ndarray:
        """Encode the text as an array of uint32 token ids."""
        if self._fast_encoder and len(text) <= _FAST_ENCODER_MAX_CHARS:
            return self._fast_encoder.encode_to_numpy(
                text, allowed_special="all", disallowed_special=()
            )
        return np.array(
            self._library.encode_batch_fast([text], add_special_tokens=False)[0].ids,
            np.uint32,
        )

    def piece_count(self, pre_token: str) -> int:
        """Return the number of tokens that a pre-token encodes to."""
        if pre_token in self._specials:
            return 1
        return len(
            self._library.model.tokenize(
                pre_token.encode().decode("latin-1").translate(_bytes_to_unicode())
            )
        )

    def pre_token_starts(
        self, utf8_bytes: np.ndarray, text_offsets: np.ndarray
    ) -> np.ndarray:
        """Return the byte offsets of pre-tokens in concatenated UTF-8 texts. Vectorised form of `PRE_TOKEN_PATTERN`."""
        text = utf8_bytes.tobytes().decode()
        byte_offsets = np.flatnonzero(utf8_bytes & 0xC0 != 0x80)
        code_points = np.frombuffer(text.encode("utf-32-le"), np.uint32)
        classes = self._classes(code_points)
        text_char_offsets = np.searchsorted(byte_offsets, text_offsets).tolist()
        special_spans = [
            match.span()
            for span in pairwise(text_char_offsets)
            for match in self._special.finditer(text, *span)
        ]
        is_boundary = np.zeros(len(code_points) + 1, bool)
        is_boundary[text_char_offsets] = is_boundary[np.array(special_spans, int)] = (
            True
        )

        # A pre-token starts at each class change, except after a space, and at the last character of a whitespace run.
        is_start = is_boundary.copy()
        is_whitespace = classes == _WHITESPACE_CLASS
        is_start[1:-1] |= (classes[1:] != classes[:-1]) & (code_points[:-1] != ord(" "))
        is_start[:-2] |= is_whitespace[:-1] & ~is_whitespace[1:] & ~is_boundary[1:-1]
        for start, end in (
            match.span() for match in _CONTRACTION_PATTERN.finditer(text)
        ):
            if is_start[start] and not is_boundary[start + 1 : end].any():
                is_start[start + 1], is_start[end] = False, True
        for start, end in special_spans:
            is_start[start + 1 : end] = False
        return byte_offsets[is_start[:-1]]

    def _classes(self, code_points: np.ndarray) -> np.ndarray:
        """Look up character classes. Cache misses defer to `tokenizers`, as Unicode versions disagree on letters."""
        classes = self._class_of.take(code_points)
        uncached_indices = np.flatnonzero(classes == _UNKNOWN_CLASS)
        for code_point in np.unique(code_points[uncached_indices]).tolist():
            pre_token_counts = [
                len(
                    self._library.pre_tokenizer.pre_tokenize_str(
                        sample + chr(code_point)
                    )
                )
                for sample in _CHAR_CLASS_SAMPLES
            ]
            self._class_of[code_point] = pre_token_counts.index(1)
        classes[uncached_indices] = self._class_of.take(code_points[uncached_indices])
        return classes

    @cached_property
    def _fast_encoder(self) -> tiktoken.Encoding | None:
        """An equivalent tiktoken encoder, or None if the merges are not in token id order, which tiktoken assumes."""
        model = json.loads(Path(self._path).read_bytes())["model"]
        merges = (
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        )
        merged_ids = [model["vocab"][left + right] for left, right in merges]
        if merged_ids != sorted(set(merged_ids)):
            return None
        byte_decoder = {symbol: byte for byte, symbol in _bytes_to_unicode().items()}
        regular_tokens = (
            (token, rank)
            for token, rank in model["vocab"].items()
            if token not in self._specials
        )
        ranks = {
            token.translate(byte_decoder).encode("latin-1"): rank
            for token, rank in regular_tokens
        }
        return tiktoken.Encoding(
            self._path,
            pat_str=PRE_TOKEN_PATTERN,
            mergeable_ranks=ranks,
            special_tokens=self._specials,
        )


@cache
def load(path: str) -> ByteBpeTokenizer:
    """Load the tokenizer at `path`. Cached so that each worker loads it only once."""
    return ByteBpeTokenizer(path)


@cache
def _bytes_to_unicode() -> dict[int, int]:
    """Map each byte to its vocabulary code point. Visible characters map to themselves, the rest to 256 and up."""
    remapped_bytes = [
        byte for byte in range(256) if not chr(byte).isprintable() or chr(byte) == " "
    ]
    return {byte: byte for byte in range(256)} | {
        byte: 256 + index for index, byte in enumerate(remapped_bytes)
    }
