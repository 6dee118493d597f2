"""Split batches of texts into dictionary-encoded words, so expensive work runs once per distinct word."""

import os
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

SLICE_BYTES = 4 << 20

# Takes the concatenated UTF-8 bytes of a batch and each text's offset, and returns the start offset of each word.
WordStarts = Callable[[np.ndarray, np.ndarray], np.ndarray]


def get_vocabulary_path(name: str) -> str:
    """Return the path of a tokenizer file under TOKENIZER_DIR. The file must exist at the same path on executors."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


class Words(NamedTuple):
    """Texts as dictionary-encoded words: text `i` is `distinct[codes[bounds[i]:bounds[i + 1]]]`, concatenated."""

    distinct: pa.Array
    codes: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, find_word_starts: WordStarts) -> "Words":
        """Split the texts into words without copying them, then dictionary-encode the words."""
        data_buffer, offsets = get_string_buffers(texts)
        content = data_buffer[offsets[0] : offsets[-1]]
        text_starts = offsets - offsets[0]
        is_boundary = np.zeros(len(content) + 1, bool)
        is_boundary[text_starts] = is_boundary[
            find_word_starts(content, text_starts)
        ] = True
        boundaries = np.flatnonzero(is_boundary)
        words = pa.LargeStringArray.from_buffers(
            len(boundaries) - 1, pa.py_buffer(boundaries), pa.py_buffer(content)
        )
        encoded = words.dictionary_encode()
        return cls(
            encoded.dictionary.cast(pa.string()),
            encoded.indices.to_numpy(),
            np.searchsorted(boundaries, text_starts),
        )

    @property
    def text_count(self) -> int:
        """The number of texts in the batch."""
        return len(self.bounds) - 1

    def per_text(self, per_word: pa.ListArray) -> pa.ListArray:
        """Given one list per distinct word, concatenate them in word order into one list per text."""
        per_occurrence = per_word.take(self.codes)
        return pa.ListArray.from_arrays(
            per_occurrence.offsets.take(self.bounds), per_occurrence.values
        )

    def frequencies(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return per-text word frequencies as parallel arrays of text index, word code and count."""
        text_indices = np.repeat(np.arange(self.text_count), np.diff(self.bounds))
        packed_keys, counts = np.unique(
            text_indices << 32 | self.codes, return_counts=True
        )
        return packed_keys >> 32, packed_keys & 0xFFFFFFFF, counts


def iter_row_ranges(offsets: np.ndarray, max_size: int) -> Iterator[tuple[int, int]]:
    """Yield (start, end) row ranges whose `offsets` span at most `max_size`. An oversized row gets its own range."""
    offsets = offsets.astype(np.int64, copy=False)
    start = 0
    while start < len(offsets) - 1:
        end = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_size, "right")) - 1,
        )
        yield start, end
        start = end


def get_string_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a string array's data buffer and offsets: the start of each string, then the end of the last."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data_buffer = texts.buffers()
    offsets_slice = slice(texts.offset, texts.offset + len(texts) + 1)
    return (
        np.frombuffer(data_buffer or b"", np.uint8),
        np.frombuffer(offsets, np.int64)[offsets_slice],
    )


def iter_text_slices(
    texts: pa.Array, slice_bytes: int = SLICE_BYTES
) -> Iterator[pa.Array]:
    """Yield consecutive slices of about `slice_bytes` each, without splitting any text."""
    return (
        texts[start:end]
        for start, end in iter_row_ranges(get_string_buffers(texts)[1], slice_bytes)
    )
