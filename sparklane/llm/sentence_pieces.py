"""SentencePiece encoding and decoding for unigram and BPE models.

Each task normalises its texts, which inserts word boundary markers, then sorts the distinct words and segments them
with `piece_lattice`. No shuffle is needed. The SentencePiece library is used to load the model and normalise text;
encoding and decoding are implemented here.
"""

from collections.abc import Iterator
from functools import cache, partial
from itertools import batched, chain, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from sparklane.llm.frames import text_or_empty, with_streamed_arrow_columns
from sparklane.llm.piece_lattice import MergeLattice, UnigramLattice, Vocabulary
from sparklane.llm.words import (
    Words,
    get_string_buffers,
    iter_row_ranges,
    iter_text_slices,
    get_vocabulary_path,
)

DEFAULT_MODEL_FILE = "piece_bpe_32k.model"
WORD_BOUNDARY_MARKER = "▁"

_WORDS_PER_BATCH = 512
_DECODE_BATCH_IDS = 1 << 19
_INVALID_BYTE_REPLACEMENTS = dict.fromkeys(
    range(0xDC80, 0xDD00), "\N{REPLACEMENT CHARACTER}"
)


def encode(
    docs: DataFrame, model_file: str | None = None, also_decode: bool = False
) -> DataFrame:
    """Add each text's piece `ids`, without BOS or EOS ids. If `also_decode` is set, also add the `decoded` text.

    Null or empty texts produce an empty list. Out-of-vocabulary characters use byte fallback if the model supports it;
    otherwise each run of them becomes one unknown id. Rows are encoded independently, so duplicate rows get the same
    ids, and empty input returns no rows. There is no limit on text or word length. Output columns overwrite input
    columns of the same name.
    """
    encode_fn = partial(
        _encode_batch,
        model_file or get_vocabulary_path(DEFAULT_MODEL_FILE),
        also_decode,
    )
    return with_streamed_arrow_columns(
        docs,
        encode_fn,
        text_or_empty(),
        ids="array<int>",
        **({"decoded": "string"} if also_decode else {}),
    )


def decode(df: DataFrame, model_file: str | None = None) -> DataFrame:
    """Decode each list of piece `ids` back to its normalised text and add it as `decoded`.

    Null or empty lists decode to an empty string. Control ids produce no text, null or out-of-range ids are treated
    as the unknown id, and each invalid UTF-8 byte is replaced with U+FFFD.
    """
    id_lists = F.coalesce(F.col("ids").cast("array<long>"), F.array())
    return with_streamed_arrow_columns(
        df,
        partial(_decode_batch, model_file or get_vocabulary_path(DEFAULT_MODEL_FILE)),
        id_lists,
        decoded="string",
    )


class SentencePieceModel:
    """A model whose pieces don't cross word boundaries. User-defined symbols are treated as regular pieces."""

    def __init__(self, path: str):
        self._library = processor = SentencePieceProcessor(model_file=path)
        self._pieces = pieces = [
            processor.id_to_piece(piece_id)
            for piece_id in range(processor.vocab_size())
        ]
        byte_ids = [
            piece_id for piece_id in range(len(pieces)) if processor.is_byte(piece_id)
        ]
        special_checks = (
            processor.is_byte,
            processor.is_control,
            processor.is_unknown,
            processor.is_unused,
        )
        ids = {
            piece: i
            for i, piece in enumerate(pieces)
            if not any(is_special(i) for is_special in special_checks)
        }
        if any(
            WORD_BOUNDARY_MARKER in piece.lstrip(WORD_BOUNDARY_MARKER) for piece in ids
        ):
            raise ValueError(f"{path} has pieces that reach across words")
        scores = {
            piece: processor.get_score(piece_id) for piece, piece_id in ids.items()
        }
        self._vocabulary = Vocabulary(ids, scores, processor.unk_id(), byte_ids)
        self._lattice = (UnigramLattice if _is_unigram(processor) else MergeLattice)(
            self._vocabulary
        )
        self._marks_first_word = processor.normalize("a").startswith(
            WORD_BOUNDARY_MARKER
        )
        self._spellings = pa.array(
            map(self._spelling, range(len(pieces))), pa.large_binary()
        )
        self._can_cut = np.tile(np.arange(256) & 0xC0 != 0x80, 256)
        self._can_cut[
            [
                first << 8 | second
                for piece in ids
                for first, second in pairwise(piece.encode())
            ]
        ] = False

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text as a list of piece ids."""
        normalised = pa.array(
            (self._library.normalize(text.as_py()) for text in texts),
            pa.string(),
            size=len(texts),
        )
        words = Words.of(normalised, self._word_starts)
        order = pc.sort_indices(words.distinct).to_numpy()
        segmented = self._lattice.segment_sorted(words.distinct.take(order).to_pylist())
        chunks = (
            pa.array(batch, pa.list_(pa.int32()))
            for batch in chain([()], batched(segmented, _WORDS_PER_BATCH))
        )
        return self._fuse_unknown(
            words.per_text(pa.concat_arrays(list(chunks)).take(order.argsort()))
        )

    def decode(self, id_lists: pa.ListArray) -> pa.Array:
        """Decode each list of piece ids to text."""
        offsets = id_lists.offsets.to_numpy()
        chunks = (
            self._decode_slice(id_lists[start:end])
            for start, end in iter_row_ranges(offsets, _DECODE_BATCH_IDS)
        )
        return pa.concat_arrays([pa.array([], pa.string()), *chunks])

    def _word_starts(self, content: np.ndarray, text_starts: np.ndarray) -> np.ndarray:
        """Return offsets that start a run of boundary markers or that no piece can span, e.g. before punctuation."""
        first, second, third = WORD_BOUNDARY_MARKER.encode()
        marker_offsets = np.flatnonzero(
            (content[:-2] == first) & (content[1:-1] == second) & (content[2:] == third)
        )
        run_starts = marker_offsets[
            np.diff(marker_offsets, prepend=marker_offsets[:1])
            != len(WORD_BOUNDARY_MARKER.encode())
        ]
        byte_pairs = content[:-1].astype(np.uint16) << 8 | content[1:]
        return np.append(run_starts, 1 + np.flatnonzero(self._can_cut[byte_pairs]))

    def _decode_slice(self, id_lists: pa.ListArray) -> pa.Array:
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        ids = np.where(
            (ids >= 0) & (ids < len(self._pieces)), ids, self._vocabulary.unknown_id
        )
        piece_bytes, byte_offsets = get_string_buffers(self._spellings.take(ids))
        texts = []
        for start, end in pairwise(
            id_lists.offsets.to_numpy() - id_lists.offsets[0].as_py()
        ):
            content = piece_bytes[
                byte_offsets[start]
                + self._opens_with_mark(ids[start:end]) : byte_offsets[end]
            ].tobytes()
            try:
                texts.append(content.decode())
            except UnicodeDecodeError:
                texts.append(
                    content.decode(errors="surrogateescape").translate(
                        _INVALID_BYTE_REPLACEMENTS
                    )
                )
        return pa.array(texts, pa.string())

    def _opens_with_mark(self, ids: np.ndarray) -> bool:
        """Return whether the text starts with the dummy prefix space added by normalisation."""
        non_control_pieces = (
            self._pieces[piece_id]
            for piece_id in map(int, ids)
            if not self._library.is_control(piece_id)
        )
        return self._marks_first_word and next(non_control_pieces, "").startswith(
            WORD_BOUNDARY_MARKER
        )

    def _spelling(self, piece_id: int) -> bytes:
        if self._library.is_byte(piece_id):
            return bytes([int(self._pieces[piece_id].strip("<>"), 16)])
        if self._library.is_control(piece_id) or self._library.is_unknown(piece_id):
            return self._library.decode([piece_id]).encode()
        return self._pieces[piece_id].replace(WORD_BOUNDARY_MARKER, " ").encode()

    def _fuse_unknown(self, id_lists: pa.ListArray) -> pa.ListArray:
        if self._vocabulary.byte_ids:
            return id_lists
        ids = id_lists.values.to_numpy()
        offsets = id_lists.offsets.to_numpy()
        is_unknown = ids == self._vocabulary.unknown_id
        repeat_indices = np.setdiff1d(
            np.flatnonzero(is_unknown[1:] & is_unknown[:-1]) + 1, offsets
        )
        new_offsets = (offsets - np.searchsorted(repeat_indices, offsets)).astype(
            np.int32
        )
        return pa.ListArray.from_arrays(new_offsets, np.delete(ids, repeat_indices))


@cache
def load(path: str) -> SentencePieceModel:
    """Load the model at `path`, caching it so each worker reads the file only once."""
    return SentencePieceModel(path)


def _is_unigram(processor: SentencePieceProcessor) -> bool:
    """Detect a unigram model by its support for n-best encoding, since the library doesn't expose the model type."""
    try:
        return bool(processor.nbest_encode_as_ids("a", nbest_size=2))
    except RuntimeError:
        return False


def _encode_batch(
    path: str, also_decode: bool, texts: pa.Array
) -> Iterator[list[pa.Array]]:
    for text_slice in iter_text_slices(texts):
        ids = load(path).encode(text_slice)
        yield [ids, load(path).decode(ids)] if also_decode else [ids]


def _decode_batch(path: str, id_lists: pa.ListArray) -> Iterator[list[pa.Array]]:
    yield [load(path).decode(id_lists)]
