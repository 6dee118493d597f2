"""Test SentencePiece encoding and decoding against the sentencepiece library and brute-force segmentation."""

from pathlib import Path

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from sparklane.llm import queries, sentence_pieces
from sparklane.llm.piece_lattice import UnigramLattice, Vocabulary
from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    generate_text,
    read_sample_table,
    get_tokenizer_file,
    with_conflicting_columns,
)
from tests.support.compare import assert_rows, collect_sorted_rows
from tests.support.tables import make_dataframe

TOKENIZER_PATH = get_tokenizer_file(sentence_pieces.DEFAULT_MODEL_FILE)
REFERENCE_TOKENIZER = SentencePieceProcessor(model_file=TOKENIZER_PATH)

# Synthetic test vocabulary.
SCORES = {
    "a": -3.0,
    "b": -3.5,
    "c": -4.0,
    "ab": -4.25,
    "bc": -4.125,
    "abc": -9.5,
    "ca": -6.0,
    "aaa": -5.0625,
}
TINY_VOCABULARY = Vocabulary(
    {piece: piece_id for piece_id, piece in enumerate(SCORES)}, SCORES, unknown_id=99
)


def best_score(word):
    return max(
        (SCORES[p] + best_score(word[len(p) :]) for p in SCORES if word.startswith(p)),
        default=0,
    )


@settings(deadline=None, database=None)
@given(st.lists(st.text("abc", max_size=9), max_size=12))
def test_viterbi_finds_best_segmentation_with_shared_prefixes(words):
    for word, ids in zip(
        sorted(words),
        UnigramLattice(TINY_VOCABULARY).segment_sorted(sorted(words)),
        strict=True,
    ):
        pieces = [list(SCORES)[piece_id] for piece_id in ids]
        assert "".join(pieces) == word and sum(map(SCORES.get, pieces)) == best_score(
            word
        )


def test_each_trie_node_is_scored_once():
    class CountingLattice(UnigramLattice):
        steps = 0

        def _best_step(self, forward, edges):
            self.steps += 1
            return super()._best_step(forward, edges)

    words = ["ab", "abca", "abcab", "abcc", "b"]
    lattice = CountingLattice(TINY_VOCABULARY)
    list(lattice.segment_sorted(words))
    assert lattice.steps == len(
        {word[:end] for word in words for end in range(1, len(word) + 1)}
    )


@settings(max_examples=300, deadline=None, database=None)
@given(st.lists(st.text() | st.text("the in.  \n▁1é=-"), max_size=4))
def test_encode_matches_reference_for_arbitrary_text(texts):
    ids = sentence_pieces.load(TOKENIZER_PATH).encode(pa.array(texts, pa.string()))
    assert ids.to_pylist() == [REFERENCE_TOKENIZER.encode(text) for text in texts]


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.integers(3, 300) | st.integers(3, 31999) | st.just(0)), max_size=4
    )
)
def test_decode_matches_reference_for_arbitrary_ids(id_lists):
    ids_with_bos_eos = [[1, *ids, 2] for ids in id_lists]
    texts = sentence_pieces.load(TOKENIZER_PATH).decode(
        pa.array(ids_with_bos_eos, pa.list_(pa.int64()))
    )
    assert texts.to_pylist() == [
        REFERENCE_TOKENIZER.decode(ids) for ids in ids_with_bos_eos
    ]


def test_unigram_model_segments_by_score(tmp_path):
    # Reuse the vocabulary, appending a protobuf field that overrides the model type.
    path = tmp_path / "unigram.model"
    path.write_bytes(Path(TOKENIZER_PATH).read_bytes() + b"\x12\x02\x18\x01")
    texts = [generate_text(8, seed) + " 中🙂" for seed in range(50)]
    ids = sentence_pieces.load(str(path)).encode(pa.array(texts)).to_pylist()
    assert (
        ids
        == SentencePieceProcessor(model_file=str(path)).encode(texts)
        != REFERENCE_TOKENIZER.encode(texts)
    )


def test_edge_case_rows(spark):
    decoded_df = sentence_pieces.decode(
        sentence_pieces.encode(
            with_conflicting_columns(documents(spark, make_edge_case_rows()))
        )
    )
    expected_ids = [
        (doc_id, REFERENCE_TOKENIZER.encode(text or ""))
        for doc_id, text in make_edge_case_rows()
    ]
    assert_rows(
        decoded_df.select("doc_id", "ids", "decoded"),
        [(*row, REFERENCE_TOKENIZER.decode(row[1]) or "") for row in expected_ids],
    )


def test_null_and_out_of_vocabulary_ids(spark):
    decoded_df = sentence_pieces.decode(
        make_dataframe(
            spark, [(0, None), (1, [None, -1, 10**10])], "n int, ids array<bigint>"
        )
    )
    assert_rows(
        decoded_df.drop("ids"), [(0, ""), (1, REFERENCE_TOKENIZER.decode([0, 0, 0]))]
    )


def test_empty_input(spark):
    assert (
        sentence_pieces.decode(sentence_pieces.encode(documents(spark, []))).collect()
        == []
    )


def test_query_matches_reference(spark, sample_dir):
    rows = [
        (n, text or "")
        for n, text in collect_sorted_rows(
            read_sample_table(spark, sample_dir, "documents"), "doc_id", "text"
        )
    ]
    expected = [
        (doc_id, ids := REFERENCE_TOKENIZER.encode(text), len(ids), text, True)
        for doc_id, text in rows
    ]
    assert_rows(queries.piece_round_trip(spark, sample_dir), expected)
