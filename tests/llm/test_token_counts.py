"""Test token counts and IDs against the tokenizers library."""

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from sparklane.llm import byte_pairs, queries
from sparklane.llm.token_counts import count_tokens
from sparklane.llm.words import Words
from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    read_sample_table,
    get_tokenizer_file,
    with_conflicting_columns,
)
from tests.support.compare import assert_rows, collect_sorted_rows

TOKENIZER_PATH = get_tokenizer_file(byte_pairs.DEFAULT_TOKENIZER_FILE)
REFERENCE_TOKENIZER = Tokenizer.from_file(TOKENIZER_PATH)
FRAGMENTS = [
    *"ab1!' \n\t é中🙂",
    "s",
    "re",
    "ll",
    "  ",
    "<|endoftext|>",
    "<|endof",
    "text|>",
]


def encode_with_reference(text):
    return REFERENCE_TOKENIZER.encode(text or "", add_special_tokens=False).ids


def assert_matches_reference(texts):
    tokenizer = byte_pairs.load(TOKENIZER_PATH)
    words = Words.of(pa.array(texts), tokenizer.pre_token_starts)
    pre_tokens = words.distinct.take(words.codes).to_pylist()
    for text, start, end in zip(texts, words.bounds, words.bounds[1:]):
        assert tokenizer.ids(text).tolist() == encode_with_reference(text)
        assert sum(map(tokenizer.piece_count, pre_tokens[start:end])) == len(
            encode_with_reference(text)
        )
        if "<|endoftext|>" not in text:
            spans = (
                span
                for _, span in REFERENCE_TOKENIZER.pre_tokenizer.pre_tokenize_str(text)
            )
            assert pre_tokens[start:end] == [text[slice(*span)] for span in spans]


@settings(max_examples=500, deadline=None, database=None)
@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS)).map("".join), min_size=1, max_size=4)
)
def test_pre_tokens_and_ids_match_reference_for_edge_case_text(texts):
    assert_matches_reference(texts)


@settings(deadline=None, database=None)
@given(st.lists(st.text(), min_size=1, max_size=4))
def test_pre_tokens_and_ids_match_reference_for_arbitrary_text(texts):
    assert_matches_reference(texts)


@pytest.mark.parametrize("common_pre_tokens", [0, 50])
def test_edge_case_counts_are_independent_of_broadcast_size(
    spark, no_broadcast, common_pre_tokens
):
    counts_df = count_tokens(
        with_conflicting_columns(documents(spark, make_edge_case_rows())),
        common_pre_tokens=common_pre_tokens,
    )
    expected = [
        (doc_id, len(encode_with_reference(text)), "mine")
        for doc_id, text in make_edge_case_rows()
    ]
    assert_rows(counts_df.select("doc_id", "n_tokens", "row_key"), expected)


def test_empty_input(spark):
    assert count_tokens(documents(spark, [])).count() == 0


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        byte_pairs.load(get_tokenizer_file("word_bpe_49k.json"))


def test_query_matches_reference(spark, sample_dir):
    rows = collect_sorted_rows(
        read_sample_table(spark, sample_dir, "documents"), "doc_id", "text"
    )
    expected_sizes = [
        (doc_id, len((text or "").encode()), len(encode_with_reference(text)))
        for doc_id, text in rows
    ]
    assert_rows(
        queries.token_counts(spark, sample_dir),
        [(*row, row[2] > 1024) for row in expected_sizes],
    )
