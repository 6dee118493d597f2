"""Tests for the corpus pipeline using injected test cases. All toxic phrases and credentials are synthetic."""

import struct
from collections import Counter, defaultdict

import pytest

import corpus_pipeline
from sparklane.storage.workspace import stage
from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)
from tests.llm.test_token_counts import REFERENCE_TOKENIZER
from tests.support.compare import collect_sorted_rows
from tests.support.tables import make_dataframe

FOOTER = generate_text(70, -1)
CLEAN_DOCS = {100 + n: generate_text(80, 100 + n) for n in range(90)}
TOXIC_DOCS = {200 + n: generate_text(80, 200 + n) + " you blockhead" for n in range(30)}
LONG_TEXT = generate_text(4000, 300)
INJECTED_DOCS = {
    300: LONG_TEXT,
    301: LONG_TEXT,
    302: LONG_TEXT + " almost",
    303: f"{generate_text(60, 303)} password=madeUp12345 end",
    304: f"{generate_text(10, 304)}\n{FOOTER}",
    **{305 + n: f"{generate_text(90, 305 + n)}\n{FOOTER}" for n in range(4)},
}


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("corpus")
    labels = [(doc_id, int(doc_id in TOXIC_DOCS)) for doc_id in CLEAN_DOCS | TOXIC_DOCS]
    make_dataframe(spark, labels, "doc_id bigint, toxic int").write.parquet(
        f"{folder}/labels.parquet"
    )
    documents(
        spark, (CLEAN_DOCS | TOXIC_DOCS | INJECTED_DOCS).items(), "shop"
    ).write.parquet(f"{folder}/documents.parquet")
    return str(folder)


def test_packed_tokens_decode_to_cleaned_documents(
    spark, data_dir, tmp_path, monkeypatch
):
    packed_df = corpus_pipeline.run(spark, data_dir)
    tokens_by_doc = defaultdict(list)
    for doc_id, _, token_bytes in collect_sorted_rows(
        packed_df, "doc_id", "piece", "ids"
    ):
        tokens_by_doc[doc_id] += struct.unpack(
            f"<{len(token_bytes) // 4}I", token_bytes
        )
    expected = CLEAN_DOCS | {
        300: LONG_TEXT,
        303: f"{generate_text(60, 303)} password=[SECRET] end",
    }
    expected |= {305 + n: generate_text(90, 305 + n) for n in range(4)}
    assert {
        doc_id: REFERENCE_TOKENIZER.decode(tokens[:-1])
        for doc_id, tokens in tokens_by_doc.items()
    } == expected

    monkeypatch.setattr(corpus_pipeline, "run", lambda *_: packed_df)
    corpus_pipeline.main([data_dir, str(tmp_path)])
    output_bytes = b"".join(
        ids
        for (ids,) in collect_sorted_rows(
            spark.read.parquet(f"{tmp_path}/sequences"), "ids"
        )
    )
    assert Counter(struct.unpack(f"<{len(output_bytes) // 4}I", output_bytes)) == sum(
        map(Counter, tokens_by_doc.values()), Counter()
    )


@pytest.mark.parametrize(
    "rows, kept", [(make_edge_case_rows() * 2, [(None,), (4,), (15,)]), ([], [])]
)
def test_stages_preserve_schema_for_edge_case_and_empty_input(
    spark, data_dir, rows, kept
):
    docs_df = input_df = with_conflicting_columns(documents(spark, rows))
    for _, transform in corpus_pipeline.STAGES[:-1]:
        assert (
            transform(spark, input_df, data_dir)
            .filter("NOT (row = 'mine' AND score = 'mine')")
            .count()
            == 0
        )
        docs_df = stage(transform(spark, docs_df, data_dir))
        assert docs_df.dtypes == input_df.dtypes
    assert (
        collect_sorted_rows(docs_df.filter("n_chars = length(text)"), "doc_id") == kept
    )
    assert (
        collect_sorted_rows(
            corpus_pipeline.pack_sequences(spark, docs_df, data_dir).filter(
                "piece = 0"
            ),
            "doc_id",
        )
        == kept
    )
