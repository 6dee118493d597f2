"""Queries that run each operator on a full table, replacing large outputs with digests.

Every query takes a SparkSession and the directory containing the Parquet tables `documents`, `labels`, `pages` and
`embeddings`.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sparklane.llm import (
    credentials,
    packing,
    quality,
    sentence_pieces,
    simhash,
    top_k,
    toxicity,
)
from sparklane.llm.extraction import main_text
from sparklane.llm.frames import text_or_empty
from sparklane.llm.token_counts import count_tokens
from sparklane.llm.warc import archive, index
from sparklane.storage.workspace import make_scratch_path

VECTOR_SCALE = 256
QUERY_STRIDE = 50
NUM_NEIGHBOURS = 5


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table using its stored schema."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document piece's position in the training sequences and the CRC-32 of its token ids."""
    pieces_df = packing.tokenize_and_split(read_table(spark, data_dir, "documents"))
    return packing.pack_pieces(
        pieces_df.withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics, filter result and boilerplate removal counts."""
    evaluated_df = quality.apply_rules(read_table(spark, data_dir, "documents"))
    removal_columns = [
        F.size("removed_lines").alias("n_removed_lines"),
        "n_removed_words",
        "depleted",
    ]
    return evaluated_df.select(
        "doc_id", *quality.METRIC_COLUMNS, "base_failed", "kept", *removal_columns
    )


def piece_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SentencePiece ids, the decoded text, and whether it matches the original."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    encoded_df = sentence_pieces.encode(docs, also_decode=True)
    round_trip = (F.col("decoded") == text_or_empty()).alias("round_trip")
    return encoded_df.select(
        "doc_id",
        "ids",
        F.size("ids").cast("long").alias("n_tokens"),
        "decoded",
        round_trip,
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secret count per strong rule, a digest of those matches, and all reported spans."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda secret: secret["kind"].isin(*kinds))

    def format_spans(secrets: Column) -> Column:
        return F.array_join(
            F.transform(
                secrets, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
            ),
            ",",
        )

    strong_kinds = [rule.name for rule in credentials.STRONG_RULES]
    return credentials.find_secrets(
        read_table(spark, data_dir, "documents"), whole_assignments=True
    ).select(
        "doc_id",
        *(
            F.size(filter_by_kind(name)).cast("long").alias(f"n_{name}")
            for name in strong_kinds
        ),
        F.sha2(format_spans(filter_by_kind(*strong_kinds)), 256).alias("base_sha256"),
        format_spans(F.col("secrets")).alias("spans"),
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five nearest neighbours of every fiftieth vector, by inner product after quantisation."""
    embeddings_df = read_table(spark, data_dir, "embeddings")
    vectors_df = embeddings_df.select(
        "vec_id", top_k.quantise("embedding", VECTOR_SCALE).alias("vector")
    )
    return top_k.search(
        vectors_df.filter(F.col("vec_id") % QUERY_STRIDE == 0),
        vectors_df,
        NUM_NEIGHBOURS,
    )


def duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint in hex and the smallest id in its near-duplicate component."""
    components_df = simhash.find_near_duplicates(
        read_table(spark, data_dir, "documents")
    )
    return components_df.select(
        "doc_id",
        F.format_string("%016x", "fingerprint").alias("fingerprint"),
        "component_id",
    )


def main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main text using a model trained on a sample of the pages."""
    pages = read_table(spark, data_dir, "pages")
    extracted_df = main_text.extract_main_text(pages, main_text.train(pages))
    return extracted_df.select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars")
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity using a model trained without the labels of `held_out` documents."""
    docs = read_table(spark, data_dir, "documents")
    model = toxicity.train(
        docs, read_table(spark, data_dir, "labels").filter(~toxicity.is_held_out())
    )
    return toxicity.score(docs, model).select(
        "doc_id", toxicity.is_held_out().alias("held_out"), "score", "predicted"
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive and index all pages, then look up every URL and return metadata for the records read back."""
    pages = read_table(spark, data_dir, "pages")
    archive_dir = make_scratch_path(spark, "archive")
    index.build_index(archive.write_archive(pages, archive_dir), f"{archive_dir}/index")
    records_df = archive.read_records(index.find_urls(pages, f"{archive_dir}/index"))
    return records_df.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds the training sequence length."""
    counts_df = count_tokens(
        read_table(spark, data_dir, "documents").withColumn(
            "n_bytes", F.octet_length(text_or_empty())
        )
    )
    over_limit = (F.col("n_tokens") > packing.SEQUENCE_LENGTH).alias("over_limit")
    return counts_df.select(
        "doc_id", F.col("n_bytes").cast("long"), "n_tokens", over_limit
    )
