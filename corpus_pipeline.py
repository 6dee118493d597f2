"""Build packed training sequences from raw documents: `spark-submit corpus_pipeline.py TABLES OUTPUT`.

Each stage takes a session, the previous stage's output documents, and the source table directory. All stages but
the last preserve their input columns, regardless of column names. Every stage processes text of any length without
truncation, accepts nulls in any column, and returns an empty result for empty input.
"""

import argparse

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sparklane.llm import credentials, packing, quality, simhash, toxicity
from sparklane.llm.queries import read_table
from sparklane.session import create_session
from sparklane.storage.sinks import write_table
from sparklane.storage.workspace import scratch_scope, stage


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a toxicity classifier on the `labels` table and drop documents predicted to be toxic.

    Null or empty text is scored as having no features. Duplicate rows are kept or dropped together.
    """
    model = toxicity.train(
        docs, read_table(spark, sf_dir, "labels").filter(~toxicity.is_held_out())
    )
    return (
        toxicity.score(_with_original_row(docs), model)
        .filter("predicted = 0")
        .select("row.*")
    )


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove per-source boilerplate lines and drop short, repetitive and boilerplate-heavy documents.

    Documents with null or empty text are dropped. A null source is treated as a separate source. Duplicate rows
    are counted once and are kept or dropped together.
    """
    return _replace_text(
        quality.apply_rules(_with_original_row(docs, "source")).filter("kept"),
        F.col("clean_text"),
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each group of near-duplicates.

    Duplicate rows are reduced to one, and all null and empty texts form a single group. Null ids sort last.
    """
    return simhash.deduplicate(docs)


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact every detected secret. All rows are preserved, including duplicates, and null text stays null."""
    scanned_df = credentials.find_secrets(_with_original_row(docs))
    return _replace_text(
        scanned_df, credentials.redact_secrets(F.col("row.text"), F.col("secrets"))
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize documents and assign the chunks to sequence positions, ready for `packing.assemble_sequences`.

    Null or empty text yields one chunk with only the end-of-document token. Duplicate rows are packed separately.
    """
    return packing.pack_pieces(packing.tokenize_and_split(docs))


STAGES = [
    ("toxicity", drop_toxic),
    ("quality_rules", apply_quality_rules),
    ("simhash_near_dedup", drop_near_duplicates),
    ("secret_scans", mask_secrets),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table, materializing each result as Parquet for the next stage to read."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage_fn in STAGES:
        docs = stage(stage_fn(spark, docs, sf_dir))
    return docs


def main(arguments: list[str] | None = None) -> None:
    """Run the pipeline and write one row per training sequence."""
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument(
        "tables", help="the folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="the folder for the table of sequences")
    args = parser.parse_args(arguments)
    spark = create_session("corpus-pipeline")
    with scratch_scope(spark):
        write_table(
            packing.assemble_sequences(run(spark, args.tables)),
            f"{args.output}/sequences",
        )


def _with_original_row(docs: DataFrame, *extra_cols: str) -> DataFrame:
    """Select an operator's inputs and copy all columns into a `row` struct so its outputs cannot overwrite them."""
    return docs.select("doc_id", "text", *extra_cols, F.struct("*").alias("row"))


def _replace_text(df: DataFrame, text: Column) -> DataFrame:
    """Restore the rows saved by `_with_original_row`, replacing `text` and recomputing `n_chars` if present."""
    docs = df.select(F.col("row").withField("text", text).alias("row")).select("row.*")
    return (
        docs.withColumn("n_chars", F.length("text").cast("long"))
        if "n_chars" in docs.columns
        else docs
    )


if __name__ == "__main__":
    main()
