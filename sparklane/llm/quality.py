"""Quality filtering with per-document text metrics and cross-document boilerplate removal.

Boilerplate such as menus, notices and signatures is detected by document frequency. Lines are normalised and hashed,
and distinct documents are counted for each line, both per host and across the corpus. Lines above the thresholds are
removed, and documents that were mostly boilerplate are rejected. Detection shuffles only hashes and positions.
"""

from collections import Counter
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sparklane.llm.frames import (
    ROW_KEY,
    join_on_row_key,
    row_key,
    text_or_empty,
    temp_column_name,
    with_arrow_columns,
)
from sparklane.operators.skew import join_lookups
from sparklane.storage.workspace import stage

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
SYMBOL_CHARS = b"#*$%&|<>"
METRIC_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


@dataclass(frozen=True)
class BoilerplateThresholds:
    """Thresholds for classifying lines as boilerplate and documents as depleted.

    A line is removed corpus-wide if it appears in more than `corpus_documents` documents, regardless of host or host
    size. A rarer line is removed from a host if it appears in more than `documents` of that host's documents and in
    more than `host_share` of them. A document with removed lines is depleted if fewer than `min_words` words, or less
    than `min_kept_share` of its words, remain.
    """

    documents: int = 3
    host_share: float = 0.02
    min_words: int = MIN_WORDS
    min_kept_share: float = 0.5
    corpus_documents: int = 10


def apply_rules(
    docs: DataFrame,
    host_col: str = "source",
    limits: BoilerplateThresholds = BoilerplateThresholds(),
) -> DataFrame:
    """Add the `compute_text_metrics` and `remove_frequent_lines` columns, and a `kept` flag for rows that pass both.

    Null or empty texts get 0 for every metric and are not kept. Long texts are not truncated. Duplicate rows get the
    same results. Output columns overwrite input columns of the same name, and empty input returns no rows.
    """
    evaluated_df = _apply_line_removals(
        compute_text_metrics(docs),
        host_col,
        _find_line_removals(docs, host_col, limits),
    )
    return evaluated_df.withColumn("kept", ~F.col("base_failed") & ~F.col("depleted"))


def compute_text_metrics(docs: DataFrame) -> DataFrame:
    """Add per-document text metrics. Words are split on ASCII whitespace; a null text has no words.

    - `n_words` and `word_chars`: number of words and of code points in them
    - `n_symbols`: number of occurrences of `SYMBOL_CHARS`
    - `n_dup_lines`: number of non-blank lines that duplicate an earlier line
    - `n_repeat_words`: number of words covered by word trigrams that occur more than once
    - `base_failed`: fewer than `MIN_WORDS` words, or more than `MAX_REPEATED_PERCENT` of them in repeated trigrams
    """
    metrics_df = with_arrow_columns(
        docs,
        _compute_batch_metrics,
        text_or_empty().cast("binary"),
        **dict.fromkeys(METRIC_COLUMNS, "long"),
    )
    is_repetitive = 100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col(
        "n_words"
    )
    return metrics_df.withColumn(
        "base_failed", (F.col("n_words") < MIN_WORDS) | is_repetitive
    )


def remove_frequent_lines(
    docs: DataFrame,
    host_col: str = "source",
    limits: BoilerplateThresholds = BoilerplateThresholds(),
) -> DataFrame:
    """Remove boilerplate lines, adding `clean_text`, `removed_lines` (zero-based), `n_removed_words` and `depleted`.

    Identical texts, including duplicate rows, count as one document and are left to deduplication. Otherwise all their
    lines would be removed as boilerplate. A null host is treated as a separate host. Null or empty texts are depleted,
    and `clean_text` equals the text if no line is removed. Each input row is returned once, even if its id is null or
    duplicated.

    Near-duplicates are also protected. If most documents containing a frequent line would retain less than
    `min_kept_share` of their words, the line is treated as their shared content. It is kept in the one with the most
    words in frequent lines (ties go to the smallest id), unless that document would still be depleted.
    """
    return _apply_line_removals(
        docs, host_col, _find_line_removals(docs, host_col, limits)
    )


def normalise_lines(text: Column) -> Column:
    """Split text into lowercase lines, replacing each run of digits with 0 and collapsing whitespace."""
    masked = F.regexp_replace(F.lower(text), "[0-9]+", "0")
    collapsed = F.regexp_replace(masked, r"[ \t\x0B\f\r]{2,}|[\t\x0B\f\r]", " ")
    return F.transform(F.split(collapsed, "\n"), lambda line: F.trim(line))


def _build_doc_key(host_col: str) -> Column:
    return row_key(F.isnull(host_col), F.col(host_col).cast("string"), text_or_empty())


def _find_line_removals(
    docs: DataFrame, host_col: str, limits: BoilerplateThresholds
) -> DataFrame:
    """Return one row of removal details for each document that contains a frequent line."""
    hashed_df = stage(_hash_lines(docs, host_col))
    lines_df = hashed_df.select(
        ROW_KEY, "host", "text_hash", "total_words", F.inline("lines")
    )
    host_matches_df = join_lookups(
        lines_df, stage(_find_frequent_host_lines(hashed_df, limits)), spread_by=ROW_KEY
    )
    corpus_matches_df = join_lookups(
        lines_df,
        stage(_find_frequent_corpus_lines(hashed_df, limits)),
        spread_by=ROW_KEY,
    )
    frequent_df = host_matches_df.unionByName(corpus_matches_df).drop("host").distinct()
    shared_lines_df = stage(
        frequent_df.withColumn(
            "shared_words", F.sum("words").over(Window.partitionBy(ROW_KEY))
        )
    )
    flagged_df = join_lookups(
        shared_lines_df,
        stage(_find_exempt_lines(shared_lines_df, limits)),
        spread_by=ROW_KEY,
        how="left",
    )

    def aggregate_removals(should_remove: Column) -> Column:
        removed_words = F.sum(F.when(should_remove, F.col("words")).otherwise(0))
        required_words = F.greatest(
            limits.min_kept_share * F.max("total_words"), F.lit(limits.min_words)
        )
        return F.struct(
            F.array_sort(F.collect_list(F.when(should_remove, F.col("line_no")))).alias(
                "removed_lines"
            ),
            removed_words.alias("n_removed_words"),
            (F.max("total_words") - removed_words < required_words).alias("depleted"),
        )

    removals_df = flagged_df.groupBy(ROW_KEY).agg(
        aggregate_removals(F.lit(True)).alias("full"),
        aggregate_removals(F.isnull("spared")).alias("lesser"),
    )
    selected_removal = F.when(F.col("lesser.depleted"), F.col("full")).otherwise(
        F.col("lesser")
    )
    return removals_df.select(ROW_KEY, selected_removal.alias("loss")).select(
        ROW_KEY, "loss.*"
    )


def _apply_line_removals(
    docs: DataFrame, host_col: str, removals_df: DataFrame
) -> DataFrame:
    is_blank_col = temp_column_name()
    output_columns = {
        "removed_lines": F.coalesce("removed_lines", F.array()),
        "n_removed_words": F.coalesce("n_removed_words", F.lit(0)),
        "depleted": F.coalesce("depleted", is_blank_col),
        "clean_text": F.when(F.isnull("removed_lines"), F.col("text")).otherwise(
            _drop_lines("removed_lines")
        ),
    }
    joined_df = join_on_row_key(
        docs.withColumn(is_blank_col, ~text_or_empty().rlike(r"\S")),
        _build_doc_key(host_col),
        removals_df,
    )
    return joined_df.withColumns(output_columns).drop(is_blank_col)


def _hash_lines(docs: DataFrame, host_col: str) -> DataFrame:
    def build_line_struct(line: Column, line_no: Column) -> Column:
        word_count = (
            F.octet_length(line)
            - F.octet_length(F.replace(line, F.lit(" ")))
            + (line != "").cast("int")
        )
        return F.struct(
            line_no.alias("line_no"),
            F.xxhash64(line).alias("line_hash"),
            word_count.alias("words"),
        )

    lines = F.filter(
        F.transform(normalise_lines(text_or_empty()), build_line_struct),
        lambda line: line["words"] > 0,
    )
    host_hash = F.xxhash64(F.col(host_col).cast("string"))
    text_hash = F.xxhash64(text_or_empty()).alias("text_hash")
    hashed_df = docs.select(
        _build_doc_key(host_col).alias(ROW_KEY),
        host_hash.alias("host"),
        text_hash,
        lines.alias("lines"),
    )
    return hashed_df.withColumn(
        "total_words", F.aggregate("lines.words", F.lit(0), lambda acc, x: acc + x)
    )


def _find_frequent_host_lines(
    hashed_df: DataFrame, limits: BoilerplateThresholds
) -> DataFrame:
    doc_count = F.count_distinct("content")
    texts_df = hashed_df.select("host", f"{ROW_KEY}.content", "lines")
    host_sizes_df = texts_df.groupBy("host").agg(doc_count.alias("host_documents"))
    lines_df = texts_df.select(
        "host", "content", F.explode("lines.line_hash").alias("line_hash")
    )
    counts_df = lines_df.groupBy("host", "line_hash").agg(doc_count.alias("documents"))
    candidates_df = stage(counts_df.filter(F.col("documents") > limits.documents))
    joined_df = join_lookups(candidates_df, stage(host_sizes_df), spread_by="line_hash")
    return joined_df.filter(
        F.col("documents") > limits.host_share * F.col("host_documents")
    ).select("host", "line_hash")


def _find_frequent_corpus_lines(
    hashed_df: DataFrame, limits: BoilerplateThresholds
) -> DataFrame:
    lines_df = hashed_df.select(
        "text_hash", F.explode("lines.line_hash").alias("line_hash")
    )
    counts_df = lines_df.groupBy("line_hash").agg(
        F.count_distinct("text_hash").alias("documents")
    )
    return counts_df.filter(F.col("documents") > limits.corpus_documents).select(
        "line_hash"
    )


def _find_exempt_lines(
    shared_lines_df: DataFrame, limits: BoilerplateThresholds
) -> DataFrame:
    """Return each line shared by near-duplicates, with the one text in which it is exempt from removal (`spared`)."""
    is_near_duplicate = F.col("total_words") - F.col(
        "shared_words"
    ) < limits.min_kept_share * F.col("total_words")
    doc_id = F.col(ROW_KEY)["doc_id"]
    sort_key = F.when(
        is_near_duplicate,
        F.struct(-F.col("shared_words"), doc_id.isNull(), doc_id, "text_hash"),
    )
    candidates_df = shared_lines_df.groupBy("line_hash", "text_hash").agg(
        F.min(sort_key).alias("claim")
    )
    is_exempt = (2 * F.count("claim") > F.count("*")).alias("spared")
    exemptions_df = candidates_df.groupBy("line_hash").agg(
        F.min("claim")["text_hash"].alias("text_hash"), is_exempt
    )
    return exemptions_df.filter("spared")


def _drop_lines(line_numbers_col: str) -> Column:
    lines = F.split(text_or_empty(), "\n")
    retained_indices = F.array_except(
        F.sequence(F.lit(0), F.size(lines) - 1), line_numbers_col
    )
    # Bind the lines to a lambda argument so the text is split once instead of once per retained line.
    retained_lines = F.transform(
        F.array(lines),
        lambda all_lines: F.transform(
            retained_indices, lambda line_no: all_lines[line_no]
        ),
    )
    return F.array_join(retained_lines[0], "\n")


def _compute_batch_metrics(texts: pa.Array) -> list[pa.Array]:
    metrics = np.array(
        [_compute_metrics(text.as_py()) for text in texts], np.int64
    ).reshape(-1, len(METRIC_COLUMNS))
    return [pa.array(column) for column in metrics.T]


def _compute_metrics(text: bytes) -> tuple[int, ...]:
    words = text.split()
    lines = [line for line in text.split(b"\n") if line.strip()]
    trigrams = list(zip(words, words[1:], words[2:]))
    is_repeated = (
        np.fromiter(map(Counter(trigrams).__getitem__, trigrams), np.int64) > 1
    )
    repeated_words = (
        np.count_nonzero(np.convolve(is_repeated, [1, 1, 1])) if trigrams else 0
    )
    word_chars = len(b"".join(words).decode(errors="replace"))
    return (
        len(words),
        word_chars,
        sum(map(text.count, SYMBOL_CHARS)),
        len(lines) - len(set(lines)),
        repeated_words,
    )
