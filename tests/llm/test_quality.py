"""Test quality filters against a pure Python reference implementation."""

import re
from collections import Counter, defaultdict

from sparklane.llm import queries
from sparklane.llm.quality import (
    METRIC_COLUMNS,
    BoilerplateThresholds,
    apply_rules,
    compute_text_metrics,
    remove_frequent_lines,
)
from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    generate_text,
    read_sample_table,
    with_conflicting_columns,
)
from tests.support.compare import assert_rows, collect_sorted_rows

WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")


def compute_quality_metrics(text):
    words = WORD_PATTERN.findall(text)
    lines = text.split("\n")
    trigrams = [tuple(words[start : start + 3]) for start in range(len(words) - 2)]
    counts = Counter(trigrams)
    repeated_positions = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    n_duplicate_lines = sum(
        bool(WORD_PATTERN.search(line)) and line in lines[:i]
        for i, line in enumerate(lines)
    )
    failed = len(words) < 50 or 2 * len(repeated_positions) > len(words)
    return (
        len(words),
        len("".join(words)),
        len(re.findall("[#*$%&|<>]", text)),
        n_duplicate_lines,
        len(repeated_positions),
        failed,
    )


def expected_quality_results(rows):
    def normalize_lines(text):
        return [
            tuple(WORD_PATTERN.findall(re.sub("[0-9]+", "0", line.lower())))
            for line in text.split("\n")
        ]

    rows, texts_by_host, texts_by_host_line = (
        [(n, text or "", host) for n, text, host in rows],
        defaultdict(set),
        defaultdict(set),
    )
    texts_by_line = defaultdict(set)
    for _, text, host in rows:
        texts_by_host[host].add(text)
        for line in normalize_lines(text):
            texts_by_host_line[host, line].add(text)
            texts_by_line[line].add(text)

    def find_frequent_lines(text, host):
        host_threshold = max(3, len(texts_by_host[host]) / 50)
        lines = filter(None, normalize_lines(text))
        return [
            line
            for line in lines
            if len(texts_by_host_line[host, line]) > host_threshold
            or len(texts_by_line[line]) > 10
        ]

    affected_texts = defaultdict(set)
    canonical_candidates = defaultdict(list)
    for doc_id, text, host in rows:
        n_shared_words = sum(map(len, lines := find_frequent_lines(text, host)))
        for line in lines:
            affected_texts[line].add(text)
            canonical_candidates[line] += [(-n_shared_words, doc_id, text)] * (
                2 * n_shared_words > len(WORD_PATTERN.findall(text))
            )
    near_duplicate_lines = [
        line
        for line in affected_texts
        if 2 * len({text for *_, text in canonical_candidates[line]})
        > len(affected_texts[line])
    ]
    canonical_texts = {
        line: min(canonical_candidates[line])[-1] for line in near_duplicate_lines
    }
    for doc_id, text, host in rows:
        (n_words, *_, failed), removed_lines = (
            metrics := compute_quality_metrics(text)
        ), find_frequent_lines(text, host)
        non_canonical_lines = [
            line for line in removed_lines if canonical_texts.get(line) != text
        ]
        if n_words - sum(map(len, non_canonical_lines)) >= max(50, n_words / 2):
            removed_lines = non_canonical_lines
        n_removed_words = sum(map(len, removed_lines))
        depleted = (
            n_words == 0
            or n_removed_words > 0
            and n_words - n_removed_words < max(50, n_words / 2)
        )
        yield doc_id, *metrics, not failed and not depleted, len(
            removed_lines
        ), n_removed_words, depleted


def test_edge_case_rows(spark, no_broadcast):
    result_df = apply_rules(
        with_conflicting_columns(documents(spark, make_edge_case_rows()))
    )
    expected = [
        (*row[:8], "mine")
        for row in expected_quality_results(
            (*row, None) for row in make_edge_case_rows()
        )
    ]
    assert_rows(
        result_df.select("doc_id", *METRIC_COLUMNS, "base_failed", "kept", "host"),
        expected,
    )


def test_length_and_repetition_thresholds(spark):
    half_repeated_text = (
        f"{generate_text(15, 1)} {generate_text(30, 2)} {generate_text(15, 1)}"
    )
    texts = [
        generate_text(49, 0),
        generate_text(50, 0),
        half_repeated_text,
        f"{generate_text(15, 1)} {generate_text(29, 2)} {generate_text(15, 1)}",
    ]
    metrics_df = compute_text_metrics(documents(spark, enumerate(texts)))
    assert collect_sorted_rows(metrics_df, "doc_id", "base_failed") == [
        (0, True),
        (1, False),
        (2, False),
        (3, True),
    ]


def test_removes_line_only_from_hosts_where_it_is_frequent(spark, no_broadcast):
    footers = ["Page 1 of 9", " page 22  OF 9", "PAGE 3\tof 10\r", "Page 4 of 9"]
    rows = [
        (n, f"{generate_text(9, n)}\n\n{footer}\n{generate_text(3, -n - 9)}", "shop")
        for n, footer in enumerate(footers)
    ]
    rows += [
        (10 + n, f"{generate_text(9, n)}\n{footer}", "blog")
        for n, footer in enumerate(footers[:3])
    ]
    rows += [
        (20, "a b c d\nPage 5 of 9", "shop"),
        (21, "a b c\nPage 5 of 9", "shop"),
        rows[0],
        (None, *rows[1][1:]),
    ]
    cleaned_df = remove_frequent_lines(
        documents(spark, rows), limits=BoilerplateThresholds(min_words=1)
    )
    expected = [
        (n, f"{generate_text(9, n)}\n\n{generate_text(3, -n - 9)}", [2], False)
        for n in range(4)
    ]
    expected += [(doc_id, text, [], False) for doc_id, text, _ in rows[4:7]]
    expected += [
        (20, "a b c d", [1], False),
        (21, "a b c", [1], True),
        expected[0],
        (None, *expected[1][1:]),
    ]
    assert_rows(
        cleaned_df.select("doc_id", "clean_text", "removed_lines", "depleted"), expected
    )


def test_boilerplate_does_not_count_toward_minimum_length(spark):
    result_df = apply_rules(
        documents(
            spark,
            [(n, f"{generate_text(n, n)}\nall rights reserved") for n in range(48, 52)],
        )
    )
    assert collect_sorted_rows(result_df, "base_failed", "kept", "doc_id") == [
        (False, n >= 50, n) for n in range(48, 52)
    ]


def test_keeps_exact_duplicates_and_scales_threshold_with_host_size(spark):
    duplicate_rows = [(n, generate_text(60, 0)) for n in range(50)]
    last_lines = ["a quote"] * 5 + ["a menu"] * 6 + [""] * 38
    distinct_rows = [
        (100 + n, f"{generate_text(60, n + 1)}\n{line}")
        for n, line in enumerate(last_lines)
    ]
    result_df = apply_rules(
        documents(spark, duplicate_rows + distinct_rows),
        limits=BoilerplateThresholds(host_share=0.1),
    )
    assert result_df.filter("NOT kept").count() == 0
    assert collect_sorted_rows(result_df.filter("n_removed_words > 0"), "doc_id") == [
        (n,) for n in range(105, 111)
    ]


def test_removes_frequent_passage_in_small_fraction_of_hot_host(spark):
    passage = generate_text(60, -1)
    rows = [
        (n, f"{generate_text(5 if n < 20 else 70, n + 2)}\n{passage}")
        for n in range(300)
    ]
    rows += [(n, generate_text(8, n + 2)) for n in range(300, 20_000)]
    result_df = apply_rules(documents(spark, rows, "hot")).filter("n_removed_words > 0")
    expected = [(n, text.split("\n")[0], n >= 20) for n, text in rows[:300]]
    assert_rows(result_df.select("doc_id", "clean_text", "kept"), expected)


def test_removes_cross_host_boilerplate_and_counts_duplicates_once(spark):
    last_lines = ["all rights reserved"] * 11 + ["a saying"] * 10
    rows = [
        (n, f"{generate_text(60, n)}\n{line}", f"host{n}")
        for n, line in enumerate(last_lines)
    ]
    rows += [(100 + n, rows[-1][1], f"host{n}") for n in range(20)]
    result_df = apply_rules(documents(spark, rows))
    assert_rows(
        result_df.select("doc_id", "n_removed_words", "kept"),
        [(n, 3 * (n < 11), True) for n, *_ in rows],
    )


def test_keeps_one_near_duplicate_per_group_and_removes_only_its_footer(
    spark, no_broadcast
):
    small_group_text = generate_text(80, 1000)
    large_group_text = f"{generate_text(40, 1001)}\n{generate_text(40, 1002)}"
    footer = "back to the top"
    bodies = [f"{large_group_text}\n{generate_text(3, n)}" for n in range(30)] + [
        f"{small_group_text}\n{generate_text(3, n)}" for n in range(30, 35)
    ]
    bodies += [generate_text(60, n) for n in range(35, 100)]
    rows = [
        (n, f"{body}\n{footer}")
        for n, body in [
            *enumerate(bodies),
            (None, f"{large_group_text}\nwithout an id"),
        ]
    ]
    kept_df = apply_rules(documents(spark, rows)).filter("kept")
    assert_rows(
        kept_df.select("doc_id", "clean_text"),
        [(n, bodies[n]) for n in (0, 30, *range(35, 100))],
    )


def test_empty_input(spark):
    assert apply_rules(documents(spark, [])).collect() == []


def test_query_matches_reference(spark, sample_dir):
    rows = collect_sorted_rows(
        read_sample_table(spark, sample_dir, "documents"), "doc_id", "text", "source"
    )
    assert_rows(
        queries.quality_verdicts(spark, sample_dir), expected_quality_results(rows)
    )
