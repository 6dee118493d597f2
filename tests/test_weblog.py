"""Tests for access log queries, jobs and streams."""

import os
from datetime import date, datetime, timedelta

import pytest

from sparklane.jobs import weblog as jobs
from sparklane.operators.weblog import parsing, visits
from sparklane.plans import weblog as plans
from sparklane.plans import weblog_sql as sql
from sparklane.session import session_settings
from sparklane.sources.access_log import read_log, read_search_engines
from sparklane.sources.tables import SCHEMAS
from sparklane.streaming import weblog as streams
from tests.support.compare import (
    assert_matches_sql,
    assert_quantile,
    collect_sorted_rows,
    fetch_sql_rows,
)
from tests.support.tables import make_dataframe, write_tables

ENGINES = [("find.example", "q"), ("seek.example", "wd")]

# Ten minutes before the daylight saving transition in New York, which skips 02:00-03:00.
START = datetime(2024, 3, 10, 1, 50)


def make_log_line(
    offset_seconds=0, ip="10.0.0.1", path="/a", referrer="-", agent="Desk"
):
    event_time = START + timedelta(seconds=offset_seconds)
    return f'{ip} - - [{event_time:%Y-%m-%d %H:%M:%S}] "GET {path} HTTP/1.1" 200 0 "{referrer}" "{agent}" "-"'


def make_synthetic_log():
    """Return synthetic (arrival offset in seconds, line) pairs, including many deliberately malformed lines."""
    keywords = [
        "Red+Tea",
        "red%20tea",
        "red tea",
        "%E8%8C%B6",
        "%E8%8C",
        "100%",
        "%zz+A",
        "",
        "a=b",
        "É",
        "%EF%BF%BD",
    ]
    referrers = [
        *(f"http://find.example/s?x=1&q={keyword}&q=later" for keyword in keywords),
        "http://find.example/s",
        "http://find.example/s?qq=no&q",
        "http://find.example/s?a=1?q=second",
        "http://seek.example/?q=other&wd=red+tea#top",
        "http://FIND.example/s?q=case",
        "http://find.example:80/s?wd=&q=port",
        "http:///?q=nohost",
        "find.example",
    ]
    malformed_lines = [
        "",
        " " + make_log_line(),
        "cut-off",
        '10.0.0.2 - - [2024-03-10 02:30:00] "GET',
        '10.0.0.2 - - [2024-03-10 02:30:00] "GET" 200 0 "http://find.example/?q=nopath" "',
        "] " + make_log_line(),
        "[x] " + make_log_line(),
        make_log_line().replace("03-10", "02-30"),
        make_log_line().replace("01:50:00", "24:00:00"),
        make_log_line().replace("01:50:00", "1:50:00"),
        make_log_line().replace("2024", "1970"),
        make_log_line(path='/stray"quote'),
        make_log_line(agent="") + "\r",
    ]
    visit_offsets = [0, 1800, 3601, 3601, 9000, 7200, 5401]
    return [
        *(
            (5, make_log_line(referrer=url, path=f"/p{i % 3}?id={i}"))
            for i, url in enumerate(referrers)
        ),
        *((7, line) for line in malformed_lines),
        *(
            (9, make_log_line(agent=agent, ip="::1"))
            for agent in ("iPhone", "iPhone Android", "android", " ")
        ),
        *(
            (9000 + i, make_log_line(offset, "10.0.0.3", f"/v{i}"))
            for i, offset in enumerate(visit_offsets)
        ),
        *(
            (offset + 3, make_log_line(offset, "10.0.0.4", f"/b{offset % 3}"))
            for offset in range(560, 650, 2)
        ),
        (60, make_log_line(0, "10.0.0.5")),
        (60.000001, make_log_line(0, "10.0.0.6")),
        (0, make_log_line(500, "10.0.0.7")),
        (3 * 86400, make_log_line(1, "10.0.0.8")),
    ]


def make_log_rows():
    rows = [
        (line_id, f"file-{line_id % 3}", START + timedelta(seconds=offset), line)
        for line_id, (offset, line) in enumerate(make_synthetic_log())
    ]
    redelivered_rows = [
        (line_id, "again", landed_at + timedelta(hours=5), line)
        for line_id, _, landed_at, line in rows[::7]
    ]
    conflicting_id_row = (0, "file-0", START, make_log_line(path="/other"))
    return [*rows, rows[0], conflicting_id_row, *redelivered_rows]


@pytest.fixture(scope="module")
def odd_dir(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("odd"),
        access_log=make_log_rows(),
        search_engines=ENGINES,
    )


EXACT_QUERIES = {
    plans.parsed_lines: sql.PARSED_LINES,
    plans.search_referrals: sql.SEARCH_REFERRALS,
    plans.hourly_report: sql.HOURLY_REPORT,
    plans.top_items: sql.TOP_ITEMS,
    plans.batch_totals: sql.BATCH_TOTALS,
    plans.batch_top_ips: sql.BATCH_TOP_IPS,
    plans.keyword_report: sql.KEYWORD_REPORT,
    plans.unlisted_referrers: sql.UNLISTED_REFERRERS,
    plans.traffic_cube: sql.TRAFFIC_CUBE,
    plans.visit_sources: sql.VISIT_SOURCES,
    plans.streamed_page_views: sql.PAGE_VIEW_COUNTS,
    plans.streamed_windows: sql.WINDOW_COUNTS,
    plans.streamed_closed_windows: sql.CLOSED_WINDOW_COUNTS,
    plans.streamed_outages: sql.IDLE_PERIODS,
    plans.streamed_addresses: sql.IP_TOTALS,
    plans.streamed_bursts: sql.BURSTS,
    plans.streamed_visits: sql.VISITS,
    plans.streamed_top_keywords: sql.TOP_KEYWORDS,
}


@pytest.mark.parametrize("query", EXACT_QUERIES)
def test_query_matches_reference_sql(spark, data_dir, query):
    assert_matches_sql(query(spark, data_dir), data_dir, EXACT_QUERIES[query])


@pytest.mark.parametrize(
    "query",
    [
        plans.parsed_lines,
        plans.hourly_report,
        plans.batch_totals,
        plans.streamed_bursts,
    ],
)
def test_results_are_independent_of_session_time_zone(spark, odd_dir, query):
    with session_settings(spark, {"spark.sql.session.timeZone": "America/New_York"}):
        assert_matches_sql(query(spark, odd_dir), odd_dir, EXACT_QUERIES[query])


def test_visit_gap_burst_and_lateness_boundaries(spark, tmp_path):
    lines = [(offset + 1, make_log_line(offset, "gap")) for offset in (0, 1800, 3601)]
    lines += [
        (9, make_log_line(5, ip))
        for ip, view_count in (("twenty", 20), ("nineteen", 19))
        for _ in range(view_count)
    ]
    lines += [
        (60, make_log_line(0, "just in time")),
        (60.000001, make_log_line(0, "just too late")),
    ]
    rows = [
        (line_id, "file", START + timedelta(seconds=offset), line)
        for line_id, (offset, line) in enumerate(lines)
    ]
    data_dir = write_tables(tmp_path, access_log=rows, search_engines=ENGINES)
    gap_visits_df = plans.streamed_visits(spark, data_dir).filter("ip = 'gap'")
    assert collect_sorted_rows(gap_visits_df, "started_at", "pv") == [
        (START, 2),
        (START + timedelta(seconds=3601), 1),
    ]
    assert (
        collect_sorted_rows(plans.streamed_bursts(spark, data_dir), "ip", "pv")
        == [("twenty", 20)] * 6
    )
    assert collect_sorted_rows(
        plans.streamed_windows(spark, data_dir).filter("item = 'just'"), "pv"
    ) == [(1,)]


def test_page_transitions_match_reference_sql(spark, data_dir):
    transitions_df = visits.count_page_transitions(
        plans.read_distinct_page_views(spark, data_dir)
    )
    assert_matches_sql(transitions_df, data_dir, sql.PAGE_TRANSITIONS)


def test_keywords_are_url_decoded_once_unless_malformed(spark, odd_dir):
    keywords = {
        keyword
        for (keyword,) in collect_sorted_rows(
            plans.keyword_report(spark, odd_dir), "keyword"
        )
    }
    assert keywords == {
        "red tea",
        "red tea#top",
        "茶",
        "%e8%8c",
        "100%",
        "%zz+a",
        "a",
        "É",
        "\ufffd",
        "nopath",
    }


def test_deduplication_keeps_one_intact_row_per_line(spark, data_dir):
    deduplicated_rows = collect_sorted_rows(
        plans.streamed_distinct_lines(spark, data_dir)
    )
    source_rows = set(
        fetch_sql_rows(
            data_dir, "SELECT line_id, line, file_name, landed_at FROM access_log"
        )
    )
    assert [row[:2] for row in deduplicated_rows] == sorted(
        {row[:2] for row in source_rows}
    )
    assert set(deduplicated_rows) <= source_rows


def test_visitor_estimates_are_within_tolerance(spark, data_dir):
    exact = sorted(fetch_sql_rows(data_dir, sql.EXACT_VISITORS))
    estimates = collect_sorted_rows(plans.estimated_visitors(spark, data_dir))
    assert [row[:3] for row in estimates] == [row[:3] for row in exact]
    for (*_, estimate), (*_, visitors) in zip(estimates, exact):
        assert estimate >= 1 and abs(estimate - visitors) <= max(2, 0.05 * visitors)


def test_heavy_hitters_include_frequent_items_and_exclude_rare_items(spark, data_dir):
    detected = {
        (metric, item): (pv, total)
        for metric, item, pv, total in collect_sorted_rows(
            plans.heavy_hitters(spark, data_dir)
        )
    }
    for metric, item, pv, total in fetch_sql_rows(data_dir, sql.EXACT_ITEM_SHARES):
        if (metric, item) in detected:
            assert pv >= 0.001 * total
            assert detected.pop((metric, item)) == (
                pytest.approx(pv, abs=0.001 * total),
                total,
            )
        else:
            assert pv < 0.002 * total
    assert not detected


def test_delay_quantiles_are_within_tolerance(spark, data_dir):
    exact = dict(fetch_sql_rows(data_dir, sql.SORTED_DELAYS))
    hourly_stats = collect_sorted_rows(plans.arrival_delays(spark, data_dir))
    assert [row[0] for row in hourly_stats] == sorted(exact)
    for hour, row_count, *quantiles, max_delay in hourly_stats:
        assert (row_count, max_delay) == (len(exact[hour]), exact[hour][-1])
        for value, probability in zip(quantiles, (0.5, 0.95, 0.99)):
            assert_quantile(value, exact[hour], probability, error=0.002)


def test_plain_text_logs_are_loaded_and_malformed_lines_quarantined(spark, tmp_path):
    (tmp_path / "web.log").write_text(
        f"{make_log_line()}\ncut-off\n{make_log_line(86400)}\n"
    )
    jobs.load_page_views(
        read_log(spark, str(tmp_path / "web.log")), str(tmp_path / "out")
    )
    views_df = spark.read.parquet(str(tmp_path / "out/lines/kind=view"))
    assert collect_sorted_rows(views_df, "log_date", "path") == [
        (date(2024, 3, 10), "/a"),
        (date(2024, 3, 11), "/a"),
    ]
    quarantine_df = spark.read.parquet(str(tmp_path / "out/lines/kind=quarantine"))
    assert collect_sorted_rows(quarantine_df, "file_name", "line") == [
        ("web.log", "cut-off")
    ]


def test_backfill_overwrites_only_target_dates(spark, tmp_path):
    def make_log_df(*offsets):
        return make_dataframe(
            spark,
            [(1, "f", START, make_log_line(offset)) for offset in offsets],
            SCHEMAS["access_log"],
        )

    engines = read_search_engines(spark)
    jobs.backfill_hourly_report(make_log_df(0, 0, 86400, 86400), engines, str(tmp_path))
    second_day_df = parsing.filter_by_log_dates(
        make_log_df(0, 90000), [date(2024, 3, 11)]
    )
    report_df = jobs.backfill_hourly_report(second_day_df, engines, str(tmp_path))
    totals = collect_sorted_rows(
        report_df.filter("metric = 'total'"), "hour_start", "pv"
    )
    assert totals == [(datetime(2024, 3, 10, 1), 2), (datetime(2024, 3, 11, 2), 1)]
