"""Synthetic ad log and lookup tables with intentionally invalid records."""

import random

from sparklane.storage.workspace import stage


def make_ad_row(
    row_id,
    click=0,
    impression=1,
    ad=1,
    advertiser=1,
    position=1,
    query=1,
    keyword=1,
    title=1,
    text=1,
    user=0,
):
    return (
        row_id,
        click,
        impression,
        "9" * 21,
        ad,
        advertiser,
        3,
        position,
        query,
        keyword,
        title,
        text,
        user,
    )


def make_edge_case_ad_tables():
    token_rows = [
        *enumerate(
            ["a|a|b", "a|b|b", "c", "|", "a||b|", " a|07", "7|é|z|ab", "b|c|d"], start=1
        ),
        *(
            (1, "b"),
            (1, "a|a|b"),
            (3, None),
            (3, ""),
            (9, None),
            (9, ""),
            (99, "never|used"),
        ),
    ]
    user_rows = [
        (0, "1\t1"),
        (1, "2\t5"),
        (1, "2\t5"),
        (2, "1\t3"),
        (2, None),
        (3, "\t4\t\t"),
        (4, "1\t2\t3"),
        (99, "0"),
    ]
    rng, log_rows = random.Random(3), []
    for row_id in range(0, 1500, 5):
        ids = {
            name: rng.randint(1, 8)
            for name in ("query", "keyword", "title", "text", "ad")
        }
        impression = rng.randint(1, 4)
        click = sum(
            rng.random() < (0.5 if ids["query"] == ids["keyword"] else 0.1)
            for _ in range(impression)
        )
        user = rng.choice([0, 0, 1, 2, 3, 4])
        position = rng.choice([1, 2, None])
        log_rows.append(
            make_ad_row(
                row_id,
                click,
                impression,
                advertiser=ids["ad"] % 3,
                position=position,
                user=user,
                **ids,
            )
        )
    join_keys = ("query", "keyword", "title", "text", "user")
    edge_cases = [
        *(
            {name: None}
            for name in ("click", "impression", "ad", "advertiser", *join_keys)
        ),
        *({name: 9} for name in join_keys),
        {"query": 9, "user": None},
        {"impression": 0, "ad": 50},
        {"impression": -1, "click": -2},
        {"click": -1},
        {"click": 2},
        {"impression": 2500, "click": 1200, "ad": 2, "advertiser": 7},
        {"click": 1, "ad": 60, "advertiser": 60},
        {},
        {},
    ]
    log_rows += [
        make_ad_row(7 + 10 * i, **overrides) for i, overrides in enumerate(edge_cases)
    ]
    token_tables = dict.fromkeys(
        ("query_tokens", "keyword_tokens", "title_tokens", "description_tokens"),
        token_rows,
    )
    return {"ad_log": log_rows, "user_profiles": user_rows, **token_tables}


def make_frequent_feature_rows(spark):
    """Return staged feature rows for 50 advertisers, with every feature occurring many times."""
    return stage(
        spark.range(10_000).selectExpr(
            *(
                "id AS row_id",
                "id % 100 AS ad_id",
                "id % 50 AS advertiser_id",
                "true AS usable",
                "3 AS impression",
            ),
            *("id % 3 AS positives", "3 - id % 3 AS negatives"),
            *(
                "id % 3 AS keyword_hits",
                "id % 2 AS title_hits",
                "0L AS description_hits",
            ),
            "transform(sequence(1, 8), n -> struct(string((id + n) % 31) AS term, 1 AS amount)) AS query_terms",
            "array(struct(string(id % 7) AS term, 2 AS amount)) AS attr_terms",
        )
    )
