"""Expected results for the ad log queries, as DuckDB SQL over views named after the source tables."""

_TEXT_SOURCES = ("query", "keyword", "title", "description")
_SOURCES = (*_TEXT_SOURCES, "user")

CHECKED_LOG = """
SELECT *, coalesce(ad_position::varchar, '(unknown)') AS slot,
    CASE WHEN list_count([click, impression, ad_id, advertiser_id, query_id, keyword_id, title_id, description_id,
                          user_id]) < 9 THEN 'missing_value'
         WHEN impression < 1 THEN 'no_impressions'
         WHEN click < 0 OR click > impression THEN 'bad_clicks'
         ELSE 'ok' END AS status
FROM ad_log
"""

VALID_ROWS = f"SELECT * FROM ({CHECKED_LOG}) WHERE status = 'ok'"

LOADED_LOG = f"SELECT row_id, row_number() OVER (ORDER BY row_id) - 1 AS row_no, status FROM ({CHECKED_LOG})"

_IDS = [f"{source}_id" for source in _SOURCES]
_FIELDS = (
    "click",
    "impression",
    "display_url",
    "ad_id",
    "advertiser_id",
    "ad_depth",
    "ad_position",
    *_IDS,
)

INGESTED_LINES = f"""
SELECT if(user_id IS NULL, 'too_few_fields', status) AS status,
    {", ".join(f"if(status = 'ok', {f}, NULL) AS {f}" for f in _FIELDS if f not in ("display_url", "ad_depth"))},
    if(status = 'ok', NULL, concat_ws(
        chr(9), {", ".join(f"coalesce(translate({f}::varchar, chr(9) || chr(10) || chr(13), ''), '')" for f in _FIELDS)}
    )) AS raw_line
FROM ({CHECKED_LOG})
"""

_ALL_TOKENS = " UNION ALL ".join(
    f"SELECT '{s}' AS source, {s}_id AS text_id, tokens FROM {s}_tokens"
    for s in _TEXT_SOURCES
)

TOKEN_LISTS = f"""
SELECT source, text_id, coalesce(string_split(nullif(rtrim(min(tokens), '|'), ''), '|'), []) AS token_list,
    count(*) AS source_rows
FROM ({_ALL_TOKENS}) WHERE tokens <> '' GROUP BY source, text_id
"""

USER_ATTRIBUTES = """
SELECT user_id, coalesce(string_split(nullif(rtrim(min(coalesce(attrs, '')), chr(9)), ''), chr(9)), []) AS attr_list,
    count(*) AS source_rows
FROM user_profiles GROUP BY user_id
"""

_TEXT_JOINS = " ".join(
    f"JOIN (SELECT text_id AS {s}_id, token_list AS {s}_list FROM texts WHERE source = '{s}') USING ({s}_id)"
    for s in _TEXT_SOURCES
)

JOINED_LOG = f"""
WITH texts AS ({TOKEN_LISTS})
SELECT row_id, click, impression, ad_id, advertiser_id, user_id, ad_position,
    query_list, keyword_list, title_list, description_list, attr_list,
    coalesce(impression > 0 AND click BETWEEN 0 AND impression, false) AS usable
FROM ad_log {_TEXT_JOINS} JOIN ({USER_ATTRIBUTES}) USING (user_id)
WHERE ad_id IS NOT NULL AND advertiser_id IS NOT NULL
"""

JOIN_LOSSES = f"""
WITH known AS (
    SELECT source, text_id AS id, true AS found FROM ({TOKEN_LISTS})
    UNION ALL SELECT 'user', user_id, true FROM ({USER_ATTRIBUTES})
), named AS (
    SELECT row_id, unnest({list(_SOURCES)}) AS source,
        unnest([query_id, keyword_id, title_id, description_id, user_id]) AS id
    FROM ad_log
), met AS (
    SELECT *, count(found) OVER (PARTITION BY row_id) AS matches FROM named FULL JOIN known USING (source, id)
)
SELECT source,
    count(row_id) FILTER (found) AS matched_rows,
    count(row_id) FILTER (id IS NULL) AS null_rows,
    count(id) FILTER (found IS NULL) AS unknown_rows,
    count(DISTINCT id) FILTER (found IS NULL) AS unknown_ids,
    count(row_id) FILTER (found IS NULL AND matches = 4) AS only_cause_rows,
    count(id) FILTER (row_id IS NULL) AS unused_ids
FROM (SELECT unnest({list(_SOURCES)}) AS source) LEFT JOIN met USING (source) GROUP BY source
"""

_HITS = ", ".join(
    f"len(flatten([[t FOR t IN {s}_list IF t = q] FOR q IN query_list])) AS {s}_hits"
    for s in _TEXT_SOURCES[1:]
)

MATCHED_LOG = f"SELECT *, {_HITS} FROM ({JOINED_LOG})"

CROSSED_FEATURES = f"""
WITH joined AS ({MATCHED_LOG})
SELECT row_id, kind, term, ctx::varchar AS ctx, count(*)::int AS amount
FROM (
    SELECT row_id, '1' AS kind, unnest(['1', '2', '3']) AS term,
        unnest([keyword_hits, title_hits, description_hits]) AS ctx FROM joined
    UNION ALL SELECT row_id, '2', unnest(query_list), ad_id FROM joined
    UNION ALL SELECT row_id, '3', unnest(attr_list), advertiser_id FROM joined
    UNION ALL SELECT row_id, '4', unnest(query_list), advertiser_id FROM joined
) GROUP BY ALL
"""

# The feature dictionary without feature indices, which may be assigned in any order.
FEATURE_COUNTS = f"""
SELECT kind, term, ctx, count(*) AS row_count, sum(amount)::bigint AS occurrences FROM ({CROSSED_FEATURES}) GROUP BY ALL
"""

FEATURE_SPARSITY = f"""
SELECT kind, (2 ** floor(log2(row_count + 0.5)))::bigint AS min_rows, count(*) AS features,
    sum(occurrences)::bigint AS occurrences
FROM ({FEATURE_COUNTS}) GROUP BY ALL
"""

# The training set with feature names instead of feature indices.
NAMED_EXAMPLES = f"""
SELECT row_id, click::bigint AS positives, (impression - click)::bigint AS negatives,
    list(name ORDER BY name) AS features, list(amount ORDER BY name) AS amounts
FROM ({JOINED_LOG}) JOIN (SELECT *, concat_ws('|', kind, term, ctx) AS name FROM ({CROSSED_FEATURES})) USING (row_id)
WHERE usable GROUP BY ALL
"""

EXPANDED_EXAMPLES = f"""
SELECT row_id, example_no::int AS example_no, (example_no >= negatives)::int AS label,
    len(amounts)::int AS feature_count, list_sum(amounts)::int AS amount_sum
FROM (SELECT *, unnest(range(positives + negatives)) AS example_no FROM ({NAMED_EXAMPLES}))
"""

FEATURE_RATES = f"""
WITH usable AS (SELECT * FROM ({JOINED_LOG}) WHERE usable)
SELECT kind, term, ctx, count(*) AS row_count, sum(impression)::bigint AS shown, sum(click)::bigint AS clicked,
    clicked / shown AS click_rate, click_rate / (SELECT nullif(sum(click), 0) / sum(impression) FROM usable) AS lift
FROM usable JOIN ({CROSSED_FEATURES}) USING (row_id) GROUP BY kind, term, ctx
"""

RATE_ROLLUP = f"""
SELECT coalesce(advertiser_id::varchar, '(all)') AS advertiser, coalesce(slot, '(all)') AS slot,
    sum(impression)::bigint AS shown, sum(click)::bigint AS clicked, clicked / shown AS click_rate,
    count(DISTINCT ad_id) AS ad_count, count(DISTINCT user_id) AS user_count
FROM ({VALID_ROWS}) GROUP BY CUBE (advertiser_id, slot) HAVING count(*) > 0
"""

MATCH_RATES = f"""
SELECT keyword_hits, title_hits, description_hits, count(*) AS row_count,
    sum(impression)::bigint AS shown, sum(click)::bigint AS clicked, clicked / shown AS click_rate
FROM ({MATCHED_LOG}) WHERE usable GROUP BY keyword_hits, title_hits, description_hits
"""

BASELINE_SCORES = f"""
SELECT advertiser_id, slot, click AS pos, impression - click AS neg,
    sum(click) OVER cell / sum(impression) OVER cell AS score
FROM ({VALID_ROWS}) WINDOW cell AS (PARTITION BY ad_id, ad_position)
"""

_METRICS_BY = f"""
SELECT part, sum(pos + neg)::bigint AS examples, sum(pos)::bigint AS positives, count(*) AS distinct_scores,
    sum(pos * (at_or_below - neg / 2)) / nullif(sum(pos) * sum(neg), 0) AS auc,
    sum(pos * (1 - score) + neg * score) / sum(pos + neg) AS mae
FROM (
    SELECT part, score, sum(pos) AS pos, sum(neg) AS neg,
        sum(sum(neg)) OVER (PARTITION BY part ORDER BY score) AS at_or_below
    FROM (SELECT *, {{part}} AS part FROM ({BASELINE_SCORES})) GROUP BY part, score
) GROUP BY part
"""

BASELINE_METRICS = f"""
SELECT coalesce(max(examples), 0) AS examples, coalesce(max(positives), 0) AS positives,
    coalesce(max(distinct_scores), 0) AS distinct_scores, max(auc) AS auc, max(mae) AS mae
FROM ({_METRICS_BY.format(part="0")})
"""

BASELINE_BY_ADVERTISER = f"""
SELECT part AS advertiser_id, examples, positives, auc, mae FROM ({_METRICS_BY.format(part="advertiser_id")})
"""

# Exact reference values for the approximate AUC.
BASELINE_BY_SLOT = f"""
SELECT part AS slot, examples, positives, auc FROM ({_METRICS_BY.format(part="unnest([slot, '(all)'])")})
"""

BASELINE_ROC_CURVE = f"""
SELECT row_number() OVER falling AS place, score,
    (sum(pos) OVER falling)::bigint AS true_positives, (sum(neg) OVER falling)::bigint AS false_positives,
    true_positives / nullif(sum(pos) OVER (), 0) AS true_positive_rate,
    false_positives / nullif(sum(neg) OVER (), 0) AS false_positive_rate,
    true_positives / (true_positives + false_positives) AS precision_at
FROM (SELECT score, sum(pos) AS pos, sum(neg) AS neg FROM ({BASELINE_SCORES}) GROUP BY score)
WINDOW falling AS (ORDER BY score DESC)
"""

KEYWORD_PURCHASES = f"""
SELECT advertiser_id, keyword_id, sum(impression)::bigint AS shown, sum(click)::bigint AS clicked
FROM ({VALID_ROWS}) GROUP BY ALL
"""
