"""DuckDB reference SQL for the access-log queries, run against views named after the source tables."""

PAGE_VIEWS = r"""
WITH pieces AS (
    SELECT *, string_split(line, '"') AS quoted, regexp_extract(line, '^[^\[]*\[([^\]]*)\]', 1) AS stamp
    FROM access_log
), fields AS (
    SELECT line_id, file_name, landed_at, line, string_split(line, ' ')[1] AS ip,
        CASE WHEN strftime(try_cast(stamp AS timestamp), '%Y-%m-%d %H:%M:%S') = stamp
              AND length(stamp) = 19 AND stamp >= '0001' THEN try_cast(stamp AS timestamp) END AS logged_at,
        string_split(quoted[2], ' ')[2] AS path, quoted[4] AS referrer, quoted[6] AS agent,
        string_split(referrer, '/')[3] AS referrer_host,
        string_split(string_split(referrer, '?')[2], '&') AS parameters
    FROM pieces
)
SELECT f.*,
    CASE WHEN contains(agent, 'Android') THEN 'Android' WHEN contains(agent, 'iPhone') THEN 'iPhone'
         WHEN agent IS NOT NULL THEN 'Default' END AS device,
    logged_at IS NOT NULL AND path IS NOT NULL AND agent IS NOT NULL AS well_formed,
    string_split(path, '?')[1] AS page,
    e.host AS engine,
    CASE WHEN e.host IS NOT NULL THEN
        coalesce(string_split([p FOR p IN parameters IF starts_with(p, e.param || '=')][1], '=')[2], '')
    END AS keyword
FROM fields f LEFT JOIN search_engines e ON e.host = f.referrer_host
"""

METRIC_ITEMS = f"""
SELECT * FROM (
    SELECT landed_at, logged_at,
        unnest(['total', 'ip', 'page', 'device', 'engine', 'keyword']) AS metric,
        unnest(['', ip, path, device, engine, nullif(keyword, '')]) AS item
    FROM ({PAGE_VIEWS})
) WHERE item IS NOT NULL
"""

VISIT_STEPS = f"""
SELECT *, lag(page) OVER in_order AS previous_page, row_number() OVER in_order AS step,
    coalesce(date_diff('second', lag(logged_at) OVER in_order, logged_at) > 1800, true) AS starts_visit
FROM (
    SELECT DISTINCT line_id, line, ip, logged_at, page, engine, keyword, device FROM ({PAGE_VIEWS}) WHERE well_formed
)
WINDOW in_order AS (PARTITION BY ip ORDER BY logged_at, line_id, line)
"""

PAGE_TRANSITIONS = f"""
SELECT previous_page AS src, page AS dst, count(*) AS weight
FROM ({VISIT_STEPS}) WHERE NOT starts_visit AND page <> previous_page GROUP BY ALL
"""

PARSED_LINES = f"""
SELECT line_id, landed_at, ip, logged_at, path, referrer, agent, device, well_formed FROM ({PAGE_VIEWS})
"""

SEARCH_REFERRALS = f"SELECT line_id, engine AS host, keyword FROM ({PAGE_VIEWS}) WHERE engine IS NOT NULL"

HOURLY_REPORT = f"""
SELECT date_trunc('hour', logged_at) AS hour_start, metric, item, count(*) AS pv
FROM ({METRIC_ITEMS}) WHERE logged_at IS NOT NULL GROUP BY ALL
"""

BATCH_TOTALS = """
WITH batches AS (
    SELECT unnest(range(midnight, midnight + INTERVAL 1 DAY, INTERVAL 10 SECOND)) AS batch_start
    FROM (SELECT DISTINCT landed_at::date::timestamp AS midnight FROM access_log)
)
SELECT batch_start, count(line) AS pv, count(DISTINCT file_name) AS file_count
FROM batches LEFT JOIN access_log ON time_bucket(INTERVAL 10 SECOND, landed_at) = batch_start
GROUP BY ALL
"""

BATCH_TOP_IPS = """
SELECT batch_start, row_number() OVER (PARTITION BY batch_start ORDER BY pv DESC, ip)::int AS place, ip, pv
FROM (
    SELECT time_bucket(INTERVAL 10 SECOND, landed_at) AS batch_start, string_split(line, ' ')[1] AS ip, count(*) AS pv
    FROM access_log GROUP BY ALL
)
QUALIFY place <= 10
"""

KEYWORD_REPORT = f"""
WITH decoded AS (
    SELECT ip, engine, path,
        CASE WHEN contains(regexp_replace(keyword, '%[0-9A-Fa-f][0-9A-Fa-f]', '', 'g'), '%') THEN keyword
             ELSE coalesce(try(url_decode(replace(keyword, '+', ' '))), keyword) END AS text
    FROM ({PAGE_VIEWS}) WHERE keyword <> ''
), searches AS (
    SELECT *, translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS keyword FROM decoded
), top_paths AS (
    SELECT keyword, path AS top_path FROM searches WHERE path IS NOT NULL GROUP BY keyword, path
    QUALIFY row_number() OVER (PARTITION BY keyword ORDER BY count(*) DESC, path) = 1
)
SELECT keyword, count(*) AS pv, count(DISTINCT ip) AS visitors, count(DISTINCT engine) AS engines, top_path
FROM searches LEFT JOIN top_paths USING (keyword) GROUP BY keyword, top_path
"""

UNLISTED_REFERRERS = f"""
SELECT referrer_host AS host, count(*) AS pv,
    count(*) FILTER (list_has_any(names, (SELECT list(param) FROM search_engines))) AS search_like_pv
FROM (SELECT *, [string_split(p, '=')[1] FOR p IN parameters IF contains(p, '=')] AS names FROM ({PAGE_VIEWS}))
WHERE referrer_host <> '' AND engine IS NULL GROUP BY referrer_host
"""

TRAFFIC_CUBE = f"""
SELECT coalesce(d, '(all)') AS log_day, coalesce(e, '(all)') AS engine, coalesce(v, '(all)') AS device,
    count(*) AS pv, count(DISTINCT ip) AS visitors, count(DISTINCT path) AS paths
FROM (
    SELECT strftime(logged_at, '%Y-%m-%d') AS d, coalesce(engine, '(none)') AS e, device AS v, ip, path
    FROM ({PAGE_VIEWS}) WHERE well_formed
)
GROUP BY CUBE (d, e, v) HAVING count(*) > 0
"""

VISIT_SOURCES = f"""
WITH numbered AS (
    SELECT *, count_if(starts_visit) OVER (PARTITION BY ip ORDER BY step) AS visit_no FROM ({VISIT_STEPS})
), visits AS (
    SELECT arg_min(coalesce(engine, ''), step) AS engine, arg_min(coalesce(keyword, ''), step) AS keyword,
        arg_min(device, step) AS device, count(*) AS views,
        date_diff('second', min(logged_at), max(logged_at)) AS duration
    FROM numbered GROUP BY ip, visit_no
)
SELECT engine, keyword, device, count(*) AS visits, sum(views)::bigint AS pv,
    count(*) FILTER (views = 1) AS bounces, sum(duration)::bigint AS total_seconds
FROM visits GROUP BY ALL
"""

PAGE_VIEW_COUNTS = f"""
SELECT metric, item, count(*) AS pv FROM ({METRIC_ITEMS}) WHERE metric <> 'total' GROUP BY ALL
UNION ALL SELECT 'total', '', count(*) FROM access_log
"""

TOP_ITEMS = f"""
SELECT metric, row_number() OVER (PARTITION BY metric ORDER BY pv DESC, item)::int AS place, item, pv
FROM ({PAGE_VIEW_COUNTS}) WHERE pv > 0 QUALIFY place <= 10
"""

WINDOW_COUNTS = f"""
SELECT time_bucket(INTERVAL 10 SECOND, logged_at) AS window_start, metric, item, count(*) AS pv
FROM ({METRIC_ITEMS}) WHERE landed_at <= logged_at + INTERVAL 60 SECOND GROUP BY ALL
"""

CLOSED_WINDOW_COUNTS = f"""
WITH items AS (
    SELECT *, time_bucket(INTERVAL 6 HOUR, landed_at) AS batch,
        time_bucket(INTERVAL 10 SECOND, logged_at) AS window_start, window_start + INTERVAL 10 SECOND AS window_end
    FROM ({METRIC_ITEMS}) WHERE logged_at <= landed_at
), batches AS (
    SELECT batch, max(logged_at) - INTERVAL 60 SECOND AS reached FROM items GROUP BY batch
), watermarks AS (
    SELECT batch, max(reached) OVER () AS at_end, greatest(
        TIMESTAMP '1970-01-01', max(reached) OVER (ORDER BY batch ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
    ) AS at_start
    FROM batches
)
SELECT window_start, metric, item, count(*) AS pv
FROM items JOIN watermarks USING (batch) WHERE window_end > at_start AND window_end <= at_end GROUP BY ALL
"""

IDLE_PERIODS = """
SELECT lag(start) OVER in_order + INTERVAL 10 SECOND AS idle_from, start AS idle_until,
    date_diff('second', idle_from, idle_until) // 10 AS idle_intervals,
    lag(pv) OVER in_order AS pv_before, pv AS pv_after
FROM (SELECT time_bucket(INTERVAL 10 SECOND, landed_at) AS start, count(*) AS pv FROM access_log GROUP BY ALL)
WINDOW in_order AS (ORDER BY start)
QUALIFY idle_intervals > 0
"""

IP_TOTALS = f"""
SELECT ip, count(*) AS pv, count(engine) AS search_pv, min(logged_at) AS first_seen, max(logged_at) AS last_seen
FROM ({PAGE_VIEWS}) GROUP BY ALL
"""

BURSTS = f"""
SELECT time_bucket(INTERVAL 10 SECOND, logged_at) - to_seconds(earlier) AS window_start, ip,
    count(*) AS pv, min(logged_at) AS first_at, max(logged_at) AS last_at
FROM (SELECT ip, logged_at, unnest(range(0, 60, 10)) AS earlier FROM ({PAGE_VIEWS}) WHERE well_formed)
GROUP BY ALL HAVING count(*) >= 20
"""

VISITS = f"""
WITH gaps AS (
    SELECT ip, logged_at, device,
        date_diff('second', lag(logged_at) OVER (PARTITION BY ip ORDER BY logged_at), logged_at) AS silence
    FROM ({PAGE_VIEWS}) WHERE well_formed
), numbered AS (
    SELECT *, count(*) FILTER (silence > 1800) OVER (PARTITION BY ip ORDER BY logged_at) AS visit_no FROM gaps
)
SELECT ip, min(logged_at) AS started_at, max(logged_at) AS ended_at, count(*) AS pv,
    count(*) FILTER (device <> 'Default') AS mobile_pv
FROM numbered GROUP BY ip, visit_no
"""

TOP_KEYWORDS = f"""
SELECT hour_start, row_number() OVER (PARTITION BY hour_start ORDER BY pv DESC, item)::int AS place,
    item AS keyword, pv
FROM ({HOURLY_REPORT}) WHERE metric = 'keyword' QUALIFY place <= 10
"""

# Exact baselines for the three approximate queries.

EXACT_VISITORS = f"""
SELECT page, coalesce(log_day, '(all)') AS period, count(*) AS pv, count(DISTINCT ip) AS visitors
FROM (SELECT *, strftime(logged_at, '%Y-%m-%d') AS log_day FROM ({PAGE_VIEWS}) WHERE well_formed)
GROUP BY GROUPING SETS ((page, log_day), (page))
"""

EXACT_ITEM_SHARES = f"""
SELECT metric, item, pv, sum(pv) OVER (PARTITION BY metric)::bigint AS metric_total
FROM ({PAGE_VIEW_COUNTS}) WHERE metric IN ('ip', 'page', 'keyword')
"""

SORTED_DELAYS = f"""
SELECT date_trunc('hour', landed_at) AS hour_start,
    list_sort(list(date_diff('second', logged_at, date_trunc('second', landed_at)))) AS delays
FROM ({PAGE_VIEWS}) WHERE logged_at IS NOT NULL GROUP BY ALL
"""
