"""Expected results for the listing queries, as DuckDB SQL over views named after the source tables."""

_CLASSES = "class_one, class_two, class_three, class_four"
_CREDIT = "seller_credit, score_description, score_service, score_delivery"
_LATEST_FIRST = "ORDER BY fetched_at DESC, page_id DESC, item_pos DESC"

SEARCH_FRONTIER = r"""
WITH categories AS (
    SELECT line_no, f[2] AS class_one, f[3] AS class_two, f[4] AS class_three, f[5] AS class_four
    FROM (
        SELECT line_no, string_split(regexp_replace(line, '^[\t-\r ]+|[\t-\r ]+$', '', 'g'), chr(9)) AS f
        FROM category_lines
    ) WHERE len(f) >= 5
)
SELECT line_no, page_no, class_one, class_two, class_three, class_four,
    'http://s.shop.example/search?q='
    || replace(replace(url_encode(class_three || ' ' || class_four), '%2F', '/'), '~', '%7E')
    || if(page_no > 0, '&bcoffset=1&s=' || (44 * page_no), '') AS url
FROM (SELECT *, unnest([0, 1, 2]) AS page_no FROM categories)
"""

PARSED_PAGES = """
WITH payloads AS (
    SELECT *,
        left(substr([l FOR l IN string_split(html, chr(10)) IF starts_with(l, '    g_page_config = ')][1], 21), -1)
        AS payload
    FROM listing_pages
), lists AS (
    SELECT *, json_extract(if(json_valid(payload), payload, NULL), '$.mods.itemlist.data.auctions') AS auctions
    FROM payloads
)
SELECT *,
    CASE WHEN html IS NULL THEN 'fetch_failed' WHEN payload IS NULL THEN 'no_payload'
         WHEN NOT json_valid(payload) THEN 'bad_json' WHEN json_type(auctions) = 'ARRAY' THEN 'ok'
         ELSE 'no_list' END AS status
FROM lists
"""

ALL_ITEMS = f"""
WITH listed AS (
    SELECT page_id, fetched_at, {_CLASSES}, len(items) AS item_count,
        unnest(items) AS item, unnest(range(len(items)))::int AS item_pos
    FROM (SELECT *, json_extract(auctions, '$[*]') AS items FROM ({PARSED_PAGES}) WHERE status = 'ok')
), fields AS (
    SELECT * EXCLUDE item, fetched_at::date AS crawl_date,
        item ->> 'detail_url' AS address, item ->> 'nid' AS goods_id, item ->> 'raw_title' AS goods_name,
        item ->> 'user_id' AS store_id, item ->> 'nick' AS store_name,
        (item ->> '$.shopcard.isTmall')::boolean::int AS is_tmall,
        item ->> 'item_loc' AS location_city, item ->> 'shopLink' AS store_url,
        (item ->> '$.shopcard.sellerCredit')::int AS seller_credit,
        (item ->> '$.shopcard.description[0]')::int AS score_description,
        (item ->> '$.shopcard.service[0]')::int AS score_service,
        (item ->> '$.shopcard.delivery[0]')::int AS score_delivery,
        item ->> 'view_price' AS view_price, item ->> 'view_fee' AS view_fee
    FROM listed
)
SELECT *,
    list_position([
        address IS NULL, goods_id IS NULL, goods_name IS NULL, store_id IS NULL, store_name IS NULL,
        is_tmall IS NULL, location_city IS NULL, store_url IS NULL, seller_credit IS NULL, score_description IS NULL,
        score_service IS NULL, score_delivery IS NULL, view_price IS NULL, view_fee IS NULL
    ], true) AS fault,
    min(item_pos) FILTER (fault IS NOT NULL) OVER (PARTITION BY page_id) AS first_bad
FROM fields
"""

PAGE_STATUS = f"""
SELECT page_id, status, length(payload)::int AS payload_chars,
    if(status = 'ok', json_array_length(auctions), NULL)::int AS item_count
FROM ({PARSED_PAGES})
"""

_PRICE = r"'[0-9]{1,10}(\.[0-9]{1,2})?'"

TYPED_ITEMS = f"""
SELECT page_id, item_pos, fetched_at, {_CLASSES}, goods_id, goods_name, 'http:' || address AS detail_url,
    if(regexp_full_match(view_price, {_PRICE}), view_price, NULL)::decimal(12,2) AS price,
    if(regexp_full_match(view_fee, {_PRICE}), view_fee, NULL)::decimal(12,2) AS express_price,
    store_id, store_name, store_url, location_city, is_tmall, {_CREDIT}
FROM ({ALL_ITEMS}) WHERE fault IS NULL
"""

ITEM_REJECTS = f"""
SELECT page_id, item_pos, goods_id,
    ['detail_url', 'nid', 'raw_title', 'user_id', 'nick', 'isTmall', 'item_loc', 'shopLink', 'sellerCredit',
     'description', 'service', 'delivery', 'view_price', 'view_fee'][fault] AS missing_field,
    item_pos = first_bad AS ends_page, (item_count - item_pos - 1)::int AS items_after
FROM ({ALL_ITEMS}) WHERE fault IS NOT NULL
"""

CRAWL_YIELD = f"""
SELECT fetched_at::date AS crawl_date, class_one, count(DISTINCT page_id) AS pages,
    count(DISTINCT page_id) FILTER (status = 'ok') AS usable_pages,
    count(item_pos) FILTER (fault IS NULL) AS complete_items, count(fault) AS bad_items,
    count(*) FILTER (fault IS NULL AND item_pos > first_bad) AS items_cut_off
FROM ({PARSED_PAGES}) LEFT JOIN (SELECT page_id, item_pos, fault, first_bad FROM ({ALL_ITEMS})) USING (page_id)
GROUP BY ALL
"""

TAGGED_RECORDS = f"""
WITH kept AS (SELECT * FROM ({ALL_ITEMS}) WHERE first_bad IS NULL OR item_pos <= first_bad)
SELECT page_id, item_pos, 'goods_base_info' AS tag,
    concat_ws('|', goods_id, goods_name, store_id, class_one, class_two, class_three, crawl_date) AS record
FROM kept WHERE fault IS NULL OR fault > 5
UNION ALL
SELECT page_id, item_pos, 'store_base_info', concat_ws('|', store_id, store_name, is_tmall, location_city, crawl_date)
FROM kept WHERE fault IS NULL OR fault > 8
UNION ALL
SELECT page_id, item_pos, 'store_credit_info', concat_ws('|', store_id, {_CREDIT}, crawl_date)
FROM kept WHERE fault IS NULL OR fault > 12
"""

DAILY_SALES = f"""
SELECT goods_id, fetched_at::date AS crawl_date, store_id, price, express_price, detail_url,
    count(*) OVER (PARTITION BY goods_id, crawl_date) AS sightings
FROM ({TYPED_ITEMS}) QUALIFY row_number() OVER (PARTITION BY goods_id, crawl_date {_LATEST_FIRST}) = 1
"""

REMAINING_FRONTIER = f"""
WITH frontier AS (
    SELECT * FROM ({SEARCH_FRONTIER}) QUALIFY line_no = min(line_no) OVER (PARTITION BY {_CLASSES})
)
SELECT line_no, page_no, url, count(page_id) AS attempts, max(fetched_at) AS last_attempt_at,
    first(status ORDER BY fetched_at DESC, page_id DESC) AS last_status
FROM frontier LEFT JOIN ({PARSED_PAGES}) USING ({_CLASSES}, page_no)
GROUP BY ALL HAVING count(*) FILTER (status = 'ok') = 0
"""

CURRENT_GOODS = f"""
SELECT goods_id, goods_name, store_id, class_one, class_two, class_three, price,
    min(fetched_at) OVER product AS first_seen, max(fetched_at) OVER product AS last_seen,
    count(*) OVER product AS sightings
FROM ({TYPED_ITEMS})
WINDOW product AS (PARTITION BY goods_id)
QUALIFY row_number() OVER (PARTITION BY goods_id {_LATEST_FIRST}) = 1
"""

CURRENT_STORES = f"""
SELECT store_id, store_name, is_tmall, location_city, {_CREDIT},
    min(fetched_at) OVER store AS first_seen, max(fetched_at) OVER store AS last_seen
FROM ({TYPED_ITEMS})
WINDOW store AS (PARTITION BY store_id)
QUALIFY row_number() OVER (PARTITION BY store_id {_LATEST_FIRST}) = 1
"""

CREDIT_HISTORY = f"""
WITH days AS (
    SELECT store_id, fetched_at::date AS crawl_date, {_CREDIT}, [{_CREDIT}] AS state
    FROM ({TYPED_ITEMS}) QUALIFY row_number() OVER (PARTITION BY store_id, crawl_date {_LATEST_FIRST}) = 1
), changes AS (
    SELECT *, state IS DISTINCT FROM lag(state) OVER (PARTITION BY store_id ORDER BY crawl_date) AS changed FROM days
), versions AS (
    SELECT store_id, min(crawl_date) AS valid_from, {_CREDIT}, count(*)::int AS days_seen
    FROM (SELECT *, count_if(changed) OVER (PARTITION BY store_id ORDER BY crawl_date) AS version_no FROM changes)
    GROUP BY store_id, version_no, {_CREDIT}
)
SELECT store_id, valid_from, lead(valid_from) OVER (PARTITION BY store_id ORDER BY valid_from) AS valid_to,
    {_CREDIT}, days_seen
FROM versions
"""

PRICE_CHANGES = f"""
SELECT goods_id, crawl_date, store_id, lag(crawl_date) OVER by_date AS previous_date,
    lag(price) OVER by_date AS old_price, price AS new_price,
    (new_price - old_price)::double / nullif(old_price, 0)::double AS change_ratio
FROM ({DAILY_SALES}) WHERE price IS NOT NULL
WINDOW by_date AS (PARTITION BY goods_id ORDER BY crawl_date)
QUALIFY new_price <> old_price
"""

CATEGORY_ROLLUP = f"""
WITH goods AS (
    SELECT class_one AS c1, class_two AS c2, class_three AS c3, store_id, is_tmall, price
    FROM ({TYPED_ITEMS}) QUALIFY row_number() OVER (PARTITION BY goods_id {_LATEST_FIRST}) = 1
)
SELECT (3 - grouping(c1) - grouping(c2) - grouping(c3))::int AS tree_depth,
    coalesce(c1, '(all)') AS class_one, coalesce(c2, '(all)') AS class_two, coalesce(c3, '(all)') AS class_three,
    count(*) AS goods_count, count(DISTINCT store_id) AS store_count, sum(is_tmall)::bigint AS tmall_goods,
    min(price) AS min_price, max(price) AS max_price, avg(price) AS mean_price
FROM goods GROUP BY ROLLUP (c1, c2, c3) HAVING count(*) > 0
"""

TOP_STORES = f"""
WITH items AS ({TYPED_ITEMS}), ranges AS (
    SELECT class_one, class_two, store_id, count(DISTINCT goods_id) AS goods_count FROM items GROUP BY ALL
), sizes AS (
    SELECT class_one, class_two, count(DISTINCT goods_id) AS category_goods FROM items GROUP BY ALL
)
SELECT class_one, class_two,
    row_number() OVER (PARTITION BY class_one, class_two ORDER BY goods_count DESC, seller_credit DESC, store_id)::int
    AS place,
    store_id, store_name, seller_credit, goods_count, goods_count / category_goods AS share
FROM ranges JOIN sizes USING (class_one, class_two) JOIN ({CURRENT_STORES}) USING (store_id)
QUALIFY place <= 10
"""

CITY_REPORT = f"""
WITH kept AS (
    SELECT *, coalesce(fault, 99) AS reach FROM ({ALL_ITEMS}) WHERE first_bad IS NULL OR item_pos <= first_bad
), ranges AS (
    SELECT store_id, count(DISTINCT goods_id) AS goods FROM kept WHERE reach > 5 GROUP BY ALL
), stores AS (
    SELECT store_id, location_city, is_tmall FROM kept WHERE reach > 8
    QUALIFY row_number() OVER (PARTITION BY store_id {_LATEST_FIRST}) = 1
), credit AS (
    SELECT store_id, {_CREDIT} FROM kept WHERE reach > 12
    QUALIFY row_number() OVER (PARTITION BY store_id {_LATEST_FIRST}) = 1
)
SELECT location_city, is_tmall, count(*) AS store_count, sum(goods)::bigint AS goods_count,
    count(seller_credit) AS rated_stores, avg(seller_credit) AS mean_credit, avg(score_description) AS mean_description,
    avg(score_service) AS mean_service, avg(score_delivery) AS mean_delivery
FROM stores LEFT JOIN ranges USING (store_id) LEFT JOIN credit USING (store_id) GROUP BY ALL
"""

CRAWL_DIFFERENCES = f"""
WITH snapshots AS (
    SELECT {_CLASSES}, fetched_at::date AS crawl_date, page_no, page_id FROM ({PARSED_PAGES}) WHERE status = 'ok'
    QUALIFY row_number() OVER (PARTITION BY {_CLASSES}, crawl_date, page_no ORDER BY fetched_at DESC, page_id DESC) = 1
), crawls AS (
    SELECT *, lag(crawl_date) OVER (PARTITION BY {_CLASSES} ORDER BY crawl_date) AS previous_date
    FROM (SELECT DISTINCT {_CLASSES}, crawl_date FROM snapshots)
), shared AS (
    SELECT * EXCLUDE (page_id, old_id), unnest([old_id, page_id]) AS page_id, unnest([true, false]) AS is_old
    FROM crawls JOIN snapshots USING ({_CLASSES}, crawl_date)
    JOIN (SELECT * RENAME (crawl_date AS previous_date, page_id AS old_id) FROM snapshots)
    USING ({_CLASSES}, previous_date, page_no)
), ranks AS (
    SELECT {_CLASSES}, crawl_date, goods_id, previous_date,
        min(44::bigint * page_no + item_pos + 1) FILTER (is_old) AS old_rank,
        min(44::bigint * page_no + item_pos + 1) FILTER (NOT is_old) AS new_rank
    FROM shared JOIN (SELECT page_id, item_pos, goods_id FROM ({TYPED_ITEMS})) USING (page_id) GROUP BY ALL
)
SELECT *, CASE WHEN old_rank IS NULL THEN 'entered' WHEN new_rank IS NULL THEN 'left'
               WHEN new_rank < old_rank THEN 'up' ELSE 'down' END AS movement
FROM ranks WHERE old_rank IS DISTINCT FROM new_rank
"""

# Exact reference values for the approximate price quantiles.
SORTED_PRICES = f"""
SELECT class_one, fetched_at::date AS crawl_date, list_sort(list(price)) AS prices
FROM ({TYPED_ITEMS}) WHERE price IS NOT NULL GROUP BY ALL
"""

STORE_APPEARANCES = f"SELECT DISTINCT page_id, store_id FROM ({TYPED_ITEMS})"
