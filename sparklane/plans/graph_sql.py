"""Expected results for the graph queries, as DuckDB SQL over views named after the source tables."""

_TOKENS = r"[regexp_replace(t, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') FOR t IN string_split(rtrim(line, ' '), ' ')]"
_NUMBER = "if(regexp_full_match(t, '[+-]?[0-9]+'), try_cast(t AS bigint), NULL)"
_OCTETS = "[try_cast(o AS bigint) FOR o IN string_split(t, '.')]"
_ADDRESS = rf"""
CASE WHEN regexp_full_match(t, '[0-9]{{1,3}}(\.[0-9]{{1,3}}){{3}}') AND list_max({_OCTETS}) <= 255
     THEN list_reduce({_OCTETS}, lambda high, low: high * 256 + low) END
"""


def _parsed_lines_sql(table: str, parse_id_expr: str) -> str:
    return f"""
    SELECT line_no, line, len(tokens) NOT IN (2, 3) AS placeholder,
        if(placeholder, 0, ids[1]) AS src, if(placeholder, 0, ids[2]) AS dst,
        if(len(tokens) = 3, [{_NUMBER} FOR t IN tokens][3], 1) AS weight,
        src IS NULL OR dst IS NULL OR coalesce(weight, 0) < 1 AS rejected
    FROM (SELECT *, [{parse_id_expr} FOR t IN tokens] AS ids FROM (SELECT *, {_TOKENS} AS tokens FROM {table}))
    """


PARSED_LINES = _parsed_lines_sql("edge_lines", _NUMBER)
PARSED_ADDRESS_LINES = _parsed_lines_sql("ip_edge_lines", _ADDRESS)

MERGED_EDGES = f"""
SELECT src, dst, sum(weight)::bigint AS weight, count(*) AS line_count
FROM ({PARSED_LINES}) WHERE NOT rejected GROUP BY src, dst
"""

MERGED_ADDRESS_EDGES = f"""
SELECT src, dst,
    concat_ws('.', src >> 24, (src >> 16) % 256, (src >> 8) % 256, src % 256) AS src_address,
    concat_ws('.', dst >> 24, (dst >> 16) % 256, (dst >> 8) % 256, dst % 256) AS dst_address,
    sum(weight)::bigint AS weight, count(*) AS line_count
FROM ({PARSED_ADDRESS_LINES}) WHERE NOT rejected GROUP BY src, dst
"""

DEGREES = f"""
WITH edges AS ({MERGED_EDGES})
SELECT vertex_id, coalesce(i.weight, 0)::bigint AS in_weight, coalesce(o.weight, 0)::bigint AS out_weight,
    coalesce(i.edges, 0) AS in_edges, coalesce(o.edges, 0) AS out_edges
FROM (SELECT dst AS vertex_id, sum(weight) AS weight, count(*) AS edges FROM edges GROUP BY dst) i
FULL JOIN (SELECT src AS vertex_id, sum(weight) AS weight, count(*) AS edges FROM edges GROUP BY src) o
USING (vertex_id)
"""

INITIAL_STATE = f"""
SELECT vertex_id, in_weight, out_weight, vertex_id AS community, in_weight AS sigma_tot,
    0::bigint AS internal_weight, in_weight + out_weight AS node_weight
FROM ({DEGREES})
"""

SUMMARY = f"""
WITH lines AS ({PARSED_LINES}), edges AS ({MERGED_EDGES}), vertices AS ({DEGREES})
SELECT (SELECT count(*) FROM lines) AS line_count,
    (SELECT count(*) FROM lines WHERE placeholder) AS placeholder_lines,
    (SELECT count(*) FROM lines WHERE rejected) AS rejected_lines,
    (SELECT count(*) FROM vertices) AS vertex_count,
    (SELECT count(*) FROM edges) AS edge_count,
    (SELECT count(*) FROM edges WHERE src = dst) AS self_loops,
    (SELECT count(*) FROM edges a JOIN edges b ON a.src = b.dst AND a.dst = b.src AND a.src < a.dst) AS mutual_pairs,
    (SELECT count(*) FROM vertices WHERE out_edges = 0) AS sinks,
    (SELECT coalesce(2 * sum(weight), 0)::bigint FROM edges) AS total_weight,
    (SELECT coalesce(max(in_weight + out_weight), 0) FROM vertices) AS max_node_weight
"""

SUBNET_MODULARITY = f"""
WITH edges AS ({MERGED_ADDRESS_EDGES}), hosts AS (
    SELECT host // 256 AS community, sum(weight) AS k, sum(inside) AS a, bool_or(sends) AS sends
    FROM (
        SELECT src AS host, weight, if(src // 256 = dst // 256, weight, 0) AS inside, true AS sends FROM edges
        UNION ALL SELECT dst, weight, 0, false FROM edges
    ) GROUP BY host
)
SELECT community, count(*) AS members, sum(k)::bigint AS degree_sum, sum(a)::bigint AS inside_weight,
    2 * sum(a) / m - (sum(k) / m) ** 2 AS standard_term,
    coalesce(sum(greatest(0, a / m - s * k / (m * m))) FILTER (sends), 0) AS clamped_term
FROM (SELECT *, sum(k) OVER () AS m, sum(k) FILTER (sends) OVER (PARTITION BY community) AS s FROM hosts)
GROUP BY community, m
"""

COMPRESSED_SUBNETS = f"""
WITH pairs AS (
    SELECT least(src, dst) // 256 AS low, greatest(src, dst) // 256 AS high, sum(weight)::bigint AS weight
    FROM ({MERGED_ADDRESS_EDGES}) GROUP BY ALL
)
SELECT 'edge' AS kind, low AS src, high AS dst, weight, NULL::bigint AS node_weight, NULL::bigint AS sigma_tot
FROM pairs WHERE low < high
UNION ALL
SELECT 'vertex', subnet, subnet, sum(if(low = high, weight, 0))::bigint, sum(if(low < high, weight, 0))::bigint,
    sum(if(subnet = high, weight, 0))::bigint
FROM (SELECT *, unnest([low, high]) AS subnet FROM pairs) GROUP BY subnet
"""
