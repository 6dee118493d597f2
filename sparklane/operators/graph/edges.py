"""Parse edge list lines (`src dst` or `src dst weight`) and merge duplicate edges."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparklane.functions.ipv4 import address_to_number
from sparklane.functions.text import split_fields, whole_number
from sparklane.operators.columns import compute_once

# A line with the wrong number of tokens is parsed as a self-loop of weight 1 on this vertex.
PLACEHOLDER_VERTEX = 0

_SPACE_AND_CONTROLS = "".join(map(chr, range(ord(" ") + 1)))

# Summary counts, as SQL aggregates over the lines of one unordered vertex pair.
_LINE_COUNTS = {
    "line_count": "count(*)",
    "placeholder_lines": "count_if(placeholder)",
    "rejected_lines": "count_if(rejected)",
}
_EDGE_COUNTS = {
    "edge_count": "int(bool_or(src <= dst)) + int(bool_or(src > dst))",
    "self_loops": "int(bool_or(src = dst))",
    "mutual_pairs": "int(bool_or(src < dst) AND bool_or(src > dst))",
}


@dataclass(frozen=True)
class EdgeFormat:
    """Parsing options: the token delimiter, and whether ids are dotted IPv4 addresses rather than 64-bit integers.

    A `strict` format rejects lines with the wrong number of tokens instead of substituting the placeholder edge.
    """

    delimiter: str = " "
    addresses: bool = False
    strict: bool = False


NUMERIC_IDS = EdgeFormat()
ADDRESS_IDS = EdgeFormat(addresses=True)


def parse_edge_lines(
    lines: DataFrame, edge_format: EdgeFormat = NUMERIC_IDS
) -> DataFrame:
    """Parse each line into `src`, `dst` and `weight`, adding `placeholder` and `rejected` flags.

    A line is rejected if an id or the weight cannot be parsed, or if the weight is below 1.
    """
    parse_id = address_to_number if edge_format.addresses else whole_number
    src, dst, weight = (
        F.btrim(F.get("tokens", index), F.lit(_SPACE_AND_CONTROLS))
        for index in range(3)
    )
    token_count = F.array_size("tokens")
    is_edge = token_count.isin(2, 3)
    fallback_id = None if edge_format.strict else PLACEHOLDER_VERTEX
    parsed_df = compute_once(
        compute_once(lines, tokens=split_fields(F.col("line"), edge_format.delimiter)),
        src=F.when(is_edge, parse_id(src)).otherwise(fallback_id),
        dst=F.when(is_edge, parse_id(dst)).otherwise(fallback_id),
        weight=F.when(token_count == 3, whole_number(weight)).otherwise(1),
        placeholder=~(is_edge | F.lit(edge_format.strict)),
    )
    is_rejected = F.expr("src IS NULL OR dst IS NULL OR weight IS NULL OR weight < 1")
    return parsed_df.withColumn("rejected", is_rejected).drop("tokens")


def merge_edges(parsed_df: DataFrame) -> DataFrame:
    """Aggregate accepted lines into one edge per directed pair, with the total `weight` and `line_count`."""
    pairs = parsed_df.filter("NOT rejected").groupBy("src", "dst")
    return pairs.agg(F.sum("weight").alias("weight"), F.count("*").alias("line_count"))


def merge_directions(edges: DataFrame) -> DataFrame:
    """Merge both directions into one edge per unordered pair, with the lower id as `src`. Self-loops are kept."""
    pairs = edges.groupBy(
        F.least("src", "dst").alias("src"), F.greatest("src", "dst").alias("dst")
    )
    return pairs.agg(F.sum("weight").alias("weight"))


def explode_endpoints(edges: DataFrame) -> DataFrame:
    """Explode each edge into one row per endpoint (`vertex_id`), with `outgoing` true for the source."""
    endpoints = edges.select(
        "*", F.explode(F.expr("array(true, false)")).alias("outgoing")
    )
    return endpoints.withColumn("vertex_id", F.expr("IF(outgoing, src, dst)"))


def summarise_lines(parsed_df: DataFrame) -> DataFrame:
    """Return a one-row summary of graph size, weight and data quality from a single scan of the parsed lines.

    Lines are aggregated by unordered pair, then by vertex. Each pair's counts go to its lower endpoint only.
    """
    endpoints = explode_endpoints(_aggregate_unordered_pairs(parsed_df))
    vertices = endpoints.groupBy("vertex_id").agg(
        *(
            F.expr(f"sum({name}) FILTER (WHERE outgoing) AS {name}")
            for name in _LINE_COUNTS | _EDGE_COUNTS
        ),
        F.expr("sum(weight) AS node_weight"),
        F.expr("bool_or(IF(outgoing, leads_up, leads_down)) AS sender"),
    )
    metrics = {
        **{name: F.sum(name) for name in _LINE_COUNTS},
        "vertex_count": F.count("vertex_id"),
        **{name: F.sum(name) for name in _EDGE_COUNTS},
        "sinks": F.count_if(~F.col("sender")),
        "total_weight": F.sum("node_weight"),
        "max_node_weight": F.max("node_weight"),
    }
    return vertices.agg(
        *(F.zeroifnull(metric).alias(name) for name, metric in metrics.items())
    )


def _aggregate_unordered_pairs(parsed_df: DataFrame) -> DataFrame:
    """Aggregate counts, `weight` and direction flags per unordered pair, with the lower id as `src`.

    Rejected lines are grouped under a null `src` and `dst`.
    """
    edges = parsed_df.withColumns(
        {
            name: F.when(~F.col("rejected"), F.col(name))
            for name in ("src", "dst", "weight")
        }
    )
    return edges.groupBy(
        F.least("src", "dst").alias("src"), F.greatest("src", "dst").alias("dst")
    ).agg(
        *(
            F.expr(count_sql).alias(name)
            for name, count_sql in (_LINE_COUNTS | _EDGE_COUNTS).items()
        ),
        F.expr("sum(weight) AS weight"),
        F.expr("bool_or(src <= dst) AS leads_up"),
        F.expr("bool_or(src > dst) AS leads_down"),
    )
