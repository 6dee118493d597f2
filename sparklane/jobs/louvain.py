"""Multi-level Louvain community detection on directed graphs, with a checkpoint after each level."""

import logging
from collections.abc import Callable
from dataclasses import asdict, dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparklane.jobs.graph import load_edges
from sparklane.operators.graph.edges import NUMERIC_IDS, EdgeFormat
from sparklane.operators.graph.levels import Graph, compress, build_community_paths
from sparklane.operators.graph.louvain import Labelling, StopRule, run_local_phase
from sparklane.operators.sizing import create_loop_session
from sparklane.operators.skew import with_group_size
from sparklane.session import in_session, run_concurrently
from sparklane.storage import files
from sparklane.storage.sinks import write_summary, write_table
from sparklane.storage.workspace import scratch_scope

logger = logging.getLogger(__name__)

# The next level runs only if the current one reaches this pass count and exceeds this modularity gain.
MIN_LEVEL_PASSES = 3
MIN_LEVEL_GAIN = 0.001

_VERTICES_PATH = "level_vertices/level_no={}"
_EDGES_PATH = "level_edges/level_no={}"

_VERTEX_SCHEMA = "vertex_id bigint, community bigint, sigma_tot bigint, internal_weight bigint, node_weight bigint"
_EDGE_SCHEMA = "src bigint, dst bigint, weight bigint"
_TRACE_SCHEMA = (
    "level_no int, passes int, q double, vertex_count bigint, edge_count bigint, community_count bigint, "
    "total_weight bigint, accepted boolean"
)
_REPORT_SCHEMA = (
    "last_level int, last_q double, accepted_q double, last_communities bigint, accepted_communities bigint, "
    "last_modularity double, accepted_modularity double"
)


@dataclass(frozen=True)
class LevelStats:
    """Statistics for a completed level. `accepted` is true if the run continues to another level."""

    level_no: int
    passes: int
    q: float
    vertex_count: int
    edge_count: int
    community_count: int
    total_weight: int
    accepted: bool


# Hooks receive a level's statistics, vertices and edges. The final hook also receives the last accepted modularity.
LevelHook = Callable[[LevelStats, DataFrame, DataFrame], None]
FinalHook = Callable[[LevelStats, DataFrame, DataFrame, float], None]


class LevelStore:
    """Reads and writes a run's output: `level_vertices` and `level_edges`, partitioned by `level_no`, and `trace`.

    A level is committed once its statistics file exists in `finished`. That file is written last.
    """

    def __init__(self, spark: SparkSession, output: str):
        self._spark = spark
        self.output = output
        commit_paths = (
            f"{output}/finished/{name}"
            for name in files.list_names(spark, f"{output}/finished")
        )
        self.levels = [
            LevelStats(**files.read_json(spark, path)) for path in commit_paths
        ]

    def vertices(self, level_no: int) -> DataFrame:
        """Read a level's vertex state as of its final pass."""
        return self._spark.read.schema(_VERTEX_SCHEMA).parquet(
            f"{self.output}/{_VERTICES_PATH.format(level_no)}"
        )

    def edges(self, level_no: int) -> DataFrame:
        """Read the edges of a level's graph."""
        return self._spark.read.schema(_EDGE_SCHEMA).parquet(
            f"{self.output}/{_EDGES_PATH.format(level_no)}"
        )

    def all_vertices(self) -> DataFrame:
        """Read the vertices of all committed levels, with their `level_no`."""
        vertices = self._spark.read.schema(f"{_VERTEX_SCHEMA}, level_no int").parquet(
            f"{self.output}/level_vertices"
        )
        return vertices.filter(F.col("level_no") < len(self.levels)).select(
            "level_no", *vertices.columns[:-1]
        )

    def trace(self) -> DataFrame:
        """Read the statistics for all levels. Returns no rows for an empty graph."""
        return (
            self._spark.read.schema(_TRACE_SCHEMA)
            .parquet(f"{self.output}/trace")
            .filter("vertex_count > 0")
        )

    def final_labels(self) -> DataFrame:
        """Return each original vertex's `community_path` through the levels and its final `community`."""
        return build_community_paths(
            [
                self.vertices(level.level_no).select("vertex_id", "community")
                for level in self.levels
            ]
        )

    def compress_last(self, partitions: int | None = None) -> Graph:
        """Build the graph whose vertices are the communities of the last committed level."""
        last_level = self.levels[-1]
        loop_session = create_loop_session(
            self._spark, last_level.edge_count + last_level.vertex_count, partitions
        )
        edges, vertices = (
            in_session(loop_session, read(last_level.level_no))
            for read in (self.edges, self.vertices)
        )
        return compress(edges, vertices).in_session(self._spark)

    def add(self, level: LevelStats, vertices: DataFrame, edges: DataFrame) -> None:
        """Write and commit the next level. Skips level 0's edges, by far the largest set, which are loaded in place."""
        tables = (
            {_VERTICES_PATH: vertices, _EDGES_PATH: edges}
            if self.levels
            else {_VERTICES_PATH: vertices}
        )
        paths = (
            f"{self.output}/{path_template.format(level.level_no)}"
            for path_template in tables
        )
        trace = [asdict(stats) for stats in (*self.levels, level)]
        run_concurrently(
            self._spark,
            *(
                partial(write_table, df, path)
                for df, path in zip(tables.values(), paths)
            ),
            lambda: write_summary(
                self._spark, trace, _TRACE_SCHEMA, f"{self.output}/trace"
            ),
        )
        files.publish_json(
            self._spark,
            f"{self.output}/finished/{level.level_no:04d}.json",
            asdict(level),
        )
        self.levels.append(level)


def detect_communities(
    lines: DataFrame,
    output: str,
    edge_format: EdgeFormat = NUMERIC_IDS,
    stop_rule: StopRule | None = None,
    partitions: int | None = None,
    on_level: LevelHook | None = None,
    on_finish: FinalHook | None = None,
) -> LevelStore:
    """Detect communities in an edge list, compress the graph and repeat while modularity improves.

    Rerunning with the same `output` resumes after the last committed level without reading `lines`.
    If `partitions` is not set, the partition count is derived from the size of each level.
    """
    stop_rule = stop_rule or StopRule()
    _save_or_validate_settings(
        lines.sparkSession, output, asdict(edge_format) | asdict(stop_rule)
    )
    store = LevelStore(lines.sparkSession, output)
    while not store.levels or store.levels[-1].accepted:
        with scratch_scope(lines.sparkSession):
            if store.levels:
                graph = store.compress_last(partitions)
            else:
                graph = Graph.of(
                    load_edges(
                        lines, output, edge_format, partitions, _EDGES_PATH.format(0)
                    )
                )
            labelling = run_local_phase(graph, stop_rule, partitions)
            store.add(
                _build_level_stats(store.levels, graph, labelling),
                labelling.vertices,
                graph.edges,
            )
        logger.info("saved %s", store.levels[-1])
        _call_hook(on_level, store)
    _call_hook(on_finish, store, _get_accepted_modularity(store.levels))
    return store


def write_membership(spark: SparkSession, output: str) -> DataFrame:
    """Build the `membership` table, including community sizes, from the levels saved in `output`."""
    labels = with_group_size(
        LevelStore(spark, output).final_labels(),
        "community_size",
        "community",
        "vertex_id",
    )
    membership = labels.select(
        "vertex_id", "community_path", "community", "community_size"
    )
    return write_table(membership, f"{output}/membership")


def write_final_report(
    output: str,
    last: LevelStats,
    vertices: DataFrame,
    edges: DataFrame,
    accepted_q: float,
) -> None:
    """Write a `report` comparing the last accepted clustering with the final one. Bind `output` to get a `FinalHook`.

    The last level's graph is the compressed accepted clustering, and compression preserves standard modularity, so
    both scores match those on the original graph without rereading it. The report has no rows for an empty graph.
    """
    accepted = compress(edges, vertices.withColumn("community", F.col("vertex_id")))
    final = compress(edges, vertices)
    report = {"last_level": last.level_no, "last_q": last.q, "accepted_q": accepted_q}
    for prefix, graph in (("last", final), ("accepted", accepted)):
        report |= {
            f"{prefix}_communities": graph.vertex_count,
            f"{prefix}_modularity": graph.modularity,
        }
    write_summary(
        edges.sparkSession,
        [report] if last.vertex_count else [],
        _REPORT_SCHEMA,
        f"{output}/report",
    )


def _get_accepted_modularity(levels: list[LevelStats]) -> float:
    """Return the modularity of the last accepted level, or -1 if there is none."""
    return next((level.q for level in reversed(levels) if level.accepted), -1.0)


def _build_level_stats(
    previous_levels: list[LevelStats], graph: Graph, labelling: Labelling
) -> LevelStats:
    return LevelStats(
        level_no=len(previous_levels),
        passes=len(labelling.moves),
        q=labelling.q,
        vertex_count=graph.vertex_count,
        edge_count=graph.edge_count,
        community_count=labelling.community_count,
        total_weight=graph.total_weight,
        accepted=len(labelling.moves) >= MIN_LEVEL_PASSES
        and labelling.q > _get_accepted_modularity(previous_levels) + MIN_LEVEL_GAIN,
    )


def _save_or_validate_settings(
    spark: SparkSession, output: str, settings: dict
) -> None:
    path = f"{output}/settings.json"
    if not files.exists(spark, path):
        files.publish_json(spark, path, settings)
    elif (saved_settings := files.read_json(spark, path)) != settings:
        raise ValueError(f"{output} holds a run with other settings: {saved_settings}")


def _call_hook(
    hook: LevelHook | FinalHook | None, store: LevelStore, *extra_args: float
) -> None:
    if hook:
        level = store.levels[-1]
        hook(
            level,
            store.vertices(level.level_no),
            store.edges(level.level_no),
            *extra_args,
        )
