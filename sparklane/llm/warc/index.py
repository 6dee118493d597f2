"""A two-level index mapping URLs to capture locations.

Captures are sorted by a SURT-style key (host first, with its labels reversed), so a site's pages are contiguous. The
sorted index lines are stored in compressed blocks, and a sparse directory has one entry per block. A lookup
binary-searches the directory, reads only the blocks that may contain the key, and binary-searches those.

Each indexing task writes one shard: its blocks and its part of the directory. Only the shard list is collected to
the driver, so neither the directory nor the captures of a single URL need to fit on one machine.
"""

import json
from bisect import bisect_left, bisect_right
from collections.abc import Iterator, Sequence
from functools import lru_cache, partial
from itertools import batched
from operator import itemgetter

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparklane.llm.frames import map_rows
from sparklane.llm.warc.archive import TARGET_FILE_BYTES, url_or_default
from sparklane.llm.warc.members import MemberLocation, MemberReader, MemberWriter
from sparklane.storage.files import to_uri

LINES_PER_BLOCK = 1000

_LOCATION_SCHEMA = "file string, offset long, length long"
_KEY_RANGE_SCHEMA = f"first_key string, last_key string, {_LOCATION_SCHEMA}"
_INDEX_LINE_SCHEMA = f"url_key string, page_id long, url string, {_LOCATION_SCHEMA}"

# Capture groups: host, non-default port, path and query string.
_URL_PARTS_PATTERN = (
    r"(?s)^(?:[a-z][a-z0-9+.-]*://)?(?:[^/?#@]*@)?(?:www\d*\.)?([^/?#]*?)\.?(?::(?:80|443)|(:\d+))?"
    r"(/[^?#]*)?(?:\?([^#]*))?(?:#.*)?\z"
)
_MAX_UNICODE_CHAR = chr(0x10FFFF)


def url_key(url: Column) -> Column:
    """The sort key of a URL: `https://www.Example.com/a?y=2&x=1#top` gives `com,example)/a?x=1&y=2`.

    Case, scheme, user, a leading `www`, default ports, the order of arguments and the fragment make no difference.
    """
    host, port, path, query = (
        F.regexp_extract(F.lower(url), _URL_PARTS_PATTERN, group)
        for group in range(1, 5)
    )
    sorted_query = F.array_join(F.sort_array(F.split(query, "&")), "&")
    query_suffix = F.when(query == "", "").otherwise(F.concat(F.lit("?"), sorted_query))
    reversed_host = F.array_join(F.reverse(F.split(host, r"\.")), ",")
    return F.concat(
        reversed_host,
        port,
        F.lit(")"),
        F.when(path == "", "/").otherwise(path),
        query_suffix,
    )


def build_index(
    captures: DataFrame, folder: str, block_lines: int = LINES_PER_BLOCK
) -> None:
    """Index captures (`page_id`, `url`, `file`, `offset`, `length`) in a new folder. Empty input gives an empty index."""
    lines = captures.select(
        url_key(url_or_default()).alias("url_key"),
        "page_id",
        "url",
        *MemberLocation._fields,
    )
    sort_keys = ["url_key", "page_id", "file", "offset"]
    write_shard = partial(
        _write_shard, to_uri(captures.sparkSession, f"{folder}/blocks"), block_lines
    )
    shards = map_rows(
        lines.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys),
        write_shard,
        _KEY_RANGE_SCHEMA,
    )
    shards.write.parquet(f"{folder}/shards")


def find_urls(urls: DataFrame, folder: str) -> DataFrame:
    """Look up captures by each `url`'s key, returning `url_key`, `page_id`, `url`, `file`, `offset` and `length`.

    Each matching capture is returned once. A null URL matches pages that were archived without a URL.
    """
    key = url_key(url_or_default())
    return _lookup_key_ranges(
        urls.select(key.alias("first_key")).withColumn("last_key", F.col("first_key")),
        folder,
    )


def find_prefixes(prefixes: DataFrame, folder: str) -> DataFrame:
    """Look up captures by each distinct `url` prefix, such as a site or path. The schema matches `find_urls`."""
    first_keys = prefixes.select(url_key(url_or_default()).alias("first_key"))
    return _lookup_key_ranges(
        first_keys.withColumn(
            "last_key", F.concat("first_key", F.lit(_MAX_UNICODE_CHAR))
        ),
        folder,
    )


def _lookup_key_ranges(key_ranges: DataFrame, folder: str) -> DataFrame:
    shards_df = key_ranges.sparkSession.read.schema(_KEY_RANGE_SCHEMA).parquet(
        f"{folder}/shards"
    )
    shards = sorted(map(tuple, shards_df.collect()))
    block_lookups = map_rows(
        key_ranges.distinct().orderBy("first_key"),
        partial(_search_directory, shards),
        _KEY_RANGE_SCHEMA,
    )
    by_block = block_lookups.hint("rebalance", "file", "offset").sortWithinPartitions(
        "file", "offset"
    )
    return map_rows(by_block, _search_blocks, _INDEX_LINE_SCHEMA)


def _write_shard(
    folder_uri: str, block_lines: int, lines: Iterator[tuple]
) -> Iterator[tuple]:
    with MemberWriter(folder_uri, ".index.gz", TARGET_FILE_BYTES) as writer:
        blocks = batched(lines, block_lines)
        directory = [
            (block[0][0], block[-1][0], *writer.append(json.dumps(block).encode()))
            for block in blocks
        ]
        if directory:
            yield directory[0][0], directory[-1][1], *writer.append(
                json.dumps(directory).encode()
            )


def _search_directory(
    shards: Sequence[tuple], key_ranges: Iterator[tuple]
) -> Iterator[tuple]:
    with MemberReader() as reader:
        load_directory = lru_cache(4)(
            lambda location: json.loads(reader.read(location))
        )
        for first_key, last_key in key_ranges:
            for shard in _find_overlapping_locations(shards, first_key, last_key):
                for block in _find_overlapping_locations(
                    load_directory(shard), first_key, last_key
                ):
                    yield first_key, last_key, *block


def _find_overlapping_locations(
    entries: Sequence[Sequence], first_key: str, last_key: str
) -> list[MemberLocation]:
    """Return the locations of entries overlapping the key range. `entries` must be sorted `_KEY_RANGE_SCHEMA` rows."""
    start = bisect_left(entries, first_key, key=itemgetter(1))
    end = bisect_right(entries, last_key, key=itemgetter(0))
    return [MemberLocation(*entry[2:]) for entry in entries[start:end]]


def _search_blocks(wanted: Iterator[tuple]) -> Iterator[tuple]:
    with MemberReader() as reader:
        load_block = lru_cache(1)(lambda location: json.loads(reader.read(location)))
        for first_key, last_key, *location in wanted:
            lines = load_block(MemberLocation(*location))
            start = bisect_left(lines, first_key, key=itemgetter(0))
            yield from map(
                tuple, lines[start : bisect_right(lines, last_key, key=itemgetter(0))]
            )
