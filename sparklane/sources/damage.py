"""Detect corrupt files that Spark silently skips when `ignoreCorruptFiles` is enabled."""

from collections.abc import Iterator
from functools import partial

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, DataFrameReader
from pyspark.sql.streaming import DataStreamReader

from sparklane.shipping import ship_library

_FILE_SCHEMA = "path string, modificationTime timestamp, length bigint, content binary"
_COMPRESSED_FILE_PATTERN = r"\.(gz|bz2|zst)$"
_CHUNK_BYTES = 1 << 22


def find_corrupt_files(
    reader: DataFrameReader | DataStreamReader, path: str, file_format: str
) -> DataFrame:
    """Return the `file` and `error` for each Parquet or compressed file at `path` that can't be fully read."""
    files = (
        reader.schema(_FILE_SCHEMA)
        .format("binaryFile")
        .load(path)
        .selectExpr("_metadata.file_path AS file")
    )
    ship_library(files.sparkSession)
    files_to_check = (
        files
        if file_format == "parquet"
        else files.filter(files["file"].rlike(_COMPRESSED_FILE_PATTERN))
    )
    return files_to_check.mapInArrow(
        partial(_check_file_integrity, file_format), "file string, error string"
    )


def _check_file_integrity(
    file_format: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for uri in batch["file"].to_pylist():
            fs, path = FileSystem.from_uri(uri.replace("s3a:", "s3:", 1))
            try:
                if file_format == "parquet":
                    with pq.ParquetFile(path, filesystem=fs) as parquet_file:
                        parquet_file.scan_contents()
                else:
                    with fs.open_input_stream(path) as stream:
                        while stream.read(_CHUNK_BYTES):
                            pass
            except (OSError, pa.ArrowInvalid) as error:
                yield pa.record_batch({"file": [uri], "error": [str(error)]})
