"""Read downloaded quote files, one per ticker and download, as rows of ``file_id, file_path, fetched_at, body``.

Files are read whole because downloads are saved without validation, and only the first line shows whether a file
contains quotes. :mod:`foliowalk.operators.quotes` validates and parses the contents.

Spark's file listing skips empty files and names that start with a dot or an underscore. However, failed downloads
often leave empty files, and ``.DJI`` is a common ticker. Directories are therefore listed and read on the executors
with Arrow's file systems, which support shared local directories, HDFS and the common object stores.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyarrow.fs import FileInfo, FileSelector, FileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat,
    length,
    lit,
    make_valid_utf8,
    pmod,
    shiftleft,
    substring,
    timestamp_millis,
    unix_millis,
    xxhash64,
)

from foliowalk.operators.ordering import add_row_index
from foliowalk.operators.skew import repartition_by_keys
from foliowalk.schemas import QUOTE_FILES_SCHEMA
from foliowalk.sources.tables import UNLIMITED_FILE_AGE_OPTIONS, is_parquet
from foliowalk.storage.files import expand_glob
from foliowalk.storage.workspace import literal_table, materialize

_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)
# ``system`` is the file system URI, and ``top`` is the root directory of the listing.
_LISTING_SCHEMA = "system string, top string, path string, is_folder boolean, size bigint, saved_ms bigint"
_PATH_HASH_BITS = 20
_FILES_PER_BATCH = 64


def read_quote_files(spark: SparkSession, source: str) -> DataFrame:
    """Read quote files from a directory of per-ticker CSV files, or from a ``.parquet`` archive of such files."""
    if is_parquet(source):
        return spark.read.schema(QUOTE_FILES_SCHEMA).parquet(source)
    return read_quote_folder(spark, source)


def read_quote_folder(spark: SparkSession, directory: str) -> DataFrame:
    """Read all files under a directory or glob pattern, assigning ``file_id`` by modification time, then path.

    The listing is indexed and repartitioned before reading, so file contents are never shuffled.
    """
    indexed_files = add_row_index(
        materialize(_list_files(spark, directory)), ["fetched_at", "path"], "file_id"
    ).rows
    return read_file_contents(indexed_files.withColumn("file_id", col("file_id") + 1))


def list_skipped_files(spark: SparkSession, directory: str) -> DataFrame:
    """List the files that :func:`stream_quote_folder` skips, with the IDs it would have assigned them."""
    relative_path = substring("path", length("top") + 1, length("path"))
    skipped_files = _list_files(spark, directory).filter(
        (col("size") == 0) | relative_path.rlike(r"/(\.|_[^/=]*(/|\z))")
    )
    return skipped_files.withColumn("file_id", _file_id_from_mtime())


def read_file_contents(file_listing: DataFrame) -> DataFrame:
    """Read the contents of each file in a listing from this module. The listing must include ``file_id``."""
    metadata_columns = ["file_id", "file_path", "fetched_at"]

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            fs, _ = FileSystem.from_uri(batch["system"][0].as_py())
            for offset in range(0, batch.num_rows, _FILES_PER_BATCH):
                chunk = batch.slice(offset, _FILES_PER_BATCH)
                contents = [_read_file(fs, path) for path in chunk["path"].to_pylist()]
                yield chunk.select(metadata_columns).append_column(
                    "body", pa.array(contents, pa.binary())
                )

    files = repartition_by_keys(file_listing, "file_id").mapInArrow(
        read_partition, QUOTE_FILES_SCHEMA.replace("body string", "body binary")
    )
    return files.withColumn("body", _decode_utf8("body"))


def stream_quote_folder(
    spark: SparkSession, directory: str, files_per_batch: int = 10_000
) -> DataFrame:
    """Stream the files that Spark's listing finds. ``file_id`` increases with modification time across restarts."""
    reader = spark.readStream.options(
        recursiveFileLookup=True,
        maxFilesPerTrigger=files_per_batch,
        **UNLIMITED_FILE_AGE_OPTIONS,
    )
    binary_files = reader.load(
        directory, format="binaryFile", schema=_BINARY_FILE_SCHEMA
    )
    files = binary_files.withColumnsRenamed(
        {"path": "file_path", "modificationTime": "fetched_at"}
    )
    return files.select(
        _file_id_from_mtime().alias("file_id"),
        "file_path",
        "fetched_at",
        _decode_utf8("content").alias("body"),
    )


def _list_files(spark: SparkSession, directory: str) -> DataFrame:
    """List all files under a directory or glob pattern: the top level in one task, then subdirectories in parallel."""

    def expand_directories(entries: DataFrame, recursive: bool) -> DataFrame:
        def expand_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                is_file = pc.invert(batch["is_folder"]).fill_null(False)
                yield batch.filter(is_file)
                for entry in batch.filter(pc.invert(is_file)).to_pylist():
                    yield pa.RecordBatch.from_pylist(
                        _list_entries(entry, recursive), batch.schema
                    )

        return repartition_by_keys(entries, "path").mapInArrow(
            expand_partition, _LISTING_SCHEMA
        )

    fs_uri, roots = expand_glob(spark, directory)
    root_entries = literal_table(
        spark,
        [(fs_uri, root, root, None, None, None) for root in roots],
        _LISTING_SCHEMA,
    )
    files = expand_directories(
        expand_directories(root_entries, recursive=False), recursive=True
    ).filter(~col("is_folder"))
    file_path = concat(lit(fs_uri.rstrip("/")), col("path"))
    return files.withColumns(
        {"file_path": file_path, "fetched_at": timestamp_millis("saved_ms")}
    )


def _list_entries(entry: dict, recursive: bool) -> list[dict]:
    """List a directory's contents, or just the entry itself if it is a file."""
    fs, _ = FileSystem.from_uri(entry["system"])
    entry_info = fs.get_file_info(entry["path"])
    file_infos = (
        [entry_info]
        if entry_info.is_file
        else fs.get_file_info(FileSelector(entry_info.path, recursive=recursive))
    )
    return [
        entry
        | {
            "path": info.path,
            "is_folder": not info.is_file,
            "size": info.size,
            "saved_ms": _mtime_ms(info),
        }
        for info in file_infos
    ]


def _mtime_ms(info: FileInfo) -> int:
    return (info.mtime_ns or 0) // 10**6


def _read_file(fs: FileSystem, path: str) -> bytes:
    with fs.open_input_stream(path, compression=None) as stream:
        return stream.read()


def _file_id_from_mtime() -> Column:
    mtime_bits = shiftleft(unix_millis("fetched_at"), _PATH_HASH_BITS)
    return mtime_bits + pmod(xxhash64("file_path"), lit(1 << _PATH_HASH_BITS))


def _decode_utf8(column_name: str) -> Column:
    return make_valid_utf8(col(column_name).cast("string"))
