"""Read a directory tree as a blob table.

Executors list the tree breadth-first, one job per level, then read the files in evenly sized
partitions. Spark's built-in ``binaryFile`` source would list it in a single process and skip
folders, empty files and names starting with a dot or an underscore. Large files are split into byte
ranges that are read by parallel tasks.
"""

import io
import os
from collections.abc import Callable, Iterator
from functools import partial
from itertools import islice

import pyarrow as pa
from pyarrow.fs import FileInfo, FileSelector, FileSystem, FileType, LocalFileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit, nullif, regexp_replace, when
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import BinaryType, StructType

from ferryline.errors import ChunkIntegrityError
from ferryline.frames import checkpoint, create_local_dataframe
from ferryline.functions.guids import deterministic_guid, new_guid
from ferryline.operators.chunks import CHUNK_BYTES, MAX_VALUE_BYTES
from ferryline.operators.filters import union_all
from ferryline.schemas import FLAG, LONG, TEXT, TIME, build_schema
from ferryline.session import distribute_package
from ferryline.sources import files
from ferryline.sources.tables import conform

BYTES_PER_TASK = 128 << 20
BYTES_PER_BATCH = 16 << 20
BYTES_PER_READ = 4 << 20
ENTRIES_PER_BATCH = 10_000
# Estimated cost of opening a file, in bytes, used when sizing partitions.
BYTES_PER_OPEN = 16 << 10

_ENTRY_SCHEMA = build_schema(
    path_locator=TEXT, is_directory=FLAG, size=LONG, last_write_time=TIME
)
_CHUNK_SCHEMA = build_schema(
    content_id=TEXT, chunk_offset=LONG, file_stream=BinaryType()
)

Batches = Iterator[pa.RecordBatch]
Opener = Callable[[], pa.NativeFile]
# Takes an entry and a function that opens its file, and yields rows with a ``file_stream``.
Reader = Callable[[dict, Opener], Iterator[dict]]


class Directory:
    """Reads the files and folders under ``root``, chunking files larger than ``max_value_bytes``.

    The job fails if a file's size changes between listing and reading.
    """

    def __init__(
        self, spark: SparkSession, root: str, max_value_bytes: int = MAX_VALUE_BYTES
    ):
        if max_value_bytes < 1:
            raise ValueError("a value must be allowed at least one byte")
        distribute_package(spark)
        self._root = files.qualify_path(spark, root)
        self._tasks = spark.sparkContext.defaultParallelism
        self._chunk_bytes = min(max_value_bytes, CHUNK_BYTES)
        levels = []
        folders = create_local_dataframe(spark, [{"path_locator": "/"}], _ENTRY_SCHEMA)
        while folder_count := folders.count():
            partitioned_df = folders.repartition(min(folder_count, self._tasks))
            levels.append(checkpoint(_list_folders(partitioned_df, self._root)))
            folders = levels[-1].where("is_directory")
        # Generate new content IDs on every listing, as files may have changed since the last read.
        new_id = deterministic_guid(lit(new_guid()), "path_locator")
        content_id = when(col("size") > max_value_bytes, new_id)
        self._entries = union_all(levels).withColumn("content_id", content_id)
        self._small_work, self._large_work = self._entries.selectExpr(
            f"zeroifnull(sum(if(content_id IS NULL, size, 0) + {BYTES_PER_OPEN}))",
            "zeroifnull(sum(if(content_id IS NULL, 0, size)))",
        ).first()

    @property
    def has_large_files(self) -> bool:
        """Whether any file is large enough to be chunked."""
        return self._large_work > 0

    def chunks(self) -> DataFrame:
        """Read large files as chunks with ``content_id``, ``chunk_offset`` and ``file_stream``."""
        range_bytes = max(BYTES_PER_TASK // self._chunk_bytes, 1) * self._chunk_bytes
        ranges_df = self._entries.where("content_id IS NOT NULL").withColumn(
            "start", expr(f"explode(sequence(0L, size - 1, {range_bytes}L))")
        )
        partitioned_df = ranges_df.repartition(self._shares(self._large_work))
        reader = partial(
            _read_byte_range, stretch=range_bytes, chunk_bytes=self._chunk_bytes
        )
        return _read_files(partitioned_df, self._root, reader, _CHUNK_SCHEMA)

    def blobs(self, source_table: str, chunk_summaries: DataFrame) -> DataFrame:
        """Return one source blob per file and folder, with a path locator built from their names.

        ``stream_id`` is deterministic for a given path. Each large file gets its ``chunks`` value
        from ``chunk_summaries``, joined on ``content_id``. The total chunk size must match the
        file size.
        """
        entries = self._entries.join(chunk_summaries, "content_id", "left")
        has_size_mismatch = "content_id IS NOT NULL AND NOT size <=> chunks.size_bytes"
        if self.has_large_files and (
            mismatched_entry := entries.where(has_size_mismatch).first()
        ):
            raise ChunkIntegrityError(
                f"not all of {mismatched_entry.path_locator} was stored"
            )
        partitioned_df = entries.repartition(
            self._shares(self._small_work), "path_locator"
        )
        name = expr("split_part(path_locator, '/', -2)")
        parent_path = regexp_replace("path_locator", r"[^/]+/\z", "")
        unset_flags = ["is_offline", "is_readonly", "is_system", "is_temporary"]
        columns = {
            "stream_id": deterministic_guid(lit(source_table), "path_locator"),
            "source_table": lit(source_table),
            "name": name,
            "parent_path_locator": nullif(parent_path, lit("/")),
            "creation_time": col("last_write_time"),
            "last_access_time": lit(None),
            "is_hidden": name.startswith("."),
            "is_archive": ~col("is_directory"),
            **dict.fromkeys(unset_flags, lit(False)),
        }
        output_schema = StructType(
            [*partitioned_df.schema, _CHUNK_SCHEMA["file_stream"]]
        ).toNullable()
        files_df = _read_files(
            partitioned_df, self._root, _read_whole_file, output_schema
        )
        return conform(files_df.withColumns(columns), "source_blobs")

    def _shares(self, total_bytes: int) -> int:
        return max(self._tasks, total_bytes // BYTES_PER_TASK)


def list_folder(fs: FileSystem, path: str) -> Iterator[list[FileInfo]]:
    """Yield a folder's entries in bounded batches. Listing is lazy only on locally mounted paths."""
    if not isinstance(fs, LocalFileSystem):
        entries = iter(fs.get_file_info(FileSelector(path)))
    else:
        entries = (fs.get_file_info(entry.path) for entry in os.scandir(path))
    while batch := list(islice(entries, ENTRIES_PER_BATCH)):
        yield batch


def _list_folders(folders: DataFrame, root: str) -> DataFrame:
    arrow_schema = to_arrow_schema(_ENTRY_SCHEMA)

    def list_entries(batches: Batches) -> Batches:
        fs, root_path = files.resolve_arrow_path(root)
        for folder in (
            path for batch in batches for path in batch["path_locator"].to_pylist()
        ):
            for entries in list_folder(fs, root_path + folder[:-1]):
                rows = [
                    {
                        "path_locator": f"{folder}{entry.base_name}/",
                        "is_directory": entry.type == FileType.Directory,
                        "size": entry.size or 0,
                        "last_write_time": (entry.mtime_ns or 0) // 1000,
                    }
                    for entry in entries
                    if entry.type in (FileType.File, FileType.Directory)
                ]
                yield pa.RecordBatch.from_pylist(rows, arrow_schema)

    return folders.mapInArrow(list_entries, _ENTRY_SCHEMA)


def _read_byte_range(
    entry: dict, open_file: Opener, stretch: int, chunk_bytes: int
) -> Iterator[dict]:
    start = entry["start"]
    with open_file() as file:
        file.seek(start)
        stream = io.BufferedReader(file, BYTES_PER_READ)
        for offset in range(start, min(start + stretch, entry["size"]), chunk_bytes):
            yield entry | {
                "chunk_offset": offset,
                "file_stream": stream.read(chunk_bytes),
            }


def _read_whole_file(entry: dict, open_file: Opener) -> Iterator[dict]:
    if entry["is_directory"] or entry["content_id"]:
        yield entry | {"file_stream": None}
        return
    with open_file() as file:
        yield entry | {"file_stream": file.read(entry["size"])}


def _read_files(
    entries: DataFrame, root: str, reader: Reader, schema: StructType
) -> DataFrame:
    arrow_schema = to_arrow_schema(schema)

    def read_partition(batches: Batches) -> Batches:
        fs, root_path = files.resolve_arrow_path(root)

        def open_file(entry: dict) -> pa.NativeFile:
            file = fs.open_input_file(root_path + entry["path_locator"][:-1])
            if file.size() != entry["size"]:
                raise OSError(
                    f"{entry['path_locator']} changed while it was being taken in"
                )
            return file

        rows, buffered_bytes = [], 0
        for entry in (entry for batch in batches for entry in batch.to_pylist()):
            for row in reader(entry, partial(open_file, entry)):
                rows.append(row)
                buffered_bytes += len(row["file_stream"] or b"")
                if buffered_bytes >= BYTES_PER_BATCH or len(rows) >= ENTRIES_PER_BATCH:
                    yield pa.RecordBatch.from_pylist(rows, arrow_schema)
                    rows, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(rows, arrow_schema)

    return entries.mapInArrow(read_partition, schema)
