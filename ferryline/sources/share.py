"""Export blobs to a file system as folders and files."""

import hashlib
import os
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager, suppress
from functools import partial
from itertools import chain, groupby, islice, starmap
from operator import itemgetter
from typing import BinaryIO

import pyarrow as pa
from pyarrow.fs import FileSystem, LocalFileSystem
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema

from ferryline.schemas import LONG, TEXT
from ferryline.session import distribute_package
from ferryline.sources import files

BYTES_PER_READ, FILES_PER_BATCH = 1 << 20, 1000

Batches = Iterator[pa.RecordBatch]
Opener = Callable[[str, str], BinaryIO]


def write_files(df: DataFrame, root: str) -> DataFrame:
    """Write each row to ``top_folder``/``relative_path`` under the absolute path ``root``.

    Consecutive rows with the same path are chunks of one file, which is streamed rather than held
    in memory. Returns one row per path, with the content replaced by the ``size_bytes`` and
    ``content_md5`` of the file as read back. Task retries are idempotent.
    """
    distribute_package(df.sparkSession)
    schema = (
        df.drop("file_stream").schema.add("size_bytes", LONG).add("content_md5", TEXT)
    )
    write_partition = partial(_write_batches, root=root, schema=to_arrow_schema(schema))
    return df.mapInArrow(write_partition, schema)


def _write_batches(batches: Batches, root: str, schema: pa.Schema) -> Batches:
    filesystem, root_path = files.resolve_arrow_path(root)
    filesystem.create_dir(root_path)

    def write_entry(path_key: tuple, rows: Iterator[dict]) -> dict:
        first_row = next(rows)
        chunks = (row["file_stream"] or b"" for row in chain([first_row], rows))
        size, md5 = _write(filesystem, root_path, chunks, *path_key)
        return first_row | {"file_stream": None, "size_bytes": size, "content_md5": md5}

    rows = (row for batch in batches for row in batch.to_pylist())
    by_file = groupby(rows, itemgetter("top_folder", "relative_path", "is_directory"))
    while results := list(starmap(write_entry, islice(by_file, FILES_PER_BATCH))):
        yield pa.RecordBatch.from_pylist(results, schema)


def _write(
    system: FileSystem,
    top: str,
    chunks: Iterator[bytes],
    top_folder: str,
    relative_path: str,
    is_directory: bool,
) -> tuple[int | None, str | None]:
    segments = [top_folder, *relative_path.split("/")]
    if {"", ".", ".."} & set(segments):
        raise ValueError(f"{relative_path!r} could lead out of {top}")
    with _open_folder(
        system, top, segments if is_directory else segments[:-1]
    ) as open_file:
        if is_directory:
            return None, None
        with open_file(segments[-1], "wb") as file:
            for chunk in chunks:
                file.write(chunk)
        size, digest = 0, hashlib.md5()
        with open_file(segments[-1], "rb") as file:
            while chunk := file.read(BYTES_PER_READ):
                size += len(chunk)
                digest.update(chunk)
    return size, digest.hexdigest()


@contextmanager
def _open_folder(
    system: FileSystem, top: str, names: Sequence[str]
) -> Iterator[Opener]:
    """Create a nested folder under ``top`` and yield a function that opens files in it."""
    if not isinstance(system, LocalFileSystem):
        path = "/".join([top, *names])
        system.create_dir(path)
        openers = {"wb": system.open_output_stream, "rb": system.open_input_stream}
        yield lambda name, mode: openers[mode](f"{path}/{name}", compression=None)
        return
    # Open one path segment at a time to avoid following symlinks or hitting the path length limit.
    dir_fd = os.open(top, os.O_DIRECTORY)
    try:
        for name in map(str.encode, names):
            with suppress(FileExistsError):
                os.mkdir(name, dir_fd=dir_fd)
            child_fd = os.open(name, os.O_DIRECTORY | os.O_NOFOLLOW, dir_fd=dir_fd)
            os.close(dir_fd)
            dir_fd = child_fd
        opener = partial(os.open, mode=0o666, dir_fd=dir_fd)
        yield lambda name, mode: open(name.encode(), mode, opener=opener)
    finally:
        os.close(dir_fd)
