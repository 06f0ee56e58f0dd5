"""A folder of partitioned Parquet tables, with a pointer file listing their current data folders.

A job writes new folders before committing the pointer, so a failure leaves the old tables readable.
Not every file system can replace a file atomically, so each pointer gets the next version number
and only the latest is read. A warehouse supports only one writer at a time.
"""

import json
import uuid
from collections.abc import Collection, Iterator, Sequence
from contextlib import contextmanager
from copy import deepcopy
from dataclasses import asdict, dataclass, field, replace
from itertools import zip_longest

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit
from pyspark.sql.types import StructType

from ferryline.errors import FerrylineError
from ferryline.frames import create_local_dataframe
from ferryline.functions.text import sanitize_folder_name
from ferryline.operators.contents import AddressRanges, addressed
from ferryline.operators.filters import union_all
from ferryline.schemas import ADDRESS_TYPE, NAMED_TABLES, SCHEMAS, TEXT, build_schema
from ferryline.session import map_concurrently
from ferryline.sources import files, layout
from ferryline.sources.layout import PARTITIONS, Written
from ferryline.sources.tables import check_schemas, scan_table, get_table_path

# Column holding a row's source folder, in the format that ``Draft.rewrite`` expects.
STORED_IN = "stored_in"
# Limit concurrency because each address range being written holds its broadcasts in memory.
MAX_CONCURRENT_PORTIONS = 4

_WRITE, _OWN_METADATA = "write=", "metadata:"


@dataclass
class Pointer:
    """The manifest of one warehouse version.

    Attributes:
        tables: For each table, any adopted path, then its current folders relative to its root.
        buckets: The number of id buckets.
        catalog: The catalog database prefix if configs reference catalog tables, otherwise None.
        batches: The id of the last micro-batch committed by each stream.
    """

    tables: dict[str, list[str]]
    buckets: int
    catalog: str | None = None
    batches: dict[str, int] = field(default_factory=dict)

    def require_own(self, name: str) -> None:
        """Raise if a table's folders are stale because it has migrated to catalog tables."""
        if self.catalog is not None and name in NAMED_TABLES:
            raise FerrylineError(
                f"{name} has moved to catalog tables, which this job can't use"
            )


@dataclass(frozen=True)
class Snapshot:
    """The tables at one pointer version. ``checked`` holds the schema-validated adopted paths."""

    spark: SparkSession
    root: str
    version: int
    pointer: Pointer
    checked: set[str]

    def read(
        self, name: str, tenant: str | None = None, near: DataFrame | None = None
    ) -> DataFrame:
        """Read a table with its declared schema. The result is empty if it was never written.

        Pass a ``tenant``, or a DataFrame of keys as ``near``, to prune partitions that can't match.
        Adopted tables are always scanned in full.
        """
        dfs = list(self._scans(name, tenant, near, locate=False))
        return union_all(dfs or [create_local_dataframe(self.spark, [], SCHEMAS[name])])

    def located(
        self, name: str, tenant: str | None = None, near: DataFrame | None = None
    ) -> DataFrame:
        """Like ``read``, but add each row's ``address`` and source folder (``stored_in``)."""
        schema = StructType(
            [*SCHEMAS[name], *build_schema(stored_in=TEXT, address=ADDRESS_TYPE)]
        )
        dfs = list(map(addressed, self._scans(name, tenant, near, locate=True)))
        return union_all(dfs or [create_local_dataframe(self.spark, [], schema)])

    def paths(self, name: str) -> list[str]:
        """Return a table's paths as listed in the pointer."""
        return self.pointer.tables.get(name, [])

    def locations(self, name: str) -> list[str]:
        """Return a table's absolute paths."""
        table_root = f"{self.root}/{name}/"
        return [
            table_root + path if path.startswith(_WRITE) else path
            for path in self.paths(name)
        ]

    def only(self, **tables: Sequence[str]) -> "Snapshot":
        """Return a snapshot restricted to the given tables and folders."""
        return replace(self, pointer=replace(self.pointer, tables=tables))

    def newer_than(self, baseline: "Snapshot") -> "Snapshot":
        """Return a snapshot restricted to the folders written after ``baseline``."""
        lower_bound = f"{_WRITE}{baseline.version + 1:09d}"
        return self.only(
            **{
                name: [
                    path
                    for path in paths
                    if path.startswith(_WRITE) and path > lower_bound
                ]
                for name, paths in self.pointer.tables.items()
            }
        )

    def own_metadata(self) -> dict[str, DataFrame]:
        """Return the attached metadata tables with custom schemas, keyed by name."""
        return {
            name.removeprefix(_OWN_METADATA): self.spark.read.parquet(
                *map(files.literal, paths)
            )
            for name, paths in self.pointer.tables.items()
            if name.startswith(_OWN_METADATA)
        }

    def check(self, *names: str) -> None:
        """Validate the schemas of adopted tables, since external writers may have added files."""
        unchecked = {
            name: path
            for name in names
            for path in self.paths(name)
            if not path.startswith(_WRITE) and path not in self.checked
        }
        check_schemas(self.spark, unchecked)
        self.checked.update(unchecked.values())

    def _scans(
        self, name: str, tenant: str | None, near: DataFrame | None, locate: bool
    ) -> Iterator[DataFrame]:
        self.pointer.require_own(name)
        self.check(name)
        table_root = f"{self.root}/{name}"
        managed_paths = []
        for path in self.paths(name):
            if path.startswith(_WRITE):
                managed_paths.append(files.literal(f"{table_root}/{path}"))
            else:
                adopted_df = scan_table(self.spark, name, path)
                yield (
                    adopted_df.withColumn(STORED_IN, lit(path))
                    if locate
                    else adopted_df
                )
        if not managed_paths:
            return
        partition_columns = ["write", *PARTITIONS.get(name, {})]
        schema = StructType(
            [*SCHEMAS[name], *build_schema(**dict.fromkeys(partition_columns, TEXT))]
        )
        rows = (
            self.spark.read.schema(schema)
            .option("basePath", table_root)
            .parquet(*managed_paths)
        )
        if tenant is not None and "tenant_folder" in partition_columns:
            rows = rows.filter(
                col("tenant_folder") == sanitize_folder_name(lit(tenant))
            )
        if near is not None:
            rows = rows.filter(
                layout.build_partition_filter(near, name, self.pointer.buckets)
            )
        if locate:
            folder_expr = " || '/' || ".join(
                f"'{column}=' || {column}" for column in partition_columns
            )
            rows = layout.mark_bucketed(rows, name, self.pointer.buckets)
            rows = rows.withColumn(STORED_IN, expr(folder_expr))
        yield rows.drop(*partition_columns)


class Draft:
    """An uncommitted update that builds the next ``pointer`` as a job writes new folders."""

    def __init__(self, base: Snapshot):
        self.base = base
        self.pointer = deepcopy(base.pointer)

    @property
    def result(self) -> Snapshot:
        """The snapshot that committing this draft will produce."""
        return replace(
            self.base, version=self.base.version + 1, pointer=deepcopy(self.pointer)
        )

    def attach_metadata(self, name: str, path: str) -> None:
        """Register a Parquet table, read as is, that configs can use as their metadata table."""
        self.pointer.tables[_OWN_METADATA + name] = [
            files.qualify_path(self.base.spark, path)
        ]

    def append(
        self, name: str, rows: DataFrame | AddressRanges, order: Sequence[str] = ()
    ) -> Written:
        """Append rows to a table. Blobs are sorted by ``order``, then by path depth."""
        return self.rewrite(name, [], [], rows, order)

    def replace(self, name: str, rows: DataFrame | AddressRanges = ()) -> Written:
        """Overwrite the table with ``rows``."""
        return self.rewrite(name, self.pointer.tables.get(name, []), [], rows)

    def rewrite(
        self,
        name: str,
        folders: Collection[str],
        retained: DataFrame | AddressRanges,
        added: DataFrame | AddressRanges = (),
        order: Sequence[str] = (),
    ) -> Written:
        """Replace ``folders`` with their ``retained`` rows plus any ``added`` rows."""
        self.pointer.require_own(name)
        table_root = f"{self.base.root}/{name}"
        version = self.base.version + 1
        inputs = (
            [rows] if isinstance(rows, DataFrame) else rows
            for rows in (added, retained)
        )
        writes = {
            f"{_WRITE}{version:09d}-{uuid.uuid4().hex}": dfs
            for dfs in zip_longest(*inputs)
        }

        def write_folder(folder: str) -> Written:
            path = f"{table_root}/{folder}"
            buckets = self.pointer.buckets
            return layout.write_partitioned(name, path, buckets, *writes[folder], order)

        results = map_concurrently(
            self.base.spark, write_folder, writes, MAX_CONCURRENT_PORTIONS
        )
        non_empty_folders = [
            folder for folder, metrics in zip(writes, results) if any(metrics)
        ]
        if non_empty_folders or folders:
            remaining = files.exclude_paths(
                self.base.spark, table_root, self.pointer.tables.get(name, []), folders
            )
            self.pointer.tables[name] = remaining + non_empty_folders
        return Written.total(results)


class Warehouse:
    """The versioned tables of a single producer or consumer site."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = files.qualify_path(spark, root)
        pointer_paths = files.glob(spark, f"{files.literal(self.root)}/pointer/*.json")
        if not pointer_paths:
            raise FerrylineError(f"there is no warehouse at {root}")
        self._version = int(pointer_paths[-1].rpartition("/")[2].removesuffix(".json"))
        self._checked: set[str] = set()

    @classmethod
    def create(
        cls,
        spark: SparkSession,
        root: str,
        adopt_from: str | None = None,
        tables: Sequence[str] = tuple(SCHEMAS),
        buckets: int | None = None,
    ) -> "Warehouse":
        """Create a warehouse, adopting any of ``tables`` that exist in the folder ``adopt_from``.

        Adopted tables are read in place and never modified. The first job to delete a row from one
        rewrites the remaining rows into partitions. If ``buckets`` is omitted, the bucket count is
        derived from the size of the adopted blobs.
        """
        if buckets is not None and buckets < 1:
            raise ValueError("a warehouse needs at least one bucket")
        paths = (
            {name: get_table_path(adopt_from, name) for name in tables}
            if adopt_from
            else {}
        )
        adopted_paths = {
            name: files.qualify_path(spark, path)
            for name, path in paths.items()
            if files.exists(spark, path)
        }
        check_schemas(spark, adopted_paths)
        table_sizes = (
            files.size(spark, path)
            for name, path in adopted_paths.items()
            if name.endswith("_blobs")
        )
        buckets = buckets or layout.compute_bucket_count(max(table_sizes, default=0))
        pointer = Pointer(
            {name: [path] for name, path in adopted_paths.items()}, buckets
        )
        files.write_text_atomic(
            spark, _get_pointer_path(root, 0), json.dumps(asdict(pointer), indent=1)
        )
        warehouse = cls(spark, root)
        warehouse._checked.update(adopted_paths.values())
        return warehouse

    def snapshot(self, recheck: Sequence[str] = ()) -> Snapshot:
        """Return a snapshot of the latest version.

        An adopted table's files are validated the first time this instance reads it, and again if
        the table is listed in ``recheck``.
        """
        version = self._version
        while files.exists(self.spark, _get_pointer_path(self.root, version + 1)):
            version += 1
        self._version = version
        pointer_data = json.loads(
            files.read_text(self.spark, _get_pointer_path(self.root, version))
        )
        self._checked.difference_update(
            *(pointer_data["tables"].get(name, []) for name in recheck)
        )
        return Snapshot(
            self.spark, self.root, version, Pointer(**pointer_data), self._checked
        )

    def read(self, name: str) -> DataFrame:
        """Read the latest version of a table. The DataFrame is isolated from later commits."""
        return self.snapshot().read(name)

    @contextmanager
    def update(self) -> Iterator[Draft]:
        """Yield a draft and commit it atomically if the block exits without an exception.

        If two jobs accidentally write concurrently, the later commit raises ``FileExistsError``.
        """
        draft = Draft(self.snapshot())
        yield draft
        if draft.pointer != draft.base.pointer:
            self._publish(draft.pointer, draft.base.version + 1)

    def _publish(self, pointer: Pointer, version: int) -> None:
        pointer_json = json.dumps(asdict(pointer), indent=1)
        files.write_text_atomic(
            self.spark, _get_pointer_path(self.root, version), pointer_json
        )


def _get_pointer_path(root: str, version: int) -> str:
    return f"{root}/pointer/{version:09d}.json"
