"""Source, metadata and target catalog tables, resolved by the names in their configs."""

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_set, lit

from ferryline.errors import SchemaMismatch
from ferryline.frames import create_local_dataframe
from ferryline.functions.paths import depth
from ferryline.operators.configs import with_qualified_names
from ferryline.operators.contents import (
    ADDRESS,
    BLOB_WRITE_OPTIONS,
    AddressRanges,
    addressed,
)
from ferryline.operators.filters import union_all, apply_optional_filters
from ferryline.operators.metadata import union_custom_metadata_tables
from ferryline.schemas import SCHEMAS
from ferryline.session import make_work_path, map_concurrently
from ferryline.sources.catalog import Catalog, read_catalog_table
from ferryline.sources.layout import Written, observe_write_metrics
from ferryline.sources.tables import conform, find_schema_error
from ferryline.sources.warehouse import STORED_IN, Warehouse

MAX_CONCURRENT_TABLES = 8


class NamedTables:
    """Adapts configured catalog tables, optionally for one ``tenant``, to the schemas jobs expect.

    A table may omit columns that can be derived from its name, and may use any partitioning.

    Attributes:
        was_appended_to: Whether this instance may have appended rows to any target.
    """

    def __init__(
        self, catalog: Catalog, config_df: DataFrame, tenant: str | None = None
    ):
        self._catalog = catalog
        self._spark = catalog.spark
        self._config = with_qualified_names(config_df)
        filtered_config_df = apply_optional_filters(
            self._config, target_database=tenant
        )
        # Each table is a node in the query plan, so the driver needs the table names.
        self._names = filtered_config_df.select(
            "table_name", "source_table", "metadata_table", "target_database"
        ).collect()
        self.was_appended_to = False

    @cached_property
    def _present(self) -> set[str]:
        return set(
            filter(self._catalog.has, {name for row in self._names for name in row[:3]})
        )

    def _named_in(self, column: str) -> list[str]:
        return sorted({row[column] for row in self._names} & self._present)

    def config_and_metadata(self) -> tuple[DataFrame, DataFrame]:
        """Return the configs, with qualified names and table existence flags, and their metadata."""
        flags = {
            "has_source": "source_table",
            "has_metadata": "metadata_table",
            "has_target": "table_name",
        }
        config_df = self._config.withColumns(
            {
                flag: col(column).isin(self._named_in(column))
                for flag, column in flags.items()
            }
        )
        metadata_tables = {
            name: self._read(name) for name in self._named_in("metadata_table")
        }
        return union_custom_metadata_tables(
            config_df, self._empty("blob_metadata"), metadata_tables
        )

    def blobs(self) -> DataFrame:
        """Union all source tables, adding row addresses and the qualified ``source_table`` name."""
        tables = {
            name: addressed(
                read_catalog_table(self._spark, self._catalog.identifier(name))
            )
            for name in self._named_in("source_table")
        }
        if not tables:
            return self._empty("source_blobs")
        rows = union_all(
            _conform_to_schema(table, "source_blobs", name, source_table=name)
            for name, table in tables.items()
        )
        # Spark can use a bucketed join on a union if all its tables have the same bucket count.
        metadata, *others = (
            table.schema["stream_id"].metadata for table in tables.values()
        )
        return rows.withMetadata(
            "stream_id", metadata if all(other == metadata for other in others) else {}
        )

    def target(self) -> DataFrame:
        """Union the current contents of all target tables."""
        tenant_by_table = {row.table_name: row.target_database for row in self._names}

        def read_target(name: str) -> DataFrame:
            rows = self._read(name)
            literals = {"table_name": name, "tenant": tenant_by_table[name]}
            defaults = {} if "modified_on" in rows.columns else {"modified_on": None}
            return _conform_to_schema(
                rows, "target_blobs", name, **literals, **defaults
            )

        tables = map_concurrently(
            self._spark,
            read_target,
            self._named_in("table_name"),
            MAX_CONCURRENT_TABLES,
        )
        return union_all(tables or [self._empty("target_blobs")])

    def append(self, address_ranges: AddressRanges, order: Sequence[str]) -> Written:
        """Append rows to their target tables, projected to each table's schema.

        All rows are staged first, partitioned by table. This way a source is read only once for
        all its tenants, and a source that is also a target is read before it is modified.
        """
        staging = Warehouse.create(
            self._spark, make_work_path(self._spark, "delta"), buckets=1
        )
        with staging.update() as draft:
            draft.append("target_blobs", address_ranges, order)
        snapshot = staging.snapshot()
        by_table = snapshot.located("target_blobs").groupBy("table_name")
        folders = dict(by_table.agg(collect_set(STORED_IN)).collect())

        def insert(name: str) -> Written:
            identifier = self._catalog.identifier(name)
            rows, observation = observe_write_metrics(
                snapshot.only(target_blobs=folders[name]).read("target_blobs")
            )
            sorted_df = rows.sortWithinPartitions(*order, depth())
            writer = sorted_df.to(self._spark.table(identifier).schema).write
            writer.options(**BLOB_WRITE_OPTIONS).insertInto(identifier)
            return Written(**observation.get)

        self.was_appended_to = True
        return Written.total(
            map_concurrently(self._spark, insert, folders, MAX_CONCURRENT_TABLES)
        )

    def _read(self, name: str) -> DataFrame:
        self._spark.catalog.refreshTable(identifier := self._catalog.identifier(name))
        return self._spark.table(identifier)

    def _empty(self, table: str) -> DataFrame:
        return create_local_dataframe(self._spark, [], SCHEMAS[table])


def _conform_to_schema(
    rows: DataFrame, table: str, name: str, **literals: str | None
) -> DataFrame:
    """Validate a catalog table and cast it to a warehouse schema, keeping any address column."""
    if error := find_schema_error(table, name, rows.dtypes, literals):
        raise SchemaMismatch(error)
    enriched_df = rows.withColumns(
        {column: lit(value) for column, value in literals.items()}
    )
    return conform(enriched_df, table, *{ADDRESS} & set(rows.columns))
