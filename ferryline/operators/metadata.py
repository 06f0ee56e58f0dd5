"""Normalize metadata tables to a common schema and flag rows that extracts would skip."""

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    isnull,
    lit,
    substring_index,
    unix_micros,
    upper,
    when,
)

from ferryline.functions.guids import normalize_guid, is_guid
from ferryline.functions.text import qualify_table_name
from ferryline.functions.times import moment, shift_timestamp
from ferryline.operators.filters import union_all
from ferryline.operators.routing import FEED_KEY, with_change_columns
from ferryline.operators.windows import DEFAULT_BUFFER_MINUTES, Lookback

# Separates the table name, id column and time column in a feed name.
_FEED_SEPARATOR = "\0"


def normalize_metadata_table(
    df: DataFrame, id_column: str, time_column: str
) -> DataFrame:
    """Map a custom metadata table to the standard ``record_id``, ``business_unit`` and timestamps.

    Timezone-aware timestamps are read as UTC. A missing ``captured_at`` column defaults to
    ``time_column``.
    """

    def quote_column(column: str) -> Column:
        return col("`" + column.replace("`", "``") + "`")

    def to_timestamp_ntz(column: str) -> Column:
        if dict(df.dtypes)[column] == "timestamp":
            return shift_timestamp(
                moment(datetime(1970, 1, 1)),
                "MICROSECOND",
                unix_micros(quote_column(column)),
            )
        return quote_column(column).cast("timestamp_ntz")

    return df.select(
        quote_column(id_column).cast("string").alias("record_id"),
        col("business_unit").cast("string"),
        to_timestamp_ntz(time_column).alias("modified_on"),
        to_timestamp_ntz(
            "captured_at" if "captured_at" in df.columns else time_column
        ).alias("captured_at"),
    )


def union_custom_metadata_tables(
    config: DataFrame, metadata: DataFrame, custom_tables: Mapping[str, DataFrame]
) -> tuple[DataFrame, DataFrame]:
    """Union ``custom_tables`` into the shared metadata and remap the configs, for reading only.

    Each configured pair of id and time columns becomes a metadata table with the standard schema.
    A config that references a column missing from its table is given an unknown id column.
    """
    if not custom_tables:
        return config, metadata
    is_custom = col("metadata_table").isin(list(custom_tables))
    # Placeholder rows have no id or business unit, so they only indicate that a table exists.
    placeholders = [
        df.limit(1).select(lit(name).alias("metadata_table"))
        for name, df in custom_tables.items()
    ]
    feeds = {}
    for name, id_column, time_column in (
        config.filter(is_custom).select(FEED_KEY).distinct().collect()
    ):
        dtypes = dict(custom_tables[name].dtypes)
        has_time_column = dtypes.get(time_column, "").startswith(("timestamp", "date"))
        if has_time_column and {id_column, "business_unit"} <= dtypes.keys():
            feed_name = _FEED_SEPARATOR.join([name, id_column, time_column])
            normalized = normalize_metadata_table(
                custom_tables[name], id_column, time_column
            )
            feeds[feed_name] = normalized.withColumn("metadata_table", lit(feed_name))
    feed_name = concat_ws(_FEED_SEPARATOR, *FEED_KEY)
    is_valid_feed = feed_name.isin(list(feeds))
    overrides = [
        when(is_valid_feed, feed_name),
        when(is_valid_feed, "record_id").when(is_custom, ""),
        when(is_valid_feed, "modified_on"),
    ]
    config = config.withColumns(
        {
            setting: value.otherwise(col(setting))
            for setting, value in zip(FEED_KEY, overrides)
        }
    )
    return config, union_all([metadata, *placeholders, *feeds.values()])


def references_table(setting: str, table_name: str) -> Column:
    """Check whether a config setting, either as stored or as resolved, references a table."""
    configured_name = substring_index(setting, _FEED_SEPARATOR, 1)
    qualifiers = (
        col(setting.replace("table", part)) for part in ("database", "schema")
    )
    return (configured_name == table_name) | (
        configured_name == qualify_table_name(*qualifiers, lit(table_name))
    )


def distinct_changes(metadata: DataFrame, config: DataFrame) -> DataFrame:
    """Deduplicate each configured feed's changes, regardless of tenant, and count ``copies``."""
    changes = with_change_columns(
        metadata.join(config.select(FEED_KEY).distinct(), "metadata_table")
    )
    business_unit = upper("business_unit").alias("business_unit")
    return changes.groupBy(*FEED_KEY, "stream_id", business_unit, "changed_at").agg(
        count("*").alias("copies")
    )


def check_metadata(
    metadata: DataFrame, now: datetime, lookback: Lookback = Lookback()
) -> DataFrame:
    """Add a ``verdict`` column: ``ok``, or the reason even a Full run at ``now`` would skip the row."""
    window_end = shift_timestamp(moment(now), "MINUTE", -DEFAULT_BUFFER_MINUTES)
    validation_result = (
        when(~is_guid("record_id"), "bad_id")
        .when(isnull("business_unit"), "no_unit")
        .when(~is_guid("business_unit"), "bad_unit")
        .when(isnull("modified_on"), "no_time")
        .when(
            col("modified_on")
            <= shift_timestamp(window_end, "YEAR", -lookback.full_years),
            "too_old",
        )
        .when(col("modified_on") > moment(now), "future")
        .otherwise("ok")
    )
    return metadata.withColumn("verdict", validation_result)


def normalize_guids(metadata: DataFrame) -> DataFrame:
    """Uppercase the three id columns and clear any value that isn't a valid GUID."""
    guid_cols = ("record_id", "template_id", "business_unit")
    return metadata.withColumns({name: normalize_guid(name) for name in guid_cols})
