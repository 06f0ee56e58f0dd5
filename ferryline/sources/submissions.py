"""Readers for user-submitted CSV settings: unit lists and table configs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from ferryline.schemas import CONFIG_SETTING_COLUMNS, SCHEMAS


def read_unit_lists(spark: SparkSession, path: str) -> DataFrame:
    """Files headed tenant, line_no, business_unit, unit_name, organisation."""
    return _read_csv(spark, path, SCHEMAS["tenant_units"])


def read_configs(spark: SparkSession, path: str) -> DataFrame:
    """Read CSV files whose header lists the config columns from table_name to is_active."""
    schema = SCHEMAS["table_config"]
    return _read_csv(
        spark, path, StructType([schema[name] for name in CONFIG_SETTING_COLUMNS])
    )


def _read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read CSV files whose quoted values may contain commas, doubled quotes and line breaks.

    A mismatched header or malformed record fails the read, because silently dropping a line
    would remove a tenant's access to its files.
    """
    return spark.read.csv(
        str(path),
        schema,
        header=True,
        enforceSchema=False,
        multiLine=True,
        escape='"',
        mode="FAILFAST",
    )
