"""String expressions for table names, folder names and message patterns."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    ilike,
    left,
    lit,
    lower,
    md5,
    nullif,
    regexp_replace,
    replace,
    split_part,
    when,
)


def qualify_table_name(
    database: Column | str, schema: Column | str, table: Column | str
) -> Column:
    """Return ``database.schema.table``, or null if any part is null."""
    return concat(database, lit("."), schema, lit("."), table)


def name_part(name: Column | str, index_from_right: int) -> Column:
    """Extract part of a qualified name (1 = table, 2 = schema, 3 = database); null if empty."""
    return nullif(split_part(name, lit("."), lit(-index_from_right)), lit(""))


def quote_name(name: Column | str) -> Column:
    """Delimit an identifier with square brackets, escaping any closing brackets."""
    return concat(lit("["), replace(name, lit("]"), lit("]]")), lit("]"))


def truncate(text: Column | str, max_length: int) -> Column:
    """Truncate a string to a column width of ``max_length`` code points."""
    return left(text, lit(max_length))


def sanitize_folder_name(text: Column | str) -> Column:
    """Return a filesystem-safe name, appending a hash of the original if it had to be changed."""
    text = col(text) if isinstance(text, str) else text
    sanitized = regexp_replace(lower(text), "[^a-z0-9_]", "_")
    with_hash = coalesce(concat(truncate(sanitized, 64), lit("-"), md5(text)), lit("-"))
    return when(text.rlike(r"\A[a-z0-9_]{1,64}\z"), text).otherwise(with_hash)


def like(text: Column | str, pattern: Column | str) -> Column:
    """Match the entire string against a case-insensitive LIKE pattern.

    ``%`` matches any string and ``_`` one character. The rest is literal, including backslashes.
    """
    return ilike(text, replace(pattern, lit("\\"), lit("\\\\")))


def message_template(message: Column | str) -> Column:
    """Replace quoted values and numbers in a message with ``%``."""
    return regexp_replace(regexp_replace(message, "'[^']*'", "%"), "[0-9]+", "%")
