"""Expressions for path locators, which give a blob's position in its tree, e.g. ``/800/4100/``."""

from pyspark.sql import Column
from pyspark.sql.functions import expr


def _slash_count_sql(path: str) -> str:
    return f"octet_length({path}) - octet_length(replace({path}, '/'))"


def depth(path: str = "path_locator") -> Column:
    """Return the number of path segments, e.g. 1 for ``/800/``."""
    return expr(f"{_slash_count_sql(path)} - 1")


def ancestor_paths(path: str) -> Column:
    """Return the path and all its ancestors, deepest first: ``/8/1/``, ``/8/``, ``/``."""
    return expr(f"""transform(
                sequence({_slash_count_sql(path)}, 1),
                slashes -> substring_index({path}, '/', slashes) || '/')""")
