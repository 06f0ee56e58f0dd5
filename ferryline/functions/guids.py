"""Helpers for GUIDs, which are stored as uppercase 8-4-4-4-12 hex strings."""

import uuid

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat_ws,
    lit,
    md5,
    regexp_like,
    regexp_replace,
    upper,
    when,
)

_GROUP_LENGTHS = (8, 4, 4, 4, 12)
_GUID_PATTERN = (
    r"\A" + "-".join(f"[0-9A-Fa-f]{{{digits}}}" for digits in _GROUP_LENGTHS) + r"\z"
)


def new_guid() -> str:
    """Generate a random GUID, e.g. for a new run id."""
    return str(uuid.uuid4()).upper()


def is_guid(text: Column | str) -> Column:
    """Check whether the entire string is a GUID, ignoring case. Returns false for null."""
    return coalesce(regexp_like(text, lit(_GUID_PATTERN)), lit(False))


def normalize_guid(text: Column | str) -> Column:
    """Return the string in uppercase if it is a valid GUID, otherwise null."""
    return when(is_guid(text), upper(text))


def deterministic_guid(*parts: Column | str) -> Column:
    """Derive a deterministic GUID from the MD5 hash of ``parts``."""
    digest = upper(md5(concat_ws("/", *parts)))
    return regexp_replace(
        digest, "".join(f"(.{{{n}}})" for n in _GROUP_LENGTHS), "$1-$2-$3-$4-$5"
    )
