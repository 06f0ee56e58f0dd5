"""Helpers for building small test corpora. All text is synthetic."""

import random
import re
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from ferryline.frames import create_local_dataframe

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "x",
    "  Padded\twith \n white   space ",
    "no break and　wide  space   \x1c\x85 here",
    "記録 📎 İstanbul ÉCOLE école nul\x00 nul",
    "w" * 3000,
]


def table(
    spark: SparkSession, schema: str, rows: Iterable[tuple], partitions: int = 3
) -> DataFrame:
    """Create a DataFrame with the rows shuffled across partitions in arbitrary order."""
    struct_type = StructType.fromDDL(schema)
    df = create_local_dataframe(
        spark, (dict(zip(struct_type.names, row)) for row in rows), struct_type
    )
    return df.repartition(partitions)


def documents(
    spark: SparkSession, texts: Iterable[str | None], partitions: int = 3
) -> DataFrame:
    """Create a DataFrame of documents with sequential ids starting at 0."""
    return table(spark, "doc_id long, text string", enumerate(texts), partitions)


def add_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add dummy columns whose names collide with an operator's own columns."""
    return df.withColumns({name: lit("clash") for name in names})


def words_of(text: str | None, fold_case: bool = False) -> list[str]:
    text = (text or "").encode().lower().decode() if fold_case else text or ""
    return re.findall(r"[^\x20\x09-\x0D]+", text)


def generate_text(
    rng: random.Random, num_words: int, syllables: str = "ka to mi ru se na"
) -> str:
    """Generate random words of one to three syllables. Shorter words repeat more often."""
    parts = syllables.split()
    return " ".join(
        "".join(rng.choices(parts, k=rng.randint(1, 3))) for _ in range(num_words)
    )


def components(ids: Iterable[int], edges: Iterable[tuple[int, int]]) -> dict[int, int]:
    """Map each id to the smallest id in its connected component."""
    component_by_node = {node: {node} for node in ids}
    for src, dst in edges:
        if component_by_node[src] is not component_by_node[dst]:
            merged = component_by_node[src] | component_by_node[dst]
            component_by_node |= dict.fromkeys(merged, merged)
    return {node: min(members) for node, members in component_by_node.items()}
