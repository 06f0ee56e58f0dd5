"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes a SparkSession, the previous stage's output, and the data directory. All stages
except the last preserve the input columns, whatever their names. Every stage processes text of any
length without truncation and returns an empty result for empty input.
"""

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, length, struct

from ferryline.llm.jaccard_join import cluster_by_jaccard
from ferryline.llm.language_id import (
    has_letter,
    identify_languages,
    train_language_model,
)
from ferryline.llm.packing import pack_documents
from ferryline.llm.quality import classify_quality
from ferryline.llm.queries import PACKING_TOKENIZER, read, trusted_documents
from ferryline.llm.substring_dedup import remove_duplicate_substrings
from ferryline.llm.tasks import materialize, deduplicate_by_id
from ferryline.llm.tokens import read_tokenizer_file
from ferryline.session import make_work_path
from ferryline.sources import files

MIN_LANGUAGE_SCORE = 0.5
MIN_REPEAT_WORDS = 20

logger = logging.getLogger(__name__)


def filter_by_language(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Keep documents with an identifiable language and set ``lang`` to the prediction.

    The model is trained on documents that already have a language label; ties are broken
    alphabetically. Documents whose text is null or has no letters are dropped. If there is no
    training data, no language can be ruled out, so all remaining documents are kept as ``und``.
    Duplicate rows are classified independently.
    """
    model = train_language_model(docs)
    predictions = identify_languages(_nest_extra_columns(docs), model)
    if model.languages:
        filtered = predictions.filter(col("score") >= MIN_LANGUAGE_SCORE)
    else:
        logger.warning(
            "no document has both a language and a letter, so no language is told"
        )
        filtered = predictions.filter(has_letter("text"))
    return _unnest_extra_columns(filtered, docs, lang=col("lang_pred"))


def filter_by_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that don't resemble the trusted examples for their language in ``labels``.

    Null or blank text is dropped, a null ``lang`` is treated as a separate language, and documents
    exactly at the threshold are kept. Rows with a null id are dropped; for duplicate ids, the row
    whose text sorts first is classified.
    """
    classified = classify_quality(docs, trusted_documents(spark, data_dir))
    return _exclude_rejected(docs, classified.filter("NOT keep"))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Cluster documents by shingle Jaccard similarity and keep the smallest id in each cluster.

    Null or blank text never matches and is kept. Rows with a null id are dropped; for duplicate
    ids, the row whose text sorts first is compared.
    """
    clusters = cluster_by_jaccard(docs, shingle_words=5, threshold=0.8)
    return _exclude_rejected(docs, clusters.filter("doc_id != component_id"))


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Keep only the first occurrence of each long passage, dropping documents that lose all words.

    Occurrences are ordered by document id, then by position. Null or blank text is kept. Rows with
    a null id are dropped; for duplicate ids, the row whose text sorts first is kept.
    """
    deduplicated = remove_duplicate_substrings(
        _nest_extra_columns(docs), min_words=MIN_REPEAT_WORDS
    )
    filtered = deduplicated.filter("n_removed = 0 OR n_removed < n_words")
    return _unnest_extra_columns(filtered, docs, n_chars=length("text").cast("long"))


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Tokenise the documents and pack them into sequences of 1024 tokens.

    Null or empty text produces only the end token. Every row is packed, even if its id is null or
    duplicated.
    """
    return pack_documents(docs, read_tokenizer_file(PACKING_TOKENIZER), capacity=1024)


STAGES = [
    ("language_id", filter_by_language),
    ("quality_filter", filter_by_quality),
    ("jaccard_join", drop_near_duplicates),
    ("substring_dedup", cut_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all stages on ``documents``, writing each stage's output to the shared folder."""
    df = read(spark, data_dir, "documents")
    work_dir = make_work_path(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, df, data_dir).write.parquet(f"{work_dir}/{name}")
        df = spark.read.parquet(files.literal(f"{work_dir}/{name}"))
    return df


def _exclude_rejected(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """Deduplicate ``docs`` by id and remove the rejected documents."""
    deduplicated = deduplicate_by_id(docs, "doc_id", ["text", "lang"])
    accepted = deduplicated.join(
        materialize(rejected.select("doc_id")), "doc_id", "left_anti"
    )
    return accepted.select(*map(_quoted_column, docs.columns))


def _nest_extra_columns(docs: DataFrame) -> DataFrame:
    """Select id and text, nesting other columns in a struct so operators can't overwrite them."""
    extra_columns = [_quoted_column(name) for name in docs.columns if name != "text"]
    return docs.select("doc_id", "text", struct(extra_columns).alias("others"))


def _unnest_extra_columns(
    nested: DataFrame, docs: DataFrame, **overrides: Column
) -> DataFrame:
    """Reverse ``_nest_extra_columns``, replacing the columns named in ``overrides``."""
    overrides["text"] = col("text")
    return nested.select(
        [overrides.get(name, col("others")[name]).alias(name) for name in docs.columns]
    )


def _quoted_column(name: str) -> Column:
    return col("`" + name.replace("`", "``") + "`")
