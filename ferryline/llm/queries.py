"""Queries that run each operator on a full table in a data directory, with production settings."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    crc32,
    expr,
    inline,
    lit,
    regexp_replace,
    sha2,
    trim,
)

from ferryline.llm.embedding_dedup import cluster_embeddings
from ferryline.llm.jaccard_join import cluster_by_jaccard
from ferryline.llm.language_id import identify_languages, train_language_model
from ferryline.llm.lm_scoring import build_trie_model, score_texts
from ferryline.llm.packing import pack_documents
from ferryline.llm.quality import classify_quality
from ferryline.llm.sentence_pieces import decode_pieces, encode_pieces
from ferryline.llm.substring_dedup import remove_duplicate_substrings
from ferryline.llm.token_alignment import (
    count_links,
    describe_groups,
    encode_with_both_tokenizers,
    compute_link_support,
)
from ferryline.llm.tokens import ID_TYPE, read_tokenizer_file
from ferryline.llm.top_k_search import build_index, quantise_vectors, search_top_k
from ferryline.sources import files
from ferryline.sources.tables import get_table_path

PACKING_TOKENIZER = "byte_bpe_50k.json"
PIECE_MODEL = "piece_bpe_32k.model"


def read(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a Parquet table from the data directory."""
    return spark.read.parquet(files.literal(get_table_path(data_dir, table_name)))


def trusted_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ids of documents that are labelled high quality and not labelled toxic."""
    return (
        read(spark, data_dir, "labels")
        .filter("quality = 1 AND NOT toxic <=> 1")
        .select("doc_id")
    )


def _in_fold(fold: int, n_folds: int) -> Column:
    """Test fold membership using the CRC32 of ``doc_id``, so any system can reproduce the split."""
    return crc32(col("doc_id").cast("string")) % n_folds == fold


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. A quarter are ``held_out`` of training for evaluation."""
    docs = read(spark, data_dir, "documents").withColumn("held_out", _in_fold(2, 4))
    model = train_language_model(docs.filter("NOT held_out"))
    return identify_languages(docs, model).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def quality_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's perplexity under a model of trusted documents, and a ``keep`` flag."""
    return classify_quality(
        read(spark, data_dir, "documents"), trusted_documents(spark, data_dir)
    )


def lm_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's log10 probability. A tenth are ``held_out`` of training."""
    docs = read(spark, data_dir, "documents")
    held_out = _in_fold(0, 10)
    scores = score_texts(docs, build_trie_model(docs.filter(~held_out)))
    return scores.select("doc_id", held_out.alias("held_out"), *scores.columns[1:])


def jaccard_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents whose 4-word shingles have a Jaccard similarity of at least 0.85."""
    return cluster_by_jaccard(
        read(spark, data_dir, "documents"), shingle_words=4, threshold=0.85
    )


def piece_encoding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's four best segmentations and whether the best one round-trips."""
    model = read_tokenizer_file(PIECE_MODEL)
    encoded = encode_pieces(read(spark, data_dir, "documents"), model, n_best=4)
    return decode_pieces(encoded, model).selectExpr(
        "doc_id", "ids", "score", "alternatives", "decoded <=> text AS round_trips"
    )


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicate spans of 20+ words; return word counts and a hash of the remaining text."""
    docs = read(spark, data_dir, "documents").select("doc_id", "text")
    normalised_text = trim(
        regexp_replace(coalesce("text", lit("")), r"[\t-\r ]{2,}|[\t-\r]", " ")
    )
    return remove_duplicate_substrings(docs, min_words=20).select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(normalised_text, 256).alias("kept_sha256"),
    )


def embedding_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster embeddings that share a label and have a cosine similarity of at least 0.98."""
    return cluster_embeddings(
        read(spark, data_dir, "embeddings"), threshold=0.98, within="label"
    )


def top_k_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every hundredth embedding, find the ten others with the largest inner product."""
    vectors = quantise_vectors(read(spark, data_dir, "embeddings"), scale=1024)
    return search_top_k(build_index(vectors), vectors.filter("vec_id % 100 = 0"), k=10)


def sequence_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 1024-token sequences and return each piece's position and checksum."""
    docs = read(spark, data_dir, "documents")
    sequences = pack_documents(
        docs, read_tokenizer_file(PACKING_TOKENIZER), capacity=1024
    )
    id_bytes = ID_TYPE.itemsize
    return sequences.select("sequence_id", "token_ids", inline("pieces")).selectExpr(
        "doc_id",
        "start",
        "length",
        f"crc32(substring(token_ids, {id_bytes} * offset + 1, {id_bytes} * length)) AS ids_crc32",
        "doc_tokens",
        "sequence_id",
        "offset",
    )


def tokenizer_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Align each document's byte-level and SentencePiece tokens, and report link support."""
    tokenizers = map(read_tokenizer_file, (PACKING_TOKENIZER, PIECE_MODEL))
    encodings = encode_with_both_tokenizers(
        read(spark, data_dir, "documents"), *tokenizers
    )
    digest = expr("if(groups = '', '', sha2(groups, 256))")
    hashed_groups = (
        describe_groups(encodings).withColumn("groups_sha256", digest).drop("groups")
    )
    return hashed_groups.join(
        compute_link_support(encodings, count_links(encodings)), "doc_id"
    ).select(
        "doc_id",
        "n_a",
        "n_b",
        "n_groups",
        "n_links",
        "n_best",
        "count_sum",
        "groups_sha256",
    )
