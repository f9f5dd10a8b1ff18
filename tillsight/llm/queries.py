"""Report queries that run each corpus operator with production settings on a directory of Parquet tables.

The directory contains ``documents`` (``doc_id``, ``text``, ``lang``), ``labels`` (``doc_id``, ``quality``, ``toxic``)
and ``embeddings`` (``vec_id``, ``embedding``, ``label``). Rows marked as held out are never used for training.
"""

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    crc32,
    length,
    lit,
    lower,
    lpad,
    octet_length,
    sha2,
    size,
)

from tillsight.llm.bpe import ByteBpe, round_trip_texts
from tillsight.llm.embedding_dedup import embedding_components
from tillsight.llm.language_id import fit_language_model, identify_languages
from tillsight.llm.packing import pack_documents
from tillsight.llm.quality_classifier import (
    QualityModel,
    fit_quality_model,
    score_quality,
)
from tillsight.llm.quality_rules import apply_quality_rules
from tillsight.llm.sharding import assign_shards
from tillsight.llm.simhash import simhash_components
from tillsight.llm.suffix_dedup import remove_duplicate_substrings
from tillsight.llm.tokenizing import TOKEN_DTYPE, CachedWordTokenizer

BYTE_TOKENIZER = "byte_bpe_50k.json"
WORD_TOKENIZER = "word_bpe_49k.json"
MIN_QUALITY, MIN_TOXICITY = 0.3, 0.5


def read_table(spark: SparkSession, folder: str, table_name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{table_name}.parquet")


def resolve_tokenizer_path(filename: str, folder: str | None = None) -> Path:
    """Return the path of a tokenizer file in ``folder``, defaulting to the ``TOKENIZER_DIR`` environment variable."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ValueError(f"Pass the folder that holds {filename}, or set TOKENIZER_DIR")
    return Path(folder) / filename


def _in_fold(fold: int, num_folds: int) -> Column:
    """Check whether ``doc_id`` hashes to the given fold. Null ids belong to no fold."""
    return (crc32(col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def _read_training_labels(
    spark: SparkSession, folder: str, label_col: str
) -> DataFrame:
    return (
        read_table(spark, folder, "labels")
        .filter(~_in_fold(0, 5))
        .select("doc_id", col(label_col).alias("label"))
    )


def _select_predictions(scored_df: DataFrame, threshold: float) -> DataFrame:
    predicted = (col("score") >= threshold).cast("int").alias("predicted")
    return scored_df.select(
        "doc_id", _in_fold(0, 5).alias("held_out"), "score", predicted
    )


def quality_votes(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's basic text statistics and whether it passes the weighted quality rules."""
    scored_df = apply_quality_rules(
        read_table(spark, folder, "documents"), carry=["doc_id"]
    )
    stat_names = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    return scored_df.select(
        "doc_id",
        *(f"statistics.{name}" for name in stat_names),
        "base_failed",
        "kept",
        "p_good",
    )


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Remove duplicate substrings of 100+ bytes and return each document's removal counts and remaining-text hash."""
    deduped_df = remove_duplicate_substrings(
        read_table(spark, folder, "documents"), as_text=False
    )
    n_bytes = coalesce(octet_length("text"), lit(0)).cast("long")
    return deduped_df.select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - octet_length("remainder")).alias("n_removed"),
        size("removed").cast("long").alias("n_spans"),
        sha2("remainder", 256).alias("kept_sha256"),
    )


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict the language of each document with a model trained on a 75% split."""
    documents = read_table(spark, folder, "documents")
    is_held_out = _in_fold(2, 4)
    predictions_df = identify_languages(
        documents, fit_language_model(documents.filter(~is_held_out))
    )
    return predictions_df.select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score"
    )


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each document to one of 256 shards."""
    return assign_shards(read_table(spark, folder, "documents"))


def simhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's hex-encoded SimHash fingerprint and near-duplicate cluster."""
    components_df = simhash_components(read_table(spark, folder, "documents"))
    return components_df.withColumn(
        "fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0"))
    )


def bpe_round_trip(
    spark: SparkSession, folder: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count and the SHA-256 hashes of its token ids and decoded text."""
    bpe = ByteBpe.from_file(resolve_tokenizer_path(BYTE_TOKENIZER, tokenizer_dir))
    return round_trip_texts(read_table(spark, folder, "documents"), bpe).select(
        "doc_id",
        (length("packed_ids") / TOKEN_DTYPE.itemsize).cast("long").alias("n_tokens"),
        sha2("packed_ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def quality_model(spark: SparkSession, folder: str) -> QualityModel:
    """Train the quality classifier on an 80% split of the labeled documents."""
    return fit_quality_model(
        read_table(spark, folder, "documents"),
        _read_training_labels(spark, folder, "quality"),
    )


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return the predicted probability that each document is high quality."""
    scored_df = score_quality(
        read_table(spark, folder, "documents"), quality_model(spark, folder)
    )
    return _select_predictions(scored_df, MIN_QUALITY)


def packed_pieces(
    spark: SparkSession, folder: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack documents into 2,048-token sequences and return each chunk's position and token id checksum."""
    tokenizer = CachedWordTokenizer(
        resolve_tokenizer_path(WORD_TOKENIZER, tokenizer_dir)
    )
    chunks_df = pack_documents(
        read_table(spark, folder, "documents"), tokenizer
    ).withColumn("ids_crc32", crc32("ids"))
    return chunks_df.select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"
    )


def embedding_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Return each vector's count of same-label near-duplicates, its cluster, and whether deduplication keeps it."""
    return embedding_components(read_table(spark, folder, "embeddings"))
