"""Turn raw documents into packed training sequences: filter by quality, deduplicate, then tokenize and pack.

Each stage takes the session, the previous stage's output and the source table directory.
All but the last preserve the input schema. See ``tillsight.llm`` for how edge-case rows are handled.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, length, size, struct, when

from tillsight.llm.packing import pack_documents
from tillsight.llm.quality_classifier import score_quality
from tillsight.llm.quality_rules import apply_quality_rules
from tillsight.llm.queries import (
    MIN_QUALITY,
    WORD_TOKENIZER,
    quality_model,
    read_table,
    resolve_tokenizer_path,
)
from tillsight.llm.simhash import drop_near_duplicates
from tillsight.llm.suffix_dedup import remove_duplicate_substrings
from tillsight.llm.tokenizing import CachedWordTokenizer
from tillsight.session import new_scratch_path


def _pack_passthrough_columns(docs: DataFrame) -> DataFrame:
    """Select ``doc_id``, ``text`` and a struct of all non-text columns, so operator output cannot overwrite them."""
    return docs.select("doc_id", "text", struct("*").dropFields("text").alias("others"))


def _unpack_passthrough_columns(packed_df: DataFrame, docs: DataFrame) -> DataFrame:
    return packed_df.select(
        [
            "text" if name == "text" else col("others")[name].alias(name)
            for name in docs.columns
        ]
    )


def filter_by_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep rows that pass the weighted quality rules. Drops null, empty and very short texts, but not duplicates."""
    return _unpack_passthrough_columns(
        apply_quality_rules(_pack_passthrough_columns(docs)).filter("kept"), docs
    )


def filter_by_classifier(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep rows accepted by the quality classifier, treating null text as empty.

    The model is trained on the source tables because few negative examples remain in ``docs`` after rule filtering.
    """
    scored_df = score_quality(
        _pack_passthrough_columns(docs), quality_model(spark, sf_dir)
    )
    return _unpack_passthrough_columns(
        scored_df.filter(col("score") >= MIN_QUALITY), docs
    )


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row per SimHash near-duplicate cluster. Exact duplicates cluster together, as do empty texts."""
    return drop_near_duplicates(docs, shingle=3, radius=2)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove substrings of at least 100 bytes that occur earlier in the corpus, and recompute ``n_chars``.

    Rows emptied by the removal are dropped. Rows with nothing to remove, including null and empty texts, are unchanged.
    """
    has_removed_spans = size("removed") > 0
    deduped_df = remove_duplicate_substrings(
        _pack_passthrough_columns(docs), min_bytes=100
    ).filter(~has_removed_spans | (col("remainder") != ""))
    column_updates = {
        "text": when(has_removed_spans, col("remainder")).otherwise(col("text"))
    }
    if "n_chars" in docs.columns:
        remainder_length = length("remainder").cast(docs.schema["n_chars"].dataType)
        n_chars = when(has_removed_spans, remainder_length).otherwise(
            col("others.n_chars")
        )
        column_updates["others"] = col("others").withField("n_chars", n_chars)
    return _unpack_passthrough_columns(deduped_df.withColumns(column_updates), docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack 2,048-token sequences, one row per document chunk with its token IDs. Empty text yields only EOS."""
    chunks_df = pack_documents(
        docs, CachedWordTokenizer(resolve_tokenizer_path(WORD_TOKENIZER))
    )
    return chunks_df.withColumn("ids_crc32", crc32("ids"))


STAGES = [
    ("quality_rules", filter_by_rules),
    ("quality_classifier", filter_by_classifier),
    ("simhash_near_dedup", drop_near_copies),
    ("suffix_array_dedup", cut_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, materializing each result in shared scratch storage."""
    docs = read_table(spark, sf_dir, "documents")
    scratch_dir = new_scratch_path(spark)
    for name, stage in STAGES:
        result_df = stage(spark, docs, sf_dir)
        result_df.write.parquet(f"{scratch_dir}/{name}")
        docs = spark.read.schema(result_df.schema).parquet(f"{scratch_dir}/{name}")
    return docs
