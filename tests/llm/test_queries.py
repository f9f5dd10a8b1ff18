"""Test the corpus reports on the sample tables: output schemas, exact values and held-out accuracy."""

import hashlib
import zlib
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from tests.comparing import assert_same_rows
from tests.llm import brute_force
from tillsight.llm import queries
from tillsight.plain_sql import build_standalone_sql


@pytest.fixture(scope="module")
def small(sample_shop):
    return str(Path(sample_shop).with_name("sf0.001"))


def table(data_dir, table_name):
    return pq.read_table(f"{data_dir}/{table_name}.parquet")


def read_column_by_doc_id(data_dir, table_name, column):
    return {
        row["doc_id"]: row[column] for row in table(data_dir, table_name).to_pylist()
    }


def collect_report_rows(report_df, schema_prefix):
    assert ", ".join(" ".join(field) for field in report_df.dtypes).startswith(
        schema_prefix
    )
    return report_df.collect()


def assign_fold(doc_id, num_folds):
    return zlib.crc32(str(doc_id).encode()) % num_folds


def reference_token_ids(data_dir, tokenizer_name):
    tokenizer = Tokenizer.from_file(str(queries.resolve_tokenizer_path(tokenizer_name)))
    texts = read_column_by_doc_id(data_dir, "documents", "text")
    return {
        doc_id: tokenizer.encode(text, add_special_tokens=False).ids
        for doc_id, text in texts.items()
    }


def test_quality_votes(spark, sample_shop):
    count_fields = "n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, n_repeat_words bigint"
    report_df = queries.quality_votes(spark, sample_shop)
    rows = collect_report_rows(
        report_df, f"doc_id bigint, {count_fields}, base_failed boolean, kept boolean"
    )
    texts = read_column_by_doc_id(sample_shop, "documents", "text")
    labels = read_column_by_doc_id(sample_shop, "labels", "quality")
    assert {row.doc_id: row[1:6] for row in rows} == {
        doc_id: brute_force.text_counts(text) for doc_id, text in texts.items()
    }
    eval_rows = [row for row in rows if row.doc_id in labels and not row.base_failed]
    assert np.mean([row.kept == labels[row.doc_id] for row in eval_rows]) > 0.98


def test_repeated_passages(spark, small):
    with duckdb.connect() as conn:
        conn.register("documents", table(small, "documents"))
        expected = conn.sql(build_standalone_sql("repeated_passages")).to_arrow_table()
    assert_same_rows(queries.repeated_passages(spark, small), expected)


def test_document_languages(spark, sample_shop):
    report_df = queries.document_languages(spark, sample_shop)
    rows = collect_report_rows(
        report_df, "doc_id bigint, held_out boolean, lang_pred string, score double"
    )
    languages = read_column_by_doc_id(sample_shop, "documents", "lang")
    assert {row.doc_id: row.held_out for row in rows} == {
        doc_id: assign_fold(doc_id, 4) == 2 for doc_id in languages
    }
    assert (
        np.mean(
            [row.lang_pred == languages[row.doc_id] for row in rows if row.held_out]
        )
        > 0.98
    )


def test_document_shards(spark, small):
    assert_same_rows(
        queries.document_shards(spark, small).drop("slot", "shard"),
        table(small, "documents"),
    )


def test_simhash_groups(spark, small):
    rows = collect_report_rows(
        queries.simhash_groups(spark, small),
        "doc_id bigint, fingerprint string, component_id bigint",
    )
    fingerprints = {
        doc_id: brute_force.simhash(text)
        for doc_id, text in read_column_by_doc_id(small, "documents", "text").items()
    }
    components = brute_force.hamming_components(fingerprints, 2)
    assert sorted(rows) == sorted(
        (doc_id, f"{fingerprint:016x}", components[doc_id])
        for doc_id, fingerprint in fingerprints.items()
    )


@pytest.mark.parametrize(
    ("query", "label", "threshold"), [(queries.quality_scores, "quality", 0.3)]
)
def test_classifiers_are_accurate_on_holdout_without_label_leakage(
    spark, sample_shop, tmp_path, query, label, threshold
):
    report_df = query(spark, sample_shop)
    rows = collect_report_rows(
        report_df, "doc_id bigint, held_out boolean, score double, predicted int"
    )
    true_labels = read_column_by_doc_id(sample_shop, "labels", label)
    assert all(
        row.held_out == (assign_fold(row.doc_id, 5) == 0)
        and row.predicted == (row.score >= threshold)
        for row in rows
    )
    assert (
        np.mean(
            [
                row.predicted == true_labels[row.doc_id]
                for row in rows
                if row.held_out and row.doc_id in true_labels
            ]
        )
        > 0.95
    )

    flipped_labels = [
        value if assign_fold(doc_id, 5) else 1 - value
        for doc_id, value in true_labels.items()
    ]
    pq.write_table(
        pa.table({"doc_id": list(true_labels), label: flipped_labels}),
        tmp_path / "labels.parquet",
    )
    pq.write_table(
        table(sample_shop, "documents").select(["doc_id", "text"]),
        tmp_path / "documents.parquet",
    )
    assert_same_rows(query(spark, str(tmp_path)), report_df)


def test_bpe_round_trip(spark, small):
    report_df = queries.bpe_round_trip(spark, small)
    rows = collect_report_rows(
        report_df,
        "doc_id bigint, n_tokens bigint, ids_sha256 string, decoded_sha256 string",
    )
    texts = read_column_by_doc_id(small, "documents", "text")
    assert sorted(rows) == sorted(
        (
            doc_id,
            len(ids),
            hashlib.sha256(np.array(ids, "<u4")).hexdigest(),
            hashlib.sha256(texts[doc_id].encode()).hexdigest(),
        )
        for doc_id, ids in reference_token_ids(small, queries.BYTE_TOKENIZER).items()
    )


def test_bpe_round_trip_evaluates_udf_once(spark, small, capsys):
    queries.bpe_round_trip(spark, small).explain()
    plan = capsys.readouterr().out
    assert plan.count("round_trip(") == plan.count("EvalPython") == 1


def test_packed_pieces(spark, small):
    columns = (
        "doc_id",
        "start",
        "length",
        "ids_crc32",
        "doc_tokens",
        "sequence_id",
        "offset",
    )
    rows = collect_report_rows(
        queries.packed_pieces(spark, small),
        ", ".join(f"{name} bigint" for name in columns),
    )
    tokens = {
        doc_id: np.array([*ids, 1], "<u4")
        for doc_id, ids in reference_token_ids(small, queries.WORD_TOKENIZER).items()
    }
    assert all(
        row.ids_crc32 == zlib.crc32(tokens[row.doc_id][row.start :][: row.length])
        for row in rows
    )
    assert np.mean(brute_force.assert_valid_packing(rows, tokens, 2048)) > 0.98 * 2048


def test_embedding_groups(spark, small):
    report_df = queries.embedding_groups(spark, small)
    rows = collect_report_rows(
        report_df, "vec_id bigint, n_links bigint, component_id bigint, kept boolean"
    )
    vectors = [
        (row["vec_id"], row["embedding"], row["label"])
        for row in table(small, "embeddings").to_pylist()
    ]
    assert {row.vec_id: row[1:3] for row in rows} == brute_force.cosine_components(
        vectors
    )
