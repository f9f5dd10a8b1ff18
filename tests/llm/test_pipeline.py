from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import length, lit
from tokenizers import Tokenizer

import corpus_pipeline
from tests.llm.brute_force import assert_valid_packing
from tests.llm.corpora import (
    assert_conflicting_columns_preserved,
    with_conflicting_columns,
    make_documents_df,
    generate_low_quality_text,
    generate_prose,
)
from tillsight.llm.queries import WORD_TOKENIZER, resolve_tokenizer_path

CLEAN_TEXTS = [generate_prose(seed, 120) for seed in range(150)]
# These texts pass the quality rules; only the training labels identify them as low quality.
SPAM_TEXTS = [
    generate_prose(seed, 120, ("buy", "now", "win", "cash")) for seed in range(30)
]
TEXT_WITH_DUPLICATE_SPAN = (
    f"{generate_prose(900, 100)}\n{CLEAN_TEXTS[3]}\n{generate_prose(901, 100)}"
)
TEXTS = [
    *CLEAN_TEXTS,
    CLEAN_TEXTS[0],
    CLEAN_TEXTS[1].replace(" ", "\t", 5),
    TEXT_WITH_DUPLICATE_SPAN,
    "Too short.",
    None,
]
LOW_QUALITY_TEXTS = [
    *SPAM_TEXTS,
    *(generate_low_quality_text(seed, 120) for seed in range(200, 230)),
]


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    path = tmp_path_factory.mktemp("corpus")
    ids = range(len(TEXTS) + len(LOW_QUALITY_TEXTS))
    pq.write_table(
        pa.table({"doc_id": ids, "text": TEXTS + LOW_QUALITY_TEXTS}),
        path / "documents.parquet",
    )
    pq.write_table(
        pa.table(
            {"doc_id": ids, "quality": [1] * len(TEXTS) + [0] * len(LOW_QUALITY_TEXTS)}
        ),
        path / "labels.parquet",
    )
    return str(path)


def test_pipeline_applies_all_stages_and_packs_clean_documents_intact(spark, folder):
    expected_texts = dict(enumerate(CLEAN_TEXTS)) | {
        TEXTS.index(TEXT_WITH_DUPLICATE_SPAN): TEXT_WITH_DUPLICATE_SPAN.replace(
            CLEAN_TEXTS[3], ""
        )
    }
    reference_tokenizer = Tokenizer.from_file(
        str(resolve_tokenizer_path(WORD_TOKENIZER))
    )
    tokens_by_doc = {
        doc_id: [*reference_tokenizer.encode(text, add_special_tokens=False).ids, 1]
        for doc_id, text in expected_texts.items()
    }
    chunks = corpus_pipeline.run(spark, folder).collect()
    assert_valid_packing(chunks, tokens_by_doc, 2048)
    for chunk in chunks:
        assert (
            np.frombuffer(chunk.ids, "<u4").tolist()
            == tokens_by_doc[chunk.doc_id][chunk.start :][: chunk.length]
        )


@pytest.mark.parametrize(
    ("name", "surviving_ids"),
    [
        ("quality_rules", [1, 1, None, 4]),
        ("quality_classifier", [1, 1, None, 2, 3, 4]),
        ("simhash_near_dedup", [1, None, 2, 4]),
        ("suffix_array_dedup", [1, 1, None, 2, 3, 4]),
    ],
)
def test_stages_handle_edge_case_rows_and_preserve_conflicting_columns(
    spark, folder, name, surviving_ids
):
    rows = [
        (1, CLEAN_TEXTS[1]),
        (1, CLEAN_TEXTS[1]),
        (None, CLEAN_TEXTS[2]),
        (2, None),
        (3, ""),
        (4, generate_prose(777, 50_000)),
    ]
    df = with_conflicting_columns(make_documents_df(spark, rows)).withColumn(
        "n_chars", lit(None).cast("long")
    )
    result_df = dict(corpus_pipeline.STAGES)[name](spark, df, folder)
    actual = result_df.collect()
    assert result_df.dtypes == df.dtypes and Counter(
        row.doc_id for row in actual
    ) == Counter(surviving_ids)
    assert all(row[:2] in rows and row.n_chars is None for row in actual)
    assert_conflicting_columns_preserved(actual)


def test_substring_dedup_updates_n_chars_and_drops_emptied_rows(spark, folder):
    df = make_documents_df(
        spark, [CLEAN_TEXTS[0], f"é{CLEAN_TEXTS[0]}!", CLEAN_TEXTS[0][:300]]
    ).withColumn("n_chars", length("text"))
    actual = corpus_pipeline.cut_repeated_passages(spark, df, folder).collect()
    assert sorted(actual) == [(0, CLEAN_TEXTS[0], len(CLEAN_TEXTS[0])), (1, "é!", 2)]


@pytest.mark.parametrize("name", dict(corpus_pipeline.STAGES))
def test_stages_handle_empty_input(spark, folder, name):
    assert (
        dict(corpus_pipeline.STAGES)[name](
            spark, make_documents_df(spark, []), folder
        ).collect()
        == []
    )
