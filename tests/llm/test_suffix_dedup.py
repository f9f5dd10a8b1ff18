import os
import random
from collections import Counter

import pyarrow as pa
import pytest

from tests.llm.brute_force import remove_repeated_spans
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    with_conflicting_columns,
    make_documents_df,
    generate_prose,
)
from tillsight.llm import bwt
from tillsight.llm.anchors import TILE_SIZE, split_into_chunks
from tillsight.llm.ragged import RaggedArray
from tillsight.llm.suffix_dedup import remove_duplicate_substrings


@pytest.mark.parametrize("seed", range(12))
def test_suffix_and_lcp_arrays_match_naive_sort(seed, tmp_path, monkeypatch):
    rng = random.Random(seed)
    monkeypatch.setattr(bwt, "BLOCK_ROWS", rng.choice([50, 97, 1 << 16]))
    alphabet = rng.choice([b"a", b"ab", b"\x00\xff", bytes(range(256))])
    strings = [
        bytes(rng.choices(alphabet, k=rng.choice([0, 1, 5, 30, 31]))) for _ in range(12)
    ]
    strings += [strings[0], bytes(rng.choices(alphabet, k=280))]
    collection = RaggedArray.of_bytes(pa.array(strings))

    suffix_array, lcp_array = bwt.build_suffix_array(collection, tmp_path.as_uri())
    strings_with_starts = zip(strings, collection.starts)
    expected = sorted(
        (string[offset:], -len(string), start + offset)
        for string, start in strings_with_starts
        for offset in range(len(string))
    )
    assert suffix_array.tolist() == [position for *_, position in expected]
    adjacent_pairs = zip([(b"",), *expected], expected)
    assert lcp_array.tolist() == [
        min(255, len(os.path.commonprefix([a[0], b[0]]))) for a, b in adjacent_pairs
    ]
    assert not list(tmp_path.iterdir())


def test_identical_windows_get_same_key_at_any_offset():
    passage = generate_prose(0, 60).encode()
    texts = [
        generate_prose(1, 4000).encode()[: TILE_SIZE - 150] + passage,
        b"short",
        passage[7:],
        b"z" * 300,
        passage + passage,
    ]
    key_by_window, coverage_counts = {}, Counter()
    for text_idx, start, num_windows, key, _ in zip(
        *split_into_chunks(RaggedArray.of_bytes(pa.array(texts)), 100)
    ):
        for offset in range(start, start + num_windows):
            assert (
                key_by_window.setdefault(texts[text_idx][offset : offset + 100], key)
                == key
            )
            coverage_counts[text_idx, offset] += 1
    assert coverage_counts == {
        (text_idx, offset): 1
        for text_idx, text in enumerate(texts)
        for offset in range(len(text) - 99)
    }


def assert_matches_brute_force(spark, texts, window, **options):
    shuffled_docs = random.Random(0).sample(list(enumerate(texts)), len(texts))
    rows = sorted(
        remove_duplicate_substrings(
            make_documents_df(spark, shuffled_docs), window, as_text=False, **options
        ).collect()
    )
    assert [
        (row.removed, bytes(row.remainder)) for row in rows
    ] == remove_repeated_spans(texts, window)


def test_substring_deduplication_matches_brute_force(spark):
    passage = generate_prose(0, 70)
    random_text = "".join(random.Random(1).choices("abcdefgh", k=400))
    texts = [
        *EDGE_CASE_TEXTS,
        random_text,
        f"X{random_text[:99]}X",
        f"Y{random_text[100:200]}Y",
        random_text[200:260],
        random_text[260:320],
        random_text[:100],
    ]
    texts += [
        f"{generate_prose(seed, 30)}é{passage[seed:]}è{generate_prose(-seed, 9)}"
        for seed in range(1, 20)
    ]
    texts += [
        "a" * 100,
        "a" * 101,
        "b" * 101,
        "漢字" * 500,
        passage,
        passage,
        generate_prose(30, 40) * 3,
    ]
    texts += [generate_prose(31, 120_000) + passage, "ab" * 100_000]
    assert_matches_brute_force(spark, texts, 100)


@pytest.mark.usefixtures("many_tasks")
@pytest.mark.parametrize("window", [1, 20])
def test_splitting_groups_into_single_windows_preserves_results(spark, window):
    rng = random.Random(window)
    texts = [
        "".join(rng.choices("ab", (5, 1), k=rng.randint(0, 150))) for _ in range(60)
    ]
    assert_matches_brute_force(spark, texts, window, max_group=1)


@pytest.mark.usefixtures("as_if_large")
def test_passage_shared_by_all_documents_does_not_cause_task_skew(
    spark, set_conf, spark_events
):
    set_conf("spark.sql.shuffle.partitions", "32")
    passage = generate_prose(0, 30)[:104]
    texts = [
        f"{generate_prose(seed, 4)}{passage}{generate_prose(seed + 9000, 4)}"
        for seed in range(1, 1500)
    ]
    assert_matches_brute_force(spark, texts, 100, max_group=20)

    records_by_stage = {}
    for event in spark_events("TaskEnd"):
        records_read = event["Task Metrics"]["Shuffle Read Metrics"][
            "Total Records Read"
        ]
        records_by_stage.setdefault(event["Stage ID"], []).append(records_read)
    assert all(
        max(task_records) < 3 * sum(task_records) / 32
        for task_records in records_by_stage.values()
        if sum(task_records) > 1000
    )


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    first = generate_prose(1, 40)
    second = generate_prose(2, 40)
    df = make_documents_df(
        spark,
        [
            (None, first),
            (5, first),
            (5, first),
            (7, f"{second}!"),
            (7, f"{second}?"),
            (8, None),
        ],
    )
    rows = remove_duplicate_substrings(with_conflicting_columns(df)).collect()
    length_counts = Counter((row.doc_id, len(row.remainder)) for row in rows)
    assert length_counts == {
        (None, 0): 1,
        (5, len(first)): 2,
        (7, len(second) + 1): 1,
        (7, 1): 1,
        (8, 0): 1,
    }
    assert_conflicting_columns_preserved(rows, replaced=["removed", "remainder"])
    assert (
        remove_duplicate_substrings(make_documents_df(spark, []))
        .select("remainder")
        .collect()
        == []
    )


def test_text_output_drops_partial_utf8_characters(spark):
    passage = generate_prose(1, 40)
    rows = sorted(
        remove_duplicate_substrings(
            make_documents_df(spark, [f"{passage}é", f"<{passage}è>"])
        ).collect()
    )
    assert [row.remainder for row in rows] == [f"{passage}é", "<>"]
