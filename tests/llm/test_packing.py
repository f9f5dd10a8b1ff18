import random

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from tests.llm.brute_force import assert_valid_packing
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    with_conflicting_columns,
    make_documents_df,
    generate_prose,
)
from tillsight.llm import tokenizing
from tillsight.llm.packing import (
    OnlinePacker,
    PackingConfig,
    DocumentChunk,
    assemble_sequences,
    merge_leftovers,
    pack_documents,
)
from tillsight.llm.queries import WORD_TOKENIZER, resolve_tokenizer_path
from tillsight.llm.tokenizing import TextTokenizer, CachedWordTokenizer


@pytest.fixture
def tokenizer():
    return CachedWordTokenizer(resolve_tokenizer_path(WORD_TOKENIZER))


def unpack_token_ids(row):
    return np.frombuffer(row.ids, "<u4").tolist()


def sizes(windows):
    return [[len(chunk.ids) for chunk in window.pieces] for window in windows]


def place_all(packer, lengths):
    return [
        window
        for doc_id, length in enumerate(lengths)
        for window in packer.place(DocumentChunk(doc_id, 0, length, np.arange(length)))
    ]


def test_packer_uses_best_fit_and_emits_fullest_window():
    packer = OnlinePacker(PackingConfig(capacity=10, open_windows=2, max_padding=10))
    assert sizes(place_all(packer, [6, 7, 2, 5, 4, 23])) == [[7, 2], [6, 4], [10], [10]]
    assert sizes(packer.open) == [[5, 3]]


@pytest.mark.parametrize(
    "lengths",
    [[51] * 300, [99, 3] * 150, random.Random(1).choices(range(1, 260), k=300)],
)
def test_open_windows_and_padding_stay_bounded(lengths):
    packer = OnlinePacker(PackingConfig(capacity=100, open_windows=4, max_padding=2))
    windows = place_all(packer, lengths)
    assert len(packer.open) <= 4
    windows += merge_leftovers(packer.open, 2)
    assert sum(map(sum, sizes(windows))) == sum(lengths)
    assert all(98 <= sum(chunk_sizes) <= 100 for chunk_sizes in sizes(windows[:-1]))


@pytest.mark.parametrize("cache_bytes", [0, 3000, 1 << 20])
def test_cached_word_tokenizer_matches_full_text_tokenizer(
    tokenizer, monkeypatch, cache_bytes
):
    monkeypatch.setattr(tokenizing, "CACHE_BYTES", cache_bytes)
    text_tokenizer = TextTokenizer(resolve_tokenizer_path(WORD_TOKENIZER))
    for texts in (
        [""],
        EDGE_CASE_TEXTS[1:],
        [generate_prose(1, 300), "  x  "],
        [generate_prose(2, 300), *EDGE_CASE_TEXTS[1:]],
    ):
        assert (
            tokenizer.encode(pa.array(texts)).to_lists()
            == text_tokenizer.encode(pa.array(texts)).to_lists()
        )


@pytest.mark.usefixtures("many_tasks")
def test_packs_each_token_once_into_nearly_full_sequences(spark, tokenizer):
    texts = [
        *EDGE_CASE_TEXTS,
        *(generate_prose(seed, seed * 7 % 400) for seed in range(150)),
        generate_prose(0, 60_000),
        "x " * 2047,
    ]
    reference_tokenizer = Tokenizer.from_file(
        str(resolve_tokenizer_path(WORD_TOKENIZER))
    )
    tokens_by_doc = {
        doc_id: [
            *reference_tokenizer.encode(text or "", add_special_tokens=False).ids,
            1,
        ]
        for doc_id, text in enumerate(texts)
    }
    chunks_df = pack_documents(
        with_conflicting_columns(make_documents_df(spark, texts)), tokenizer
    )
    rows = chunks_df.collect()
    assert all(
        unpack_token_ids(row)
        == tokens_by_doc[row.doc_id][row.start : row.start + row.length]
        for row in rows
    )
    assert sorted(assert_valid_packing(rows, tokens_by_doc, 2048))[1] >= 2040

    sequences = {
        row.sequence_id: unpack_token_ids(row)
        for row in assemble_sequences(chunks_df).collect()
    }
    assert all(
        sequences[row.sequence_id][row.offset : row.offset + row.length]
        == unpack_token_ids(row)
        for row in rows
    )


@pytest.mark.parametrize(("copies", "padding"), [(3, 13), (4, 0)])
def test_packs_duplicate_and_null_ids_and_pads_unless_length_is_power_of_two(
    spark, tokenizer, copies, padding
):
    df = make_documents_df(spark, [(None, None), *[(5, "")] * (copies - 1)])
    (sequence,) = assemble_sequences(
        pack_documents(df, tokenizer, PackingConfig(16)), 16, pad_id=7
    ).collect()
    assert unpack_token_ids(sequence) == [1] * copies + [
        7
    ] * padding and sequence.offsets == list(range(copies))


def test_empty_input_returns_no_chunks(spark, tokenizer):
    assert pack_documents(make_documents_df(spark, []), tokenizer).collect() == []
