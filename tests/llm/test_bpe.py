import random
from itertools import product

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer
from tokenizers.models import BPE

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    with_conflicting_columns,
    make_documents_df,
    generate_prose,
)
from tillsight.llm.bpe import ByteBpe, decode_ids, encode_texts
from tillsight.llm.merges import MergeRules
from tillsight.llm.queries import BYTE_TOKENIZER, WORD_TOKENIZER, resolve_tokenizer_path
from tillsight.llm.ragged import RaggedArray

FRAGMENTS = [
    *"' \n\t 　\x1c\x85a1!é٣Ⅷ😀",
    "'s",
    "'ll",
    "'re",
    "'d",
    "  ",
    "the",
    "<|endoftext|>",
    "<|",
    "|>",
]
TEXT_STRATEGY = st.one_of(
    st.text(max_size=30), st.lists(st.sampled_from(FRAGMENTS), max_size=12).map("".join)
)


@pytest.fixture(scope="module")
def bpe():
    return ByteBpe.from_file(resolve_tokenizer_path(BYTE_TOKENIZER))


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(str(resolve_tokenizer_path(BYTE_TOKENIZER)))


@settings(max_examples=400, deadline=None, database=None, derandomize=True)
@given(texts=st.lists(TEXT_STRATEGY, max_size=8))
def test_encode_matches_reference_and_round_trips(bpe, library, texts):
    ids = bpe.encode(pa.array(texts, pa.string()))
    assert ids.to_pylist() == [
        library.encode(text, add_special_tokens=False).ids for text in texts
    ]
    assert bpe.decode(ids).to_pylist() == texts


@pytest.mark.parametrize("seed", range(10))
def test_random_two_letter_merge_rules_match_reference(seed):
    rng = random.Random(seed)
    tokens = ["a", "b"]
    merges = []
    while len(merges) < 14:
        left, right = rng.choices(tokens, k=2)
        if left + right not in tokens and len(left + right) < 7:
            merges.append((left, right))
            tokens.append(left + right)
    token_to_id = {
        token: 254 + i if i > 1 else ord(token) for i, token in enumerate(tokens)
    }
    reference_bpe = BPE(token_to_id, merges)

    def encode_with_reference(word):
        return [token.id for token in reference_bpe.tokenize(word)]

    vocabulary = {bytes([byte]): byte for byte in range(256)} | {
        token.encode(): token_id for token, token_id in token_to_id.items()
    }
    bpe = ByteBpe(
        vocabulary, [(left.encode(), right.encode()) for left, right in merges], {}
    )
    words = [
        "".join(letters)
        for size in range(1, 10)
        for letters in product("ab", repeat=size)
    ]
    words += ["a" * 301, "".join(rng.choices("ab", k=900))]
    assert bpe.encode(pa.array(words)).to_pylist() == list(
        map(encode_with_reference, words)
    )

    rules = MergeRules(
        *np.array(
            [
                [token_to_id[part] for part in (*merge, "".join(merge))]
                for merge in merges
            ]
        ).T,
        270,
    )
    pairs = list(
        product(
            [token for token in tokens if len(encode_with_reference(token)) == 1],
            repeat=2,
        )
    )
    ids = [[token_to_id[left], token_to_id[right]] for left, right in pairs]
    expected_compatible = [
        encode_with_reference(left + right) == pair_ids
        for (left, right), pair_ids in zip(pairs, ids)
    ]
    assert rules.compatible(*np.array(ids).T).tolist() == expected_compatible


def test_rejects_only_incorrect_proposed_tokenizations(bpe, library):
    words = [
        " the",
        " tokenization",
        *(f" {word}" for word in generate_prose(1, 300).replace(".", "").split()),
    ]
    word_bytes = RaggedArray.of_bytes(pa.array(words))
    proposal = bpe.propose(word_bytes)
    proposed_ids = [
        ids[ids >= 0].tolist() for ids in RaggedArray(proposal, word_bytes.offsets)
    ]
    mismatch_indices = [
        i for i, word in enumerate(words) if proposed_ids[i] != library.encode(word).ids
    ]
    assert bpe.refuted(word_bytes, proposal).tolist() == mismatch_indices and 0 < len(
        mismatch_indices
    ) < len(words)


def test_decode_matches_reference_for_arbitrary_ids(bpe, library):
    rng = random.Random(1)
    id_lists = [
        [
            rng.choice([rng.randrange(256), rng.randrange(50_300), 50_256])
            for _ in range(9)
        ]
        for _ in range(200)
    ]
    expected = [library.decode(ids, skip_special_tokens=False) for ids in id_lists]
    assert bpe.decode(pa.array([*id_lists, None, [None, -1, 0]])).to_pylist() == [
        *expected,
        "",
        "!",
    ]


def test_handles_edge_case_rows_and_conflicting_columns(spark, bpe, library):
    long_word = "".join(random.Random(1).choices("abcdefghé", k=50_000))
    texts = [
        *EDGE_CASE_TEXTS * 2,
        long_word,
        "a" * 100_001,
        " " * 5000 + "x",
        generate_prose(1, 100_000),
    ]
    df = with_conflicting_columns(
        make_documents_df(spark, [(None, text) for text in texts])
    )
    rows = decode_ids(encode_texts(df, bpe), bpe).collect()
    assert [row.ids for row in rows] == [
        library.encode(text or "", add_special_tokens=False).ids for text in texts
    ]
    assert [row.decoded for row in rows] == [text or "" for text in texts]
    assert_conflicting_columns_preserved(rows, replaced=["ids"])
    assert (
        decode_ids(encode_texts(make_documents_df(spark, []), bpe), bpe).collect() == []
    )


def test_rejects_unsupported_tokenizer_type():
    with pytest.raises(ValueError, match="plain byte-level"):
        ByteBpe.from_file(resolve_tokenizer_path(WORD_TOKENIZER))
