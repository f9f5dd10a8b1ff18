"""Small test corpora. All texts are synthetic, including the low-quality and corrupted ones."""

import random

from pyspark.sql.functions import create_map, lit

from tillsight.session import create_literal_df

SYLLABLES = ("ta", "ne", "ri", "sol", "mu", "ka", "ver", "lé", "don", "pi", "gu", "ßa")

EDGE_CASE_TEXTS = [
    *(
        None,
        "",
        " ",
        "\n\n",
        "x",
        "12 34",
        "a b",
        "a b c",
        "A B C a b c",
        "İÉ ǅ ΟΔΟΣ",
        "é ́x",
    ),
    *(
        "one\r\ntwo\r\none\r\n \n \n",
        "no break em\x1cfile\x85next line",
        "\x0b\x0cv\tw",
        "nul\0byte",
    ),
    *(
        "😀😀 漢字かな 😀😀",
        "#*$%&|<> a#b",
        "it's 'tis they'll've 'S",
        "<|endoftext|> a<|endoftext|>b <|startoftext|>",
    ),
]

# Output and intermediate column names used by the operators, plus names that require quoting.
CONFLICTING_COLUMN_NAMES = (
    *(
        "ordinal",
        "digest",
        "key",
        "_key",
        "node",
        "place",
        "count",
        "start",
        "runs",
        "originals",
        "originals_digest",
    ),
    *(
        "others",
        "measured",
        "owner",
        "owner_slot",
        "language",
        "found",
        "first",
        "a.b c",
        "Weight",
        "leader",
        "label",
    ),
    *(
        "score",
        "kept",
        "votes",
        "ids",
        "slot",
        "shard",
        "removed",
        "remainder",
        "lang_pred",
        "component_id",
        "offset",
    ),
)


def generate_prose(seed, n_words, syllables=SYLLABLES):
    """Generate sentences of random words."""
    rng = random.Random(seed)
    words = [
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n_words)
    ]
    return " ".join(
        " ".join(words[i : i + 12]).capitalize() + "." for i in range(0, n_words, 12)
    )


def generate_low_quality_text(seed, n_words):
    """Generate prose corrupted in one of four ways, selected by the seed."""
    words = generate_prose(seed, n_words).split()
    variants = (
        "$$$ ".join(words),
        " | ".join(words),
        "!! ".join(words).upper(),
        " ".join([words[1]] * n_words),
    )
    return variants[seed % 4]


def make_documents_df(spark, rows):
    """Create a DataFrame from ``(doc_id, text)`` pairs, or from bare texts with their index as the ID."""
    pairs = [row if isinstance(row, tuple) else (i, row) for i, row in enumerate(rows)]
    return create_literal_df(spark, pairs, "doc_id long, text string")


def make_labels_df(spark, rows):
    return create_literal_df(spark, list(rows), "doc_id long, label int")


def with_conflicting_columns(df):
    """Add each conflicting column that ``df`` lacks, plus a map column, which cannot be sorted or hashed."""
    extra_columns = (
        lit("mine").alias(name)
        for name in CONFLICTING_COLUMN_NAMES
        if name not in df.columns
    )
    return df.select("*", *extra_columns, create_map(lit("a"), lit(1)).alias("notes"))


def assert_conflicting_columns_preserved(rows, replaced=()):
    assert rows
    for row in rows:
        assert len(set(row.__fields__)) == len(row.__fields__)
        assert {
            row[name] for name in CONFLICTING_COLUMN_NAMES if name not in replaced
        } == {"mine"} and row.notes == {"a": 1}
