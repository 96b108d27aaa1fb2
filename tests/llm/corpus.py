"""Helpers for building small test corpora. All texts are synthetic."""

import os
import re
from random import Random

from pyspark.sql import functions as F

from chartlake.operators.frames import literal_table

# Names that operators use for output or intermediate columns.
CONFLICTING_COLUMNS = (
    "n_words items size shard row label keep length offset piece sequence_id secrets pii sections "
    "content draw host path verdict score rank _fields _salt _item _found _stays _original"
).split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f",
    "one",
    " Édge  CASE\u00a0nbsp\u2003em İß\0nul 😀 e\u0301 \u0301x 日本語 ",
    "x" * 70_000,
    "la " * 30_000,
]


def documents(spark, texts):
    """Build a documents DataFrame from (id, text) pairs, or from plain texts numbered from 0."""
    rows = [
        text if isinstance(text, tuple) else (doc_id, text)
        for doc_id, text in enumerate(texts)
    ]
    return literal_table(spark, {"doc_id": "bigint", "text": "string"}, rows).coalesce(
        2
    )


def with_conflicting_columns(df):
    extra_columns = {
        name: F.lit("mine") for name in CONFLICTING_COLUMNS if name not in df.columns
    }
    return df.withColumns(extra_columns | {"a.b": F.create_map(F.lit(1), F.lit(2))})


def with_metadata(docs):
    n_chars = F.length("text").cast("bigint")
    return docs.withColumns(
        {"lang": F.lit("en"), "source": F.lit("web"), "n_chars": n_chars}
    )


def random_words(rng: Random, count, vocab_size=5000):
    """Generate a list of synthetic words."""
    syllables = "ta ri mon el ka su ven or pli da".split()
    word_ids = (str(int(vocab_size ** rng.random())) for _ in range(count))
    return ["".join(syllables[int(digit)] for digit in word_id) for word_id in word_ids]


def apply_random_edits(rng: Random, words, num_edits):
    """Return a copy of ``words`` with random substitutions, insertions and deletions."""
    words = list(words)
    for _ in range(num_edits):
        position = rng.randrange(len(words) + 1)
        words[position : position + rng.randrange(2)] = [f"z{rng.random()}"][
            : rng.randrange(2)
        ]
    return words


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text):
    return (text or "").encode().lower().decode()


def tokenizer_file(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)
