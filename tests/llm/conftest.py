"""Fixtures for a small, fully synthetic corpus of text-processing edge cases."""

import os
import random

import pyarrow as pa
import pytest

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r ",
    "one",
    "Two WORDS",
    "It's THEY'RE 1234 ?!'s  x \n y\r\n\r\n  z   ",
    "ÉCOLE école ΟΔΥΣΣΕΥΣ İstanbul Straße ǅ ﬁn Привет 漢字かな 한국어 ½²",
    "no break   wide　 space  line\u0085 sep\x1c\x00 é  à ",
    "😀 👨‍👩‍👧 😀 😀",
    "a<|endoftext|>b <|startoftext|> <|ENDOFTEXT|> c <|endoftext|> d | e",
    "x" * 3000,
    "la " * 400,
]


def generate_text(rng: random.Random, num_words: int) -> str:
    """Generate synthetic text with a Zipf-like word frequency distribution."""
    syllables = "ba ko mi ru te sa lo ni pe du ga vi".split()
    ranks = (int(12 ** rng.uniform(0, 3.5)) for _ in range(num_words))
    return " ".join("".join(syllables[int(d)] for d in str(rank)) for rank in ranks)


@pytest.fixture(scope="session")
def corpus(spark):
    """Return a factory for (doc_id, text) DataFrames with extra columns to test name collisions."""
    colliding_columns = "words start end hash fingerprint score spans pieces count value row toxic".split()

    def create_documents_df(rows):
        ids = [row[0] for row in rows]
        texts = [row[1] for row in rows]
        columns = {
            "doc_id": pa.array(ids, pa.int64()),
            "text": pa.array(texts, pa.string()),
        }
        extra_columns = {
            name: pa.array(["extra"] * len(rows), pa.string())
            for name in colliding_columns
        }
        return spark.createDataFrame(pa.table(columns | extra_columns)).repartition(3)

    return create_documents_df


@pytest.fixture(scope="session")
def odd_rows():
    """Return rows covering edge-case texts, a very long text, a duplicate row and a null ID."""
    rng = random.Random(1)
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(rng, 30_000),
        *(generate_text(rng, rng.randint(1, 600)) for _ in range(40)),
    ]
    rows = [(7 * i - 20, text) for i, text in enumerate(texts)]
    return [*rows, rows[-1], (None, generate_text(rng, 50))]


@pytest.fixture(scope="session")
def tokenizer_dir():
    return os.environ["TOKENIZER_DIR"]
