import os

import pytest

# Worker processes import the package by the same path as the tests.
ROOT = os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__))))
os.environ["PYTHONPATH"] = os.pathsep.join([ROOT, os.environ.get("PYTHONPATH", "")])


@pytest.fixture(scope="session")
def texts():
    """Texts with every kind of white space, repeats, other scripts and nothing at all; made up for the tests."""
    import random

    rng = random.Random(5)
    letters = "ab'sS .\n\t\x1c\x85\xa0é́1² 日本’\r"
    drawn = ["".join(rng.choice(letters) for _ in range(rng.randint(0, 40))) for _ in range(300)]
    words = ["the", "of", "Straße", "niño", "x1", "a,b", "--", "don't"]
    long = [" ".join(rng.choice(words) for _ in range(rng.randint(60, 400))) for _ in range(20)]
    return [None, "", " ", "\n\n", "<|endoftext|>", "a\na\n", "a b a b a b", *drawn, *long, *long[:3]]


@pytest.fixture(scope="session")
def docs(spark, texts):
    rows = [(i, t, "en", "made up", i % 3) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id bigint, text string, lang string, n_words string, shard int").repartition(3)
