import pytest

DOCS = "doc_id bigint, text string, source string, n_chars bigint, row string"


@pytest.fixture()
def docs(spark):
    """Make a ``documents`` table of (doc_id, text) or (doc_id, text, source), with columns an operator might use itself."""
    def make(rows):
        return spark.createDataFrame([(r[0], r[1], r[2] if len(r) > 2 else "web", None, "kept") for r in rows], DOCS)
    return make


@pytest.fixture(scope="session")
def prose():
    """Invented sentences: ``prose(seed, n)`` gives n words, different ones for each seed."""
    import random

    def make(seed, n):
        draw = random.Random(seed)
        return " ".join("".join(draw.choice("abcdefghijklmnoprstuvwz") for _ in range(draw.randint(2, 8))) for _ in range(n))
    return make
