import random

import pytest

WORDS = "river stone cloud maple lantern copper meadow violet harbor thistle ember willow falcon marble juniper saddle".split()


@pytest.fixture(scope="session")
def corpus():
    """Invented texts: plain ones, copies with small changes, and odd rows."""
    rng = random.Random(11)
    texts = []
    for i in range(60):
        if texts and rng.random() < 0.4:
            words = rng.choice(texts).split(" ")
            words[rng.randrange(len(words))] = rng.choice(WORDS)
        else:
            words = [rng.choice(WORDS) + rng.choice(["", "s", ",", "ing"]) for _ in range(rng.randint(1, 90))]
        texts.append(" ".join(words))
    texts += [None, "", " \n\t ", "One", "a\vb\fc\r\n", "ÉTÉ été 日本  x", texts[0], texts[0], "word " * 30_000]
    return [(i, text, f"s{i % 3}" if i % 7 else None) for i, text in enumerate(texts)]


@pytest.fixture(scope="session")
def documents(spark, corpus):
    """The corpus with further columns whose names the operators use themselves."""
    rows = [(i, text, source, 1, 2, 3, 4, "k") for i, text, source in corpus]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, n int, mark int, size int, number int, key string")
