"""A small made-up corpus with odd rows, for comparing the operators with brute-force versions."""

import random

import pytest

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, row bigint, id string"


def made_up_texts(seed: int = 5) -> list:
    rng = random.Random(seed)
    words = ["".join(rng.choices("abcdeéüñ日", k=rng.randint(1, 7))) for _ in range(300)]
    prose = lambda n: " ".join(rng.choice(words) for _ in range(n))
    passage = prose(60)
    texts = [prose(rng.randint(1, 120)) for _ in range(60)]
    for _ in range(25):  # near copies with a few words changed
        copy = rng.choice(texts[:20]).split(" ")
        for _ in range(rng.randint(0, max(1, len(copy) // 25))):
            copy[rng.randrange(len(copy))] = rng.choice(words)
        texts.append(" ".join(copy))
    texts += [prose(20) + " " + passage + " " + prose(15) for _ in range(8)]
    texts += [texts[3], texts[3].upper(), texts[3], "", "", None, None, "   ", "one", "two words", "a a a a a a a a"]
    texts += ["x" * 5000, "ab" * 300, passage + passage, "\t\n\r\x0b", "É é", "line\n" * 40, "\u00a0wide\u2003blank"]
    texts += ["\n".join([prose(5) for _ in range(4)] + ["same one", "", "same two", "same three", "same four"] + [prose(6)]) for _ in range(6)]
    return texts


@pytest.fixture(scope="session")
def corpus(spark):
    """Rows of the corpus: unique ids in no order; columns whose names operators may use themselves."""
    texts = made_up_texts()
    ids = random.Random(1).sample(range(1000), len(texts))
    return [(i, t, None if i % 7 == 0 else "en", f"src{i % 3}", i, 1, "x") for i, t in zip(ids, texts)]


@pytest.fixture(scope="session")
def documents(spark, corpus):
    return spark.createDataFrame(corpus, SCHEMA).repartition(4)


@pytest.fixture(scope="session")
def no_documents(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.fixture(scope="session")
def repeated_rows(spark, corpus):
    """NULL ids, repeated rows and an id with two texts."""
    return spark.createDataFrame(corpus[:20] + corpus[:5] + [(None, t, None, None, None, None, None) for t in ("a b c d e f", "a b c d e f", None)] + [(corpus[0][0], "other words", None, None, 1, 1, "")], SCHEMA)
