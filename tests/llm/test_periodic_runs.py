"""Runs of repeated words against a search over all periods."""

import random

from cohortlens.llm import periodic_runs


def all_runs(words: list) -> list:
    """Every run by trying each period at each place."""
    found = {}
    for period in range(1, len(words) // 3 + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            if end - start + period >= max(24, 3 * period):
                found.setdefault((start, end - start + period), period)
            start = end + 1
    return sorted(((start, length, period) for (start, length), period in found.items()), key=lambda r: (r[0], r[2]))


def made_up_text(rng: random.Random) -> list:
    alphabet = ["a", "A", "b", "é", "日本", "c."][: rng.choice([1, 2, 3, 6])]
    words = []
    for _ in range(rng.randint(0, 6)):
        unit = rng.choices(alphabet, k=rng.randint(1, 12))
        words += (unit * 40)[: rng.randint(1, 120)]
        if rng.random() < 0.4:
            start = rng.randrange(len(words))
            words += words[start : start + 60]
    return words


def collapsed(words: list) -> str:
    dropped = {i for start, length, period in all_runs(words) for i in range(start + period, start + length)}
    return " ".join(w for i, w in enumerate(words) if i not in dropped)


def test_runs_and_collapsed_texts(spark):
    rng = random.Random(4)
    texts = [made_up_text(rng) for _ in range(300)]
    texts += [["x"] * 5000, ["x"] * 23, ["x"] * 24, (["p", "q", "r", "s", "t", "u", "v", "w", "x"] * 3)[:26], []]
    rows = [(i if i % 50 else None, rng.choice(["", " ", "\n"]) + rng.choice([" ", "\t\r\n", "\x0b"]).join(t), 1) for i, t in enumerate(texts)]
    rows += [(1000, None, 1), (1, " ".join(texts[1]), 1)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, runs int").repartition(6)
    found = periodic_runs.collapse_runs(docs).collect()
    expected = []
    for i, text, _ in rows:
        words = (text or "").split()
        expected.append((i, len(words), [tuple(r) for r in all_runs(words)], collapsed(words)))
    assert sorted(((r["doc_id"], r["n_words"], [tuple(x) for x in r["runs"]], r["text"]) for r in found), key=repr) == sorted(expected, key=repr)
    assert sum(len(e[2]) for e in expected) > 300


def test_no_documents(spark, no_documents):
    assert periodic_runs.collapse_runs(no_documents).count() == 0
