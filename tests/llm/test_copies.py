"""Exact and near-duplicate documents, compared with brute force."""

import hashlib
import random
from collections import defaultdict
from itertools import combinations

from cohortlens.llm import exact_dedup, near_dedup
from cohortlens.workspace import stored


def fold(text):
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")


def shingles(text):
    words = fold(text).encode().split()
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def test_exact_copies(documents, corpus):
    groups = defaultdict(list)
    for i, text, *_ in corpus:
        groups[fold(text)].append(i)
    expected = {i: (max(groups[fold(t)]), len(groups[fold(t)]), i == max(groups[fold(t)]), hashlib.sha256(fold(t).encode()).hexdigest()) for i, t, *_ in corpus}
    assert {r[0]: tuple(r[1:]) for r in exact_dedup.mark_copies(documents).collect()} == expected
    left = exact_dedup.drop_copies(documents)
    assert left.columns == documents.columns
    assert sorted(r["doc_id"] for r in left.collect()) == sorted(i for i, e in expected.items() if e[2])


def test_texts_below_the_frequent_ones_are_settled_alike(documents, monkeypatch):
    expected = sorted(exact_dedup.mark_copies(documents).collect())
    monkeypatch.setattr(exact_dedup, "FREQUENT_TEXTS", 1)
    monkeypatch.setattr(exact_dedup, "TRACKED_TEXTS", 8)
    assert sorted(exact_dedup.mark_copies(documents).collect()) == expected


def test_of_repeated_rows_one_stays(repeated_rows, no_documents):
    marked = exact_dedup.mark_copies(repeated_rows).collect()
    assert len(marked) == repeated_rows.count()
    texts = {r["text_sha256"] for r in marked}
    assert sum(r["kept"] for r in marked) == len(texts) == exact_dedup.drop_copies(repeated_rows).count()
    assert exact_dedup.mark_copies(no_documents).count() == exact_dedup.drop_copies(no_documents).count() == 0


def test_near_copies(documents, corpus):
    sets = {i: shingles(t) for i, t, *_ in corpus}
    component = {i: i for i in sets}
    for _ in sets:
        for a, x in sets.items():
            for b, y in sets.items():
                if x and y and 100 * len(x & y) >= 75 * len(x | y):
                    component[a] = component[b] = min(component[a], component[b])
        if all(component[component[i]] == component[i] for i in sets):
            break
    found = {r["doc_id"]: (r["n_shingles"], r["component_id"], r["kept"]) for r in near_dedup.near_duplicates(documents).collect()}
    assert found == {i: (len(s), component[i], component[i] == i) for i, s in sets.items()}
    assert len(set(component.values())) < len(sets) - 15


def test_repeated_rows_bring_no_more_links(spark, monkeypatch):
    """Made-up near copies, each repeated many times, some without an id."""
    words = [f"w{i}" for i in range(60)]
    texts = [" ".join(words), " ".join(["other", *words[1:]])]
    tables = {}

    def counted(df, label, **options):
        tables[label] = stored(df, label, **options)
        return tables[label]

    monkeypatch.setattr(near_dedup, "stored", counted)
    sizes = []
    for copies in (1, 300):
        rows = [(None if k % 2 else 5, text) for text in texts for k in range(copies)]
        found = near_dedup.near_duplicates(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
        assert {r["component_id"] for r in found} == {5}
        sizes.append([tables[label].count() for label in ("shingle-sets", "links", "joining-links")])
    assert sizes[0] == sizes[1] == [2, 1, 0]


def test_near_copies_of_odd_tables(repeated_rows, no_documents):
    assert near_dedup.near_duplicates(no_documents).count() == 0
    found = near_dedup.near_duplicates(repeated_rows).collect()
    assert len(found) == repeated_rows.count()


def test_large_loose_group_is_compared_in_blocks(spark, monkeypatch):
    """Made-up copies of one text whose similarities lie on both sides of the threshold."""
    rng = random.Random(2)
    base = [f"w{i}" for i in range(120)]
    texts = []
    for _ in range(150):
        copy = list(base)
        for at in rng.sample(range(120), rng.randint(2, 5)):
            copy[at] = f"x{rng.randrange(10**6)}"
        texts.append(" ".join(copy))
    sets = [shingles(t) for t in texts]
    component = list(range(len(sets)))
    for a, b in combinations(range(len(sets)), 2):
        if 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]) and component[a] != component[b]:
            low, high = sorted((component[a], component[b]))
            component = [low if c == high else c for c in component]
    assert 5 < len(set(component)) < 140
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    monkeypatch.setattr(near_dedup, "BLOCK_DOCUMENTS", 16)
    assert {r["doc_id"]: r["component_id"] for r in near_dedup.near_duplicates(docs).collect()} == dict(enumerate(component))
