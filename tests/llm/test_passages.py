"""Repeated passages and lines, and benchmark items in documents, compared with brute force."""

import numpy as np
import pyarrow as pa

from cohortlens.llm import decontamination, hashing, line_dedup, substring_dedup
from tests.llm.test_copies import fold, shingles


def test_repeated_passages(documents, corpus):
    seen, expected = set(), {}
    for i, text, *_ in sorted(corpus, key=lambda r: r[0]):
        data = (text or "").encode()
        removed = np.zeros(len(data) + 1, dtype=bool)
        for at in range(len(data) - 99):
            part = data[at : at + 100]
            removed[at : at + 100] |= part in seen
            seen.add(part)
        kept = bytes(b for b, r in zip(data, removed) if not r)
        expected[i] = (len(data), len(data) - len(kept), int((removed[1:] < removed[:-1]).sum()), kept)
    found = {r[0]: (*r[1:4], bytes(r[4])) for r in substring_dedup.remove_repeats(documents).collect()}
    assert found == expected
    assert sum(e[1] > 0 for e in expected.values()) > 10


def test_a_crowded_anchor_is_never_compared_in_one_go(spark, monkeypatch):
    """A passage with other text around it in each document; some texts go on alike for a while."""
    rng = np.random.default_rng(8)
    prose = lambda n: bytes(rng.integers(97, 123, n, dtype=np.uint8)).decode()
    passage, endings = prose(300), [prose(30) for _ in range(5)]
    texts = [prose(90) + passage + endings[k % 5][: k % 31] + prose(90) for k in range(120)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    expected = {r[0]: tuple(r[1:]) for r in substring_dedup.remove_repeats(docs).collect()}
    solve = substring_dedup.repeated_starts

    def bounded(data, width=100):
        assert len(data) < 6000
        return solve(data, width)

    monkeypatch.setattr(substring_dedup, "BLOCK_BYTES", 3000)
    monkeypatch.setattr(substring_dedup, "repeated_starts", bounded)
    assert {r[0]: tuple(r[1:]) for r in substring_dedup.remove_repeats(docs).collect()} == expected
    assert all(e[1] >= 300 for i, e in expected.items() if i)


def test_repeated_passages_of_odd_tables(repeated_rows, no_documents):
    assert substring_dedup.remove_repeats(no_documents).count() == 0
    assert substring_dedup.remove_repeats(repeated_rows).count() == repeated_rows.count()


def test_repeated_lines(documents, corpus):
    check_repeated_lines(documents, corpus)


def test_repeated_paragraphs_and_short_documents(spark):
    paragraph, half = " ".join(f"w{k}" for k in range(50)), " ".join(f"v{k}" for k in range(25))
    texts = [f"a\n{paragraph}\nb", f"c\n\n {paragraph}\n\nd\ne", paragraph, f"{half}\n{half}\nf", f"g\n{half}\n\n{half}"]
    texts += [half, f"h\n{half}\ni", half, "two\nlines", "two\n lines ", "lines", "two\nlines\nmore", "lines"]
    rows = list(enumerate(texts))
    found = check_repeated_lines(spark.createDataFrame(rows, "doc_id bigint, text string"), rows)
    assert [i for i in sorted(found) if found[i][2]] == [1, 2, 4, 7, 9, 12]


def check_repeated_lines(documents, corpus):
    """Compare with brute force; returns what was found."""
    seen, expected = set(), {}
    for i, text, *_ in sorted(corpus, key=lambda r: r[0]):
        lines = (text or "").split("\n") if text else []
        solid = [k for k, line in enumerate(lines) if line.strip()]
        gone = set()
        for at, n in [(at, n) for n in (1, 2, 3) for at in range(len(solid) - n + 1)]:
            run = tuple(lines[k].strip() for k in solid[at : at + n])
            if n < 3 and len(" ".join(run).split()) < 50:
                if n < len(solid):
                    continue
                run = ("whole", run)
            if run in seen:
                gone |= set(range(solid[at], solid[at + n] if at + n < len(solid) else len(lines)))
            seen.add(run)
        expected[i] = ("\n".join(x for k, x in enumerate(lines) if k not in gone) if gone else text, len(lines), len(gone))
    found = {r[0]: tuple(r[1:]) for r in line_dedup.remove_repeated_lines(documents).collect()}
    assert found == expected
    assert sum(e[2] > 0 for e in expected.values()) >= 5
    return found


def test_repeated_lines_of_odd_tables(repeated_rows, no_documents):
    assert line_dedup.remove_repeated_lines(no_documents).count() == 0
    assert line_dedup.remove_repeated_lines(repeated_rows).count() == repeated_rows.count()


def test_benchmark_items(spark, documents, corpus, monkeypatch):
    texts = [t for _, t, *_ in corpus if t]
    items = [(k, " ".join(t.split()[2:40])) for k, t in enumerate(texts[:30])] + [(90, None), (91, " "), (92, "one"), (93, texts[70]), (94, texts[70]), (None, texts[5])]
    expected = sorted(
        (i, k, len(shared), len(wanted))
        for k, item in items
        for i, text, *_ in corpus
        if (wanted := shingles(item))
        for width in [min(5, len(item.split()))]
        for words in [fold(text).encode().split()]
        for shared in [wanted & {tuple(words[a : a + width]) for a in range(len(words) - width + 1)}]
        if len(shared) >= 0.75 * len(wanted)
        and k is not None
    )
    benchmark = spark.createDataFrame(items, "item_id int, text string")
    found = sorted(tuple(r)[:4] for r in decontamination.contained_items(documents, benchmark).where("item_id IS NOT NULL").collect())
    assert found == expected
    monkeypatch.setattr(decontamination, "FILTER_BITS", 8)  # nearly every shingle passes the bit maps
    assert sorted(tuple(r)[:4] for r in decontamination.contained_items(documents, benchmark).where("item_id IS NOT NULL").collect()) == expected
    assert decontamination.contained_items(documents, benchmark.limit(0)).count() == 0
    assert decontamination.contained_items(documents.limit(0), benchmark).count() == 0


def test_benchmark_items_in_repeated_rows(spark):
    item, other = " ".join(f"w{k}" for k in range(60)), " ".join(f"v{k}" for k in range(9))
    docs = spark.createDataFrame([(1, f"so {item} ends"), (1, f"so {item} ends"), (None, f"{other} {other}"), (2, other[:-3])], "doc_id bigint, text string")
    benchmark = spark.createDataFrame([("a", item), ("a", item), ("b", other)], "item_id string, text string")
    found = sorted(map(str, (tuple(r) for r in decontamination.contained_items(docs, benchmark).collect())))
    assert found == sorted(map(str, [(1, "a", 56, 56, 1.0)] * 4 + [(None, "b", 5, 5, 1.0), (2, "b", 4, 5, 0.8)]))


def test_words_split_over_hashing_slices(monkeypatch):
    texts = ["ab cd  EF", None, "", "cd", " ef\tab", "Éa éa"] * 40
    whole, at = hashing.word_hashes(*hashing.text_bytes(pa.array(texts)))
    assert np.diff(at)[:6].tolist() == [3, 0, 0, 1, 2, 2]
    assert whole[1] == whole[3] and whole[2] == whole[4] and whole[0] == whole[5] and whole[6] != whole[7]
    monkeypatch.setattr(hashing, "_SLICE_BYTES", 7)
    assert (hashing.word_hashes(*hashing.text_bytes(pa.array(texts)))[0] == whole).all()
