"""Personal data and URL decisions. All addresses and numbers here are made up for the tests."""

import random
import re

from cohortlens.llm import personal_data, queries, url_trust

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def luhn(digits):
    values = [int(d) * (1 + k % 2) for k, d in enumerate(reversed(digits))]
    return sum(v - 9 * (v > 9) for v in values) % 10 == 0


def exact_spans(text):
    for kind, pattern in PATTERNS.items():
        for m in re.finditer(pattern, text or ""):
            digits = re.sub("[^0-9]", "", m[0])
            if (
                kind == "email"
                or (kind == "ip" and all(int(p) <= 255 for p in m[0].split(".")))
                or (kind == "card" and 16 <= len(digits) <= 19 and luhn(digits))
                or (kind == "phone" and 8 <= len(digits) <= 15)
            ):
                yield kind, m.start(), m.end()


def test_exact_spans(spark):
    rng = random.Random(3)
    bits = ["a@b.c", "@", ".", "_", "x.y@z-1.com.", "+1 (017) 555-7713", "4111 1111 1111 1111", "4111-1111-1111-1111", "10.0.0.255", "1.2.3.256", "001.2.3.4.5", "🙂", "é", " ", "--", "+", "12", "7", "\n", "4929348385146306", "(", "token = \"681c09b8e90e7e8c9575180f595f646cf2969054\"", "a.b", "%"]
    texts = ["".join(rng.choices(bits, k=rng.randint(1, 14))) for _ in range(1500)] + [None, "", "9" * 3000, "a" * 3000, "a@" + "b." * 20_000 + "c", "+1" + " (" * 20_000]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    found = {r[0]: [(s["kind"], s["start"], s["end"]) for s in r[1] if s["exact"]] for r in personal_data.personal_spans(docs).collect()}
    assert found == {i: list(exact_spans(t)) for i, t in enumerate(texts)}


def test_quoted_tokens_are_added(spark, no_documents):
    rng = random.Random(4)
    token = lambda: "".join(rng.choices("0123456789abcdef", k=40))
    texts = [f'word token = "{token()}" word' for _ in range(60)] + [f"word {rng.randrange(10**12, 10**13)}/7 word" for _ in range(60)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    spans = {r[0]: [s["kind"] for s in r[1]] for r in personal_data.personal_spans(docs).collect()}
    assert all(spans[i] == ["secret"] for i in range(60)) and not any(spans[i] for i in range(60, 120))
    assert personal_data.personal_spans(no_documents).count() == 0


def test_url_decisions(spark):
    urls = {
        "http://a.NET/x?y": ("a.net", "/x", "net/", "block"),
        "http://m.example.net/en/1#t": ("m.example.net", "/en/1", "example.net/en/", "allow"),
        "http://shop.example.com/de/": ("shop.example.com", "/de/", "example.com/de/", "block"),
        "http://shop.example.com/fr/": ("shop.example.com", "/fr/", None, "block"),
        "http://b.org/fr/2": ("b.org", "/fr/2", "org/fr/", "allow"),
        "http://b.org/de/2": ("b.org", "/de/2", None, "allow"),
        "http://badexample.org": ("badexample.org", "", None, "block"),  # it links to a.net
        "b.org/fr/": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
        "x://y://z": ("y:", "//z", None, "allow"),
    }
    pages = spark.createDataFrame([(k, u, None if k % 2 else "<a href='//A.net/q'>") for k, u in enumerate(urls)], "page_id bigint, url string, html string")
    found = {r["page_id"]: (r["host"], r["path"], r["rule"], r["verdict"]) for r in url_trust.judge_pages(pages).collect()}
    assert found == dict(enumerate(urls.values()))
    assert url_trust.judge_pages(pages.limit(0)).count() == 0


def test_distrust_follows_links_backward(spark):
    link = "<p><a class=x href='https://evil.test/z'>z</a>"
    pages = spark.createDataFrame([(1, "http://evil.test/", ""), (2, "http://fan.example/", link), (3, "http://other.invalid/", "")], "page_id bigint, url string, html string")
    found = url_trust.judge_pages(pages, rules=(("evil.test", "/", "block"),)).collect()
    assert {r["page_id"]: r["verdict"] for r in found} == {1: "block", 2: "block", 3: "allow"}


def test_distrust_reaches_hosts_many_links_away(spark):
    """A chain of hosts, each linking to the next; the last one is blocked."""
    pages = [(k, f"http://h{k}/", f"<a href='http://h{k + 1}/'>next</a>") for k in range(15)] + [(15, "http://h15/", ""), (16, "http://apart/", "")]
    found = url_trust.judge_pages(spark.createDataFrame(pages, "page_id bigint, url string, html string"), rules=(("h15", "/", "block"),)).collect()
    assert all(r["distrust"] > 0 for r in found if r["page_id"] < 16)
    assert [r["distrust"] for r in found if r["page_id"] == 16] == [None] or [r["distrust"] for r in found if r["page_id"] == 16] == [0]


def test_one_blocked_host_does_not_block_its_whole_domain(spark):
    hosts = ["bad.shared.test"] + [f"h{k}.shared.test" for k in range(8)] + [f"site{k}.invalid" for k in range(40)]
    pages = spark.createDataFrame([(k, f"http://{h}/", "") for k, h in enumerate(hosts)] + [(99, "http://bad.shared.test/b/", "")], "page_id bigint, url string, html string")
    found = url_trust.judge_pages(pages, rules=(("bad.shared.test", "/b/", "block"),)).collect()
    assert {r["page_id"] for r in found if r["verdict"] == "block"} == {0, 99}


def test_digest_columns(spark, documents, tmp_path):
    documents.write.parquet(str(tmp_path / "documents.parquet"))
    result = queries.personal_data_spans(spark, str(tmp_path))
    assert result.columns == ["doc_id", "n_email", "n_ip", "n_card", "n_phone", "base_sha256", "spans"]
    assert result.count() == documents.count()


def test_very_long_runs_of_digits(spark):
    """One run is a single match with too many digits, so only the address after it counts."""
    texts = ["7" * 2_000_000 + " a@b.test", "call 1" + "23" * 700_000, "4111 1111 1111 1111 " * 20_000]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string").repartition(3)
    found = {r[0]: [tuple(s)[:3] for s in r[1] if s["exact"]] for r in personal_data.personal_spans(docs).collect()}
    assert found == {0: [("email", 2_000_001, 2_000_009)], 1: [], 2: []}
