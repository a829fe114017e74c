import random
import re

from quarry.llm import secret_scan as S

# All credentials here are made up for the tests.
KEY, MIXED = "AKIA" + "ABCDEFGH12345678", "aB3dE5gH7jK9mN1pQ3sT5vW7yZ9bC1dE3fG5hJ7k"


def plain(text):
    """The single patterns, matched one by one and then checked for length."""
    text, found = text or "", []
    either = "".join
    names = "password passwd secret token api_?key".split()
    names = [re.sub("[a-z]", lambda m: f"[{m[0]}{m[0].upper()}]", n) for n in names]
    for kind, pattern, group, least in [
        ("assign", f"({'|'.join(names)})" + either(r"""["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""), 2, 6),
        ("access", "AKIA[A-Z0-9]+", 0, 20),
        ("hex", "[0-9a-f]+", 0, 24),
    ]:
        found += [(m.start(), S.KINDS.index(kind), m.end()) for m in re.finditer(pattern, text) if len(m[group]) >= least]
    return sorted(found)


def scanned(spark, texts, **options):
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = sorted(S.find_secrets(table, **options).collect())
    return [[(s.start, S.KINDS.index(s.kind), s.end) for s in row.secrets] for row in rows]


def test_single_patterns(spark, sf001):
    rng = random.Random(4)
    parts = ["password", "PassWd", "toKen", "ſecret", "api_key", "APIKEY", "token", "=", ":", " ", '"', "'", "abc12", "abcdef", "é",
             "0123456789abcdef", KEY, KEY[:19], "AKIAAKIA", "deadbeef" * 3, "deadbee" * 3, "\n", "x"]
    texts = [None, "", *("".join(rng.choice(parts) for _ in range(30)) for _ in range(400))]
    texts += [r.text for r in spark.read.parquet(f"{sf001}/documents.parquet").collect()]
    base = [[s for s in spans if S.KINDS[s[1]] in S.BASE_KINDS] for spans in scanned(spark, texts)]
    assert base == [plain(t) for t in texts]


def test_weak_parts_need_each_other(spark):
    address = "https://storage.example.com/bucket"
    texts = [
        f"id {KEY} key {MIXED} at {address}",
        f"key {MIXED} at {address}",
        f"id {KEY} at {address}",
        f"id {KEY}\n\nkey {MIXED} at {address}",
        f"id {KEY} {'far ' * 200} key {MIXED}",
    ]
    kinds = [[S.KINDS[k] for _, k, _ in spans] for spans in scanned(spark, texts)]
    assert kinds == [["access", "token", "address"], [], ["access"], ["access"], ["access"]]


def test_redaction(spark):
    rows = [(1, f"a {KEY} b token=abcdefgh c", 99, "x"), (2, None, None, "y"), (3, "clean", 5, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_chars long, secrets string")
    left = S.redact_secrets(docs)
    assert left.columns == docs.columns
    assert sorted(tuple(r) for r in left.collect()) == [(1, "a <secret> b <secret> c", 23, "x"), rows[1], rows[2]]


def test_very_long_and_repeated_texts(spark):
    text = "plain words and no key " * 30_000 + f"token=abcdefgh {KEY} " + "ab12 " * 30_000 + "password: zyxwvuts"
    table = spark.createDataFrame([(1, text), (1, text), (2, None)], "doc_id long, text string")
    found = sorted(S.find_secrets(table).collect(), key=lambda r: r.doc_id)
    spans = [sorted((s.start, S.KINDS.index(s.kind), s.end) for s in row.secrets) for row in found]
    assert [r.doc_id for r in found] == [1, 1, 2] and spans == [plain(text), plain(text), []]
