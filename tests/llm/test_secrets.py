"""Known forms against plain patterns, and random strings against text. All secrets here are made up."""

import base64
import random
import re
import string

from pyspark.sql import functions as F

from timeclock.llm.secrets import find_secrets, running_ends

KNOWN = {
    "assign": r"""((?ai:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
    "access": r"AKIA[A-Z0-9]+",
    "hex": r"[0-9a-f]+",
}


def known(text):
    found = []
    for rank, (kind, pattern) in enumerate(KNOWN.items()):
        for m in re.finditer(pattern, text or ""):
            if len(m[2]) >= 8 if kind == "assign" else len(m[0]) >= {"access": 16, "hex": 32}[kind]:
                found.append((m.start(), rank, m.end(), kind))
    return sorted(found)


def test_known_forms_equal_plain_patterns(spark):
    rng = random.Random(8)
    parts = ["password", "Token", "secret", "api_key", "APIKEY", " ", "=", ":", '"', "'", "abcd", "12345678", "AKIA", "ABCDEFGH1234", "é𝛼", "\n", "-", "."]
    parts += ["0123456789abcdef" * 2, "deadbeef", "token=abc", "secret: longenough1", "x" * 40]
    rows = [(i, "".join(rng.choice(parts) for _ in range(rng.randrange(40)))) for i in range(600)]
    rows += [(None, None), (1, ""), (2, "token=abcdefgh " * 5000), (3, "a" * 100_000), (4, "secret=token:abcdefgh"), (5, "Key token=ſecret")]
    documents = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, spans int")
    got = [(r.doc_id, [tuple(s) for s in r.spans if s.kind != "random"]) for r in find_secrets(documents).collect()]
    key = lambda x: (str(x[0]), str(x[1]))
    assert sorted(got, key=key) == sorted(((i, known(text)) for i, text in rows), key=key)
    assert find_secrets(documents.limit(0)).count() == 0


def test_random_strings_are_told_from_text(spark):
    rng = random.Random(9)
    rows, secret = [], set()
    for i in range(1500):
        n = rng.choice([18, 24, 48])
        if i % 3 == 0:
            word = rng.choice([base64.urlsafe_b64encode, base64.b32encode])(rng.randbytes(n)).decode().rstrip("=")
            secret.add(i)
        elif i % 3 == 1:
            word = "-".join(rng.choice(["Chapter", "section", "Page", "index", "2024", "of", "the", "report"]) for _ in range(n // 3)) + "-A1b"
        else:
            word = rng.choice(["Aa1", "abcdefg1X", "000000Ab"]) * 9
        rows.append((i, f"see {word} here"))
    found = find_secrets(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    told = {r.doc_id for r in found if r.spans}
    assert all(s.kind == "random" and s.start == 4 for r in found for s in r.spans)
    assert len(told & secret) >= 0.9 * len(secret) and len(told - secret) <= 0.05 * len(told)


def test_random_letters_are_told_from_names_in_code(spark):
    rng = random.Random(10)
    parts = "get set user account by identifier from remote service with default timeout and retry policy message handler".split()
    rows, secret = [(0, "see kJxQmWvRtYpLzNbHcGdFsA here")], {0}
    for i in range(1, 1500):
        if i % 3 == 0:
            word = "".join(rng.choice(string.ascii_letters) for _ in range(rng.choice([22, 32, 48])))
            secret.add(i)
        else:
            some = [rng.choice(parts) for _ in range(7)]
            word = rng.choice(["".join(x.title() for x in some), "_".join(some), "/".join(some), "".join(some), "-".join(some).upper()])
        rows.append((i, f"see {word} here"))
    found = find_secrets(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    told = {r.doc_id for r in found if r.spans}
    assert 0 in told and len(told & secret) >= 0.9 * len(secret) and len(told - secret) <= 0.05 * len(told)


def test_running_ends_of_long_arrays(spark):
    for n in (0, 1, 255, 256, 257, 1000):
        sizes = F.slice(F.sequence(F.lit(1), F.lit(1001)).cast("array<bigint>"), 1, n)
        assert spark.range(1).select(running_ends(sizes)).first()[0] == [i * (i + 1) // 2 for i in range(1, n + 1)]
