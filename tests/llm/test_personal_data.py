"""Certain forms against plain patterns, and votes on uncertain ones. All addresses and numbers are made up."""

import random
import re

from timeclock.llm.personal_data import KINDS, find_personal_data

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def holds(kind, found):
    digits = [int(c) for c in found if c.isdigit()]
    if kind == "card":
        total = sum(d if i % 2 == 0 else d * 2 - 9 * (d > 4) for i, d in enumerate(reversed(digits)))
        return 16 <= len(digits) <= 19 and total % 10 == 0
    return {"email": True, "ip": kind != "ip" or all(int(x) <= 255 for x in found.split(".")), "phone": 8 <= len(digits) <= 15}[kind]


def certain(text):
    return [(k, m.start(), m.end()) for k, p in PATTERNS.items() for m in re.finditer(p, text or "") if holds(k, m[0])]


def test_certain_forms_equal_plain_patterns(spark):
    rng = random.Random(4)
    parts = ["a.b", "@", "x-y.org", ".", "..", "é", "12", "255.1", "256", "0001", "+", "+49 ", "(30) ", "-", " ", "  ", "\n", "4111 1111 1111 1111", "5500-0000-0000-0004", "7"]
    rows = [(i, "".join(rng.choice(parts) for _ in range(rng.randrange(30)))) for i in range(3000)]
    rows += [(None, None), (1, ""), (2, "1" * 5000), (3, "a" * 5000 + "@b"), (4, "a@b.c_d@e.f@g.h"), (5, "+1 " * 20_000)]
    documents = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, spans int")
    found = find_personal_data(documents).collect()
    got = [(r.doc_id, [(s.kind, s.start, s.end) for s in r.spans if s.kind in KINDS[:4]]) for r in found]
    key = lambda x: (str(x[0]), str(x[1]))
    assert sorted(got, key=key) == sorted(((i, certain(text)) for i, text in rows), key=key)
    assert find_personal_data(documents.limit(0)).count() == 0


def test_votes_part_phone_numbers_from_other_numbers(spark):
    rng = random.Random(5)
    number = lambda: f"0{rng.randrange(10, 99)} {rng.randrange(100, 999)} {rng.randrange(1000, 9999)}"
    rows = []
    for i in range(900):
        if i % 3 == 0:
            rows.append((i, rng.choice(["please call ", "phone: ", "tel. "]) + number() + "."))
        else:
            rows.append((i, rng.choice(["order ", "page ", "total "]) + f"{rng.randrange(10, 99)}/{rng.randrange(10, 99)}-{rng.randrange(100, 999)}/17%"))
    told = {r.doc_id for r in find_personal_data(spark.createDataFrame(rows, "doc_id long, text string")).collect() if r.spans}
    wanted = {i for i, _ in rows if i % 3 == 0}
    assert len(told & wanted) >= 0.95 * len(wanted) and len(told - wanted) <= 0.05 * len(told)
