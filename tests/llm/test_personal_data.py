"""Spans of personal data against Python's regular expressions. All data here is made up for the tests."""

import re

from shelfcast.llm import pii

BASE = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
TEXTS = [
    None, "", "no data", "🙂é a.b@c.d_e@f.gh x@y a@b.c@d.e %@-.- @a.b", "1.2.3.4.5.6.7.8 256.1.1.1 1.1.1.1.1 001.02.3.255",
    "4111 1111 1111 1111 and 4111-1111-1111-1112, 79927398713 4012888888881881", "+1 (555) 010-9999 +12 +49 30 1234567 + 1 555 +1 5550 ",
    "9" * 20_000 + ".1.2.3 " + "a" * 20_000 + "@", "+1-202-555-0100+1-202-555-0101 4242424242424242a@b.co", "a@b.co " * 300,
]


def _luhn(digits):
    return sum(sum(divmod(int(c) * (1 + k % 2), 10)) for k, c in enumerate(reversed(digits))) % 10 == 0


def _expected(text):
    spans = []
    for kind, pattern in BASE.items():
        for m in re.finditer(pattern, text or ""):
            digits = re.sub("[^0-9]", "", m[0])
            if kind == "ip" and any(len(x.lstrip("0")) > 3 or int(x) > 255 for x in m[0].split(".")):
                continue
            if kind == "card" and not (12 <= len(digits) <= 19 and _luhn(digits)) or kind == "phone" and not 9 <= len(digits) <= 15:
                continue
            spans.append((m.start(), pii.KINDS.index(kind), m.end()))
    return sorted(spans)


def test_fixed_patterns_equal_python(spark):
    table = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(TEXTS)], "doc_id long, text string, spans string")
    found = {r.doc_id: [tuple(s) for s in r.spans if s.kind < 4] for r in pii.find_personal_data(table).collect()}
    assert found == {i: _expected(t) for i, t in enumerate(TEXTS)}
    assert sum(map(len, found.values())) > 310


def test_secrets_are_learned_from_votes(spark):
    secret = lambda i: f"{i * 7919:x}f3a9c1{i * 104729:x}b7d2e5"
    rows = [(i, f"set password={secret(i)} now" if i % 2 else f'use token = "{secret(i)}" here') for i in range(40)]
    rows += [(100 + i, f"order 00{i}123456789012 arrived, see page2of{i}volumes") for i in range(60)]
    found = {r.doc_id: r.spans for r in pii.find_personal_data(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    for i, text in rows:
        spans = [text[s.start : s.stop] for s in found[i] if s.kind == 4]
        assert spans == ([secret(i)] if i < 100 else [])


def test_reliable_labelers_weigh_more():
    counts = [((1, 1, 1), 50), ((-1, -1, -1), 400), ((1, -1, 1), 30), ((-1, 1, -1), 200)]
    chance = pii.label_probabilities(counts)
    assert chance[1, 1, 1] > 0.9 and chance[1, -1, 1] > 0.9 > 0.1 > chance[-1, 1, -1]


def test_no_documents(spark):
    assert pii.find_personal_data(spark.createDataFrame([], "doc_id long, text string")).count() == 0
