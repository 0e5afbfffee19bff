"""Personal data: plain forms against the bare patterns, other forms by example. All of it is made up for the tests."""

from __future__ import annotations

import random
import re

from tessera.llm.personal_data import KINDS, find_personal_data, hide_personal_data, passes_luhn, passes_mod_97

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def _bare_spans(text: str) -> list[tuple[str, int, int]]:
    out = []
    for kind, pattern in PATTERNS.items():
        for m in re.finditer(pattern, text):
            digits = re.sub(r"\D", "", m[0])
            doubled = sum(sum(map(int, str(int(d) * (1 + i % 2)))) for i, d in enumerate(reversed(digits)))
            if {"email": True, "ip": all(int(p) <= 255 for p in m[0].split(".")) if kind == "ip" else False,
                "card": 12 <= len(digits) <= 19 and doubled % 10 == 0, "phone": 9 <= len(digits) <= 15}[kind]:
                out.append((kind, *m.span()))
    return sorted(out, key=lambda s: (s[1], KINDS.index(s[0])))


def test_plain_forms_match_the_bare_patterns(spark):
    rng = random.Random(3)
    parts = ["a", "é", "@", ".", "b.c", "x@y.z", "1", "12", "255", "999", "+4", " ", "-", "(", ")", "4111 1111 1111 1111", "_", "%", "\n", "0"]
    texts = ["".join(rng.choice(parts) for _ in range(rng.randrange(60))) for _ in range(3000)] + [None, "", "7" * 100_000 + "." * 9 + "@" * 999]
    rows = find_personal_data(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    for r in rows:
        assert [(s.kind, s.start, s.end) for s in r.personal_data if s.plain] == _bare_spans(texts[r.doc_id] or ""), texts[r.doc_id]


def test_other_forms_need_a_checksum_or_context(spark):
    cases = {
        "Konto é DE89 3704 0044 0532 0130 00 ABC": ["iban"], "DE88 3704 0044 0532 0130 00": [], "GB82WEST12345698765432.": ["iban"],
        "call (212) 555-0143 now": ["phone"], "tel 0171 555 1234": ["phone"], "0171 555 1234": [], "order (212) 555-0143": [],
        "ssn 219-09-9999": ["ssn"], "666-09-9999": [], "invoice 219-09-9999": [], "no 7 4111-1111-1111-1111": ["card"], "4111-1111-1111-1112": [],
        "2001:0db8:85a3:0000:0000:8a2e:0370:7334": ["ip"], "version 1.2.3.4": ["ip"],
    }
    docs = spark.createDataFrame([(t, "old") for t in cases], "text string, personal_data string")
    assert {r.text: [s.kind for s in r.personal_data] for r in find_personal_data(docs).collect()} == cases
    strict = {r.text: len(r.personal_data) for r in find_personal_data(docs, least_score=0.6).collect()}
    assert strict["version 1.2.3.4"] == 0 and strict["ssn 219-09-9999"] == 1
    assert passes_luhn(b"79927398713") and not passes_luhn(b"79927398710")
    assert passes_mod_97(b"DE89370400440532013000") and not passes_mod_97(b"DE89370400440532013001")


def test_hidden_spans(spark):
    docs = spark.createDataFrame([(1, "é a@b.c, +1 212 555 0143!"), (2, None), (3, "plain")], "doc_id long, text string")
    assert {r.doc_id: r.text for r in hide_personal_data(docs).collect()} == {1: "é [email], [phone]!", 2: "", 3: "plain"}
    assert find_personal_data(docs.limit(0)).count() == 0
