"""Finds personal data in texts: patterns propose spans, checksums confirm them, nearby words move their score.

Kinds, in the order in which spans that start together are listed: ``email``, ``ip``,
``card`` (Luhn), ``phone``, ``iban`` (mod 97) and ``ssn``. Each kind but the last two has
a *plain* form that needs no context: these spans score 0.5 or more whatever stands
around them. Other forms (local phone numbers, cards inside longer digit runs, full
IPv6 addresses, account and social security numbers) must earn their score.
"""

from __future__ import annotations

import re
from collections import deque
from collections.abc import Iterator
from typing import NamedTuple

from pyspark.sql import DataFrame

from tessera.llm.annotate import with_text_columns

KINDS = ("email", "ip", "card", "phone", "iban", "ssn")

#: Words shortly before a span that speak for its kind (English, German, French, Spanish).
SUPPORT = {
    "email": "email mail e-mail contact correo courriel kontakt",
    "ip": "ip address host server login adresse dirección",
    "card": "card visa mastercard amex credit debit kreditkarte karte carte tarjeta",
    "phone": "phone tel telephone mobile cell call fax whatsapp telefon handy mobil téléphone portable appelez teléfono móvil",
    "iban": "iban account bank transfer konto compte cuenta",
    "ssn": "ssn social security taxpayer",
}
#: Words that speak against any kind: the number counts or names something else.
AGAINST = "version isbn issn order invoice article part serial tracking page section build bestellnummer artikel commande pedido"

#: Length of an IBAN by country code, as registered.
IBAN_LENGTHS = {
    "AD": 24, "AE": 23, "AL": 28, "AT": 20, "AZ": 28, "BA": 20, "BE": 16, "BG": 22, "BH": 22, "BR": 29, "CH": 21, "CR": 22, "CY": 28, "CZ": 24,
    "DE": 22, "DK": 18, "DO": 28, "EE": 20, "EG": 29, "ES": 24, "FI": 18, "FO": 18, "FR": 27, "GB": 22, "GE": 22, "GI": 23, "GL": 18, "GR": 27,
    "GT": 28, "HR": 21, "HU": 28, "IE": 22, "IL": 23, "IS": 26, "IT": 27, "JO": 30, "KW": 30, "KZ": 20, "LB": 28, "LI": 21, "LT": 20, "LU": 20,
    "LV": 21, "MC": 27, "MD": 24, "ME": 22, "MK": 19, "MR": 27, "MT": 31, "MU": 30, "NL": 18, "NO": 15, "PK": 24, "PL": 28, "PS": 29, "PT": 25,
    "QA": 29, "RO": 24, "RS": 22, "SA": 24, "SE": 24, "SI": 19, "SK": 24, "SM": 27, "TN": 24, "TR": 26, "UA": 29, "VG": 24, "XK": 20,
}

_LOCAL_PART = b"ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
_DOMAIN = re.compile(rb"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
# Patterns open with a character, not with a look behind, as the search then skips quickly.
# A match that began inside a run of digits would fail like the one from its first digit.
_IP = re.compile(rb"[0-9](?<![0-9][0-9])[0-9]*+(?:\.[0-9]++){3}")
_CARD = re.compile(rb"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(rb"\+[0-9][ ().0-9-]+[0-9]")

_DIGIT = re.compile(rb"[0-9]")
_IPV6 = re.compile(rb"[0-9A-Fa-f](?<![0-9A-Za-z:.][0-9A-Fa-f])[0-9A-Fa-f]{0,3}(?::[0-9A-Fa-f]{1,4}){7}(?![0-9A-Za-z:])")
_CARD_GROUPS = re.compile(rb"[3-6](?<![0-9][0-9])[0-9]{3}([ -])[0-9]{4}\1[0-9]{4}\1[0-9]{4}(?![0-9])")
_LOCAL_PHONE = re.compile(rb"[(0-9](?<![0-9A-Za-z+./-][(0-9])(?:(?<=\()[0-9]{2,5}\) ?|(?<=[0-9])[0-9]{1,4}[ .-])[0-9]{3,4}[ .-][0-9]{3,5}(?![0-9A-Za-z]|[.-][0-9])")
_IBAN = re.compile(rb"[A-Z](?<![0-9A-Za-z][A-Z])[A-Z][0-9]{2}(?:[ -]?[0-9A-Z]){11,30}")
_SSN = re.compile(rb"[0-8](?<![0-9A-Za-z-][0-9])[0-9]{2}(?<!000|666)([ -])(?!00)[0-9]{2}\1(?!0000)[0-9]{4}(?![0-9A-Za-z]|-[0-9])")

_CONTEXT_BYTES = 48
_WORD = re.compile(rb"[a-z\x80-\xff-]+")
_SUPPORT = {kind: frozenset(words.encode().split()) for kind, words in SUPPORT.items()}
_AGAINST = frozenset(AGAINST.encode().split())
_CONTINUATION = bytes(range(0x80, 0xC0))


class Span(NamedTuple):
    kind: str
    start: int
    end: int
    score: float
    plain: bool


def passes_luhn(digits: bytes) -> bool:
    """Whether the last of these ASCII digits is the right check digit."""
    doubled = sum(2 * (d - 48) - 9 * (d > 52) for d in digits[-2::-2])
    return (doubled + sum(d - 48 for d in digits[-1::-2])) % 10 == 0


def passes_mod_97(iban: bytes) -> bool:
    """Whether the check digits (places 3 and 4) of an account number without separators are right."""
    return int("".join(str(int(chr(c), 36)) for c in iban[4:] + iban[:4])) % 97 == 1


def _emails(text: bytes) -> Iterator[tuple[int, int]]:
    # from each @ the name is read backwards, so a long run of letters costs one pass
    after, at = 0, text.find(b"@")
    while at >= 0:
        start = after + len(text[after:at].rstrip(_LOCAL_PART))
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            yield start, domain.end()
        after = domain.end() if domain else at + 1
        at = text.find(b"@", after)


def _plain(text: bytes) -> Iterator[tuple[str, int, int, float]]:
    for start, end in _emails(text):
        yield "email", start, end, 0.9
    for m in _IP.finditer(text):
        parts = [p.lstrip(b"0") for p in m[0].split(b".")]
        if all(len(p) < 4 and int(p or b"0") <= 255 for p in parts):
            yield "ip", *m.span(), 0.6
    for m in _CARD.finditer(text):
        digits = m[0].translate(None, b" -")
        if 12 <= len(digits) <= 19 and passes_luhn(digits):
            yield "card", *m.span(), 0.8
    for m in _PHONE.finditer(text):
        if 9 <= len(m[0].translate(None, b"+ ().-")) <= 15:
            yield "phone", *m.span(), 0.7


def _other(text: bytes) -> Iterator[tuple[str, int, int, float]]:
    if not _DIGIT.search(text):
        return
    for m in _IBAN.finditer(text):
        wanted, end = IBAN_LENGTHS.get(m[0][:2].decode(), 99), m.start()
        while wanted and end < m.end():
            wanted -= text[end] not in b" -"
            end += 1
        if not wanted and not text[end : end + 1].isalnum() and passes_mod_97(text[m.start() : end].translate(None, b" -")):
            yield "iban", m.start(), end, 0.9
    for m in _CARD_GROUPS.finditer(text):
        if passes_luhn(m[0].translate(None, b" -")):
            yield "card", *m.span(), 0.7
    for m in _SSN.finditer(text):
        yield "ssn", *m.span(), 0.5
    for m in _IPV6.finditer(text):
        yield "ip", *m.span(), 0.6
    for m in _LOCAL_PHONE.finditer(text):
        yield "phone", *m.span(), 0.5 if m[0][0] == 40 else 0.3


def _in_context(text: bytes, kind: str, start: int, score: float) -> float:
    before = _WORD.findall(text[max(0, start - _CONTEXT_BYTES) : start].lower())
    score += 0.3 * (not _SUPPORT[kind].isdisjoint(before)) - 0.3 * (not _AGAINST.isdisjoint(before))
    return round(min(1.0, max(0.0, score)), 2)


def personal_spans(text: bytes, least_score: float = 0.5) -> list[Span]:
    """Spans of a UTF-8 text that score ``least_score`` or more, by byte offset, in order.

    Plain forms of different kinds may overlap; any other form gives way to what was
    found before it.
    """
    found = [Span(kind, start, end, max(0.5, _in_context(text, kind, start, score)), True) for kind, start, end, score in _plain(text)]
    found = [s for s in found if s.score >= least_score]
    added = [Span(kind, start, end, _in_context(text, kind, start, score), False) for kind, start, end, score in _other(text)]
    taken = deque(sorted((s.start, s.end) for s in found))
    for span in sorted(added, key=lambda s: (s.start, KINDS.index(s.kind))):
        if span.score < least_score:
            continue
        # both lists ascend, so spans that end before this one are never looked at again
        while taken and taken[0][1] <= span.start:
            taken.popleft()
        if not taken or taken[0][0] >= span.end:
            found.append(span)
            taken.appendleft((span.start, span.end))
    return sorted(found, key=lambda s: (s.start, KINDS.index(s.kind), s.end))


def _by_character(text: bytes, spans: list[Span]) -> list[Span]:
    """The spans with offsets in code points instead of bytes."""
    at, n, place = 0, 0, {}
    for edge in sorted({e for s in spans for e in (s.start, s.end)}):
        n += len(text[at:edge].translate(None, _CONTINUATION))
        at = edge
        place[edge] = n
    return [s._replace(start=place[s.start], end=place[s.end]) for s in spans]


def find_personal_data(docs: DataFrame, text_column: str = "text", least_score: float = 0.5) -> DataFrame:
    """``docs`` with ``personal_data``: the (kind, start, end, score, plain) of every span found.

    ``start`` and ``end`` count code points, end exclusive; spans ascend by start, then kind.
    With a ``least_score`` of 0.5 every plain form is found; a higher one also drops plain
    forms without support, such as an address-like version number.

    Whole texts are read, without a shuffle. A null or empty text has no spans, repeated
    rows each get their own, an empty table gives an empty one, and an input column named
    ``personal_data`` is replaced.
    """
    def compute(texts):
        return [[[s._asdict() for s in _by_character(t, personal_spans(t, least_score))] for t in texts]]

    return with_text_columns(docs, text_column, "personal_data array<struct<kind: string, start: long, end: long, score: double, plain: boolean>>", compute)


def hide_personal_data(docs: DataFrame, text_column: str = "text", least_score: float = 0.5) -> DataFrame:
    """``docs`` with every span of personal data replaced by its kind in brackets, such as ``[email]``.

    Overlapping spans become one, named for the first. A null text becomes an empty one.
    """
    def hidden(text: bytes) -> str:
        parts, at = [], 0
        for s in personal_spans(text, least_score):
            if s.start >= at:
                parts += [text[at : s.start], f"[{s.kind}]".encode()]
            at = max(at, s.end)
        return b"".join([*parts, text[at:]]).decode("utf-8", "replace")

    return with_text_columns(docs, text_column, f"`{text_column}` string", lambda texts: [[hidden(t) for t in texts]])
