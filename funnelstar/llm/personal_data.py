"""Find personal data: patterns propose, checksums confirm, words nearby decide doubtful cases."""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

from funnelstar.llm.text_map import map_texts

# Kinds that a pattern and a check alone decide, in the order in which they are listed at one start.
CERTAIN = ("email", "ip", "card", "phone")
KINDS = (*CERTAIN, "iban", "local_phone", "national_id")
SPAN = "array<struct<kind string, start int, stop int, score double>>"

_LOCAL = r"[A-Za-z0-9._%+-]"
_MAIL = re.compile(rf"{_LOCAL}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_MAIL_RUN = re.compile(rf"(?<!{_LOCAL}){_MAIL.pattern}")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_IBAN = re.compile(r"(?<![A-Za-z0-9])([A-Z]{2})[0-9]{2}(?=\x20?[A-Z0-9])")
# Length of international account numbers by country.
IBAN_LENGTHS = (
    "AD24 AE23 AL28 AT20 AZ28 BA20 BE16 BG22 BH22 BR29 BY28 CH21 CR22 CY28 CZ24 DE22 DK18 DO28 EE20 EG29 ES24 FI18 FO18"
    " FR27 GB22 GE22 GI23 GL18 GR27 GT28 HR21 HU28 IE22 IL23 IQ23 IS26 IT27 JO30 KW30 KZ20 LB28 LC32 LI21 LT20 LU20 LV21"
    " LY25 MC27 MD24 ME22 MK19 MR27 MT31 MU30 NL18 NO15 PK24 PL28 PS29 PT25 QA29 RO24 RS22 SA24 SC31 SD18 SE24 SI19 SK24"
    " SM27 ST25 SV28 TL23 TN24 TR26 UA29 VA22 VG24 XK20"
)
_IBAN_REST = {
    entry[:2]: re.compile(rf"(?:\x20?[A-Z0-9]){{{int(entry[2:]) - 4}}}(?![A-Za-z0-9])") for entry in IBAN_LENGTHS.split()
}
# Patterns that are too common to count without a word that speaks for them.
_DOUBTFUL = {
    "local_phone": (re.compile(r"(?<![0-9+.-])\(?[0-9]{3}\)?[\x20.-][0-9]{3}[\x20.-][0-9]{4}(?![0-9-])"),
                    re.compile(r"\b(?:phone|tel|telephone|call|mobile|cell|fax|telefon|téléphone|teléfono)\b", re.I)),
    "national_id": (re.compile(r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])"),
                    re.compile(r"\b(?:ssn|social security|national id|insurance number)\b", re.I)),
}
_INVENTED = re.compile(r"\b(?:example|sample|test|dummy|fake)\b", re.I)
NEARBY = 40  # characters on either side in which words count
ENOUGH = 0.5


def luhn(digits: str) -> bool:
    """Whether the check digit of a card number is right."""
    total = sum(map(int, digits[-1::-2])) + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return total % 10 == 0


def mod_97(account: str) -> bool:
    """Whether the check digits of an international account number are right."""
    return int("".join(str(int(c, 36)) for c in account[4:] + account[:4])) % 97 == 1


def _emails(text: str) -> Iterator[re.Match]:
    """All addresses. A run of characters is tried once only, except for what follows an address."""
    at = 0
    while found := (_MAIL.match(text, at) if at else None) or _MAIL_RUN.search(text, at):
        yield found
        at = found.end()


def _certain(text: str) -> Iterator[tuple[str, int, int]]:
    if "@" in text:
        yield from (("email", *m.span()) for m in _emails(text))
    for m in _IP.finditer(text):
        if all(len(part := x.lstrip("0")) < 4 and int(part or 0) < 256 for x in m.group().split(".")):
            yield "ip", *m.span()
    for m in _CARD.finditer(text):
        digits = m.group().replace(" ", "").replace("-", "")
        if 12 <= len(digits) <= 19 and luhn(digits):
            yield "card", *m.span()
    if "+" in text:
        for m in _PHONE.finditer(text):
            if 9 <= sum(c.isdigit() for c in m.group()) <= 15:
                yield "phone", *m.span()


def _more(text: str) -> Iterator[tuple[str, int, int, float]]:
    for m in _IBAN.finditer(text):
        rest = _IBAN_REST.get(m[1])
        if rest and (end := rest.match(text, m.end())) and mod_97((m[0] + end[0]).replace(" ", "")):
            yield "iban", m.start(), end.end(), 0.9
    for kind, (pattern, speaks_for) in _DOUBTFUL.items():
        for m in pattern.finditer(text):
            near = text[max(0, m.start() - NEARBY):m.end() + NEARBY]
            score = 0.3 + 0.5 * bool(speaks_for.search(near)) - 0.2 * bool(_INVENTED.search(near))
            if score >= ENOUGH:
                yield kind, *m.span(), score


def personal_spans(text: str | None) -> list[dict]:
    """Spans of one text in code points, by start and kind. Certain kinds always count; words nearby
    only change their score. Doubtful ones count from a score of one half."""
    if not text:
        return []
    found = []
    for kind, start, stop in _certain(text):
        invented = _INVENTED.search(text, max(0, start - NEARBY), stop + NEARBY)
        found.append((start, KINDS.index(kind), stop, 0.7 if invented else 0.95))
    taken = [(start, stop) for start, _, stop, _ in found]
    for kind, start, stop, score in _more(text) if any(c.isdigit() for c in text) else ():
        if not any(a < stop and start < b for a, b in taken):
            found.append((start, KINDS.index(kind), stop, score))
    return [{"kind": KINDS[k], "start": a, "stop": b, "score": s} for a, k, b, s in sorted(found)]


def find_personal_data(docs: DataFrame, carry: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """Columns ``carry`` and, as ``found``, the spans of personal data of each text (none if it is null)."""

    def find(texts: pa.Array) -> list[pa.Array]:
        kind = pa.struct([("kind", pa.string()), ("start", pa.int32()), ("stop", pa.int32()), ("score", pa.float64())])
        return [pa.array([personal_spans(text) for text in texts.to_pylist()], pa.list_(kind))]

    return map_texts(docs, f"found {SPAN}", find, list(carry))
