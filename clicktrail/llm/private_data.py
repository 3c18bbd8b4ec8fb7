"""Finding personal data in text."""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

#: Kinds of personal data, in the order in which spans with one start are listed.
KINDS = ("email", "ip", "card", "phone", "url_login", "account")

#: Words that announce an account number.
ACCOUNT_CUES = ("account", "acct", "iban", "passport", "ssn")

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_DOTTED = re.compile(r"[0-9.]+")
#: Never starts inside a number, so a very long one is read once.
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_SPACED = re.compile(r"[0-9\x20-]+")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_LOGIN = re.compile(r"://[^\s/@:]+:[^\s/@]+@[^\s/]+")
_ACCOUNT = re.compile(r"(?:\s+(?:number|no\.?))?[\s:#]{1,3}([A-Z]{0,2}[0-9](?:[\x20-]?[A-Z0-9]){5,32})(?![A-Za-z0-9])")
_IBAN = re.compile(r"[A-Z]{2}[0-9]{2}(?:[\x20-]?[A-Z0-9]){11,30}")
_GAP = re.compile(r"[\x20-]")


def _account_end(number: str) -> int:
    """Where an account number ends; 0 if its check digits are wrong.

    Only IBANs have them. Words in capitals may follow one, so it is tried up to
    each gap, from the last on.
    """
    if not _IBAN.match(number):
        return len(number)
    for end in [len(number), *(m.start() for m in reversed([*_GAP.finditer(number)]))]:
        plain = _GAP.sub("", number[:end])
        if len(plain) >= 15 and int("".join(str(int(c, 36)) for c in plain[4:] + plain[:4])) % 97 == 1:
            return end
    return 0


def _luhn(digits: str) -> bool:
    odd, even = digits[-1::-2], digits[-2::-2]
    return (sum(map(int, odd)) + sum(sum(divmod(2 * int(d), 10)) for d in even)) % 10 == 0


@lru_cache(maxsize=1)
def _anchors() -> ahocorasick.Automaton:
    found = ahocorasick.Automaton()
    for sign in ("@", "+", "://", *"0123456789"):
        found.add_word(sign, (sign if not sign.isdigit() else "digit", len(sign)))
    for cue in ACCOUNT_CUES:
        for form in (cue, cue.upper(), cue.title()):
            found.add_word(form, ("cue", len(form)))
    found.make_automaton()
    return found


def find_spans(text: str | None) -> list[tuple[int, str, int]]:
    """Personal data in a text as ``(start, kind, end)``, by start, then kind.

    Positions count characters; ``end`` is exclusive. One pass over the text
    finds anchors: at-signs, schemes, plus signs, digits and words that
    announce an account. Around each, a small parser grows the span to its
    boundaries and checks it. Spans of one kind never overlap; a candidate
    that fails its check (an address part over 255, a wrong check digit, a
    phone number of the wrong length) is passed over as a whole.
    """
    text = text or ""
    spans: list[tuple[int, str, int]] = []
    past = dict.fromkeys(KINDS, 0)

    def add(kind: str, start: int, end: int, valid: bool = True) -> None:
        past[kind] = end
        if valid:
            spans.append((start, kind, end))

    for last, (sign, length) in _anchors().iter(text):
        at = last - length + 1
        if sign == "digit":
            if at >= past["ip"]:
                run = _DOTTED.match(text, at).end()
                for m in _IP.finditer(text, at, run):
                    add("ip", *m.span(), all(len(p) <= 3 and int(p or 0) <= 255 for p in (x.lstrip("0") for x in m[0].split("."))))
                past["ip"] = run
            if at >= past["card"]:
                run = _SPACED.match(text, at).end()
                for m in _CARD.finditer(text, at, run):
                    digits = m[0].replace(" ", "").replace("-", "")
                    add("card", *m.span(), 14 <= len(digits) <= 19 and _luhn(digits))
                past["card"] = run
        elif sign == "@":
            start = at
            while start > past["email"] and text[start - 1] in _LOCAL:
                start -= 1
            if start < at and (m := _DOMAIN.match(text, at + 1)):
                add("email", start, m.end())
        elif sign == "+":
            if at >= past["phone"] and (m := _PHONE.match(text, at)):
                add("phone", *m.span(), 10 <= sum(map(str.isdigit, m[0])) <= 15)
        elif sign == "://":
            if at >= past["url_login"] and (m := _LOGIN.match(text, at)):
                start = at
                while start > past["url_login"] and text[start - 1].isalpha():
                    start -= 1
                add("url_login", start, m.end())
        elif at >= past["account"] and (m := _ACCOUNT.match(text, last + 1)):
            end = _account_end(m[1])
            add("account", m.start(1), m.start(1) + (end or len(m[1])), end > 0)
    return sorted(spans, key=lambda s: (s[0], KINDS.index(s[1])))


def private_spans(text: Column) -> Column:
    """``find_spans`` on a column: an array of structs ``start, kind, end``.

    Null and empty texts have an empty array. Whole texts are searched.
    """

    @F.pandas_udf("array<struct<start: long, kind: string, end: long>>")
    def found(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield texts.map(lambda t: [dict(zip(("start", "kind", "end"), s, strict=True)) for s in find_spans(t)])

    return found(text)
