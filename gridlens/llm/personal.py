"""Personal data in texts, plain and disguised, with offsets into the source text.

Plain e-mail addresses, IP addresses, card and phone numbers are found as they
stand.  Disguised ones are found in a normalised copy of the text in which
look-alike characters, spelled digits and written-out "at" and "dot" are
replaced; the spans found there are mapped back to the source characters.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridlens.session import ship_package

KINDS = ("email", "ip", "card", "phone")
SPANS = "array<struct<kind: string, start: int, end: int>>"

_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
# A number is read from its first digit on, so long runs of digits are read once.
_IP = re.compile(r"(?<![0-9])([0-9]+)\.([0-9]+)\.([0-9]+)\.([0-9]+)")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")

# Cyrillic and Greek letters, and marks, that look like the ASCII characters below them.
_LOOKALIKES = str.maketrans(
    "аеорсухіјѕһԁԛԝкмтвнАВЕКМНОРСТХІЈЅοαινρΟΑΒΕΗΙΚΜΝΡΤΧΥΖ。․﹒﹫",
    "aeopcyxijshdqwkmtbhABEKMHOPCTXIJSoaivpOABEHIKMNPTXYZ...@",
) | {0xFF01 + i: 0x21 + i for i in range(94)}  # full-width forms
_ANY_LOOKALIKE = re.compile("[" + "".join(map(chr, _LOOKALIKES)) + "]")
_DIGITS = {"zero": "0", "one": "1", "two": "2", "three": "3", "four": "4", "five": "5", "six": "6",
           "seven": "7", "eight": "8", "nine": "9"}
_SPELLED = re.compile(r"\b(?:plus\x20)?(?:(?:%s)\b[\x20-]?){7,}" % "|".join(_DIGITS), re.ASCII | re.IGNORECASE)
_DIGIT_WORD = re.compile(r"plus\x20|" + "|".join(_DIGITS), re.IGNORECASE)
_BRACKETED = re.compile(r"\x20{0,3}[(\[{<]\x20{0,3}(at|dot)\x20{0,3}[)\]}>]\x20{0,3}", re.IGNORECASE)
# Bare words count only within a whole address, each sign of which may be plain, bracketed or bare.
_BARE_AT = re.compile(r"\x20(?<=[A-Za-z0-9_-]\x20)[Aa][Tt]\x20")
_BARE_DOT = re.compile(r"\x20[Dd][Oo][Tt]\x20")
_BARE_WORD = re.compile(r"\x20(at|dot)\x20", re.IGNORECASE)
_WRITTEN_DOT = r"(?:\x20dot\x20|\x20{0,3}[(\[{<]\x20{0,3}dot\x20{0,3}[)\]}>]\x20{0,3})"
_HOST = re.compile(r"[A-Z0-9-]{1,63}(?:(?:\.|%s)[A-Z0-9-]{1,63})+" % _WRITTEN_DOT, re.ASCII | re.IGNORECASE)
_DOT_BEFORE = re.compile(r"(?<=[A-Z0-9_%%+-])%s\Z" % _WRITTEN_DOT, re.ASCII | re.IGNORECASE)
_ANY_WRITTEN_DOT = re.compile(_WRITTEN_DOT, re.IGNORECASE)
_DOTTED_NAME = re.compile(r"[A-Za-z][0-9]*[._][A-Za-z]")


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Leftmost addresses that do not overlap; found from the @ sign, so text without one costs nothing."""
    floor = 0
    for m in _DOMAIN.finditer(text):
        floor = max(floor, text.rfind("@", floor, m.start()) + 1)
        start = floor + len(text[floor:m.start()].rstrip(_LOCAL))
        if start < m.start():
            yield start, m.end()
            floor = m.end()


def _luhn(digits: str) -> bool:
    doubled = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (doubled + sum(map(int, digits[-1::-2]))) % 10 == 0


def _digits(text: str) -> str:
    return re.sub(r"[^0-9]", "", text)


def plain_spans(text: str) -> list[tuple[str, int, int]]:
    """``(kind, start, end)`` by kind, then start; matches that fail a kind's test are not tried again."""
    found = [("email", *span) for span in _emails(text)]
    found += [("ip", *m.span()) for m in _IP.finditer(text)
              if all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in m.groups())]
    for m in _CARD.finditer(text):
        if m.end() - m.start() >= 16 and 16 <= len(digits := _digits(m.group())) <= 19 and _luhn(digits):
            found.append(("card", *m.span()))
    found += [("phone", *m.span()) for m in _PHONE.finditer(text) if 8 <= len(_digits(m.group())) <= 15]
    return found


def _name_start(text: str, end: int) -> int:
    """Where the name that ends at ``end`` starts, dots in words included."""
    while True:
        word = text[max(end - 64, 0):end]
        end -= len(word) - len(word.rstrip(_LOCAL))
        dot = _DOT_BEFORE.search(text, max(end - 20, 0), end)
        if not dot:
            return end
        end = dot.start()


def _bare_signs(text: str, bracketed: list[re.Match]) -> Iterator[re.Match]:
    """The bare "at" and "dot" of addresses.

    "Look at example.com" is no address: a bare "at" before a plain host needs a dotted name.
    """
    signs = [(*m.span(), False) for m in bracketed if m.group(1).lower() == "at"]
    signs += [(*m.span(), True) for m in _BARE_AT.finditer(text)]
    if _BARE_DOT.search(text):
        signs += [(*m.span(), False) for m in re.finditer("@", text)]
    for start, end, bare in signs:
        if host := _HOST.match(text, end):
            name = _name_start(text, start)
            if name < start and (not bare or _ANY_WRITTEN_DOT.search(text, name, host.end())
                                 or _DOTTED_NAME.search(text, name, start)):
                yield from _BARE_WORD.finditer(text, name, host.end())


def _rewrites(text: str) -> list[tuple[int, int, str]]:
    """Replacements ``(start, end, new)`` of spelled digits and written-out signs, in order."""
    signs = {"at": "@", "dot": "."}
    bracketed = list(_BRACKETED.finditer(text))
    edits = [(*m.span(), signs[m.group(1).lower()]) for m in (*bracketed, *_bare_signs(text, bracketed))]
    for run in _SPELLED.finditer(text):
        for m in _DIGIT_WORD.finditer(text, *run.span()):
            edits.append((*m.span(), _DIGITS.get(m.group().lower(), "+")))
    return sorted(edits)


def disguised_spans(text: str) -> list[tuple[str, int, int]]:
    """Spans, in source offsets, that only the normalised text shows."""
    plain = text if text.isascii() or not _ANY_LOOKALIKE.search(text) else text.translate(_LOOKALIKES)
    edits = _rewrites(plain)
    if plain is text and not edits:
        return []
    # Where each kept or replaced stretch starts in the normalised text, and its source span.
    parts, starts, sources, at, length = [], [], [], 0, 0
    for start, end, new in [*edits, (len(plain), len(plain), "")]:
        if start < at:
            continue
        for piece, source in ((plain[at:start], (at, start, True)), (new, (start, end, False))):
            if piece:
                parts.append(piece)
                starts.append(length)
                sources.append(source)
                length += len(piece)
        at = end

    def origin(position: int, last: bool) -> int:
        i = bisect_right(starts, position) - 1
        start, end, kept = sources[i]
        return start + position - starts[i] + last if kept else (end if last else start)

    return [(kind, origin(start, False), origin(end - 1, True)) for kind, start, end in plain_spans("".join(parts))]


def find_spans(text: str) -> list[dict]:
    """All spans by kind, then start.  A disguised span that a plain one of its kind covers is left out."""
    plain = plain_spans(text)
    new = []
    if hidden := disguised_spans(text):
        starts, reach = {k: [] for k in KINDS}, {k: [] for k in KINDS}
        for kind, start, end in plain:
            starts[kind].append(start)
            reach[kind].append(max([end, *reach[kind][-1:]]))
        for kind, start, end in hidden:
            before = bisect_right(starts[kind], start)
            if not before or reach[kind][before - 1] < end:
                new.append(("hidden_" + kind, start, end))
    return [{"kind": kind, "start": start, "end": end} for kind, start, end in plain + new]


def mask(text: str) -> str:
    """``text`` with each span replaced by its kind in brackets; overlapping spans become one."""
    parts, at = [], 0
    for span in sorted(find_spans(text), key=lambda s: (s["start"], -s["end"])):
        if span["start"] >= at:
            parts += [text[at:span["start"]], "[", span["kind"].removeprefix("hidden_").upper(), "]"]
        at = max(at, span["end"])
    return "".join([*parts, text[at:]]) if parts else text


def find_personal_data(docs: DataFrame) -> DataFrame:
    """``docs`` with ``spans`` of each row's whole text, replacing a column of that name.

    Null and empty texts have no spans; every row stays, repeated ones too.
    """
    ship_package(docs.sparkSession)

    @F.pandas_udf(SPANS)
    def spans(texts: pd.Series) -> pd.Series:
        return texts.map(find_spans)

    return docs.withColumn("spans", spans(F.coalesce("text", F.lit(""))))


def mask_personal_data(docs: DataFrame) -> DataFrame:
    """``docs`` with personal data in ``text`` replaced by its kind in brackets; null texts stay null."""
    ship_package(docs.sparkSession)

    @F.pandas_udf("string")
    def masked(texts: pd.Series) -> pd.Series:
        return texts.map(mask, na_action="ignore")

    return docs.withColumn("text", masked("text"))
