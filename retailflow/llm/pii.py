"""Find and mask personal data: patterns propose, checksums confirm, context scores.

1. A regular expression per kind proposes spans, leftmost first.
2. A validator drops proposals that cannot be what they look like: address
   parts over 255, digit counts out of range, card numbers failing the Luhn
   sum, bank account numbers failing the mod-97 check.
3. Every kind starts from a score of its own; words such as "phone" or
   "account" near a proposal raise it.  Kinds whose form alone says little
   (national phone and social security numbers) need such a word to count.
4. Where numbers stand side by side, a pattern takes them as one and that
   fails its check.  Such places are searched again for the single numbers.

Patterns start at places a search finds in linear time, so a megabyte of
digits or letters costs no more than other text.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Callable, Iterator
from typing import NamedTuple

from pyspark.sql import DataFrame

from retailflow.llm.rows import map_rows, map_text

ACCEPT = 0.5
NEAR = 48
CONTEXT_BONUS = 0.4

_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_NON_DIGIT = re.compile(r"[^0-9]+")


class Span(NamedTuple):
    kind: str
    start: int
    end: int
    score: float


class Kind(NamedTuple):
    """How one kind of personal data is proposed, confirmed and scored."""

    name: str
    propose: Callable[[str], Iterator[tuple[int, int]]]
    confirm: Callable[[str], bool]
    score: float
    context: re.Pattern | None = None


def _matches(pattern: str | re.Pattern) -> Callable[[str], Iterator[tuple[int, int]]]:
    compiled = re.compile(pattern)
    return lambda text: (m.span() for m in compiled.finditer(text))


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Spans of addresses, found from their @ outwards.

    The part before the @ is the run of allowed characters that ends there,
    cut at the end of the address before it.
    """
    done, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and _is_local(text[start - 1]):
            start -= 1
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            yield start, domain.end()
            done = domain.end()
        else:
            done = at + 1
        at = text.find("@", done)


_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_is_local = _LOCAL.__contains__


def luhn(digits: str) -> bool:
    """Whether the digits carry a valid Luhn check digit."""
    total = sum(map(int, digits[-1::-2]))
    return (total + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])) % 10 == 0


def mod97(account: str) -> bool:
    """Whether an international bank account number passes its check digits."""
    bare = account.replace(" ", "")
    return 15 <= len(bare) <= 34 and int("".join(str(int(c, 36)) for c in bare[4:] + bare[:4])) % 97 == 1


def _digits(low: int, high: int, check: Callable[[str], bool] = lambda _: True) -> Callable[[str], bool]:
    def confirm(found: str) -> bool:
        digits = _NON_DIGIT.sub("", found)
        return low <= len(digits) <= high and check(digits)

    return confirm


def _octets(found: str) -> bool:
    return all(len(p.lstrip("0")) <= 3 and int(p[-3:]) <= 255 for p in found.split("."))


# A digit before the match would belong to it, so only starts of digit runs are tried.
_IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_is_card, _is_phone = _digits(13, 19, luhn), _digits(9, 15)
_DIGIT_RUN = re.compile(r"[0-9]++")
# The ways card numbers are written: unbroken, or in groups as printed on cards.
_CARD_LAYOUTS = tuple(
    re.compile(layout + r"(?![0-9])")
    for layout in (
        r"[0-9]{13,19}",
        r"[0-9]{4}(?:[ -][0-9]{4}){3}",
        r"[0-9]{4}(?:[ -][0-9]{4}){3}[ -][0-9]{1,3}",
        r"[0-9]{4}[ -][0-9]{6}[ -][0-9]{4,5}",
    )
)
_IBAN = re.compile(r"\b(?=([A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?)\b)")
_WORD_END = re.compile(r"(?= |\Z)")


# First digits and lengths of the card networks' numbers.
_ISSUED = re.compile(
    r"4(?:[0-9]{12}|[0-9]{15}|[0-9]{18})|(?:5[1-5]|2[2-7]|35)[0-9]{14}|3[47][0-9]{13}|3[068][0-9]{12}|6[0-9]{15,18}"
)


def _is_listed_card(found: str) -> bool:
    """Years, prices and measurements come in groups of four digits too, so groups need a network's first digits."""
    return _is_card(found) and (found.isdigit() or bool(_ISSUED.fullmatch(_NON_DIGIT.sub("", found))))


def _listed_cards(text: str) -> Iterator[tuple[int, int]]:
    """Card numbers beside other digits; all that pass, as any may be the real one."""
    for row in _CARD.finditer(text):
        if row.end() - row.start() > 13 and not _is_card(row[0]):
            for run in _DIGIT_RUN.finditer(text, *row.span()):
                for layout in _CARD_LAYOUTS:
                    found = layout.match(text, run.start())
                    if found and _is_listed_card(found[0]):
                        yield found.span()


def _listed_phones(text: str) -> Iterator[tuple[int, int]]:
    """Phone numbers that other numbers follow.

    Numbers of country code 1 have eleven digits.  Others have no fixed length
    and go on to the next address or as far as a phone number can.
    """
    for row in _PHONE.finditer(text):
        if _is_phone(row[0]):
            continue
        end = digits = 0
        for run in _DIGIT_RUN.finditer(text, *row.span()):
            digits += run.end() - run.start()
            if digits > 15 or (end and _IP.match(text, run.start())):
                break
            if digits >= 9:
                end = run.end()
            if digits == 11 and row[0][1] == "1":
                break
        if end:
            yield row.start(), end


def _ibans(text: str) -> Iterator[tuple[int, int]]:
    """Bank account numbers, without the words after them that look like more groups."""
    done = 0
    for row in _IBAN.finditer(text):
        if row.start() >= done:
            for word in reversed([*_WORD_END.finditer(row[1])]):
                if mod97(row[1][: word.start()]):
                    done = row.start() + word.start()
                    yield row.start(), done
                    break


# Kinds found by their form alone, in reporting order.
BASE_KINDS = (
    Kind("email", _emails, lambda _: True, 1.0),
    Kind("ip", _matches(_IP), _octets, 0.8),
    Kind("card", _matches(_CARD), _is_card, 0.9),
    Kind("phone", _matches(_PHONE), _is_phone, 0.8),
)
# Numbers beside others, and kinds that a checksum or a word nearby has to support.
MORE_KINDS = (
    Kind("listed_card", _listed_cards, _is_listed_card, 0.9),
    Kind("listed_phone", _listed_phones, _is_phone, 0.8),
    Kind("iban", _ibans, mod97, 0.9),
    Kind(
        "national_phone",
        _matches(r"(?<![0-9+(.-])(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}(?![0-9-])"),
        _digits(10, 10),
        0.2,
        re.compile(r"\b(?:phone|telephone|tel|call|mobile|cell|fax|telefon|anruf|appelez|llame)\b", re.IGNORECASE),
    ),
    Kind(
        "ssn",
        _matches(r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])"),
        lambda s: s[:3] not in ("000", "666") and s[0] != "9" and s[4:6] != "00" and s[7:] != "0000",
        0.2,
        re.compile(r"\b(?:ssn|social security|taxpayer)\b", re.IGNORECASE),
    ),
)


def find_spans(text: str | None, kinds: tuple[Kind, ...] = BASE_KINDS + MORE_KINDS) -> list[Span]:
    """All accepted spans by kind, then start; kinds may overlap each other."""
    found = []
    for kind in kinds if text else ():
        for start, end in kind.propose(text):
            if not kind.confirm(text[start:end]):
                continue
            score = kind.score
            if kind.context and (
                kind.context.search(text, max(0, start - NEAR), start) or kind.context.search(text, end, end + NEAR)
            ):
                score += CONTEXT_BONUS
            if score >= ACCEPT:
                found.append(Span(kind.name, start, end, score))
    return found


def mask(text: str | None) -> str | None:
    """The text with every span replaced by its kind in angle brackets.

    Where spans of several kinds overlap, one mark named for the first
    replaces all they cover.
    """
    if not text:
        return text
    spans = sorted(find_spans(text), key=lambda s: (s.start, -s.end))
    out, done = [], 0
    for span in spans:
        if span.start >= done:
            out += [text[done : span.start], f"<{span.kind.removeprefix('listed_').upper()}>"]
        done = max(done, span.end)
    return "".join([*out, text[done:]])


def _written(spans: list[Span]) -> str:
    return ",".join(f"{s.kind}:{s.start}:{s.end}" for s in spans)


def personal_data_report(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per document: spans found per kind, as counts and as positions.

    Positions count code points, the end is exclusive.  ``base_sha256`` is
    the digest of the spans of ``BASE_KINDS``, ``spans`` lists all.  A null or empty text has none.  Every input row gives one row.
    """
    names = [k.name for k in BASE_KINDS]

    def run(ids: list, texts: list) -> list:
        rows = []
        for text in texts:
            spans = find_spans(text)
            base = [s for s in spans if s.kind in names]
            counts = [sum(s.kind == name for s in base) for name in names]
            rows.append((*counts, hashlib.sha256(_written(base).encode()).hexdigest(), _written(spans)))
        return [ids, *zip(*rows, strict=True)]

    kind = dict(docs.dtypes)[id_column]
    counts = ", ".join(f"n_{name} long" for name in names)
    return map_rows(docs, [id_column, text_column], f"`{id_column}` {kind}, {counts}, base_sha256 string, spans string", run)


def mask_documents(docs: DataFrame, text_column: str = "text") -> DataFrame:
    """The documents with personal data masked in the text; no row is dropped."""
    return map_text(docs, text_column, lambda texts: ([mask(t) for t in texts], [True] * len(texts)))
