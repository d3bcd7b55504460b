"""Quality rules on repetition: how much of a text lies in repeated passages.

Each text is cut into words at ASCII white space.  Rolling hashes over the
word hashes give every window of n words one number, for several n at once;
windows whose number occurs more than once in the same text are repeated.
The measure is the share of the text's characters that lie inside repeated
windows, or inside lines that repeat an earlier line.  Texts above a share
that clean prose does not reach are rejected.

Every text is measured on its own, in one pass without a shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
from pyspark.sql import DataFrame

from retailflow.llm.rolling import RollingHash
from retailflow.llm.rows import map_rows, map_text

SYMBOLS = b"#*$%&|<>"
BASE_WINDOW = 8

@dataclass(frozen=True)
class RepetitionRules:
    """Largest accepted shares of characters in repeated material.

    ``windows`` maps a window length in words to the largest share of the
    text's characters that may lie in windows found more than once (the first
    occurrence counts too).  ``lines`` is the same for characters in lines
    that repeat an earlier line.
    """

    min_words: int = 20
    windows: dict[int, float] = field(default_factory=lambda: {3: 0.6, 5: 0.5, 8: 0.45, 12: 0.4})
    lines: float = 0.4


def repeated_words(hashes: np.ndarray, lengths: list[int]) -> dict[int, np.ndarray]:
    """For each window length, which words lie in a window found twice or more."""
    n = len(hashes)
    rolling = RollingHash(hashes)
    found = {}
    for length in lengths:
        covered = np.zeros(n, bool)
        if n > length:
            windows = rolling.windows(length)
            ordered = np.sort(windows)
            again = ordered[1:][ordered[1:] == ordered[:-1]]
            if len(again):
                starts = np.flatnonzero(np.isin(windows, again))
                edges = np.zeros(n + 1, np.int32)
                edges[starts] += 1
                edges[starts + length] -= 1
                covered = np.cumsum(edges[:-1]) > 0
        found[length] = covered
    return found


def measure(text: str | None, rules: RepetitionRules) -> tuple:
    """(n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed, kept, shares)."""
    raw = (text or "").encode()
    words = raw.split()
    n = len(words)
    sizes = np.fromiter(map(len, words), np.int64, n)
    blanks = len(raw) - int(sizes.sum())
    seen: set[bytes] = set()
    dup_lines = dup_chars = 0
    for line in raw.split(b"\n"):
        if line in seen:
            dup_lines += 1
            dup_chars += len(line)
        elif line and not line.isspace():
            seen.add(line)
    lengths = sorted({BASE_WINDOW, *rules.windows})
    covered = repeated_words(np.fromiter(map(hash, words), np.int64, n).view(np.uint64), lengths)
    repeat_words = int(covered[BASE_WINDOW].sum())
    total = max(1, int(sizes.sum()))
    shares = {k: float(sizes[covered[k]].sum()) / total for k in rules.windows}
    line_share = dup_chars / max(1, len(raw))
    base_failed = n < rules.min_words or 100 * repeat_words > 30 * n
    kept = not base_failed and line_share <= rules.lines and all(shares[k] <= most for k, most in rules.windows.items())
    return (
        n,
        len(text or "") - blanks,
        len(raw) - len(raw.translate(None, SYMBOLS)),
        dup_lines,
        repeat_words,
        base_failed,
        kept,
        max([line_share, *shares.values()]),
    )


def repetition_report(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", rules: RepetitionRules | None = None
) -> DataFrame:
    """One row per document: its counts, whether it fails the base rule, whether it is kept.

    A null text counts as one without words; it fails the base rule, as do
    texts under ``min_words`` words.  Repeated ids or rows give one row each.
    """
    rules = rules or RepetitionRules()

    def run(ids: list, texts: list) -> list:
        return [ids, *zip(*[measure(t, rules) for t in texts], strict=True)]

    kind = dict(docs.dtypes)[id_column]
    return map_rows(
        docs,
        [id_column, text_column],
        f"`{id_column}` {kind}, n_words long, word_chars long, n_symbols long, n_dup_lines long, "
        "n_repeat_words long, base_failed boolean, kept boolean, repeated_share double",
        run,
    )


def keep_good(docs: DataFrame, text_column: str = "text", rules: RepetitionRules | None = None) -> DataFrame:
    """The documents that pass the rules, with all their columns."""
    rules = rules or RepetitionRules()
    return map_text(docs, text_column, lambda texts: (texts, [measure(t, rules)[6] for t in texts]))
