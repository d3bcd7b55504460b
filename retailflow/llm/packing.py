"""Pack tokenized documents into sequences of a fixed length.

Documents become token ids and an end mark; only those longer than a sequence
are cut.  The pieces are dealt at random into large lots, and each lot is
packed by the sum-of-squares rule: a piece goes where the squared counts of
open sequences per remaining gap become smallest.  That keeps gaps of every
size in stock, so later pieces find a place that they fill exactly.

Only piece lengths take part in packing; texts and tokens stay in the task
that made them.
"""

from __future__ import annotations

import os
import zlib
from array import array
from collections.abc import Iterator
from itertools import batched
from typing import TYPE_CHECKING

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retailflow.llm.rows import map_batches, map_rows
from retailflow.session import stored

if TYPE_CHECKING:
    from tokenizers import Tokenizer

# After so many words a worker forgets those not seen since it had half as many.
KNOWN_WORDS = 350_000
WORDS_PER_LINE = 2_000
# Pieces packed together.  Each lot leaves about one sequence unfilled.
LOT = 50_000

_encoders: dict[int, Encoder] = {}


class Encoder:
    """Token ids of texts, through a memory of the words seen so far.

    Valid for tokenizers that drop white space and ignore case, such as the
    word-end vocabulary this library is used with: there the ids of a text
    are the ids of its words, one after another.
    """

    def __init__(self, definition: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer, normalizers, pre_tokenizers

        self.tokenizer = Tokenizer.from_str(definition)
        # Lower-case words of letters A-Z need neither normalizing nor a search for word borders.
        self.plain = Tokenizer.from_str(definition)
        self.plain.normalizer = normalizers.Sequence([])
        self.plain.pre_tokenizer = pre_tokenizers.WhitespaceSplit()
        vocabulary = self.tokenizer.get_vocab()
        self.ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
        self.ends_word[[i for token, i in vocabulary.items() if token.endswith("</w>")]] = True
        self.recent: dict[bytes, bytes] = {}
        self.older: dict[bytes, bytes] = {}

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """Each text's ids as little-endian 32-bit numbers."""
        words = []
        for text in texts:
            raw = (text or "").encode()
            # Marks such as <|endoftext|> are ids of their own, but only in lower case.
            words.append((raw if b"<|" in raw else raw.lower()).split())
        if len(self.recent) > KNOWN_WORDS:
            self.older, self.recent = self.recent, {}
        self._learn(set().union(*words))
        return [b"".join(map(self.recent.__getitem__, w)) for w in words]

    def _learn(self, words: set[bytes]) -> None:
        """Put the ids of all these words into the recent memory."""
        new = words.difference(self.recent)
        again = new & self.older.keys()
        self.recent.update((w, self.older[w]) for w in again)
        new -= again
        # A stop or comma after a letter is a token of its own, so the word before it will do.
        marked = {w for w in new if w[-1] in b".," and w[-2:-1].isalpha()}
        if marked:
            self._learn({w[:-1] for w in marked} | {b".", b","})
            new -= marked
        plain = {w for w in new if w.isalpha() and w.islower()}
        for line in batched(plain, WORDS_PER_LINE):
            self._learn_line(line, self.plain)
        for line in batched((w for w in new - plain if w.decode().isalpha()), WORDS_PER_LINE):
            self._learn_line(line, self.tokenizer)
        mixed = list(new.difference(self.recent))
        found = self.tokenizer.encode_batch_fast([w.decode() for w in mixed], add_special_tokens=False)
        self.recent.update((w, np.array(f.ids, "<u4").tobytes()) for w, f in zip(mixed, found, strict=True))
        self.recent.update((w, self.recent[w[:-1]] + self.recent[w[-1:]]) for w in marked)

    def _learn_line(self, words: tuple[bytes, ...], tokenizer: Tokenizer) -> None:
        """Encode words of letters as one line, which is faster, and cut it at word ends.

        If some letter made a word of its own, the line is left for later.
        """
        (found,) = tokenizer.encode_batch_fast([b" ".join(words).decode()], add_special_tokens=False)
        ids = np.array(found.ids, "<u4")
        cuts = 4 * np.flatnonzero(self.ends_word[ids]) + 4
        if len(cuts) == len(words):
            line, cuts = ids.tobytes(), cuts.tolist()
            self.recent.update((w, line[a:b]) for w, a, b in zip(words, [0, *cuts], cuts, strict=False))


def encoder(definition: str) -> Encoder:
    """The worker's encoder for a tokenizer definition, kept between tasks."""
    key = zlib.crc32(definition.encode())
    if key not in _encoders:
        _encoders[key] = Encoder(definition)
    return _encoders[key]


def sum_of_squares(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Sequence number and offset of each piece, longest pieces placed first.

    With N(g) open sequences of gap g, putting a piece of length s into gap g
    changes the sum of squares by 2 * (N(g - s) - N(g) + 1), one less where
    the sequence becomes full.  The first smallest change wins; a new sequence
    is opened only for a piece that fits no open one.
    """
    place, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    count = np.zeros(capacity + 1, np.int64)
    open_at: list[list[int]] = [[] for _ in range(capacity + 1)]
    nowhere = 1 << 60
    made = 0
    for i in np.argsort(-lengths, kind="stable"):
        size = int(lengths[i])
        there = count[size:capacity]
        change = np.where(there > 0, 2 * (count[: capacity - size] - there + 1), nowhere)
        if len(change):
            change[0] -= 1
        best = int(change.argmin()) if len(change) else 0
        if len(change) and change[best] < nowhere - 1:
            gap = size + best
            number = open_at[gap].pop()
            count[gap] -= 1
        else:
            gap, number, made = capacity, made, made + 1
        place[i], offset[i] = number, capacity - gap
        if gap > size:
            open_at[gap - size].append(number)
            count[gap - size] += 1
    return place, offset


def token_pieces(
    docs: DataFrame,
    tokenizer: str,
    capacity: int = 4096,
    end_id: int = 1,
    id_column: str = "doc_id",
    text_column: str = "text",
    with_ids: bool = False,
) -> DataFrame:
    """Each document's tokens and end mark, cut only where longer than a sequence.

    ``tokenizer`` is the text of a tokenizer definition.  Returns id, piece
    (from 0), start, length, ids_crc32 and, on request, the ids themselves.
    A null or empty text is one piece that holds the end mark.
    """
    end = np.array([end_id], "<u4").tobytes()

    def run(ids: list, texts: list) -> list:
        rows = []
        for doc, found in zip(ids, encoder(tokenizer).encode(texts), strict=True):
            tokens = found + end
            for piece, at in enumerate(range(0, len(tokens), 4 * capacity)):
                part = tokens[at : at + 4 * capacity]
                row = (doc, piece, at // 4, len(part) // 4, zlib.crc32(part))
                rows.append((*row, np.frombuffer(part, "<u4").tolist()) if with_ids else row)
        return list(zip(*rows, strict=True))

    kind = dict(docs.dtypes)[id_column]
    schema = f"`{id_column}` {kind}, piece int, start long, length long, ids_crc32 long"
    return map_rows(docs, [id_column, text_column], schema + ", ids array<int>" * with_ids, run)


def place_pieces(pieces: DataFrame, capacity: int = 4096) -> DataFrame:
    """Add sequence_id and offset to a stored table of pieces with a length.

    Pieces are dealt by a hash of their own values and sorted by them, so a
    retried task gets the same lot and gives the same places, in whatever order
    its rows arrive.
    """
    lots = -(-pieces.count() // LOT) or 1
    at = pieces.columns.index("length")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        lot = [b for b in batches if b.num_rows]
        if not lot:
            return
        table = pa.Table.from_batches(lot)
        table = table.sort_by([(name, "ascending") for name in table.column_names])
        place, offset = sum_of_squares(table.column(at).to_numpy(), capacity)
        place += TaskContext.get().partitionId() << 32
        yield from (
            table.append_column("sequence_id", pa.array(place))
            .append_column("offset", pa.array(offset))
            .to_batches(max_chunksize=10_000)
        )

    schema = ", ".join(f"`{n}` {t}" for n, t in pieces.dtypes) + ", sequence_id long, offset long"
    return map_batches(pieces.repartition(lots, F.xxhash64(*pieces.columns)), run, schema)


def pack_documents(docs: DataFrame, tokenizer: str, capacity: int = 4096, **options) -> DataFrame:
    """Where every piece of every document goes: see `token_pieces`, `place_pieces`."""
    return place_pieces(stored(token_pieces(docs, tokenizer, capacity, **options), "pieces"), capacity)


def packed_sequences(docs: DataFrame, tokenizer: str, capacity: int = 4096, id_column: str = "doc_id") -> DataFrame:
    """The sequences themselves: sequence_id and its token ids in order.

    A sequence gathers at most ``capacity`` tokens, whatever the table's size.
    """
    pieces = stored(token_pieces(docs, tokenizer, capacity, id_column=id_column, with_ids=True), "pieces")
    # Repeated rows of a document make equal pieces, so each piece gets a number of its own.
    pieces = stored(pieces.withColumn("number", F.monotonically_increasing_id()), "numbered")
    places = place_pieces(pieces.select("number", "length"), capacity).drop("length")
    return (
        pieces.join(places, "number")
        .groupBy("sequence_id")
        .agg(F.sort_array(F.collect_list(F.struct("offset", "ids"))).alias("parts"))
        .select("sequence_id", F.flatten(F.col("parts.ids")).alias("ids"))
    )
