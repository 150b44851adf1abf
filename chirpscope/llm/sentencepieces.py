"""Encoding and decoding with a SentencePiece model of the byte-pair kind.

The vocabulary is read from the model file; the encoding itself is found by
backtracking instead of a queue of merges.  A tree of the pieces gives the longest
one at a position, and a table the next shorter one that starts it, so only positions
that are reached are looked up.  From left to right the
longest piece is taken that may stand beside the one before it (``merges``).
Where none fits, the position is marked as failed, the piece
before it is taken back and its next shorter rival is tried.  No position is
tried twice after it failed, so the work stays in proportion to the text.

A piece holds the space mark only at its front, so a text falls apart into
stretches that merges never cross; the ids of recent stretches are remembered.
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Callable, Iterator, Sequence
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from chirpscope.llm.merges import MergeRules
from chirpscope.llm.textwords import bound_batches, give_back_memory

SPACE = "▁"
# Stretches remembered, and the longest of them: text without spaces is one long stretch that hardly comes again.
REMEMBERED, LONGEST = 100_000, 64


class _Remembered(dict):
    """Ids of recent stretches as packed 32-bit integers; emptied when full."""

    def __init__(self, encode: Callable[[str], list[int]]):
        self.encode = encode

    def __missing__(self, stretch: str) -> bytes:
        if len(stretch) > LONGEST:
            return array("i", self.encode(stretch)).tobytes()
        if len(self) >= REMEMBERED:
            self.clear()
        found = self[stretch] = array("i", self.encode(stretch)).tobytes()
        return found


class PieceCodec:
    """Exact ``encode`` and ``decode`` of one model.

    ``encode("")`` is no id at all.  Characters outside the vocabulary become
    their UTF-8 bytes' pieces.  ``decode`` takes any ids: control ids give
    nothing, and bytes that are no UTF-8 give U+FFFD.
    """

    def __init__(self, pieces: list[tuple[str, float, str]], unknown_id: int, byte_fallback: bool = True):
        """pieces: text, score and kind ("normal", "byte", "control" or "unknown") by id."""
        self.normal = {text: (-score, i) for i, (text, score, kind) in enumerate(pieces) if kind == "normal"}
        self.ids = {text: i for text, (_, i) in self.normal.items()}
        self.bytes = {int(text[3:5], 16): i for i, (text, _, kind) in enumerate(pieces) if kind == "byte"}
        self.unknown = unknown_id
        self.byte_fallback = byte_fallback and len(self.bytes) == 256
        ranks = self.normal
        self.rules = MergeRules(lambda x, y: found[0] if (found := ranks.get(x + y)) else None)
        self.automaton = ahocorasick.Automaton()         # used as a tree of beginnings
        for text in self.normal:
            if self.rules.reached(text):
                self.automaton.add_word(text, text)
        self.width = max(map(len, self.automaton), default=1)
        # by each beginning of a piece: the longest piece within it, at last its first character alone
        self.longest_in: dict[str, str] = {}
        for text in sorted(self.automaton):
            for n in range(1, len(text) + 1):
                if text[:n] not in self.longest_in:
                    self.longest_in[text[:n]] = text[:n] if n == 1 or text[:n] in self.automaton else self.longest_in[text[:n - 1]]
        self.shorter = {text: self.longest_in[text[:-1]] for text in self.automaton if len(text) > 1}
        self.surface = [b"" if kind == "control" else " ⁇ ".encode() if kind == "unknown"
                        else bytes([int(text[3:5], 16)]) if kind == "byte" else text.replace(SPACE, " ").encode()
                        for text, _, kind in pieces]
        self.kinds = [kind for _, _, kind in pieces]
        self.id_text = [str(i) for i in range(len(pieces))]
        inner = any(SPACE in text.lstrip(SPACE) for text in self.normal)
        line = "" if any("\n" in text for text in self.normal) else "\n"
        # Without a mark inside any piece, merges never cross from a word to the mark after it.
        self.one_word = bool(line) and not inner
        self.stretches = re.compile("(?s:.+)" if inner else
                                    f"{SPACE}*[^{SPACE}{line}]+|{SPACE}+" + ("|\n" if line else "")).findall
        self.known = _Remembered(self.encode_stretch)

    @classmethod
    def from_file(cls, path: str) -> PieceCodec:
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_file=path)
        kind = lambda i: ("control" if model.is_control(i) else "unknown" if model.is_unknown(i)
                          else "byte" if model.is_byte(i) else "normal")
        return cls([(model.id_to_piece(i), model.get_score(i), kind(i)) for i in range(model.get_piece_size())],
                   model.unk_id())

    def encode(self, text: str) -> list[int]:
        return list(memoryview(self.encode_packed(text)).cast("i"))

    def encode_packed(self, text: str) -> bytes:
        """The ids as 32-bit integers in a row."""
        if not text:
            return b""
        if self.one_word and text[0] != " " and "  " not in text and SPACE not in text and "\0" not in text:
            # the usual text: cut before every space and around every line end
            stretches = f"{SPACE}{text}".replace(" ", "\0" + SPACE).replace("\n", "\0\n\0").split("\0")
        else:
            stretches = self.stretches(SPACE + text.replace(" ", SPACE))
        return b"".join(map(self.known.__getitem__, stretches))

    def encode_stretch(self, text: str) -> list[int]:
        n, width = len(text), self.width
        fits, shorter, longest_in, known = self.rules.fits, self.shorter, self.longest_in, self.automaton.longest_prefix
        taken: list[str] = []
        failed: set[int] = set()                         # positions from which no row of tokens goes on
        at, before = 0, ""
        while at < n:
            ahead = text[at:at + width]
            # a character outside the vocabulary stays alone
            piece = longest_in.get(ahead[:known(ahead)]) or ahead[0]
            while (end := at + len(piece)) in failed or before and not fits[before, piece]:
                piece = shorter.get(piece)
                while piece is None:
                    failed.add(at)
                    last = taken.pop()
                    at -= len(last)
                    before = taken[-1] if taken else ""
                    piece = shorter.get(last)
            taken.append(piece)
            at, before = end, piece
        try:
            return [self.ids[piece] for piece in taken]
        except KeyError:
            return [i for piece in taken for i in self._ids_of(piece)]

    def _ids_of(self, piece: str) -> list[int]:
        if piece in self.ids:
            return [self.ids[piece]]
        return [self.bytes[b] for b in piece.encode()] if self.byte_fallback else [self.unknown]

    def decode(self, ids: Sequence[int]) -> str:
        kinds = self.kinds
        first = next((k for k, i in enumerate(ids) if kinds[i] != "control"), len(ids))
        raw = b"".join(map(self.surface.__getitem__, ids))
        if first < len(ids) and kinds[ids[first]] == "normal" and raw.startswith(b" "):
            raw = raw[1:]                                # the space put before every text
        try:
            return raw.decode()
        except UnicodeDecodeError:
            return _each_bad_byte(raw)


def _each_bad_byte(raw: bytes) -> str:
    """UTF-8 with one U+FFFD for each byte that belongs to no character."""
    out, at = [], 0
    while at < len(raw):
        try:
            out.append(raw[at:].decode())
            break
        except UnicodeDecodeError as e:
            out.append(raw[at:at + e.start].decode() + "�")
            at += e.start + 1
    return "".join(out)


@lru_cache(maxsize=2)
def codec(path: str) -> PieceCodec:
    """One codec for each Python worker and model file."""
    return PieceCodec.from_file(path)


def encode_texts(docs: DataFrame, model_path: str, text: str = "text", ids: str = "piece_ids",
                 decoded: str | None = None) -> DataFrame:
    """Add the ids of each text and, on request, the text they decode to.

    Null and empty texts have no ids and decode to the empty text.  Rows are
    handled one by one where they lie; nothing is shuffled.  Columns of the
    same names as the new ones are replaced.  ``model_path`` must be readable
    on every executor.
    """
    added = [T.StructField(ids, T.ArrayType(T.IntegerType()))]
    if decoded:
        added.append(T.StructField(decoded, T.StringType()))
    kept = docs.drop(*[f.name for f in added])

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = codec(model_path)
        for batch in batches:
            for row in range(0, batch.num_rows, 512):
                part = batch.slice(row, 512)
                texts = part.column(part.schema.get_field_index(text)).to_pylist()
                rows = [own.encode_packed(x or "") for x in texts]
                offsets = np.cumsum([0, *(len(x) // 4 for x in rows)], dtype=np.int32)
                new = [pa.ListArray.from_arrays(offsets, np.frombuffer(b"".join(rows), np.int32))]
                if decoded:
                    new.append(pa.array([own.decode(memoryview(x).cast("i")) for x in rows], pa.string()))
                yield pa.RecordBatch.from_arrays([*part.columns, *new], [*part.schema.names, *(f.name for f in added)])
        give_back_memory()

    bound_batches(docs.sparkSession)
    return kept.mapInArrow(encode, T.StructType([*kept.schema.fields, *added]))
