"""Exact token counts of texts and of their prefixes, for length limits and budgets.

The count of a word is found by dynamic programming over its prefixes: the
encoding of a prefix ends in the longest vocabulary entry that may stand beside
the last token of the shorter prefix before it (``merges``), so one pass over a
word stores the last token and the token count at every prefix.  A text's count
at any cut is the total of its whole words before the cut plus one entry of the
cut word's table; no prefix is encoded again.
"""

from __future__ import annotations

import json
import re
from array import array
from collections.abc import Callable, Iterator
from functools import lru_cache

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from chirpscope.llm.merges import MergeRules
from chirpscope.llm.textwords import bound_batches

# Words and chunks remembered, and the longest of them: text without spaces is one long chunk that hardly comes again.
REMEMBERED, LONGEST = 400_000, 64
WORD_END = "</w>"
# Unicode white space; everything else belongs to a word.
BLANK = "\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
# Latin-1 letters and digits after lower-casing, as the vocabulary's own split pattern classes them.
LETTERS, DIGITS = "a-zªµºß-öø-ÿ", "0-9²³¹¼½¾"
LATIN_PARTS = re.compile(f"'s|'t|'re|'ve|'m|'ll|'d|[{LETTERS}]+|[{DIGITS}]|[^{BLANK}{LETTERS}{DIGITS}]+").findall
LATIN = re.compile("[\0-\xff]*").fullmatch
# Marks the last symbol of a word, which has vocabulary entries of its own.
LAST = 256


class _Remembered(dict):
    def __init__(self, count: Callable[[str], int]):
        self.count = count

    def __missing__(self, key: str) -> int:
        if len(key) > LONGEST:
            return self.count(key)
        if len(self) >= REMEMBERED:
            self.clear()
        found = self[key] = self.count(key)
        return found


class PrefixCounter:
    """Counts as the vocabulary's own library gives them, without added special tokens.

    Special strings inside a text count as one token each, the library's default.
    """

    def __init__(self, tokenizer):
        """``tokenizer``: a word-end byte-pair ``tokenizers.Tokenizer``."""
        spec = json.loads(tokenizer.to_str())
        self.normal, self.cut = tokenizer.normalizer, tokenizer.pre_tokenizer
        special = [re.escape(t["content"]) for t in spec["added_tokens"]]
        self.special = re.compile("|".join(special)) if special else None
        self.special_starts = {t["content"][:2] for t in spec["added_tokens"]}
        self.byte_of = _byte_symbols()
        ranks = {(self._symbols(a), self._symbols(b)): i
                 for i, (a, b) in enumerate(m if isinstance(m, list) else m.split(" ")
                                            for m in spec["model"]["merges"])}
        self.rules = MergeRules(lambda x, y: ranks.get((x, y)))
        self.inside, self.ending = ahocorasick.Automaton(), ahocorasick.Automaton()
        for token in spec["model"]["vocab"]:
            symbols = self._symbols(token)
            if symbols and self.rules.reached(symbols):
                if ord(symbols[-1]) >= LAST:
                    self.ending.add_word(symbols[:-1] + chr(ord(symbols[-1]) - LAST), symbols)
                else:
                    self.inside.add_word(symbols, symbols)
        self.inside.make_automaton()
        self.ending.make_automaton()
        self.words = _Remembered(self.word_count)
        self.chunks = _Remembered(self._chunk_count)
        self.split = re.compile(f"[^{BLANK}]+").findall

    def _symbols(self, token: str) -> str:
        """A vocabulary entry with one character for each byte, the last one of a word marked."""
        ends = token.endswith(WORD_END) and len(token) > len(WORD_END)
        raw = "".join(self.byte_of.get(c, "") for c in (token[:-len(WORD_END)] if ends else token))
        return raw[:-1] + chr(ord(raw[-1]) + LAST) if ends and raw else raw

    @classmethod
    def from_file(cls, path: str) -> PrefixCounter:
        from tokenizers import Tokenizer

        return cls(Tokenizer.from_file(path))

    def _inner(self, word: str) -> tuple[list, array]:
        """The last token and the token count of every prefix, were the word to go on."""
        last: list = [None] * (len(word) + 1)
        count = array("i", [0]) * (len(word) + 1)
        fit = self.rules.fit
        for at, token in self.inside.iter(word):        # for each end, the longest token first
            at += 1
            if last[at] is None:
                start = at - len(token)
                if not start or last[start] is not None and fit(last[start], token):
                    last[at], count[at] = token, count[start] + 1
        return last, count

    def prefix_table(self, word: str) -> list[int]:
        """The exact token count of every prefix of a word, from none to all of its bytes.

        ``word`` has one character (0 to 255) for each byte.
        """
        last, count = self._inner(word)
        table: list = [0] + [None] * len(word)
        for at, token in self.ending.iter(word):
            start = at + 1 - len(token)
            if table[at + 1] is None and (not start or self.rules.fit(last[start], token)):
                table[at + 1] = count[start] + 1
        return table

    def word_count(self, word: str) -> int:
        last, count = self._inner(word[:-1])
        for size in range(len(word), 0, -1):            # the word's last token, the longest first
            start = len(word) - size
            token = self.ending.get(word[start:], None)
            if token and (not start or self.rules.fit(last[start], token)):
                return count[start] + 1
        raise ValueError("a byte without a vocabulary entry")

    def parts(self, chunk: str) -> list[str]:
        """The words that the encoder sees in a text without white space, a character for each byte."""
        if LATIN(chunk):
            return [p.encode().decode("latin-1") for p in LATIN_PARTS(chunk.lower())]
        cut = self.cut.pre_tokenize_str(self.normal.normalize_str(chunk))
        return ["".join(map(self.byte_of.__getitem__, part)) for part, _ in cut]

    def _chunk_count(self, chunk: str) -> int:
        if self.special and any(s in chunk for s in self.special_starts):
            plain = self.special.split(chunk)
            return len(plain) - 1 + sum(self.words[w] for p in plain if p for w in self.parts(p))
        return sum(map(self.words.__getitem__, self.parts(chunk)))

    def count(self, text: str) -> int:
        return sum(map(self.chunks.__getitem__, self.split(text)))

    def cut_for(self, text: str, budget: int) -> int:
        """The most leading characters whose own token count is within ``budget``.

        The cut is made between or inside words, never inside a character.
        """
        total, reach = 0, 0
        for found in re.finditer(f"[^{BLANK}]+", text):
            chunk = found[0]
            more = self.chunks[chunk]
            if total + more > budget:
                return max(reach, found.start()) + self._cut_chunk(chunk, budget - total)
            total, reach = total + more, found.end()
        return len(text)

    def _cut_chunk(self, chunk: str, room: int) -> int:
        parts = self.parts(chunk)
        if len(parts) == 1 and LATIN(chunk) and chunk[0].isalpha():
            table = self.prefix_table(parts[0])
            ends = [len(chunk[:k].lower().encode()) for k in range(len(chunk) + 1)]
            counts = [table[e] for e in ends]
        else:                                            # marks and digits can regroup at a cut
            counts = [self._chunk_count(chunk[:k]) for k in range(len(chunk) + 1)]
        return max(k for k, n in enumerate(counts) if n <= room)


def _byte_symbols() -> dict[str, str]:
    """Printable stand-ins of byte-level vocabularies and the bytes they stand for."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): chr(b) for b in plain} | {chr(256 + i): chr(b) for i, b in enumerate(rest)}


@lru_cache(maxsize=2)
def counter(path: str) -> PrefixCounter:
    """One counter for each Python worker and vocabulary file."""
    return PrefixCounter.from_file(path)


def count_tokens(docs: DataFrame, vocabulary_path: str, budget: int, text: str = "text") -> DataFrame:
    """Add ``n_tokens`` of each whole text, and ``fitting_chars``: how many leading
    characters fit into ``budget`` tokens.

    Null and empty texts have no tokens.  Nothing is shuffled.  Columns of the
    same names as the new ones are replaced.
    """
    added = [T.StructField("n_tokens", T.LongType()), T.StructField("fitting_chars", T.LongType())]
    kept = docs.drop(*[f.name for f in added])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = counter(vocabulary_path)
        for batch in batches:
            texts = [x or "" for x in batch.column(batch.schema.get_field_index(text)).to_pylist()]
            totals = [own.count(x) for x in texts]
            fitting = [len(x) if n <= budget else own.cut_for(x, budget)
                       for x, n in zip(texts, totals, strict=True)]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(totals, pa.int64()), pa.array(fitting, pa.int64())],
                                             [*batch.schema.names, *(f.name for f in added)])

    bound_batches(docs.sparkSession)
    return kept.mapInArrow(count, T.StructType([*kept.schema.fields, *added]))
