"""Scores of texts under a language model counted over the corpus.

Texts are packed where they lie.  Each pack sends its distinct words, with their
successors, to the shards that own them; a shard adds up the counts of all packs,
builds its part of the trie (``ngram_trie``) and sends back what each pack asked
for.  The packs then score their texts.  So the model may be larger than any
machine's memory, and only distinct pairs travel, never single words.

The probability of a word after another is its discounted share among that word's
successors, plus what the discount left over times its smoothed share of all words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chirpscope.llm.ngram_trie import Trie, probability
from chirpscope.llm.textwords import bound_batches, mix, per_text_sum, runs, split_words, text_bytes
from chirpscope.session import ensure_rdd_checkpoint_dir

PACK_BYTES = 12 << 20
SHARD_BYTES = 12 << 20
BEGIN, END = np.uint64(1), np.uint64(2)
DISCOUNT = 0.75


def _pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Keys and flags as lists, texts as one compressed Arrow stream."""
    held, size = [], 0
    for batch in batches:
        for a, b in runs(batch.column(2)):
            held.append(batch.slice(a, b - a))
            size += int(text_bytes(held[-1].column(2))[1][-1])
            if size >= PACK_BYTES:
                yield _packed(held)
                held, size = [], 0
    if held:
        yield _packed(held)


def _packed(parts: list[pa.RecordBatch]) -> pa.RecordBatch:
    rows = pa.Table.from_batches(parts).combine_chunks()
    keys, learn, texts = (rows.column(c).combine_chunks() for c in range(3))
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, pa.schema([("text", pa.string())]), options=pa.ipc.IpcWriteOptions(compression="zstd")) as out:
        out.write_batch(pa.RecordBatch.from_arrays([texts.cast(pa.string())], ["text"]))
    lists = [pa.ListArray.from_arrays(pa.array([0, len(x)], pa.int32()), x) for x in (keys, learn)]
    return pa.RecordBatch.from_arrays([*lists, pa.array([sink.getvalue().to_pybytes()])], ["keys", "learn", "texts"])


class Pack:
    """Distinct words and pairs of a pack, in the order of the shards that own them."""

    def __init__(self, texts: bytes, learn: np.ndarray, shards: int):
        column = pa.ipc.open_stream(texts).read_all().column(0).combine_chunks()
        tokens, sizes = [], []
        for a, b in runs(column):
            words = split_words(column[a:b])
            tokens.append(np.insert(words.hashes(), words.first[1:], END))
            sizes.append(np.diff(words.first) + 1)
        tokens, sizes = np.concatenate(tokens), np.concatenate(sizes)
        self.first = np.concatenate(([0], np.cumsum(sizes)))
        before = np.roll(tokens, 1)
        before[self.first[:-1]] = BEGIN
        learned = np.repeat(learn, sizes)
        # the shard is the upper part of a spread hash, so sorting by it also groups by shard
        self.words, number = np.unique(np.concatenate((mix(tokens), mix(before[self.first[:-1]]))), return_inverse=True)
        self.word, begin = number[:len(tokens)], number[len(tokens):]
        context = np.roll(self.word, 1)
        context[self.first[:-1]] = begin
        self.counts = np.bincount(self.word, learned, len(self.words)) + np.bincount(begin, learn, len(self.words))
        pairs, self.pair = np.unique((context.astype(np.uint64) << np.uint64(32)) | (self.words[self.word] & np.uint64(0xFFFFFFFF)),
                                     return_inverse=True)
        self.context, self.next = (pairs >> np.uint64(32)).astype(np.int64), pairs.astype(np.uint32)
        self.pair_counts = np.bincount(self.pair, learned, len(pairs))
        self.before = context
        self.edges = np.searchsorted(owner(self.words, shards), np.arange(shards + 1))


def owner(words: np.ndarray, shards: int) -> np.ndarray:
    return (words >> np.uint64(32)).astype(np.int64) * shards >> 32


_QUESTIONS = "shard int, pack bigint, words binary, counts binary, sizes binary, next binary, pair_counts binary"
_ANSWERS = "pack bigint, shard int, counts binary, successors binary, codes binary, known_words bigint, known_tokens bigint"


def _ask(shards: int):
    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                own = Pack(batch.column("texts")[i].as_py(), np.asarray(batch.column("learn")[i].values), shards)
                rows = []
                for shard, (a, b) in enumerate(zip(own.edges[:-1], own.edges[1:], strict=True)):
                    if a < b:
                        c, d = np.searchsorted(own.context, (a, b))
                        sizes = np.bincount(own.context[c:d] - a, minlength=b - a)
                        rows.append((shard, batch.column("pack")[i].as_py(), own.words[a:b].tobytes(), own.counts[a:b].astype(np.uint32).tobytes(),
                                     sizes.astype(np.uint32).tobytes(), own.next[c:d].tobytes(), own.pair_counts[c:d].astype(np.uint32).tobytes()))
                yield _rows(rows, [("shard", pa.int32()), ("pack", pa.int64()), *((n, pa.binary()) for n in ("words", "counts", "sizes", "next", "pair_counts"))])

    return ask


def _rows(rows: list[tuple], fields: list[tuple]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], t) for i, (_, t) in enumerate(fields)], [n for n, _ in fields])


def _answer(table: pa.Table) -> pa.Table:
    """Merge the counts of all packs into a trie, and look up every pack's words in it."""
    read = lambda name, kind: [np.frombuffer(x.as_py(), kind) for x in table.column(name)]
    words, counts, sizes, nexts = read("words", np.uint64), read("counts", np.uint32), read("sizes", np.uint32), read("next", np.uint32)
    known, rank = np.unique(np.concatenate(words), return_inverse=True)
    total = np.bincount(rank, np.concatenate(counts), len(known)).astype(np.int64)
    pairs = (np.repeat(rank, np.concatenate(sizes)).astype(np.uint64) << np.uint64(32)) | np.concatenate(nexts)
    pairs, number = np.unique(pairs, return_inverse=True)
    pair_total = np.bincount(number, np.concatenate(read("pair_counts", np.uint32)), len(pairs))
    learned, held = pair_total > 0, total > 0
    new_rank = np.cumsum(held) - 1                                       # words and pairs never learned stay out
    trie = Trie.load(Trie.build(known[held], total[held], new_rank[(pairs[learned] >> np.uint64(32)).astype(np.int64)],
                                pairs[learned].astype(np.uint32), pair_total[learned], DISCOUNT).dump())
    real = held & (known != mix(np.array([BEGIN]))[0])
    rows, stats = [], (int(real.sum()), int(total[real].sum()))
    for pack, w, n, s in zip(table.column("pack").to_pylist(), words, sizes, nexts, strict=True):
        count, successors, codes = trie.look_up(w, np.repeat(np.arange(len(w)), n), s)
        rows.append((pack, table.column("shard")[0].as_py(), count.tobytes(), successors.astype(np.uint32).tobytes(), codes.tobytes(), *stats))
        stats = (0, 0)                                                   # once for each shard
    return pa.Table.from_batches([_rows(rows, [("pack", pa.int64()), ("shard", pa.int32()), ("counts", pa.binary()), ("successors", pa.binary()),
                                               ("codes", pa.binary()), ("known_words", pa.int64()), ("known_tokens", pa.int64())])])


def _score(shards: int, all_words: int, all_tokens: int, key_type: pa.DataType):
    def score(packs: pa.Table, answers: pa.Table) -> pa.Table:
        own = Pack(packs.column("texts")[0].as_py(), np.asarray(packs.column("learn")[0].values), shards)
        order = np.argsort(answers.column("shard").to_numpy())
        join = lambda name, kind: np.concatenate([np.frombuffer(answers.column(name)[int(i)].as_py(), kind) for i in order])
        count, successors, code = join("counts", np.int64), join("successors", np.uint32), join("codes", np.uint8)
        single = (count[own.word] + 1) / (all_tokens + all_words + 1)
        context = count[own.before]
        rest = np.where(context > 0, DISCOUNT * successors[own.before] / np.maximum(context, 1), 1.0)
        pair = probability(code)[own.pair] + rest * single
        sums = lambda x: pa.array(per_text_sum(x, own.first))
        return pa.Table.from_arrays(
            [packs.column("keys")[0].values.cast(key_type), packs.column("learn")[0].values, pa.array(np.diff(own.first), pa.int64()),
             sums((count[own.word] > 0).astype(np.int64)), pa.array([all_tokens] * (len(own.first) - 1), pa.int64()),
             sums(np.log10(single)), sums(np.log10(pair))],
            ["key", "learned", "n_tokens", "n_known", "train_tokens", "base_score", "score"])

    return score


def score_texts(docs: DataFrame, learn: Column, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key``, ``learned``, ``n_tokens``, ``n_known``, ``train_tokens``, ``base_score`` and ``score`` of each text.

    ``learn`` is the condition on the texts that the model counts.  Tokens are words
    between white space with A-Z lowered, and one end for each text, so a null or
    empty text has one token.  Scores are log10 probabilities: ``base_score`` of the
    words alone with one added to each count, ``score`` of each word after the one before.
    """
    spark = docs.sparkSession
    ensure_rdd_checkpoint_dir(spark)
    bound_batches(docs.sparkSession)
    chosen = docs.select(F.col(key).alias("keys"), F.coalesce(learn, F.lit(False)).alias("learn"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    kind = chosen.schema["keys"].dataType.simpleString()
    packs = (chosen.mapInArrow(_pack, f"keys array<{kind}>, learn array<boolean>, texts binary").checkpoint()
             .withColumn("pack", F.monotonically_increasing_id()))
    size = chosen.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    shards = size // SHARD_BYTES + 1
    answers = packs.mapInArrow(_ask(shards), _QUESTIONS).groupBy("shard").applyInArrow(_answer, _ANSWERS).checkpoint()
    stats = answers.agg(F.sum("known_words").alias("words"), F.sum("known_tokens").alias("tokens")).first()
    from pyspark.sql.pandas.types import to_arrow_type

    scored = packs.groupBy("pack").cogroup(answers.groupBy("pack")).applyInArrow(
        _score(shards, stats["words"] or 0, stats["tokens"] or 0, to_arrow_type(chosen.schema["keys"].dataType)),
        f"key {kind}, learned boolean, n_tokens bigint, n_known bigint, train_tokens bigint, base_score double, score double")
    return scored.withColumnRenamed("key", key)
