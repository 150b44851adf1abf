"""Texts whose sets of word shingles are nearly equal, joined exactly by PartEnum signatures.

Two sets of a size band that are similar enough differ in at most ``k`` shingles, and
``k`` is known from the band.  All possible shingles are dealt by hash to ``k // 2 + 1`` parts, so
two such sets differ by at most one shingle in some part.  Each part is dealt again to
three pieces, and each choice of two pieces gives a signature of the shingles in them; at
least one of the three is then the same for both sets.  So no similar pair is missed,
and sets that share no signature are never compared.

A set is in the band of its size, and also in the next one if it can be similar to a set there.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from chirpscope.llm.alike_texts import Likeness, join_alike, without_copies
from chirpscope.llm.textwords import bound_batches, mix, runs, split_words

PIECES = 3
_ODD = np.uint64(0x9E3779B97F4A7C15)


def shingle_sets(texts: pa.Array, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingles of each text of a run, as sorted hashes, and where each text's begin (one entry more than texts).

    Words are separated by ASCII white space and A-Z are lowered.  A text of fewer words, but not none, is one shingle.
    """
    words = split_words(texts)
    hashes, size = words.hashes(), np.diff(words.first)
    count = np.where(size >= length, size - length + 1, np.minimum(size, 1))
    of = np.repeat(np.arange(len(size)), count)
    at = np.arange(len(of)) - (np.cumsum(count) - count)[of] + words.first[of]
    shingles = np.zeros(len(of), np.uint64)
    for k in range(length if len(of) else 0):
        here = np.minimum(at + k, len(hashes) - 1)
        shingles = mix(shingles * np.uint64(3) + np.where(at + k < words.first[of + 1], hashes[here], np.uint64(0)))
    order = np.lexsort((shingles, of))
    of, shingles = of[order], shingles[order]
    new = np.ones(len(of), bool)
    new[1:] = (of[1:] != of[:-1]) | (shingles[1:] != shingles[:-1])
    return shingles[new], np.searchsorted(of[new], np.arange(len(size) + 1))


def least_common(together: np.ndarray, least: Fraction) -> np.ndarray:
    """Common elements that two sets of so many elements together need for this share of their union."""
    return -(-together * least.numerator // (least.numerator + least.denominator))


def size_bands(largest: int) -> np.ndarray:
    """First size of each band up to one beyond ``largest``; a band is half as wide again as its first size."""
    begins = [1]
    while begins[-1] <= largest:
        begins.append(begins[-1] * 3 // 2 + 1)
    return np.array(begins)


def signatures(sets: np.ndarray, begins: np.ndarray, least: Fraction) -> tuple[np.ndarray, np.ndarray]:
    """Signatures of every set, and where each set's begin (one entry more than sets)."""
    size = np.diff(begins)
    bands = size_bands(int(size.max(initial=0)))
    own = np.searchsorted(bands, size, "right") - 1
    both = np.concatenate([np.arange(len(size))] * 2)
    band = np.concatenate([own, own + 1])
    # similar to a set of the next band: the first size there times ``least`` is no more than its own
    reaches = np.concatenate([size > 0, (size > 0) & (bands[np.minimum(own + 1, len(bands) - 1)] * least.numerator <= size * least.denominator)])
    both, band = both[reaches], band[reaches]
    top = np.append(bands[1:], bands[-1] * 3 // 2 + 1)[band] - 1            # the largest size of the band
    differing = 2 * top * (least.denominator - least.numerator) // (least.denominator + least.numerator)
    parts = differing // 2 + 1
    # piece of each shingle of each set, numbered through all sets and bands
    cells = np.cumsum(parts * PIECES) - parts * PIECES
    length = size[both]
    row = np.repeat(np.arange(len(both)), length)
    shingle = sets[np.arange(len(row)) - (np.cumsum(length) - length)[row] + begins[both][row]]
    dealt = mix(shingle + _ODD)
    cell = cells[row] + (dealt % (parts * PIECES).astype(np.uint64)[row]).astype(np.int64)
    order = np.argsort(cell, kind="stable")
    total = np.concatenate((np.zeros(1, np.uint64), np.cumsum(mix(dealt ^ shingle)[order], dtype=np.uint64)))
    ends = np.searchsorted(cell[order], np.arange(int((parts * PIECES).sum()) + 1))
    piece = np.diff(total[ends]).reshape(-1, PIECES)                        # a sum of hashes does not depend on order
    without = piece.sum(1, dtype=np.uint64)[:, None] - piece                # each choice of all pieces but one
    place = np.arange(len(without)) - np.repeat(np.cumsum(parts) - parts, parts)
    salt = mix((np.repeat(band, parts) << 32 | place).astype(np.uint64))[:, None] + np.arange(PIECES, dtype=np.uint64)
    found = mix(without + mix(salt))
    # sets that may not differ at all have one signature, that of the whole set
    exact = np.repeat(differing == 0, parts)
    found[exact, 0] = mix(piece[exact].sum(1, dtype=np.uint64) + _ODD)
    used = np.ones(found.shape, bool)
    used[exact, 1:] = False
    of = np.repeat(np.repeat(both, parts), PIECES)[used.ravel()]
    order = np.argsort(of, kind="stable")
    return found.ravel()[used.ravel()][order], np.searchsorted(of[order], np.arange(len(size) + 1))


def join_similar(docs: DataFrame, key: str = "doc_id", text: str = "text", length: int = 3, least: Fraction = Fraction(9, 10)) -> DataFrame:
    """``key``, ``n_shingles`` and ``component_id``, the least key that can be reached over similar texts.

    Two texts are similar if their common shingles are at least ``least`` of all their shingles.  Null texts and
    texts without words have no shingles and no similar text: their component is their own key.  Repeated rows
    come back as often as they are there; null keys count only where a component has no other.  An empty table
    gives no rows; other columns play no part.  Texts are taken whole, however long.
    """
    bound_batches(docs.sparkSession)
    whole = F.coalesce(F.col(text), F.lit(""))
    rows = docs.select(F.unhex(F.md5(whole)).alias("node"), whole.alias("text"), F.col(key).alias("key"))

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in without_copies(batches):
            for a, b in runs(batch.column(1)):
                sets, begins = shingle_sets(batch.column(1)[a:b], length)
                found, ends = signatures(sets, begins, least)
                yield pa.RecordBatch.from_arrays([batch.column(0)[a:b], pa.ListArray.from_arrays(
                    pa.array(ends, pa.int32()), pa.array(found.view(np.int64)))], ["node", "buckets"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = [np.diff(shingle_sets(batch.column(1)[a:b], length)[1]) for a, b in runs(batch.column(1))]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(2), pa.array(np.concatenate([*sizes, np.zeros(0, np.int64)]))], ["node", "key", "size"])

    members = rows.select("node", "text").mapInArrow(sign, "node binary, buckets array<bigint>")
    likeness = Likeness(lambda texts: shingle_sets(texts, length), lambda together: least_common(together, least), lambda a, b: True)
    classes = join_alike(rows.select("node", "text"), members, likeness)
    schema = T.StructType([T.StructField("node", T.BinaryType()), T.StructField("key", docs.schema[key].dataType), T.StructField("size", T.LongType())])
    counted = rows.select("node", "text", "key").mapInArrow(count, schema).checkpoint()
    known = counted.groupBy("node").agg(F.min("key").alias("key")).join(classes, "node", "left").select("node", "key", F.coalesce("class", "node").alias("class")).checkpoint()
    named = known.join(known.groupBy("class").agg(F.min("key").alias("component_id")), "class").select("node", "component_id")
    return counted.join(named, "node").select(F.col("key").alias(key), F.col("size").alias("n_shingles"),
                                              F.when(F.col("size") > 0, F.col("component_id")).otherwise(F.col("key")).alias("component_id"))
