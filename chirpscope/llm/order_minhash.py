"""Near-duplicate texts by order min-hash, verified by alignment.

A text is the sequence of its five-word shingles, each labelled with how often it
came before, so that no two are the same.  A sketch takes the two labelled
shingles of least hash and keeps them in the order of the text; texts of small
edit distance often share it, texts with the same words in another order do not.
Texts that share a sketch are linked if at least four fifths of their shingles align in
order, and linked texts, directly or through others, are one class (``alike_texts``).
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chirpscope.llm.alike_texts import Likeness, join_alike, without_copies
from chirpscope.llm.textwords import NOT_ALPHANUMERIC, bound_batches, mix, runs, split_words

SHINGLE = 5
_ODD = np.uint64(0x9E3779B97F4A7C15)


def labelled_shingles(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Occurrence-labelled shingles of a run of texts, and where each text's begin (one entry more than texts).

    A text of fewer than five words, but not none, is one shingle.
    """
    words = split_words(texts, NOT_ALPHANUMERIC)
    hashes, first = words.hashes(), words.first
    size = np.diff(first)
    count = np.where(size >= SHINGLE, size - SHINGLE + 1, np.minimum(size, 1))
    begins = np.concatenate(([0], np.cumsum(count)))
    of = np.repeat(np.arange(len(size)), count)
    at = np.arange(len(of)) - begins[of] + first[of]
    most = first[of + 1]
    shingles = np.zeros(len(of), np.uint64)
    for k in range(SHINGLE):
        here = np.minimum(at + k, max(len(hashes) - 1, 0))
        shingles = mix(shingles * np.uint64(3) + np.where(at + k < most, hashes[here], np.uint64(0))) if len(of) else shingles
    own = mix(shingles + of.astype(np.uint64) * _ODD)                 # equal only within a text
    order = np.argsort(own, kind="stable")
    ranked = own[order]
    run = np.flatnonzero(np.concatenate(([True], ranked[1:] != ranked[:-1]))) if len(of) else np.zeros(0, int)
    seen = np.empty(len(of), np.uint64)
    seen[order] = np.arange(len(of)) - np.repeat(run, np.diff(np.append(run, len(of))))
    return mix(shingles + seen * _ODD), begins


def sketches(texts: pa.Array, n: int) -> np.ndarray:
    """``n`` order min-hashes of each text; 0 for a text without words."""
    shingles, begins = labelled_shingles(texts)
    out = np.zeros((len(begins) - 1, n), np.uint64)
    full = np.flatnonzero(np.diff(begins))
    if not len(full):
        return out
    starts, sizes = begins[full], np.diff(begins)[full]
    for t in range(n):
        hashed = (shingles ^ mix(np.array([t + 1], np.uint64))) * _ODD
        hashed ^= hashed >> np.uint64(29)
        picked = []
        for _ in range(2):
            least = np.minimum.reduceat(hashed, starts)
            where = np.flatnonzero(hashed == np.repeat(least, sizes))
            of = np.searchsorted(starts, where, "right") - 1
            place = np.empty(len(full), np.int64)
            place[of[::-1]] = where[::-1]
            picked.append(place)
            hashed[place] = np.iinfo(np.uint64).max
        early, late = np.minimum(*picked), np.maximum(*picked)
        out[full, t] = mix(shingles[early] * np.uint64(3) + shingles[late] + np.uint64(t)) | np.uint64(1)
    return out


def aligned_share(a: np.ndarray, b: np.ndarray, least: float) -> float:
    """Shingles that align in order, as a share of all different ones; 0 where it is under ``least``.

    The longest common subsequence of two rows of distinct values is the longest
    increasing run of matched places.  Two texts similar enough differ by so few
    shingles that a match further from the diagonal than that cannot count.
    """
    total = len(a) + len(b)
    needed = total * least / (1 + least)
    _, i, j = np.intersect1d(a, b, assume_unique=True, return_indices=True)
    order = np.argsort(i)
    i, j = i[order], j[order]
    j = j[np.abs(i - j) <= total - 2 * needed + 1]
    if len(j) < needed - 1e-9:
        return 0.0
    matched = len(j)
    if (np.diff(j) < 0).any():
        tails: list[int] = []
        for place in j.tolist():
            k = bisect_left(tails, place)
            tails[k:k + 1] = [place]
        matched = len(tails)
    share = matched / (total - matched) if total > matched else 1.0
    return share if share >= least - 1e-12 else 0.0


def _sketch_rows(n: int):
    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in without_copies(batches):
            for a, b in runs(batch.column(1)):
                found = sketches(batch.column(1)[a:b], n)
                # a bucket for each sketch, and one for each two in a row: where a passage that
                # many texts share fills the first kind, the second still tells copies apart
                both = np.where(found > 0, mix(found + np.roll(found, 1, 1) * np.uint64(3)), 0)
                keys = np.concatenate([found, both], 1).view(np.int64)
                lists = pa.ListArray.from_arrays(pa.array(np.arange(b - a + 1) * 2 * n, pa.int32()), pa.array(keys.ravel()))
                yield pa.RecordBatch.from_arrays([batch.column(0)[a:b], lists], ["node", "buckets"])

    return sketch


def near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", least: float = 0.8, n_sketches: int = 10) -> DataFrame:
    """``key``, ``digest`` of the text, ``class_id`` and ``first``.

    ``class_id`` is the least key among the texts of a class.  ``first`` marks the rows
    to keep of each class: those with that key and, of its texts, the least digest.
    Null keys count only where a class has no other.
    Equal texts are always one class, so null and empty texts are one.  An empty table gives no rows; other
    columns play no part, whatever their names.  Texts are compared whole, however long.
    """
    bound_batches(docs.sparkSession)
    whole = F.coalesce(F.col(text), F.lit(""))
    rows = docs.select(F.unhex(F.md5(whole)).alias("node"), whole.alias("text"), F.col(key).alias("key"))
    members = (rows.select("node", "text").mapInArrow(_sketch_rows(n_sketches), "node binary, buckets array<bigint>")
               .select("node", F.array_remove(F.array_distinct("buckets"), 0).alias("buckets")))
    enough = lambda together: together * (least / (1 + least)) - 1e-3
    likeness = Likeness(labelled_shingles, enough, lambda a, b: aligned_share(a, b, least) > 0)
    classes = join_alike(rows.select("node", "text"), members, likeness)
    known = rows.groupBy("node").agg(F.min("key").alias("key")).join(classes, "node", "left").select("node", "key", F.coalesce("class", "node").alias("class")).checkpoint()
    first = known.groupBy("class").agg(F.min(F.struct(F.col("key").isNull().alias("none"), "key", "node")).alias("least"))
    named = known.join(first, "class").select("node", "least")
    return rows.select("key", "node").join(named, "node").select(
        F.col("key").alias(key), F.lower(F.hex("node")).alias("digest"), F.col("least.key").alias("class_id"),
        (F.col("key").eqNullSafe(F.col("least.key")) & (F.col("node") == F.col("least.node"))).alias("first"))
