"""Positional inverted index over training texts, and the search for benchmark passages in it.

``build_index`` cuts the documents into segments where they lie and stores for
every segment the places of each word (postings).  ``search`` looks for every
window of the given phrases: it takes the posting lists of the window's words,
shifted back by the word's offset in the window, and intersects them from the
rarest word on.  What is left are the exact occurrences.  A second pass over the
same lists finds places where all words of a window stand close together in any
order.  The index is an ordinary DataFrame: write it once and search it often.

Words are compared by 64-bit hashes of their lower-cased bytes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from chirpscope.llm.textwords import NOT_ALPHANUMERIC, bound_batches, runs, split_words

# Phrases go to the executors in blocks of about this many bytes of text.
BLOCK_BYTES = 8 << 20
# Text in one segment of the index: every segment is searched for all windows.
SEGMENT_BYTES = 2 << 20

_MATCHES = "array<struct<phrase:string,start:int,n_words:int>>"
_HITS = "array<struct<doc:int,phrase:string,start:int,n_words:int>>"
_POSTINGS = "doc_first array<int>, terms array<bigint>, term_first array<int>, positions array<int>"


def build_index(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row for each segment of documents.

    ``keys`` and ``doc_first`` tell which words belong to which document;
    ``positions[term_first[i] : term_first[i + 1]]`` are the places of
    ``terms[i]``.  Null and empty texts have no words but keep their entry.
    """
    schema = T.StructType([T.StructField("keys", T.ArrayType(docs.schema[key].dataType)),
                           *T.StructType.fromDDL(_POSTINGS).fields])

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b in runs(batch.column(1), SEGMENT_BYTES):
                words = split_words(batch.column(1)[a:b], NOT_ALPHANUMERIC)
                hashes = words.hashes().view(np.int64)
                order = np.argsort(hashes, kind="stable")
                ranked = hashes[order]
                first = np.flatnonzero(np.concatenate(([True], ranked[1:] != ranked[:-1]))) if len(ranked) else np.zeros(0, int)
                lists = [batch.column(0)[a:b], pa.array(words.first, pa.int32()), pa.array(ranked[first]),
                         pa.array(np.append(first, len(ranked)), pa.int32()), pa.array(order, pa.int32())]
                yield pa.RecordBatch.from_arrays([pa.ListArray.from_arrays(pa.array([0, len(x)], pa.int32()), x) for x in lists],
                                                 schema.names)

    bound_batches(docs.sparkSession)
    return docs.select(F.col(key), F.col(text)).mapInArrow(index, schema)


class Windows:
    """All windows of a block of phrases, grouped by their length in words."""

    def __init__(self, phrases: list[tuple[str, str]], size: int):
        words = split_words(pa.array([text for _, text in phrases], pa.string()), NOT_ALPHANUMERIC)
        self.names = [name for name, _ in phrases]
        self.terms, rank = np.unique(words.hashes().view(np.int64), return_inverse=True)
        rows: dict[int, list] = {}
        for phrase, (a, b) in enumerate(zip(words.first[:-1], words.first[1:], strict=True)):
            n = min(size, b - a)
            rows.setdefault(int(n), []).extend((phrase, rank[i:i + n]) for i in range(a, b - n + 1) if n)
        self.groups = [(n, np.array([p for p, _ in found]), np.stack([w for _, w in found]))
                       for n, found in rows.items() if found]

    def find(self, terms: np.ndarray, term_first: np.ndarray, positions: np.ndarray, doc_first: np.ndarray,
             slack: int) -> tuple[list[tuple[int, np.ndarray, int]], list[tuple[int, np.ndarray]]]:
        """(phrase, starts, words) of exact occurrences; (phrase, starts) of close ones."""
        exact: list[tuple[int, np.ndarray, int]] = []
        close: list[tuple[int, np.ndarray]] = []
        if not len(terms):
            return exact, close
        at = np.minimum(np.searchsorted(terms, self.terms), len(terms) - 1)
        held = np.where(terms[at] == self.terms, term_first[at + 1] - term_first[at], 0)
        postings = lambda term: positions[term_first[at[term]]:term_first[at[term] + 1]]
        for n, phrases, windows in self.groups:
            counts = held[windows]
            for w in np.flatnonzero(counts.min(axis=1) > 0):
                offsets = np.argsort(counts[w], kind="stable")                   # the rarest word first
                rarest = postings(windows[w, offsets[0]])
                starts = rarest - offsets[0]
                for o in offsets[1:]:
                    starts = starts[_next(postings(windows[w, o]) - o, starts) == starts]
                    if not len(starts):
                        break
                starts = starts[starts >= 0]
                starts = starts[_doc_end(doc_first, starts) >= starts + n]
                if len(starts):
                    exact.append((phrases[w], starts, n))
                span = n + slack
                if slack:
                    begins = np.unique(rarest[:, None] - np.arange(span))
                    begins = begins[begins >= 0]
                    least, most = np.full(len(begins), np.iinfo(np.int64).max), np.zeros(len(begins), np.int64)
                    for o in offsets:
                        there = _next(postings(windows[w, o]), begins)
                        good = there < begins + span
                        begins, there = begins[good], there[good]
                        least, most = np.minimum(least[good], there), np.maximum(most[good], there)
                        if not len(begins):
                            break
                    begins = begins[(least == begins) & (most < _doc_end(doc_first, begins))]
                    if len(begins):
                        close.append((phrases[w], begins))
        return exact, close


def _next(sorted_values: np.ndarray, at_least: np.ndarray) -> np.ndarray:
    """The least of the sorted values from each bound on; a huge number where there is none."""
    i = np.searchsorted(sorted_values, at_least)
    return np.where(i < len(sorted_values), sorted_values[np.minimum(i, len(sorted_values) - 1)], np.iinfo(np.int64).max)


def _doc_end(doc_first: np.ndarray, places: np.ndarray) -> np.ndarray:
    return doc_first[np.searchsorted(doc_first, places, "right").clip(1, len(doc_first) - 1)]


def search(index: DataFrame, phrases: DataFrame, phrase_id: str = "item_id", phrase_text: str = "text",
           window: int = 10, slack: int = 0, key: str = "doc_id", block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """One row for each document: its key, ``n_words``, ``n_hit`` and ``matches``.

    A phrase occurs where ``window`` consecutive words of it stand in the same
    document; a shorter phrase must stand there whole, and one without words
    occurs nowhere.  ``matches`` lists every occurrence (phrase id as text, first
    word, words); ``n_hit`` is the number of words inside any of them.
    With ``slack``, ``near_phrases`` lists the phrases with a window whose words
    all stand within ``window + slack`` words of one document, in any order.

    Phrases are read in blocks of bounded size, so their number has no limit; each
    block is one more pass over the index rows on their way through.
    """
    given = phrases.select(F.coalesce(F.col(phrase_id).cast("string"), F.lit("")).alias("id"),
                           F.coalesce(F.col(phrase_text), F.lit("")).alias("text"))
    size = given.agg(F.sum(F.octet_length("text") + 16)).first()[0] or 0
    blocks = -(-size // block_bytes) or 1
    found = index.withColumn("hits", F.lit(None).cast(_HITS)).withColumn("near", F.lit(None).cast("array<struct<doc:int,phrase:string>>"))
    result = T.StructType([T.StructField(key, index.schema["keys"].dataType.elementType),
                           *T.StructType.fromDDL(f"n_words bigint, n_hit bigint, matches {_MATCHES}").fields,
                           *([T.StructField("near_phrases", T.ArrayType(T.StringType()))] if slack else [])])
    sc = index.sparkSession.sparkContext
    for i in range(blocks):
        block = given.where(F.pmod(F.xxhash64("id", "text"), F.lit(blocks)) == i).collect()
        last = i == blocks - 1
        windows = sc.broadcast(Windows([tuple(x) for x in block], window))
        found = found.mapInArrow(_searcher(windows, slack, result.names if last else None), result if last else found.schema)
    return found


def _searcher(windows, slack: int, names: list[str] | None):
    """Add a block's hits to the index rows; with ``names``, the last block, give one row for each document instead."""
    def look(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = windows.value
        for batch in batches:
            for i in range(batch.num_rows):
                row = batch.slice(i, 1)
                keys, first, terms, term_first, positions = (row.column(c)[0].values for c in range(5))
                first = np.asarray(first, np.int64)
                exact, close = own.find(np.asarray(terms), np.asarray(term_first, np.int64), np.asarray(positions, np.int64), first, slack)
                doc_of = lambda places: np.searchsorted(first, places, "right") - 1
                hits = (row.column(5)[0].as_py() or []) + [
                    {"doc": int(d), "phrase": own.names[p], "start": int(s - first[d]), "n_words": int(n)}
                    for p, starts, n in exact for s, d in zip(starts, doc_of(starts), strict=True)]
                near = (row.column(6)[0].as_py() or []) + [
                    {"doc": int(d), "phrase": own.names[p]} for p, starts in close for d in np.unique(doc_of(starts))]
                if names:
                    yield _by_document(keys, first, hits, near, names)
                else:
                    yield pa.RecordBatch.from_arrays([*row.columns[:5], pa.array([hits], row.schema.types[5]),
                                                      pa.array([near], row.schema.types[6])], row.schema.names)

    return look


def _by_document(keys: pa.Array, first: np.ndarray, hits: list[dict], near: list[dict], names: list[str]) -> pa.RecordBatch:
    matches: list[list] = [[] for _ in keys]
    close: list[set] = [set() for _ in keys]
    edges = np.zeros(first[-1] + 1, np.int64)
    for hit in hits:
        start = first[hit["doc"]] + hit["start"]
        edges[start] += 1
        edges[start + hit["n_words"]] -= 1
        matches[hit.pop("doc")].append(hit)
    for hit in near:
        close[hit["doc"]].add(hit["phrase"])
    inside = np.concatenate(([0], np.cumsum(np.cumsum(edges)[:-1] > 0)))
    kind = pa.list_(pa.struct([("phrase", pa.string()), ("start", pa.int32()), ("n_words", pa.int32())]))
    columns = [keys, pa.array(np.diff(first), pa.int64()), pa.array(np.diff(inside[first]), pa.int64()), pa.array(matches, kind),
               pa.array([sorted(x) for x in close], pa.list_(pa.string()))]
    return pa.RecordBatch.from_arrays(columns[:len(names)], names)
