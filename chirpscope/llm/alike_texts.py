"""Classes of alike texts, from buckets that two alike texts share.

Texts of a bucket are first compared with its two most central texts, which joins most
of a large group with few comparisons.  A text is the more central the more texts it
shares buckets with: copies with edits of their own differ more from each other than from
the text they come from, and that one is central to all their buckets.  Texts that share a
bucket but not yet a class are then all compared with each other, block by block, so in the
end every two alike texts that share a bucket are in one class, and no other texts are compared.
That is done twice: outlines, of about a byte for every three features, rule out most pairs,
and only texts that an outline leaves a possible partner travel to be compared themselves.

Equal texts are one from the start, and a text travels once to where texts of its id are
kept and only if it shares a bucket.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chirpscope.llm.textwords import mix, runs
from chirpscope.operators.graph import connected_components
from chirpscope.session import ensure_rdd_checkpoint_dir

# Texts and bytes of a block; two blocks are compared at a time.
BLOCK_TEXTS, BLOCK_BYTES = 500, 2 << 20
# Names of texts that a task remembers, to pass over their copies.
REMEMBERED = 100_000


@dataclass(frozen=True)
class Likeness:
    """When two texts are alike."""

    #: The distinct 64-bit features of a run of texts, and where each text's begin (one entry more than texts).
    features: Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]
    #: Common features that texts with so many features together need.
    enough: Callable[[np.ndarray], np.ndarray]
    #: Whether two texts with enough common features are alike.
    confirm: Callable[[np.ndarray, np.ndarray], bool]

    def alike(self, a: np.ndarray, b: np.ndarray) -> bool:
        return len(np.intersect1d(a, b, True)) >= self.enough(np.array(len(a) + len(b))) and self.confirm(a, b)


def without_copies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The batches without rows whose first column came before in the same task.

    A text copied to a third of all rows then counts once a task.  When too many names
    are remembered they are forgotten, which only lets some copies through.
    """
    seen: set[bytes] = set()
    for batch in batches:
        new = []
        for name in batch.column(0).to_pylist():
            new.append(name not in seen)
            seen.add(name)
        yield batch.filter(pa.array(new, pa.bool_()))
        if len(seen) > REMEMBERED:
            seen.clear()


def common_features(features: np.ndarray, sizes: np.ndarray, rows: np.ndarray, columns_at_once: int = 4096) -> np.ndarray:
    """How many features each text of ``rows`` has in common with every text."""
    _, column, count = np.unique(features, return_inverse=True, return_counts=True)
    repeated = count > 1
    here = repeated[column]
    of, column = np.repeat(np.arange(len(sizes)), sizes)[here], (np.cumsum(repeated) - 1)[column[here]]
    order = np.argsort(column, kind="stable")
    of, column = of[order], column[order]
    common = np.zeros((len(rows), len(sizes)), np.float32)
    for begin in range(0, int(repeated.sum()), columns_at_once):
        a, b = np.searchsorted(column, (begin, begin + columns_at_once))
        held = np.zeros((len(sizes), min(columns_at_once, int(repeated.sum()) - begin)), np.float32)
        held[of[a:b], column[a:b] - begin] = 1
        common += held[rows] @ held.T
    return common


def outlines(features: np.ndarray, begins: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A short outline of each set of features, and where each one's begins (one entry more than sets).

    Features are dealt to cells by hash, and a cell holds a sum of hashes modulo 256.  Cells that differ hold at
    least one feature that the other set lacks.  The cells are a power of two, so a longer outline folds to a shorter one.
    """
    size = np.diff(begins)
    cells = 1 << np.ceil(np.log2(np.maximum(size / 4, 64))).astype(np.int64)
    ends = np.concatenate(([0], np.cumsum(cells)))
    of, mixed = np.repeat(np.arange(len(size)), size), mix(features)
    at = ends[of] + (mixed & (cells[of] - 1).astype(np.uint64)).astype(np.int64)
    sums = np.bincount(at, ((mixed >> np.uint64(40)) & np.uint64(255)).astype(float), int(ends[-1]))
    return (sums.astype(np.int64) & 255).astype(np.uint8), ends


def _outline_rows(likeness: Likeness):
    def outline(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b in runs(batch.column(1)):
                features, begins = likeness.features(batch.column(1)[a:b])
                cells, ends = outlines(features, begins)
                drawn = [cells[i:j].tobytes() for i, j in zip(ends[:-1], ends[1:], strict=True)]
                yield pa.RecordBatch.from_arrays([batch.column(0)[a:b], pa.array(np.diff(begins)), pa.array(drawn, pa.binary())], ["id", "n_features", "outline"])

    return outline


def _by_bucket(table: pa.Table) -> list[tuple[int, np.ndarray]]:
    """Each bucket and the rows that it holds."""
    buckets = table.column("buckets").combine_chunks()
    holder, held = np.repeat(np.arange(len(buckets)), buckets.value_lengths().to_numpy()), buckets.flatten().to_numpy()
    order = np.argsort(held, kind="stable")
    begins = np.flatnonzero(np.diff(held[order], prepend=held[order[:1]] - 1))
    return list(zip(held[order[begins]].tolist(), np.split(holder[order], begins[1:]), strict=True))


def _possible(likeness: Likeness):
    """The texts of each bucket that may be alike to one of another class, by their outlines."""
    def possible(table: pa.Table) -> pa.Table:
        own = table.column("class").combine_chunks().dictionary_encode().indices.to_numpy()
        sizes, drawn = table.column("n_features").to_numpy(), table.column("outline").to_pylist()
        found = []
        for bucket, members in _by_bucket(table):
            rows = np.flatnonzero(own[members] != np.bincount(own[members]).argmax())
            if not len(rows):
                continue
            cells = min(len(drawn[m]) for m in members)
            folded = np.stack([np.frombuffer(drawn[m], np.uint8).reshape(-1, cells).sum(0, dtype=np.uint8) for m in members])
            together = sizes[members[rows], None] + sizes[members]
            differing = np.stack([(folded != folded[row]).sum(1) for row in rows])
            near = (differing <= together - 2 * likeness.enough(together)) & (own[members[rows], None] != own[members])
            some = np.zeros(len(members), bool)
            some[rows] = near.any(1)
            some |= near.any(0)
            found += [(bucket, m) for m in members[some]]
        ends = np.array(found, np.int64).reshape(-1, 2)
        return pa.table([pa.array(ends[:, 0]), table.column("id").combine_chunks().take(pa.array(ends[:, 1]))], ["bucket", "id"])

    return possible


def _verify(likeness: Likeness):
    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b in runs(batch.column(2)):
                sides = [likeness.features(batch.column(c)[a:b]) for c in (2, 3)]
                alike = pa.array([likeness.alike(x[i:j], y[k:m]) for (x, p), (y, q) in [sides]
                                  for i, j, k, m in zip(p[:-1], p[1:], q[:-1], q[1:], strict=True)], pa.bool_())
                yield pa.RecordBatch.from_arrays([batch.column(c)[a:b].filter(alike) for c in (0, 1)], ["src", "dst"])

    return verify


def _shared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of rows sorted by bucket and id, one for each of these whose bucket holds another id.

    A bucket can begin in one partition and end in another, so the first and the last row of a batch are kept unseen.
    """
    for batch in batches:
        bucket, own = (batch.column(c).to_numpy() for c in (0, 1))
        new = np.ones(len(own), bool)
        new[1:] = (bucket[1:] != bucket[:-1]) | (own[1:] != own[:-1])
        bucket, own = bucket[new], own[new]
        beside = np.ones(len(own) + 1, bool)
        beside[1:-1] = bucket[1:] == bucket[:-1]
        kept = beside[1:] | beside[:-1]
        yield pa.RecordBatch.from_arrays([pa.array(bucket[kept]), pa.array(own[kept])], ["bucket", "id"])


def _with_central(shared: DataFrame) -> DataFrame:
    """``id`` and ``head``: each text of a bucket beside the two most central ones there.

    The order of centrality is the same in all buckets, so a text meets few different heads.
    """
    weights = shared.groupBy("id").agg(F.sum("n").alias("weight"))
    rest = shared.select("bucket", "id").join(weights, "id").select("bucket", F.struct("weight", "id").alias("one"))
    found = []
    for _ in range(2):
        heads = rest.groupBy("bucket").agg(F.max("one").alias("head"))
        beside = rest.join(heads, "bucket").where("one != head")
        found.append(beside.select("one.id", F.col("head.id").alias("head")))
        rest = beside.select("bucket", "one")
    return found[0].union(found[1])


def _join_classes(likeness: Likeness):
    """Compare the texts of each bucket that are in different classes, and give the classes to join."""
    def join(table: pa.Table) -> pa.Table:
        texts, classes = table.column("text").combine_chunks(), table.column("class").combine_chunks().dictionary_encode()
        own = classes.indices.to_numpy()
        parts = [likeness.features(texts[a:b]) for a, b in runs(texts)]
        features, sizes = np.concatenate([s for s, _ in parts]), np.concatenate([np.diff(b) for _, b in parts])
        first = np.concatenate(([0], np.cumsum(sizes)))
        of = lambda row: features[first[row]:first[row + 1]]
        now, joined = np.arange(len(classes.dictionary)), []
        for _, members in _by_bucket(table):
            held = now[own[members]]                                  # classes as joined so far
            rows = np.flatnonzero(held != np.bincount(held).argmax())  # the largest class needs no look at itself
            if not len(rows):
                continue
            enough = likeness.enough(sizes[members[rows], None] + sizes[members])
            alike = (common_features(np.concatenate([of(m) for m in members]), sizes[members], rows) >= enough) & (held[rows, None] != held)
            for row, other in zip(*np.nonzero(alike), strict=True):
                x, y = members[rows[row]], members[other]
                a, b = now[own[x]], now[own[y]]
                if a != b and likeness.confirm(of(x), of(y)):
                    now[now == a] = b
                    joined.append((own[x], own[y]))
        ends = np.array(joined, np.int64).reshape(-1, 2)
        return pa.table([classes.dictionary.take(pa.array(ends[:, k])) for k in (0, 1)], ["src", "dst"])

    return join


def _dealt(members: DataFrame) -> DataFrame:
    """``lot``, ``met``, ``id`` and ``buckets``: rows of one ``lot`` and ``met`` are compared in one task.

    ``members`` has ``bucket``, ``id``, ``class`` and ``size``, the bytes that travel for the id.  Buckets of one class
    are left out, and of buckets with the same ids one is enough.  The ids of a large bucket are dealt to blocks by their
    hash, and every two blocks meet; small buckets travel together, but only ids of one bucket are compared.
    """
    mixed = (members.groupBy("bucket").agg(F.count(F.lit(1)).alias("n"), F.sum("size").alias("bytes"), F.bit_xor(F.xxhash64("id")).alias("mark"),
                                           F.min("class").alias("low"), F.max("class").alias("high")).where("low != high")
             .groupBy("n", "bytes", "mark", "low", "high").agg(F.min("bucket").alias("bucket"))
             .select("bucket", "n", "bytes", F.ceil(F.greatest(F.col("n") / BLOCK_TEXTS, F.col("bytes") / BLOCK_BYTES)).alias("blocks")).checkpoint())
    small = mixed.where("blocks <= 1").agg(F.sum("n").alias("n"), F.sum("bytes").alias("bytes")).first()
    lots = int(max((small["n"] or 0) / BLOCK_TEXTS, (small["bytes"] or 0) / BLOCK_BYTES)) + 1
    met = F.expr("""CASE WHEN blocks <= 1 THEN array(struct(0L AS a, 0L AS b)) ELSE
                    transform(filter(sequence(0L, blocks - 1), k -> k != own), k -> struct(least(k, own) AS a, greatest(k, own) AS b)) END""")
    return (members.join(mixed, "bucket").withColumn("own", F.pmod(F.xxhash64("id"), F.greatest("blocks", F.lit(1))))
            .select("id", "bucket", F.when(F.col("blocks") <= 1, F.pmod(F.xxhash64("bucket"), F.lit(lots))).otherwise(F.col("bucket")).alias("lot"),
                    F.explode(met).alias("met"))
            .groupBy("id", "lot", "met").agg(F.collect_list("bucket").alias("buckets")))


def _between_classes(shared: DataFrame, texts: DataFrame, likeness: Likeness) -> DataFrame:
    """``src`` and ``dst``: classes to join, from all pairs of texts that share a bucket but no class.

    ``shared`` has ``bucket`` and ``id``, ``texts`` has ``id``, ``class`` and ``text``.
    """
    drawn = texts.select("id", "text").mapInArrow(_outline_rows(likeness), "id long, n_features long, outline binary")
    drawn = drawn.join(texts.select("id", "class").distinct(), "id").checkpoint()
    members = shared.join(drawn.select("id", "class", F.octet_length("outline").alias("size")), "id").select("bucket", "id", "size", "class").checkpoint()
    near = (_dealt(members).join(drawn, "id").select("lot", "met", "buckets", "class", "id", "n_features", "outline").groupBy("lot", "met")
            .applyInArrow(_possible(likeness), "bucket long, id long").distinct())
    members = near.join(texts.select("id", "class", F.octet_length("text").alias("size")), "id").select("bucket", "id", "size", "class").checkpoint()
    return (_dealt(members).join(texts, "id").select("lot", "met", "buckets", "class", "text").groupBy("lot", "met")
            .applyInArrow(_join_classes(likeness), "src binary, dst binary").distinct().checkpoint())


def _components(links: DataFrame) -> DataFrame:
    return connected_components(links.select(F.col("src").alias("v")).union(links.select("dst")).distinct(), links)


def join_alike(texts: DataFrame, members: DataFrame, likeness: Likeness) -> DataFrame:
    """``node`` and ``class`` of the texts that are alike to another one, directly or through others.

    ``texts`` has ``node``, 16 bytes that name a text, and ``text``, as often as it occurs.  ``members`` has
    each ``node`` with its ``buckets``, once or more, and is computed twice, which is cheaper than storing it.  Buckets hold 64-bit ids of nodes; two nodes of one id stay apart.
    """
    ensure_rdd_checkpoint_dir(texts.sparkSession)
    # Most buckets hold one text.  Sorting by range finds the others in one exchange, and splits a bucket however large.
    spread = members.select(F.explode("buckets").alias("bucket"), F.xxhash64("node").alias("id"))
    sorted_rows = spread.repartitionByRange("bucket", "id").sortWithinPartitions("bucket", "id")
    shared = sorted_rows.mapInArrow(_shared, "bucket long, id long").checkpoint()
    shared = shared.join(shared.groupBy("bucket").agg(F.count(F.lit(1)).alias("n")).where("n > 1"), "bucket")
    pairs = _with_central(shared).distinct().checkpoint()
    wanted = texts.select("node", F.xxhash64("node").alias("id")).distinct().join(shared.select("id").distinct(), "id").select("node")
    kept = (texts.groupBy("node").agg(F.first("text").alias("text")).join(wanted, "node", "left_semi")
            .select(F.xxhash64("node").alias("id"), "node", "text").checkpoint())
    heads = kept.select(F.col("id").alias("head"), F.col("node").alias("head_node"), F.col("text").alias("head_text"))
    compared = pairs.join(kept, "id").join(heads, "head").select("node", "head_node", "text", "head_text")
    links = compared.mapInArrow(_verify(likeness), "src binary, dst binary").distinct().checkpoint()
    linked = _components(links).select(F.col("v").alias("node"), "c")
    classed = kept.join(linked, "node", "left").withColumn("class", F.coalesce("c", "node"))
    joined = _components(_between_classes(shared.select("bucket", "id"), classed.select("id", "class", "text"), likeness))
    return (classed.select("node", "class").join(joined.select(F.col("v").alias("class"), "c"), "class", "left")
            .select("node", F.coalesce("c", "class").alias("class")))
