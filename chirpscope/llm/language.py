"""Language identification by fusing evidence from the text and from where it was found.

The text speaks through the probability of its byte triples in each language.
The place speaks through the language that the markup declares, and through the
languages usually found at the host: shares counted for each host, smoothed
towards those of its address suffix, and these towards those of all documents.
Bayes' rule joins them.  One more hypothesis, "und", takes every triple to be
equally likely, and wins for texts that look like no known language.  If such a text
declares a language that has too little text for a profile, it is taken at its word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chirpscope.llm.textwords import LOWER, bound_batches, runs, text_bytes
from chirpscope.session import ensure_rdd_checkpoint_dir

UNKNOWN = "und"
BINS = 32_749
# A language needs this much labelled text for a profile, however large the corpus is.
LEAST_BYTES = 1000


def _triples(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Text number and bin of each three bytes in a row."""
    raw, offsets = text_bytes(texts)
    low = LOWER[raw].astype(np.int64)
    if len(low) < 3:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    of = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    inside = of[2:] == of[:-2]
    return of[2:][inside], (((low[:-2] << 16) | (low[1:-1] << 8) | low[2:]) % BINS)[inside]


def fit_profiles(docs: DataFrame, language: str = "lang", text: str = "text", smoothing: float = 0.5) -> tuple[list[str], np.ndarray]:
    """Languages, and the log-probability of every bin in each; the last one is ``UNKNOWN``.

    Counts cover all documents with a language.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            for a, b in runs(batch.column(1)):
                names, number = np.unique(np.asarray(batch.column(0)[a:b].to_pylist(), object), return_inverse=True)
                of, bins = _triples(batch.column(1)[a:b])
                counts = np.bincount(number[of] * BINS + bins, minlength=len(names) * BINS).reshape(-1, BINS)
                for name, row in zip(names, counts, strict=True):
                    totals[name] = totals.get(name, 0) + row
        for name, row in totals.items():
            used = np.flatnonzero(row)
            yield pa.RecordBatch.from_arrays([pa.array([name] * len(used), pa.string()), pa.array(used, pa.int32()),
                                              pa.array(row[used], pa.int64())], ["language", "bin", "n"])

    known = docs.where(F.col(language).isNotNull())
    sizes = known.groupBy(language).agg(F.sum(F.octet_length(text)).alias("size"))
    wanted = [r[0] for r in sizes.where(F.col("size") >= LEAST_BYTES).orderBy(language).collect()]
    counted = (known.where(F.col(language).isin(wanted)).select(language, text)
               .mapInArrow(count, "language string, bin int, n bigint").groupBy("language", "bin").agg(F.sum("n").alias("n")))
    table = np.full((len(wanted) + 1, BINS), smoothing)
    for name, place, n in counted.toPandas().itertuples(index=False):
        table[wanted.index(name), place] += n
    table[-1] = 1
    return [*wanted, UNKNOWN], np.log(table / table.sum(1, keepdims=True)).astype(np.float32)


def text_evidence(docs: DataFrame, profiles: np.ndarray, text: str = "text") -> DataFrame:
    """Replace the text by ``text_log``, its log-likelihood in each language.

    Every byte is in three triples, so their sum is divided by three.
    """
    kept = docs.select(*[c for c in docs.columns if c not in (text, "text_log")], text)
    shared = docs.sparkSession.sparkContext.broadcast(profiles)

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = shared.value
        for batch in batches:
            texts, found = batch.column(batch.num_columns - 1), [np.zeros((0, len(own)))]
            for a, b in runs(texts):
                of, bins = _triples(texts[a:b])
                found.append(np.stack([np.bincount(of, row[bins], b - a) for row in own], 1) / 3)
            flat = np.concatenate(found)
            logs = pa.ListArray.from_arrays(pa.array(np.arange(len(flat) + 1) * len(own), pa.int32()), pa.array(flat.ravel()))
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], logs], [*batch.schema.names[:-1], "text_log"])

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in kept.schema.fields[:-1])
    return kept.mapInArrow(weigh, f"{fields}, text_log array<double>")


def identify(docs: DataFrame, places: DataFrame, key: str = "doc_id", text: str = "text", language: str = "lang",
             site: str = "source", place_key: str | None = None, trust: float = 0.9, strength: float = 10.0, least: float = 0.5) -> DataFrame:
    """``key``, ``language``, ``probability`` and ``kept`` of each document.

    ``places`` has ``place_key`` (``key`` unless named), ``declared``, ``host`` and ``suffix``
    of documents found on the web; one place of each key counts.  For the others the language column
    stands for the declared one and ``site`` for the host.  A declaration is right
    with probability ``trust``, also one of a language without a profile.  ``strength`` is the number of documents that the
    wider level counts for in the smoothed shares.  ``kept`` asks for a known language
    with a probability of at least ``least``.  Without text only the place speaks.
    """
    ensure_rdd_checkpoint_dir(docs.sparkSession)
    bound_batches(docs.sparkSession)
    names, profiles = fit_profiles(docs, language, text)
    place_key = place_key or key
    rows = docs.select(F.col(key).alias("key"), F.col(place_key).alias("place_key"), F.col(language).alias("lang"), F.col(site).cast("string").alias("site"), F.col(text).alias("text"))
    found = places.where(F.col(place_key).isNotNull()).groupBy(F.col(place_key).alias("place_key")).agg(F.min(F.struct("declared", "host", "suffix")).alias("place"))
    seen = (text_evidence(rows, profiles).join(found, "place_key", "left")
            .select("key", "text_log", F.lower(F.coalesce("place.declared", "lang")).alias("declared"),
                    F.coalesce("place.host", "site", F.lit("")).alias("host"), F.coalesce("place.suffix", F.lit("")).alias("suffix"))
            .checkpoint())
    n = len(names)
    best = lambda scores: F.array_position(scores, F.array_max(scores)).cast("int")
    each = [F.count(F.when(best(F.col("text_log")) == i + 1, 1)).cast("double").alias(f"n{i}") for i in range(n)]
    hosts = seen.groupBy("suffix", "host").agg(*each)
    total = [F.sum(f"n{i}").alias(f"n{i}") for i in range(n)]
    suffixes = hosts.groupBy("suffix").agg(*total)
    overall = suffixes.agg(*total).first()
    everywhere = [((x or 0.0) + 1) / (sum(y or 0.0 for y in overall) + n) for x in overall]
    smooth = lambda counts, wider: F.array(*((counts[i] + strength * wider[i]) / (sum(counts) + strength) for i in range(n)))
    at = lambda: [F.col(f"n{i}") for i in range(n)]
    wide = suffixes.select("suffix", smooth(at(), [F.lit(x) for x in everywhere]).alias("wider"))
    priors = hosts.join(wide, "suffix").select("suffix", "host", smooth(at(), [F.col("wider")[i] for i in range(n)]).alias("prior"))
    said = F.coalesce(F.col("declared") != "", F.lit(False))
    declared = lambda i: F.when(~said, 0.0).otherwise(F.log(F.when(F.col("declared") == names[i], trust).otherwise((1 - trust) / n)))
    fused = lambda i: F.col("text_log")[i] + F.log(F.col("prior")[i])
    # the text of a declared language without a profile is as likely as that of an unknown one
    other = F.when(said & ~F.col("declared").isin(names), fused(n - 1) + F.log(F.lit(trust))).otherwise(float("-inf"))
    scores = F.array(*(fused(i) + declared(i) for i in range(n)), other)
    judged = seen.join(priors, ["suffix", "host"]).withColumn("scores", scores)
    top = F.array_max("scores")
    return judged.select(F.col("key").alias(key), F.element_at(F.array(*map(F.lit, names), F.col("declared")), best(F.col("scores"))).alias("language"),
                         (1 / F.aggregate("scores", F.lit(0.0), lambda a, x: a + F.exp(x - top))).alias("probability")
                         ).withColumn("kept", (F.col("language") != UNKNOWN) & (F.col("probability") >= least))


def places_of_pages(pages: DataFrame, key: str = "doc_id") -> DataFrame:
    """Where documents were found: a page's address ends in the number of the document taken from it."""
    host: Column = F.lower(F.regexp_extract("url", "^[A-Za-z]+://([^/:?#]+)", 1))
    declared = F.lower(F.regexp_extract("html", "(?i)<html[^>]*\\slang=[\"']?([a-z]{2,3})", 1))
    return pages.select(F.expr("try_cast(regexp_extract(url, '/([0-9]+)(?:[.][a-z]+)?(?:[?#].*)?$', 1) as bigint)").alias(key),
                        F.when(declared != "", declared).alias("declared"), F.when(host != "", host).alias("host"),
                        F.regexp_extract(host, "([^.]+)$", 1).alias("suffix"))
