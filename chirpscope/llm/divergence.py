"""Quality rules on whole texts, and the distance of a text's make-up from that of its language.

A text is described by two histograms: characters by class and common words by
count.  Reference histograms are the means over the corpus for each language.
A text is kept if its Jensen-Shannon distance to the nearest reference is small
in both.  A text of a language too rare for a reference is not judged this way.  Short texts have noisy histograms, so each comparison has a least
length under which it says nothing.  Everything is column expressions.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chirpscope.session import ensure_rdd_checkpoint_dir

# The most frequent function words of English, German, French and Spanish.
COMMON_WORDS = ["the", "of", "and", "to", "in", "a", "is", "that",
                "der", "die", "und", "den", "von", "zu", "das", "mit",
                "de", "la", "le", "et", "les", "des", "en", "un",
                "que", "el", "y", "los", "se", "del", "las", "por"]
SYMBOLS = "#*$%&|<>"
BLANKS = " \t\n\x0b\f\r"


@dataclass(frozen=True)
class Limits:
    """Greatest distances (0 to 1) of a kept text, and the lengths from which they count."""

    characters: float = 0.3
    common_words: float = 0.265
    least_characters: int = 200
    least_words: int = 100
    # A language needs this many texts for a reference, however large the corpus is.
    least_texts: int = 20


def _bound(value: str, name: str, body: str) -> str:
    """SQL that evaluates ``value`` once and uses it as ``name`` in ``body``."""
    return f"element_at(transform(array({value}), {name} -> {body}), 1)"


def _with_windows(docs: DataFrame) -> DataFrame:
    """Add ``_one``, the hash of each of ``_words``, and ``_five``, that of each window of five words.

    Hashes of one, two and four neighbours are put together array by array, which
    costs far less than cutting out every window.
    """
    shifted = lambda a, by, b: F.expr(f"zip_with({a}, slice({b}, {by + 1}, size({b})), (x, y) -> xxhash64(x, y))")
    return (docs.withColumn("_one", F.expr("transform(_words, w -> xxhash64(w))"))
            .withColumn("_two", shifted("_one", 1, "_one")).withColumn("_four", shifted("_two", 2, "_two"))
            .withColumn("_five", shifted("_four", 4, "_one"))
            .withColumn("_five", F.expr("slice(_five, 1, greatest(0, size(_one) - 4))")).drop("_two", "_four"))


def _repeated_words() -> Column:
    """How many words lie in a window of ``_five`` that is there more than once."""
    places = _bound("array_sort(transform(_five, (x, i) -> struct(x, i)))", "s",
                    "array_sort(transform(filter(s, (w, i) -> w.x = get(s, i - 1).x OR w.x = get(s, i + 1).x), w -> w.i))")
    covered = _bound(places, "p", "aggregate(transform(p, (x, i) -> cast(least(5, coalesce(get(p, i + 1) - x, 5)) "
                                  "as bigint)), 0L, (a, b) -> a + b)")
    return F.expr(f"CASE WHEN size(array_distinct(_five)) = size(_five) THEN 0L ELSE {covered} END")


def measure(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add word and line counts and both histograms of each whole text; null is the empty text.

    Adds ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines``,
    ``n_repeat_words``, ``char_counts`` and ``word_counts``; columns of these names are replaced.
    """
    whole = F.coalesce(F.col(text), F.lit(""))
    # Lower-case letters are most of a text; the other classes are counted in what is left without them.
    rest = _with_windows(docs.withColumns({"_text": whole, "_rest": F.regexp_replace(whole, "[a-z]+", ""),
                             "_words": F.array_remove(F.split(whole, "[\\x20\\x09-\\x0D]+"), "")}))
    length = F.length("_rest")
    held = lambda chars: length - F.length(F.translate("_rest", chars, ""))
    classes = {"_lower": F.length("_text") - length, "_blank": held(BLANKS), "n_symbols": held(SYMBOLS).cast("long"),
               "_upper": length - F.length(F.regexp_replace("_rest", "[A-Z]+", "")),
               "_digits": length - F.length(F.regexp_replace("_rest", "[0-9]+", "")),
               "_beyond": length - F.length(F.regexp_replace("_rest", "[^\\x00-\\x7F]+", "")),
               "_common": F.filter("_one", lambda w: w.isin([F.xxhash64(F.lit(x)) for x in COMMON_WORDS])),
               "_lines": F.filter(F.split("_text", "\n"), lambda line: line.rlike("[^\\x20\\x09-\\x0D]"))}
    counted = rest.withColumns(classes)
    marks = length - sum(F.col(c) for c in ("_blank", "n_symbols", "_upper", "_digits", "_beyond"))
    found = counted.withColumns({
        "n_words": F.size("_words").cast("long"),
        "word_chars": (F.length("_text") - F.col("_blank")).cast("long"),
        "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"),
        "n_repeat_words": _repeated_words(),
        "char_counts": F.array(*(c.cast("double") for c in (
            F.col("_lower"), F.col("_upper"), F.col("_digits"), F.col("_beyond"), F.col("_blank"), F.col("n_symbols"), marks))),
        "word_counts": F.array(*((F.size("_common") - F.size(F.array_remove("_common", F.xxhash64(F.lit(w))))).cast("double") for w in COMMON_WORDS),
                               (F.size("_words") - F.size("_common")).cast("double")),
    })
    return found.drop("_text", "_rest", "_words", "_one", "_five", *(c for c in classes if c[0] == "_"))


def _shares(counts: str) -> Column:
    return F.expr(_bound(f"aggregate({counts}, 0D, (a, x) -> a + x)", "t", f"transform({counts}, x -> x / greatest(t, 1D))"))


def distance(p: str, q: str) -> str:
    """SQL of the Jensen-Shannon distance of two arrays of shares (0 to 1)."""
    part = lambda x: f"CASE WHEN {x} > 0 THEN {x} * log2(2 * {x} / (x + y)) ELSE 0D END"
    return f"sqrt(greatest(0D, aggregate(zip_with({p}, {q}, (x, y) -> {part('x')} + {part('y')}), 0D, (a, d) -> a + d) / 2))"


def keep_typical(docs: DataFrame, fails_base: Column, language: str = "lang", text: str = "text",
                 limits: Limits = Limits()) -> DataFrame:
    """``measure``, the distances ``char_distance`` and ``word_distance``, and ``base_failed`` and ``kept``.

    ``fails_base`` is a condition on the columns of ``measure``; texts that meet it
    are not kept and add nothing to the references.  The language column only groups
    the references; a text is compared with all of them, also one without a language.
    A distance is 0 under the least lengths, without any reference, and for a text whose
    language has none.  The text column is dropped.
    """
    ensure_rdd_checkpoint_dir(docs.sparkSession)
    measured = (measure(docs, text).drop(text).withColumn("base_failed", fails_base)
                .withColumns({"char_shares": _shares("char_counts"), "word_shares": _shares("word_counts")}).checkpoint())
    means = [F.avg(F.col(c)[i]).alias(f"{c}{i}") for c, n in (("char_shares", 7), ("word_shares", len(COMMON_WORDS) + 1))
             for i in range(n)]
    references = (measured.where(~F.col("base_failed") & F.col(language).isNotNull()).groupBy(language)
                  .agg(F.count(F.lit(1)).alias("n"), *means).where(F.col("n") >= limits.least_texts)
                  .orderBy(language).collect())
    judged = F.col(language).isNull() | F.col(language).isin([r[0] for r in references])
    found = measured
    for name, first, n, length, least in (("char_distance", 2, 7, "word_chars", limits.least_characters),
                                          ("word_distance", 9, len(COMMON_WORDS) + 1, "n_words", limits.least_words)):
        column = "char_shares" if n == 7 else "word_shares"
        each = [F.expr(distance(column, "array(" + ",".join(f"{x!r}D" for x in r[first:first + n]) + ")")) for r in references]
        nearest = F.array_min(F.array(*each)) if each else F.lit(0.0)
        found = found.withColumn(name, F.when(judged & (F.col(length) >= least), nearest).otherwise(0.0))
    typical = (F.col("char_distance") <= limits.characters) & (F.col("word_distance") <= limits.common_words)
    return found.withColumn("kept", ~F.col("base_failed") & typical).drop("char_shares", "word_shares", "char_counts", "word_counts")
