"""Text rules of the feed: hashtag splitting, cleaning and tokenising.

All rules are built-in Spark expressions (Java regular expressions), so
they run inside whole-stage code generation on the executors.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters at which post text is cut when looking for hashtags:
# space, full stop, comma, colon, newline and tab.
HASHTAG_SEPARATORS = r"[ .,:\n\t]"

# Cleaning patterns, applied in this order, each deleting every match.  Where a match begins with
# a certain letter, that is asked first: looking back at every character takes far longer.
# 1. contraction suffixes (ASCII apostrophe only, no word boundary)
CONTRACTION_PATTERN = r"'(?:s|m|re|ve)"
# 2. URLs; word borders are written out, since the meaning of \b depends on the Java version
URL_PATTERN = r"(?=[hf])(?<![\p{L}\p{M}\p{Nd}_])(https?|ftp|file)://[-a-zA-Z0-9+&@#/%?=~_|!:,.;]*[-a-zA-Z0-9+&@#/%=~_|]"
# 3. mentions, hashtags, the retweet marker and everything but letters, numbers and spaces
NOISE_PATTERN = r"@\w*|#\w*|(?=R)(?<![\p{L}\p{M}\p{Nd}_])RT(?![\p{L}\p{M}\p{Nd}_])|[^@#\p{L}\p{N} ]+"

# Tokens are separated by single spaces after trimming.
TOKEN_SEPARATOR = " "


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def hashtag_list(text) -> Column:
    """Hashtags of a text, in text order.

    Pieces between separators that start with ``#`` are kept and every
    ``#`` in them deleted: ``#a#b`` gives ``ab``, a bare ``#`` the empty
    string, and ``x#y`` or ``(#z)`` nothing.
    """
    pieces = F.split(_col(text), HASHTAG_SEPARATORS, -1)
    tagged = F.filter(pieces, lambda p: p.startswith("#"))
    return F.transform(tagged, lambda p: F.replace(p, F.lit("#"), F.lit("")))


def clean_text(text) -> Column:
    """Delete contractions, URLs, mentions, hashtags, ``RT`` and punctuation."""
    out = F.regexp_replace(_col(text), CONTRACTION_PATTERN, "")
    out = F.regexp_replace(out, URL_PATTERN, "")
    return F.regexp_replace(out, NOISE_PATTERN, "")


def tokens_of_clean(clean) -> Column:
    """Trim spaces and split at every single space; empty tokens are kept."""
    return F.split(F.trim(_col(clean)), TOKEN_SEPARATOR, -1)


def tokens(text) -> Column:
    """Word list used for scoring: ``tokens_of_clean(clean_text(text))``."""
    return tokens_of_clean(clean_text(text))


def newline_to_space(text) -> Column:
    """Replace every newline character with one space, nothing else."""
    return F.replace(_col(text), F.lit("\n"), F.lit(" "))
