"""Token-set similarity scores as native column expressions.

Both scores work on sorted, distinct, lower-case word tokens and use Spark's
``levenshtein`` inside higher-order functions, so they stay on the JVM. They
are our own definitions; scores close to a threshold can differ from other
fuzzy-matching libraries.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Word tokens: runs of letters and digits.
_WORD = r"[\p{L}\p{N}]+"


def word_tokens(c: Column) -> Column:
    """Sorted distinct lower-case word tokens of a text."""
    return F.array_sort(F.array_distinct(F.regexp_extract_all(F.lower(c), F.lit(_WORD), 0)))


def _similarity(a: Column, b: Column) -> Column:
    """100 * (1 - edit distance / longer length); 100 for two empty strings."""
    longest = F.greatest(F.length(a), F.length(b))
    return F.when(longest == 0, F.lit(100.0)).otherwise(
        F.lit(100.0) * (F.lit(1.0) - F.levenshtein(a, b).cast("double") / longest.cast("double"))
    )


def partial_token_score(left: Column, right: Column) -> Column:
    """Similarity of two names, 0..100.

    An empty side scores 0 and a shared token 100. Otherwise the shorter
    joined token string is compared with every equally long substring of the
    longer one and the best ``100 * (1 - distance / shorter length)`` is taken.
    """
    ta, tb = word_tokens(left), word_tokens(right)
    sa, sb = F.array_join(ta, " "), F.array_join(tb, " ")
    a_short = F.length(sa) <= F.length(sb)
    short = F.when(a_short, sa).otherwise(sb)
    long_ = F.when(a_short, sb).otherwise(sa)
    n = F.length(short)
    offsets = F.sequence(F.lit(0), F.length(long_) - n)
    best = F.array_min(F.transform(offsets, lambda i: F.levenshtein(short, F.substring(long_, i + 1, n))))
    partial = F.lit(100.0) * (F.lit(1.0) - best.cast("double") / n.cast("double"))
    return (
        F.when((F.size(ta) == 0) | (F.size(tb) == 0), F.lit(0.0))
        .when(F.arrays_overlap(ta, tb), F.lit(100.0))
        .otherwise(partial)
    )


def token_set_score(left: Column, right: Column) -> Column:
    """Token-set similarity of two texts, 0..100.

    An empty side scores 0; one token set containing the other scores 100.
    Otherwise the shared tokens (t0) and the shared tokens followed by each
    side's remaining tokens (t1, t2) are compared pairwise and the best
    similarity over the longer length is taken.
    """
    ta, tb = word_tokens(left), word_tokens(right)
    shared = F.array_intersect(ta, tb)
    t0 = F.array_join(shared, " ")
    t1 = F.array_join(F.concat(shared, F.array_except(ta, tb)), " ")
    t2 = F.array_join(F.concat(shared, F.array_except(tb, ta)), " ")
    best = F.greatest(_similarity(t0, t1), _similarity(t0, t2), _similarity(t1, t2))
    contained = (F.size(F.array_except(ta, tb)) == 0) | (F.size(F.array_except(tb, ta)) == 0)
    return (
        F.when((F.size(ta) == 0) | (F.size(tb) == 0), F.lit(0.0))
        .when(contained, F.lit(100.0))
        .otherwise(best)
    )


def blank_non_word(c: Column) -> Column:
    """Lower-cased text with every non-word character replaced by a space."""
    return F.regexp_replace(F.lower(c), r"(?U)\W", " ")
