"""Column expressions for tokenised text.

Everything here builds a ``Column`` from built-in Spark functions, so it runs
inside the JVM and, apart from the higher-order functions used for n-grams,
inside whole-stage code generation.

Two different notions of "word" exist and both are needed:

* **tokens**: maximal runs of characters that are not white space as Java's
  ``Character.isWhitespace`` defines it.  Matching, n-grams and the token
  index use tokens, so a double space, a tab or a trailing CR never changes
  what matches.
* **fields**: the pieces of a text split at every single U+0020, with
  trailing empty pieces dropped.  Pair sizes and word counts use fields, so a
  double space adds an empty field ``''``.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# A token is a maximal run of non-white-space characters, white space being
# Java's: U+0009-U+000D, U+001C-U+001F, U+0020, U+1680, U+2000-U+2006,
# U+2008-U+200A, U+2028, U+2029, U+205F and U+3000.  U+00A0, U+2007, U+202F,
# U+200B and U+FEFF are not white space.
TOKEN_PATTERN = r"\P{javaWhitespace}+"
WHITESPACE_RUN_PATTERN = r"\p{javaWhitespace}+"

# Source phrases that carry no information and are dropped from feature sets.
DEFAULT_STOP_PHRASES = (".", ",")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def tokens(text: Column | str) -> Column:
    """Array of tokens of ``text``; NULL stays NULL, blank text gives ``[]``."""
    return F.regexp_extract_all(_col(text), F.lit(TOKEN_PATTERN), 0)


def collapse_whitespace(text: Column | str) -> Column:
    """``text`` with every run of white space made one space, then trimmed."""
    return F.array_join(tokens(text), " ")


def space_fields(text: Column | str) -> Column:
    """Fields of ``text`` split at single spaces, trailing empty fields dropped.

    ``'a  b'`` gives ``['a', '', 'b']``, ``''`` gives ``['']``, a text of only
    spaces gives ``[]`` and NULL gives NULL.  Only U+0020 separates.
    """
    t = _col(text)
    right = F.rtrim(t)
    return (
        F.when(t.isNull(), F.lit(None))
        .when((right == F.lit("")) & (t != F.lit("")), F.array().cast("array<string>"))
        .otherwise(F.split(right, " "))
    )


def field_count(text: Column | str) -> Column:
    """Number of :func:`space_fields`; NULL text counts 0."""
    t = _col(text)
    right = F.rtrim(t)
    return (
        F.when(t.isNull(), F.lit(0))
        .when((right == F.lit("")) & (t != F.lit("")), F.lit(0))
        .otherwise(F.size(F.split(right, " ")))
        .cast("bigint")
    )


def ngram_structs(toks: Column | str, orders: Iterable[int]) -> Column:
    """Array of ``struct(n, start, phrase)`` for every n-gram of ``toks``.

    ``orders`` lists the n-gram orders wanted.  N-grams are runs of ``n``
    consecutive tokens joined by one space; there is no padding and an order
    longer than the array yields nothing.
    """
    t = _col(toks)
    wanted = F.array(*[F.lit(int(n)) for n in sorted(set(orders))])
    usable = F.filter(wanted, lambda n: n <= F.size(t))
    per_order = F.transform(
        usable,
        lambda n: F.transform(
            F.sequence(F.lit(0), F.size(t) - n),
            lambda i: F.struct(
                n.cast("bigint").alias("n"),
                i.cast("bigint").alias("start"),
                F.array_join(F.slice(t, i + 1, n), " ").alias("phrase"),
            ),
        ),
    )
    return F.flatten(per_order)


def collapsed_ngrams(collapsed: Column | str, orders: Iterable[int]) -> Column:
    """Array of the n-grams of a text whose tokens are separated by single
    spaces (as :func:`collapse_whitespace` leaves them), for the given orders.

    Each order is one regular-expression scan: after the start or a space, a
    lookahead captures the next ``n`` tokens, so n-grams overlap.  Possessive
    quantifiers keep long tokens from causing backtracking.  This runs in
    the JVM without interpreted lambdas.
    """
    c = _col(collapsed)
    scans = []
    for n in sorted(set(orders)):
        body = " ".join(["[^ ]++"] * int(n))
        scans.append(F.regexp_extract_all(c, F.lit(f"(?:^| )(?=({body}))"), 1))
    return scans[0] if len(scans) == 1 else F.concat(*scans)


def orders_up_to(max_order: int) -> list[int]:
    if max_order < 1:
        raise ValueError(f"max_order must be at least 1, got {max_order}")
    return list(range(1, int(max_order) + 1))


def last_dot_split(path: Column | str) -> tuple[Column, Column]:
    """(stem, tag) of a path: the text before and after its last dot."""
    p = _col(path)
    stem = F.regexp_extract(p, r"^(.*)\.[^.]*$", 1)
    tag = F.regexp_extract(p, r"\.([^.]*)$", 1)
    has_dot = F.instr(p, ".") > 0
    return (
        F.when(has_dot, stem).otherwise(p),
        F.when(has_dot, tag).otherwise(F.lit("")),
    )
