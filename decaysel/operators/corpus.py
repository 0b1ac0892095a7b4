"""Parallel-corpus operators: pairing side files, sizes, direction, token index,
word counts and statistics.

A *corpus* DataFrame has at least ``id bigint, src string, trg string``; a
NULL side holds no tokens and adds nothing to the size, so a one-sided table
(documents, single lines) is a corpus with ``trg`` NULL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from decaysel.functions.text import field_count, space_fields, tokens
from decaysel.sources.lines import with_stem_and_tag


def split_path(file_path: str) -> tuple[str, str]:
    """(stem, tag) of a side-file path, split at its last dot."""
    if "." not in file_path:
        return file_path, ""
    stem, tag = file_path.rsplit(".", 1)
    return stem, tag


def require_files(lines: DataFrame, *file_paths: str) -> None:
    """Raises ``ValueError`` unless every file has at least one delivered row.

    One small job per file: the scan filters on ``file_path`` and stops at
    the first row found.
    """
    missing = [
        p for p in file_paths if not lines.where(F.col("file_path") == F.lit(p)).select("file_path").take(1)
    ]
    if missing:
        raise ValueError(f"no rows for side file(s): {', '.join(missing)}")


def pair_side_files(
    lines: DataFrame, src_path: str, trg_path: str, check: bool = True
) -> DataFrame:
    """Pairs two side files by line number: ``(id, src, trg, src_lang, trg_lang)``.

    ``lines`` are raw deliveries; each side's current text is its latest
    delivery, byte for byte.  Line numbers present in one file only give no
    row.  Both files come from one scan and one shuffle on ``line_no``: the
    latest text per side is a conditional ``max_by`` in the same aggregation.
    """
    if src_path == trg_path:
        raise ValueError("source and target file are the same")
    _, src_lang = split_path(src_path)
    _, trg_lang = split_path(trg_path)
    if src_lang == trg_lang:
        raise ValueError(f"source and target tags are equal: {src_lang!r}")
    if check:
        require_files(lines, src_path, trg_path)
    is_src = F.col("file_path") == F.lit(src_path)
    is_trg = F.col("file_path") == F.lit(trg_path)
    # The explicit non-null line number is also what a later join on ``id``
    # infers, so every use of these pairs in one plan shares one shuffle.
    both = lines.where(F.col("file_path").isin(src_path, trg_path) & F.col("line_no").isNotNull())
    paired = (
        both.groupBy(F.col("line_no").alias("id"))
        .agg(
            F.max_by(F.when(is_src, F.col("text")), F.when(is_src, F.col("ingested_at"))).alias("src"),
            F.max_by(F.when(is_trg, F.col("text")), F.when(is_trg, F.col("ingested_at"))).alias("trg"),
            F.max(is_src.cast("int")).alias("_has_src"),
            F.max(is_trg.cast("int")).alias("_has_trg"),
        )
        .where((F.col("_has_src") == 1) & (F.col("_has_trg") == 1))
    )
    return paired.select(
        "id", "src", "trg", F.lit(src_lang).alias("src_lang"), F.lit(trg_lang).alias("trg_lang")
    )


def with_pair_size(corpus: DataFrame) -> DataFrame:
    """Adds ``size``: space-separated fields of both sides, as stored."""
    return corpus.withColumn("size", field_count("src") + field_count("trg"))


def pair_sizes(corpus: DataFrame) -> DataFrame:
    """``(id, src_fields, trg_fields, size)`` for every pair."""
    return corpus.select(
        "id",
        field_count("src").alias("src_fields"),
        field_count("trg").alias("trg_fields"),
    ).withColumn("size", F.col("src_fields") + F.col("trg_fields"))


def orient(corpus: DataFrame, lang_from: str, lang_to: str) -> DataFrame:
    """Presents a stored corpus with ``lang_from`` as source and ``lang_to`` as target.

    ``corpus`` carries ``src_lang`` and ``trg_lang``; asking for a language it
    does not hold, or for equal tags, is an error.  Size does not depend on the
    direction.
    """
    if lang_from == lang_to:
        raise ValueError(f"source and target tags are equal: {lang_from!r}")
    langs = corpus.select("src_lang", "trg_lang").limit(1).collect()
    if not langs:
        raise ValueError("the corpus is empty")
    src_lang, trg_lang = langs[0]
    if (lang_from, lang_to) == (src_lang, trg_lang):
        return corpus
    if (lang_from, lang_to) == (trg_lang, src_lang):
        cols = [c for c in corpus.columns if c not in ("src", "trg", "src_lang", "trg_lang")]
        return corpus.select(
            *cols,
            F.col("trg").alias("src"),
            F.col("src").alias("trg"),
            F.col("trg_lang").alias("src_lang"),
            F.col("src_lang").alias("trg_lang"),
        )
    raise ValueError(
        f"corpus holds {src_lang!r} and {trg_lang!r}, not {lang_from!r} and {lang_to!r}"
    )


def token_index(corpus: DataFrame) -> DataFrame:
    """Positional index ``(side, id, pos, token)``: one row per token occurrence.

    NULL or blank sides give no rows.  Each side is a ``posexplode`` of its
    token array; the two sides are a union, so no shuffle is needed.
    """
    def side(name: str) -> DataFrame:
        return corpus.select(
            F.lit(name).alias("side"), "id", F.posexplode(tokens(name)).alias("pos", "token")
        ).select("side", "id", F.col("pos").cast("bigint").alias("pos"), "token")

    return side("src").unionByName(side("trg"))


def word_counts(current: DataFrame, file_paths: list[str]) -> DataFrame:
    """``(lang, word, count)`` over all current lines of the given files.

    Words are space-separated fields, so a double space counts an empty word;
    NULL lines add nothing.  Map-side partial counts, one shuffle.
    """
    files = current.where(F.col("file_path").isin(*file_paths))
    files = with_stem_and_tag(files)
    return (
        files.select(F.col("tag").alias("lang"), F.explode(space_fields("text")).alias("word"))
        .groupBy("lang", "word")
        .agg(F.count(F.lit(1)).alias("count"))
    )


def corpus_stats(lines: DataFrame, src_path: str, trg_path: str) -> DataFrame:
    """One row ``(src_lang, trg_lang, num_lines, trg_lines, num_pairs)``.

    Line counts are distinct line numbers per file, pairs the line numbers in
    both.  One aggregation on ``line_no``, then a one-row global aggregate.
    """
    _, src_lang = split_path(src_path)
    _, trg_lang = split_path(trg_path)
    per_line = (
        lines.where(F.col("file_path").isin(src_path, trg_path))
        .groupBy("line_no")
        .agg(
            F.max((F.col("file_path") == F.lit(src_path)).cast("int")).alias("s"),
            F.max((F.col("file_path") == F.lit(trg_path)).cast("int")).alias("t"),
        )
    )
    return per_line.agg(
        F.sum("s").cast("bigint").alias("num_lines"),
        F.sum("t").cast("bigint").alias("trg_lines"),
        F.sum(F.col("s") * F.col("t")).cast("bigint").alias("num_pairs"),
    ).select(
        F.lit(src_lang).alias("src_lang"),
        F.lit(trg_lang).alias("trg_lang"),
        F.coalesce("num_lines", F.lit(0)).cast("bigint").alias("num_lines"),
        F.coalesce("trg_lines", F.lit(0)).cast("bigint").alias("trg_lines"),
        F.coalesce("num_pairs", F.lit(0)).cast("bigint").alias("num_pairs"),
    )


def duplicate_pairs(corpus: DataFrame) -> DataFrame:
    """Distinct ``(src, trg)`` held by two or more ids, with the id range.

    Grouping treats NULL as equal to NULL.  A hot text (one repeated line)
    is a single group, but the aggregation is partial on the map side, so
    each task sends one row per text it holds.
    """
    return (
        corpus.groupBy("src", "trg")
        .agg(
            F.count(F.lit(1)).alias("copies"),
            F.min("id").alias("min_id"),
            F.max("id").alias("max_id"),
        )
        .where(F.col("copies") >= 2)
    )
