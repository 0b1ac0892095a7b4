"""Benchmark decontamination with a distributed positional inverted index.

The index holds one posting (term, document, position) for each occurrence of
the terms that tell the benchmark's phrases apart: for each phrase its rarest
terms in the corpus.  Shifting each posting back by the term's place in the
phrase puts the postings of one occurrence on the same start, so phrases are
found by grouping postings, from the rarest terms on.  Only documents where
all of them agree are compared word by word.

Everything here is built-in DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from decaysel.plans.storage import materialize

# A word is a run of a-z, 0-9 and characters beyond ASCII, A-Z read as a-z.
SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
# Terms that have to agree before a document is compared in full.
RAREST = 3
# Tables up to this many rows are broadcast, larger ones joined by a shuffle.
BROADCAST_ROWS = 500_000


def words(text: str | Column) -> Column:
    """Array of the words of a text; none for null."""
    text = F.col(text) if isinstance(text, str) else text
    ascii_only = F.octet_length(text) == F.char_length(text)
    lowered = F.when(ascii_only, F.lower(text)).otherwise(F.translate(text, UPPER, LOWER))
    return F.coalesce(F.array_remove(F.split(lowered, SEPARATORS), ""), F.array().cast("array<string>"))


def _small(df: DataFrame) -> DataFrame:
    return F.broadcast(df) if df.count() <= BROADCAST_ROWS else df


def _items(benchmark: DataFrame, id_col: str, text_col: str, window: int) -> DataFrame:
    """(item, item_id, item_words, width): distinct items with at least one word."""
    items = benchmark.select(F.col(id_col).cast("string").alias("item_id"), words(text_col).alias("item_words"))
    items = items.where(F.size("item_words") > 0).distinct()
    return materialize(
        items.withColumn("item", F.xxhash64("item_id", "item_words")).withColumn("width", F.least(F.size("item_words"), F.lit(window)))
    )


def rarest_terms(docs: DataFrame, items: DataFrame, near: bool = False) -> DataFrame:
    """(term, item, place, needed): for each phrase of each item its rarest terms in ``docs``.

    Phrases with a term that no document has are left out, as they occur
    nowhere; with ``near`` only such terms are, and phrases of which too few
    terms are left.  ``needed`` is how
    many of these terms an occurrence of any phrase of the item holds at least.
    """
    terms = materialize(items.select("item", "width", "item_words", F.posexplode("item_words").alias("place", "term")))
    vocabulary = _small(terms.select("term").distinct())
    counts = docs.select(F.explode(words("text")).alias("term")).join(vocabulary, "term").groupBy("term").count()
    known = terms.join(counts, "term", "left").select("item", "width", "place", "term", F.coalesce("count", F.lit(0)).alias("n"),
        F.explode(F.sequence(F.greatest(F.lit(0), F.col("place") - F.col("width") + 1), F.least("place", F.size("item_words") - F.col("width")))).alias("start"))
    phrase = Window.partitionBy("item", "start")
    found = F.min("n").over(phrase) > 0
    if near:
        known, found = known.where("n > 0"), F.count("*").over(phrase) >= F.least("width", F.lit(RAREST))
    return materialize(
        known.withColumn("rank", F.row_number().over(phrase.orderBy("n", "place")))
        .withColumn("found", found)
        .where(F.col("found") & (F.col("rank") <= RAREST))
        .select("term", "item", "place", F.least("width", F.lit(RAREST)).alias("needed"))
        .distinct()
    )


def positional_index(docs: DataFrame, terms: DataFrame) -> DataFrame:
    """(term, doc_id, position) of every occurrence of ``terms`` in ``docs``, stored."""
    postings = docs.select("doc_id", F.posexplode(words("text")).alias("position", "term"))
    return materialize(postings.join(_small(terms.select("term").distinct()), "term"))


def find_benchmark_phrases(
    docs: DataFrame, benchmark: DataFrame, window: int = 10,
    id_col: str = "doc_id", text_col: str = "text", item_id_col: str = "item_id", item_text_col: str = "text",
) -> DataFrame:
    """(doc_id, n_words, n_hit, items, contaminated) for every row of ``docs``.

    A phrase is any ``window`` consecutive words of a benchmark item, or the
    whole item if it has fewer.  ``n_hit`` counts the words of the document
    inside any occurrence of a phrase and ``items`` lists the items that have
    one, sorted as strings.  Null and empty texts have no words; items
    without words match nothing.  Repeated items count once; each row of a
    repeated document id is judged by its own text.  Other columns are
    ignored.
    """
    docs = docs.select(F.col(id_col).cast("bigint").alias("doc_id"), F.col(text_col).alias("text"))
    items = _items(benchmark, item_id_col, item_text_col, window)
    terms = rarest_terms(docs, items)
    starts = (
        positional_index(docs, terms)
        .join(_small(terms), "term")
        .groupBy("doc_id", "item", (F.col("position") - F.col("place")).alias("start"))
        .agg(F.count("*").alias("agree"), F.first("needed").alias("needed"))
        .where("agree >= needed")
    )
    found = materialize(
        starts.join(_small(items), "item")
        .groupBy("doc_id")
        .agg(F.collect_list(F.struct("item_id", "start", "width", "item_words")).alias("candidates"))
    )
    # A one-element array binds the words of a document, so that they are cut only once.
    checked = docs.join(_small(found), "doc_id", "left").select(
        "doc_id", F.transform(F.array(words("text")), lambda w: _occurrences(w, F.col("candidates")))[0].alias("found")
    )
    return checked.select(
        "doc_id",
        F.col("found.n_words").alias("n_words"),
        F.size(F.array_distinct(F.flatten("found.hits.places"))).cast("bigint").alias("n_hit"),
        F.array_sort(F.array_distinct("found.hits.item_id")).alias("items"),
    ).withColumn("contaminated", F.col("n_hit") > 0)


def without_benchmark(docs: DataFrame, benchmark: DataFrame, window: int = 10) -> DataFrame:
    """The rows of ``docs`` (doc_id, text and any other columns) that hold no phrase of the benchmark."""
    found = find_benchmark_phrases(docs, benchmark, window).where("contaminated").select("doc_id").distinct()
    return docs.join(_small(materialize(found)), "doc_id", "left_anti").select(*docs.columns)


def _occurrences(doc_words: Column, candidates: Column) -> Column:
    """struct(n_words, hits): for each candidate with an occurrence its item and the places of its words."""

    def matched(c: Column) -> Column:
        first = F.greatest(F.lit(0), -c.start)
        last = F.least(F.size(c.item_words), F.size(doc_words) - c.start) - c.width
        phrases = F.when(last >= first, F.sequence(first, last)).otherwise(F.array().cast("array<int>"))
        same = F.filter(
            phrases, lambda p: F.slice(doc_words, c.start + p + 1, c.width) == F.slice(c.item_words, p + 1, c.width)
        )
        places = F.flatten(F.transform(same, lambda p: F.sequence(c.start + p, c.start + p + c.width - 1)))
        return F.struct(c.item_id.alias("item_id"), places.alias("places"))

    candidates = F.coalesce(
        candidates, F.array().cast("array<struct<item_id:string,start:int,width:int,item_words:array<string>>>")
    )
    hits = F.filter(F.transform(candidates, matched), lambda h: F.size(h.places) > 0)
    return F.struct(F.size(doc_words).cast("bigint").alias("n_words"), hits.alias("hits"))


def proximity_matches(docs: DataFrame, benchmark: DataFrame, window: int = 10, slack: int = 5) -> DataFrame:
    """(doc_id, item_id): documents that hold an item's telling terms near their places in a phrase.

    All terms of :func:`rarest_terms` needed for a phrase must stand at most
    ``slack`` words from where an exact occurrence would have them.  Words of
    the item that no document has may be replaced.
    """
    docs = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
    items = _items(benchmark, "item_id", "text", window)
    terms = rarest_terms(docs, items, near=True)
    shifted = positional_index(docs, terms).join(_small(terms), "term").withColumn("start", F.col("position") - F.col("place"))
    # Two overlapping grids of cells put starts at most ``slack`` apart into one cell of either.
    cell = F.explode(F.array(F.floor(F.col("start") / (2 * slack)) * 2, F.floor((F.col("start") + slack) / (2 * slack)) * 2 + 1))
    near = shifted.select("doc_id", "item", "place", "needed", cell.alias("cell")).distinct()
    near = near.groupBy("doc_id", "item", "cell").agg(F.count("*").alias("n"), F.first("needed").alias("needed"))
    return near.where("n >= needed").join(_small(items), "item").select("doc_id", "item_id").distinct()
