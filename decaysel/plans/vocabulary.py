"""The growth of a corpus' vocabulary, followed from small stored summaries.

Each delivery month leaves one HyperLogLog sketch of its tokens per language.
A new month reads its own lines only; the vocabulary up to any month is the
union of the sketches until then.  A corrected line adds the tokens of its new
text and takes none away, since a sketch cannot forget: the estimates are of
all words ever delivered.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from decaysel.functions.text import tokens
from decaysel.plans import storage
from decaysel.sources.lines import with_stem_and_tag

# A sketch has 2^14 registers: a relative standard error below 1%.
SKETCH_BITS = 14
_SCHEMA = "lang string, sketch binary, month string"


def utc_month(instant: str | Column) -> Column:
    """The calendar month of a timestamp in UTC as ``YYYY-MM``, whatever the session's time zone."""
    days = F.floor(F.unix_seconds(F.col(instant) if isinstance(instant, str) else instant) / 86400)
    return F.date_add(F.lit("1970-01-01").cast("date"), days.cast("int")).cast("string").substr(1, 7)


def token_sketches(lines: DataFrame) -> DataFrame:
    """``(lang, sketch)``: one sketch of the tokens of each language's lines, empty where they have none."""
    tagged = with_stem_and_tag(lines.select("file_path", "text"))
    words = tagged.select(F.col("tag").alias("lang"), F.explode_outer(tokens("text")).alias("token"))
    return words.groupBy("lang").agg(F.hll_sketch_agg("token", SKETCH_BITS).alias("sketch"))


def add_month(spark: SparkSession, path: str, lines: DataFrame, month: str) -> None:
    """Stores the sketches of one month's deliveries under ``path``.

    The month becomes visible as a whole.  Late deliveries of a month are added
    beside its earlier ones, and adding the same lines again changes nothing.
    """
    folder = f"{path.rstrip('/')}/months"
    version = len([n for n in storage.list_names(spark, folder) if n.startswith(f"{month}-")])
    staging = storage.fresh_dir(spark, "month-sketches")
    token_sketches(lines).select("lang", "sketch", F.lit(month).alias("month")).coalesce(1).write.parquet(staging)
    if not storage.rename(spark, staging, f"{folder}/{month}-{version:05d}"):
        raise FileExistsError(f"{month} is being added by another run")


def vocabulary_growth(spark: SparkSession, path: str) -> DataFrame:
    """``(lang, month, distinct_tokens)``: estimated distinct tokens up to and including each stored month.

    Reads the sketches alone.  A language has a row for every month in which a
    line of it arrived, 0 while none has had a token.
    """
    folder = f"{path.rstrip('/')}/months"
    names = storage.list_names(spark, folder)
    if not names:
        return spark.createDataFrame([], "lang string, month string, distinct_tokens double")
    stored = spark.read.schema(_SCHEMA).parquet(*[f"{folder}/{name}" for name in names])
    monthly = stored.groupBy("lang", "month").agg(F.hll_union_agg("sketch").alias("sketch"))
    so_far = Window.partitionBy("lang").orderBy("month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    united = monthly.select("lang", "month", F.hll_union_agg("sketch").over(so_far).alias("sketch"))
    return united.select("lang", "month", F.hll_sketch_estimate("sketch").cast("double").alias("distinct_tokens"))
