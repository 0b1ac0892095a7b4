"""Phrase lookups in the stored token index of a prepared corpus, without reading all of it.

The index is a set of files sorted by token.  A directory beside it tells, for
each token, which files hold it, how often, and between which pair ids.  A
lookup starts with the rarest token of each phrase and reads only the files
that hold those tokens.  The other tokens of a phrase then follow from rarer
to more common, each only in the files that can hold the pairs still in
question.  So a phrase with one rare token never meets all the occurrences of
its common ones.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from decaysel.operators.joins import small_side
from decaysel.plans import storage
from decaysel.plans.prepare import read_prepared


def write_directory(spark: SparkSession, path: str) -> None:
    """Adds ``token_directory`` to the prepared corpus at ``path``:
    ``side, token, file, first_id, last_id, occurrences``, sorted by token."""
    target = f"{path.rstrip('/')}/token_directory"
    if storage.exists(spark, target):
        raise FileExistsError(target)
    index = read_prepared(spark, path, "token_index").select("side", "token", "id", F.col("_metadata.file_name").alias("file"))
    entries = index.groupBy("side", "token", "file").agg(
        F.min("id").alias("first_id"), F.max("id").alias("last_id"), F.count(F.lit(1)).alias("occurrences")
    )
    staging = f"{path.rstrip('/')}/.token_directory-{uuid.uuid4().hex}"
    entries.repartitionByRange("token", "side", "file").sortWithinPartitions("token", "side", "file").write.parquet(staging)
    if not storage.rename(spark, staging, target):
        raise FileExistsError(target)


def read_index_files(spark: SparkSession, path: str, names: list[str]) -> DataFrame:
    """The given files of the token index."""
    return spark.read.parquet(*[f"{path.rstrip('/')}/token_index/{name}" for name in names])


def find_phrases(spark: SparkSession, path: str, phrases: DataFrame, side: str = "src", phrase_col: str = "phrase") -> DataFrame:
    """``(phrase, id, freq)``: the pairs whose ``side`` holds each phrase, and at how many places.

    ``phrases`` are tokens joined by one space; repeated ones count once, and
    null or blank ones are found nowhere.  The prepared corpus at ``path``
    must have its directory (:func:`write_directory`).
    """
    directory = read_prepared(spark, path, "token_directory").where(F.col("side") == F.lit(side)).drop("side")
    tokens = phrases.select(F.col(phrase_col).alias("phrase")).distinct().select(
        "phrase", F.posexplode(F.split("phrase", " ")).alias("offset", "token")
    )
    held = storage.materialize(directory.join(small_side(tokens.select("token").distinct()), "token", "left_semi"))
    counts = held.groupBy("token").agg(F.sum("occurrences").alias("n"))
    whole = Window.partitionBy("phrase")
    # Tokens of a phrase from the rarest on; a phrase with an unknown token is not in the corpus.
    steps = storage.materialize(
        tokens.join(counts, "token", "left")
        .withColumn("place", F.row_number().over(whole.orderBy("n", "offset")))
        .withColumn("length", F.count(F.lit(1)).over(whole))
        .withColumn("known", F.count("n").over(whole))
        .where("known = length")
        .select("phrase", "token", "offset", "place", "length")
    )
    found = spark.createDataFrame([], "phrase string, id bigint, start bigint, length bigint")
    for place in range(1, (steps.agg(F.max("length")).first()[0] or 0) + 1):
        step = steps.where(F.col("place") == place)
        if place == 1:
            asked = step
            files = held.join(small_side(step.select("token").distinct()), "token", "left_semi")
        else:
            asked = found.where(F.col("length") >= place).join(small_side(step.drop("length")), "phrase")
            asked = storage.materialize(asked.withColumn("pos", F.col("start") + F.col("offset")))
            spans = asked.select(F.col("token").alias("of"), "id").distinct()
            inside = (F.col("token") == F.col("of")) & F.col("id").between(F.col("first_id"), F.col("last_id"))
            files = held.join(spans, inside, "left_semi")
        names = [row[0] for row in files.select("file").distinct().collect()]
        if not names:
            return _frequencies(found.where(F.col("length") < place))
        postings = read_index_files(spark, path, names).where(F.col("side") == F.lit(side)).select("token", "id", "pos")
        hits = postings.join(small_side(asked), "token") if place == 1 else asked.join(postings, ["token", "id", "pos"])
        hits = hits.select("phrase", "id", (F.col("pos") - F.col("offset")).alias("start"), "length")
        found = storage.materialize(hits.unionByName(found.where(F.col("length") < place)))
    return _frequencies(found)


def _frequencies(found: DataFrame) -> DataFrame:
    return found.groupBy("phrase", "id").agg(F.count(F.lit(1)).alias("freq"))


def find_pairs(spark: SparkSession, path: str, phrases: DataFrame) -> DataFrame:
    """``(phrase, id, freq, src, trg)``: :func:`find_phrases` with the stored texts."""
    found = storage.materialize(find_phrases(spark, path, phrases))
    pairs = read_prepared(spark, path).select("id", "src", "trg")
    texts = pairs.join(small_side(found.select("id").distinct()), "id", "left_semi")
    return found.join(texts, "id").select("phrase", "id", "freq", "src", "trg")
