"""A selection that is kept current while deliveries arrive, without selecting anew.

A changed line can change which features its pair matches, and with them the
pair's length per feature.  That moves pairs only in the rankings of those
features, and only the pairs whose positions these rankings hold get a new
score.  Each update follows this chain: lines, matches, rankings, scores,
selection.  It stores what it found in a folder of its own::

    <state>/<run>/lines      deliveries of the batch, one row per line
    <state>/<run>/matches    matches of the pairs the batch touched      (touched: their ids)
    <state>/<run>/kept       new rankings of the features they changed   (ranked: those features)
    <state>/<run>/scores     scores of the pairs in these rankings       (scored: their ids)
    <state>/<run>/selection  the selection, and <run>/changes what changed in it
    <state>/progress/NNNNNN  the runs that count, written last

For each pair or feature the latest run that lists it holds.  An update cut
off before its progress file is written leaves folders that nobody reads, and
is simply repeated.
"""

from __future__ import annotations

import calendar
import json
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from decaysel.operators.corpus import pair_side_files, with_pair_size
from decaysel.operators.joins import bounded_broadcast, small_side
from decaysel.operators.matching import match_phrase_pairs
from decaysel.operators.ranking import top_n
from decaysel.operators.scoring import feature_positions, sentence_scores, with_norm_len
from decaysel.operators.selection import FEATURE_COLS, fetch_pairs, score_order
from decaysel.plans import storage
from decaysel.plans.reports import selection_changes

_FEATURE = "src_phrase string, trg_phrase string"
SCHEMAS = {
    "lines": "file_path string, line_no bigint, text string, ingested_at timestamp, run int",
    "touched": "id bigint, run int",
    "matches": f"{_FEATURE}, id bigint, size bigint, k bigint, norm_len double, freq bigint, src_tokens bigint, run int",
    "ranked": f"{_FEATURE}, run int",
    "kept": f"{_FEATURE}, id bigint, size bigint, k bigint, norm_len double, pos bigint, run int",
    "scored": "id bigint, run int",
    "scores": "id bigint, size bigint, k bigint, norm_len double, score double, run int",
    "selection": "rank bigint, id bigint, src string, trg string, score double, run int",
    "changes": "batch string, id bigint, change string, src string, trg string, run int",
}


class _State:
    """The tables of a state folder, as of one run."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path
        names = sorted(n for n in storage.list_names(spark, f"{path}/progress") if n.isdigit())
        self.runs = json.loads(spark.read.text(f"{path}/progress/{names[-1]}").first()[0])["runs"] if names else []
        self.number = len(self.runs)

    def start(self) -> None:
        self.number += 1
        self.runs.append(f"{self.number:06d}-{uuid.uuid4().hex}")

    def finish(self) -> None:
        storage.write_text_file(self.spark, f"{self.path}/progress/{self.number:06d}", json.dumps({"runs": self.runs}))

    def write(self, name: str, rows: DataFrame) -> DataFrame:
        """Stores this run's part of a table and reads it back."""
        columns = [c.split(" ")[0] for c in SCHEMAS[name].split(", ")]
        rows.withColumn("run", F.lit(self.number)).select(*columns).write.parquet(f"{self.path}/{self.runs[-1]}/{name}")
        return self.read(name, self.runs[-1:])

    def read(self, name: str, runs: list[str] | None = None) -> DataFrame:
        folders = [f"{self.path}/{run}/{name}" for run in (self.runs if runs is None else runs)]
        if not folders:
            return self.spark.createDataFrame([], SCHEMAS[name])
        return self.spark.read.schema(SCHEMAS[name]).parquet(*folders)

    def latest(self, name: str, listed: str, before: bool = False) -> DataFrame:
        """Rows of ``name`` from the latest run that lists their key, this run left out if ``before``."""
        runs = self.runs[:-1] if before else self.runs
        keys = [c.split(" ")[0] for c in SCHEMAS[listed].split(", ")][:-1]
        last = self.read(listed, runs).groupBy(*keys).agg(F.max("run").alias("run"))
        return self.read(name, runs).join(last, [*keys, "run"])


def update_selection(
    spark: SparkSession,
    state: str,
    batch: DataFrame,
    features: DataFrame,
    src_path: str,
    trg_path: str,
    n: int = 1000,
    base: float = 0.5,
    label: str = "",
) -> DataFrame:
    """Brings the selection under ``state`` up to date with a batch of deliveries.

    Returns what changed: ``id, change, src, trg`` as
    :func:`~decaysel.plans.reports.selection_changes` gives it; ``label``
    names the batch in the stored changes.  Afterwards the selection equals
    one made anew from all deliveries so far, in whichever batches they came.
    ``features``, ``n`` and ``base`` must stay the same for one state folder.
    """
    now = _State(spark, state)
    now.start()
    feature = list(FEATURE_COLS)
    fresh = batch.where(F.col("file_path").isin(src_path, trg_path) & F.col("line_no").isNotNull())
    fresh = now.write(
        "lines",
        fresh.groupBy("file_path", "line_no").agg(F.max_by("text", "ingested_at").alias("text"), F.max("ingested_at").alias("ingested_at")),
    )
    if fresh.isEmpty():
        return now.read("changes", []).select("id", "change", "src", "trg")

    touched = now.write("touched", fresh.select(F.col("line_no").alias("id")).distinct())
    ids = small_side(touched.select("id"))
    pairs = _pairs(now, ids, src_path, trg_path)
    new = now.write("matches", with_norm_len(match_phrase_pairs(with_pair_size(pairs), features)))

    # A match that only the old or only the new state has changes the ranking of its feature.
    old = now.latest("matches", "touched", before=True).join(ids, "id", "left_semi")
    same = [*feature, "id", "size", "k"]
    changed = old.select(*same).unionByName(new.select(*same)).groupBy(*same).count().where("count = 1")
    changed = small_side(now.write("ranked", changed.select(*feature).distinct()).select(*feature))
    again = now.latest("matches", "touched").join(changed, feature, "left_semi")
    kept = now.write("kept", feature_positions(again, feature, limit=n))

    before = now.latest("kept", "ranked", before=True).join(changed, feature, "left_semi")
    moved = now.write("scored", before.select("id").unionByName(kept.select("id")).distinct())
    held = now.latest("kept", "ranked").join(small_side(moved.select("id")), "id", "left_semi")
    now.write("scores", sentence_scores(held, base=base))

    best = storage.materialize(top_n(now.latest("scores", "scored").select("id", "score"), [], score_order(["id"]), n))
    texts = _pairs(now, bounded_broadcast(best.select("id"), n), src_path, trg_path)
    selection = now.write("selection", fetch_pairs(best, texts, max_rows=n))
    earlier = now.read("selection", now.runs[-2:-1])
    changes = now.write("changes", selection_changes(earlier, selection).withColumn("batch", F.lit(label)))
    now.finish()
    return changes.select("id", "change", "src", "trg")


def _pairs(now: _State, ids: DataFrame, src_path: str, trg_path: str) -> DataFrame:
    """Current pairs of the given ids, from the stored lines."""
    lines = now.read("lines").join(ids.withColumnRenamed("id", "line_no"), "line_no", "left_semi")
    return pair_side_files(lines, src_path, trg_path, check=False)


def read_selection(spark: SparkSession, state: str) -> DataFrame:
    """The current selection: ``rank, id, src, trg, score``."""
    now = _State(spark, state)
    return now.read("selection", now.runs[-1:]).drop("run")


def read_changes(spark: SparkSession, state: str) -> DataFrame:
    """Everything that changed so far: ``batch, id, change, src, trg``."""
    return _State(spark, state).read("changes").drop("run")


def monthly_updates(
    spark: SparkSession, state: str, lines: DataFrame, features: DataFrame, src_path: str, trg_path: str, n: int = 1000
) -> DataFrame:
    """Applies deliveries month by month (UTC), oldest first; returns ``month, id, change, src, trg``."""
    day = F.date_from_unix_date(F.floor(F.unix_seconds("ingested_at") / 86_400).cast("int"))
    dated = lines.withColumn("month", F.date_format(F.trunc(day, "month"), "yyyy-MM"))
    for month in sorted(row[0] for row in dated.select("month").distinct().collect()):
        year, number = map(int, month.split("-"))
        first, after = (calendar.timegm((y, m, 1, 0, 0, 0)) for y, m in ((year, number), (year + number // 12, number % 12 + 1)))
        arrived = F.col("ingested_at")
        batch = lines.where((arrived >= F.timestamp_seconds(F.lit(first))) & (arrived < F.timestamp_seconds(F.lit(after))))
        update_selection(spark, state, batch, features, src_path, trg_path, n, label=month)
    return read_changes(spark, state).withColumnRenamed("batch", "month")
