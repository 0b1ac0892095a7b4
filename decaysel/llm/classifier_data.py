"""Bounded training samples, drawn by a hash so that every run draws the same rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from decaysel.operators.ranking import capped_positions


def sample_per_label(labelled: DataFrame, label: str, rows: int) -> DataFrame:
    """Up to about ``rows`` rows of (doc_id, ``label``), as many of each label where there are enough.

    Every label has one row at least, however many there are.  Rows without
    an id or a label are left out and repeated ids count once.
    """
    labelled = labelled.select("doc_id", label).dropna().dropDuplicates(["doc_id"])
    kinds = labelled.agg(F.count_distinct(label)).first()[0]
    order = [F.xxhash64("doc_id"), F.col("doc_id")]
    return capped_positions(labelled, [label], order, max(1, rows // max(1, kinds))).select("doc_id", label)
