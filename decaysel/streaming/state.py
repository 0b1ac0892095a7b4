"""State of micro-batch jobs, as changes appended batch by batch.

Each batch writes only what it adds, as a folder named for its id, so it
writes data in proportion to its rows.  Readers put the folders together with
the table's ``merge``; now and then all of them are also written as one.
Spark replays a batch after a failure with the same id and the same rows.  A
step reads only what *earlier* batches wrote, so the replay computes the same
changes and replaces those of the first attempt: nothing is lost and nothing
is applied twice.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from decaysel.plans import storage

# Batches after which a table is also written as one folder.
COMPACT_AFTER = 32


@dataclass(frozen=True)
class Table:
    """Columns of a state table, and how its appended rows become the table.

    ``merge`` gives the same result whether it gets appended rows or rows
    that it has already merged.
    """

    schema: str
    merge: Callable[[DataFrame], DataFrame]

    @property
    def columns(self) -> list[str]:
        return [c.split(" ")[0] for c in self.schema.split(", ")]


class AppendedTables:
    """State tables under ``root/<name>/b<batch id>``; a folder counts once ``_SUCCESS`` exists.

    ``b<batch id>-all`` holds everything up to that batch.
    """

    def __init__(self, spark: SparkSession, root: str, tables: dict[str, Table]):
        self.spark, self.root, self.tables = spark, root.rstrip("/"), tables

    def _parts(self, name: str, before: int | None) -> list[str]:
        base = f"{self.root}/{name}"
        found = sorted(
            n for n in storage.list_names(self.spark, base)
            if n[:1] == "b" and n[1:13].isdigit() and (before is None or int(n[1:13]) < before)
            and storage.exists(self.spark, f"{base}/{n}/_SUCCESS")
        )
        whole = [n for n in found if n.endswith("-all")]
        kept = [n for n in found if not n.endswith("-all") and (not whole or n[:13] > whole[-1][:13])]
        return [f"{base}/{n}" for n in [*whole[-1:], *kept]]

    def _read(self, name: str, folders: list[str]) -> DataFrame:
        schema = self.tables[name].schema
        return self.spark.read.schema(schema).parquet(*folders) if folders else self.spark.createDataFrame([], schema)

    def appended(self, name: str, before: int | None = None) -> DataFrame:
        """Rows as appended by all batches, or by those before ``before``; not merged yet."""
        return self._read(name, self._parts(name, before))

    def current(self, name: str, before: int | None = None) -> DataFrame:
        """The table after all batches, or after those before ``before``; empty if there were none."""
        return self.tables[name].merge(self.appended(name, before))

    def newest(self, name: str) -> DataFrame:
        """What the last batch alone wrote, for tables that each batch writes in full."""
        return self._read(name, self._parts(name, None)[-1:])

    def append(self, name: str, batch_id: int, rows: DataFrame) -> DataFrame:
        """Writes what a batch adds and returns it, read back."""
        folder = f"{self.root}/{name}/b{batch_id:012d}"
        rows.select(*self.tables[name].columns).write.mode("overwrite").parquet(folder)
        if len(self._parts(name, batch_id + 1)) > COMPACT_AFTER:
            whole = self.current(name, batch_id + 1).select(*self.tables[name].columns)
            whole.write.mode("overwrite").parquet(f"{folder}-all")
        return self._read(name, [folder])
