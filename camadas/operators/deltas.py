"""Tables that take a small batch without being written anew.

A delta table appends every batch to the files of earlier ones and picks the
newest row of each key when it is read. A log says which delivery of a batch
counts, so that

* a merge writes the batch's own rows and one line of the log,
* rows show only once the log names them; a stopped merge leaves nothing behind,
* a batch delivered again replaces its earlier delivery,
* a batch can be withdrawn, and its keys fall back to what other batches say.

Rows without a key are kept too, apart from the current ones. Now and then
``compact`` copies what counts into few large files, and reads skip the rest.
One writer at a time may change a table; readers need not wait.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from camadas.operators.dedup import latest_per_key
from camadas.storage import ensure_database, new_version_path, quote, schema_ddl, split_name, table_kind

_MARKS = "_batch STRING, _commit STRING, _era INT"
_LOG = "_batch STRING, _commit STRING, _era INT, _place BIGINT"


@dataclass(frozen=True)
class DeltaTable:
    """The table ``name`` of the greatest row per ``keys`` by ``order_by`` (NULL lowest).

    ``keyless`` names a second view, of the rows in which a key is NULL.
    """

    spark: SparkSession
    name: str
    keys: tuple[str, ...]
    order_by: tuple[str, ...]
    keyless: str | None = None
    #: Deliveries that may pile up before a merge compacts the table.
    most_commits: int = 50

    @property
    def rows(self) -> str:
        return f"{self.name}__rows"

    @property
    def log(self) -> str:
        return f"{self.name}__log"

    def create(self, like: DataFrame) -> None:
        """Declare the empty table with the columns of ``like``; an existing one stays."""
        for name in (self.name, self.keyless or self.name):
            ensure_database(self.spark, split_name(name)[0])
        if table_kind(self.spark, self.log) == "table":
            return
        for table, columns, parted in ((self.rows, f"{schema_ddl(like)}, {_MARKS}", "PARTITIONED BY (_era)"), (self.log, _LOG, "")):
            self.spark.sql(f"DROP TABLE IF EXISTS {quote(table)}")
            path = new_version_path(self.spark, table)
            self.spark.sql(f"CREATE TABLE {quote(table)} ({columns}) USING parquet {parted} LOCATION '{path}'")
        self._publish(0)

    def _publish(self, era: int) -> None:
        """Point the views at the files written since ``era`` began."""
        columns = [c for c in self.spark.table(self.rows).columns if c not in ("_batch", "_commit", "_era")]
        order = [*self.order_by, *[c for c in columns if c not in (*self.keys, *self.order_by)]]
        listed = ", ".join(f"`{c}`" for c in columns)
        live = (
            f"SELECT r.* FROM {quote(self.rows)} r JOIN (SELECT _batch, max_by(_commit, _place) AS _commit"
            f" FROM {quote(self.log)} WHERE _era >= {era} GROUP BY _batch) l USING (_batch, _commit) WHERE r._era >= {era}"
        )
        known = " AND ".join(f"`{k}` IS NOT NULL" for k in self.keys)
        ranked = (
            f"SELECT *, row_number() OVER (PARTITION BY {', '.join(f'`{k}`' for k in self.keys)} ORDER BY "
            f"{', '.join(f'`{c}` DESC NULLS LAST' for c in order)}) AS _rank FROM ({live} AND {known})"
        )
        self.spark.sql(f"CREATE OR REPLACE VIEW {quote(self.name)} AS SELECT {listed} FROM ({ranked}) WHERE _rank = 1")
        self.spark.sql(f"CREATE OR REPLACE VIEW {quote(f'{self.name}__live')} AS {live}")
        if self.keyless:
            self.spark.sql(f"CREATE OR REPLACE VIEW {quote(self.keyless)} AS SELECT {listed}, _batch FROM ({live} AND NOT ({known}))")

    def _read(self, name: str) -> DataFrame:
        for table in (self.rows, self.log):
            self.spark.sql(f"REFRESH TABLE {quote(table)}")
        return self.spark.table(name)

    def current(self) -> DataFrame:
        """The newest row of each key."""
        return self._read(self.name)

    def deliveries(self) -> DataFrame:
        """What each batch that counts says, with its ``_batch``: its newest row per key, and those without one."""
        return self._read(f"{self.name}__live").drop("_commit", "_era")

    def batches(self) -> set[str]:
        """The batches that count now."""
        last = self._read(self.log).groupBy("_batch").agg(F.max_by("_commit", "_place").alias("last"))
        return {r[0] for r in last.where(F.col("last").isNotNull()).select("_batch").collect()}

    def _last(self) -> tuple[int, int]:
        era, place = self._read(self.log).agg(F.max("_era"), F.max("_place")).first()
        return era or 0, place or 0

    def _append(self, rows: DataFrame, era: int) -> str:
        """Append ``rows``, which carry their _batch, under a new commit that the log does not name yet."""
        commit = uuid.uuid4().hex
        columns = self.spark.table(self.rows).columns
        rows.withColumns({"_commit": F.lit(commit), "_era": F.lit(era)}).select(*columns).write.insertInto(self.rows)
        return commit

    def _show(self, commit: str, era: int, place: int) -> None:
        written = self._read(self.rows).where((F.col("_era") == era) & (F.col("_commit") == commit)).select("_batch").distinct()
        self._log(written, commit, era, place)

    def _log(self, batches: DataFrame, commit: str | None, era: int, place: int) -> None:
        batches.select(
            "_batch", F.lit(commit).cast("string").alias("_commit"), F.lit(era).alias("_era"), F.lit(place).cast("bigint").alias("_place")
        ).coalesce(1).write.insertInto(self.log)

    def merge(self, rows: DataFrame, batch: Column) -> None:
        """Deliver ``rows``: of each batch the newest row per key, and all without a key."""
        self.show(self.write(rows, batch))

    def write(self, rows: DataFrame, batch: Column) -> str:
        """The first half of a merge: readers see the rows once :meth:`show` gets the returned commit.

        Whatever can fail in the rows fails here, so several tables can change together.
        """
        marked = rows.withColumn("_batch", batch.cast("string"))
        known = F.lit(True)
        for k in self.keys:
            known &= F.col(k).isNotNull()
        order = [*self.keys, "_batch", *self.order_by]
        newest = latest_per_key(
            marked.select(*order, *[c for c in marked.columns if c not in order]), [*self.keys, "_batch"], self.order_by[0]
        )
        return self._append(newest.unionByName(marked.where(~known)), self._last()[0])

    def show(self, commit: str) -> None:
        """The second half of a merge: let the commit's batches count from now on."""
        era, place = self._last()
        self._show(commit, era, place + 1)
        if self._read(self.log).where(F.col("_era") == era).select("_commit").distinct().count() > self.most_commits:
            self.compact()

    def withdraw(self, batch: object) -> None:
        """Take a batch back, as if it had never been delivered; it can be delivered again."""
        era, place = self._last()
        if str(batch) in self.batches():
            self._log(self.spark.range(1).select(F.lit(str(batch)).alias("_batch")), None, era, place + 1)

    def compact(self) -> None:
        """Copy all rows that count into few files. The table's content stays the same.

        Each batch keeps its rows, so it can still be withdrawn. Views move to
        the new files last; a stop before that changes nothing for readers.
        """
        era, place = self._last()
        self._show(self._append(self._read(f"{self.name}__live").drop("_commit", "_era"), era + 1), era + 1, place + 1)
        self._publish(era + 1)
