"""A stored box-score feed that takes in every delivery and stays small.

Each batch of a stream becomes a new part of the store, written once and never changed.
Compaction merges the parts of every season that has new deliveries into one that holds
the latest delivery of each row; seasons without news are left alone. A part counts from
the moment its ``_SUCCESS`` marker is there, so a batch or compaction that stops halfway
changes nothing for readers, and a repeated batch only adds copies of the same rows.

Superseded files stay for one more compaction, for readers that have already planned
their reading. One stream at a time writes to a store, and a game belongs to one season.
"""

from __future__ import annotations

import uuid
from collections import defaultdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from courtline.sources.boxscores import latest_delivery


class BoxscoreStore:
    """The store in folder ``path``, whose rows have ``schema``.

    Folders are named ``part=<number>.<kind>.<random>/season=<season>``. A merged part stands
    for everything of its seasons up to its number.
    """

    def __init__(self, spark: SparkSession, path: str, schema: StructType):
        self.spark, self.path, self.schema = spark, path, schema
        self._written: set[str] = set()

    def _found(self, pattern: str) -> list[str]:
        """Paths in the store that match, relative to it."""
        where = self.spark._jvm.org.apache.hadoop.fs.Path(self.path, pattern)
        files = where.getFileSystem(self.spark._jsparkSession.sessionState().newHadoopConf())
        depth = pattern.count("/") + 1
        return ["/".join(s.getPath().toString().split("/")[-depth:]) for s in files.globStatus(where) or []]

    def _live(self) -> dict[str, list[str]]:
        """The folders that hold each season's rows; a merged one comes first."""
        complete = {p.split("/")[0] for p in self._found("part=*/_SUCCESS")}
        seasons = defaultdict(list)
        for folder in self._found("part=*/season=*"):
            part, season = folder.split("/")
            if part in complete:
                number, kind, _ = part.removeprefix("part=").split(".")
                seasons[season].append((int(number), kind == "merged", folder))
        live = {}
        for season, found in seasons.items():
            merged = max((f for f in found if f[1]), default=(0, True, None))
            live[season] = [merged[2]] * (merged[2] is not None) + [f for n, m, f in found if not m and n > merged[0]]
        return live

    def _read(self, folders: list[str]) -> DataFrame:
        if not folders:
            return self.spark.createDataFrame([], self.schema)
        rows = self.spark.read.schema(self.schema).option("basePath", self.path)
        return rows.parquet(*[f"{self.path}/{f}" for f in folders]).select(*self.schema.names)

    def _write(self, rows: DataFrame, number: int, kind: str) -> None:
        part = f"part={number:09d}.{kind}.{uuid.uuid4().hex}"
        rows.write.partitionBy("season").parquet(f"{self.path}/{part}")
        self._written.update(self._found(f"{part}/season=*"))

    def _newest(self) -> int:
        return max((int(p.removeprefix("part=").split(".")[0]) for p in self._found("part=*")), default=0)

    def append(self, batch: DataFrame) -> None:
        """Adds deliveries, which may come in any order."""
        self._write(batch.select(*self.schema.names), self._newest() + 1, "new")

    def latest(self) -> DataFrame:
        """The latest delivery of each (game_id, team, player_id), compacted or not.

        Only seasons with deliveries since their last compaction are shuffled.
        """
        live = self._live().values()
        settled = [f[0] for f in live if len(f) == 1 and ".merged." in f[0]]
        open_parts = [folder for f in live if f[0] not in settled for folder in f]
        if not open_parts:
            return self._read(settled)
        merged = latest_delivery(self._read(open_parts).repartition("game_id"))
        return self._read(settled).unionByName(merged) if settled else merged

    def compact(self) -> None:
        """Merges the seasons that have new deliveries; batches may arrive meanwhile."""
        live = self._live()
        changed = [folder for f in live.values() if len(f) > 1 or ".merged." not in f[0] for folder in f]
        if changed:
            number = max(int(f.removeprefix("part=").split(".")[0]) for f in changed)
            # A game's rows meet in one task, as the latest delivery needs, and are written from there.
            # Ranges of games would have to be found first, by reading all these rows once more.
            self._write(latest_delivery(self._read(changed).repartition("game_id")), number, "merged")

    def superseded(self) -> list[str]:
        """Season folders that no new reader opens any more."""
        live = {folder for f in self._live().values() for folder in f}
        complete = {p.split("/")[0] for p in self._found("part=*/_SUCCESS")}
        return sorted(f for f in self._found("part=*/season=*") if f not in live and f.split("/")[0] in complete)

    def remove(self, folders: list[str]) -> list[str]:
        """Deletes those of some superseded folders that this object has written.

        Returns the others: they come from earlier runs, and their owner decides on them.
        """
        own = self._written.intersection(folders, self.superseded())
        for folder in own:
            where = self.spark._jvm.org.apache.hadoop.fs.Path(self.path, folder)
            where.getFileSystem(self.spark._jsparkSession.sessionState().newHadoopConf()).delete(where, True)
        self._written -= own
        return sorted(set(folders) - own)


def fill_store(store: BoxscoreStore, landing: str, checkpoint: str, compact_every: int = 10,
               max_files_per_trigger: int | None = None) -> None:
    """Takes in every new file of ``landing`` and stops; goes on from ``checkpoint`` when called again.

    Every ``compact_every`` batches the store is compacted, and what the compaction before
    superseded is removed. So files don't add up with the number of batches.
    """
    def take_in(batch: DataFrame, batch_id: int) -> None:
        store.append(batch)
        if (batch_id + 1) % compact_every == 0:
            old = store.superseded()
            store.compact()
            store.remove(old)

    reader = store.spark.readStream.schema(store.schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    query = (reader.parquet(landing).writeStream.foreachBatch(take_in).option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()


def season_totals(latest: DataFrame) -> DataFrame:
    """Rows, points, assists and last delivery of each season in the store."""
    def total(c: str):
        return F.coalesce(F.sum(c), F.lit(0)).cast("long").alias(c)

    return latest.groupBy(F.col("season").cast("long").alias("season")).agg(
        F.count("*").alias("row_count"), total("pts"), total("ast"), F.max("ingested_at").alias("last_delivery"))
