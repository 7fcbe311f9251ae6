"""Loading delivered CSV files into a store, each file once.

The store keeps a ledger of all files received: when a file counts as loaded, its rows;
otherwise why not.  A file is known by its content and batch, so a delivery that is sent
or loaded again adds nothing, under another name neither.  All new files are taken in by
one new version of the store, or by none if one of them is broken.  Records that the
parser drops stay in the store beside the lines.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dimforge.operators.audit import AuditLog
from dimforge.operators.ingest import active_rules
from dimforge.operators.store import Draft, Store, Version
from dimforge.plans.pipeline import FEEDS, TARGETS
from dimforge.plans.warehouse import Warehouse
from dimforge.session import materialize
from dimforge.sources.csv import DEFAULT_NA_TOKENS, check_headers, parse_csv

ENCODINGS = {"hospital": "utf-8-sig", "county": "latin-1"}
# Feeds whose over-long records are set aside; in others they stop the load.
TOLERANT = {"county"}


def batch_of_file(file_name: Column) -> Column:
    """The first day of the month in a file's name (``_yyyy_mm_``), or NULL."""
    month = F.regexp_extract(file_name, r"_(\d{4}_(?:0[1-9]|1[0-2]))_", 1)
    return F.try_to_date(F.concat(month, F.lit("_01")), "yyyy_MM_dd")


class FileLoad:
    """Takes the files of both feeds in ``base_dir`` into ``store_root``."""

    def __init__(self, spark: SparkSession, base_dir: str, store_root: str):
        self.inputs = Warehouse(spark, base_dir)
        self.store = Store(spark, store_root)
        self.log = AuditLog(spark, self.store.path("etl_log"), "file_load")

    def new_files(self, version: Version, feed: str) -> DataFrame:
        """Files that the ledger of ``version`` doesn't know yet, with what is to be done."""
        files = self.inputs.table(f"{feed}_files").select(
            "file_id", "file_name", batch_of_file(F.col("file_name")).alias("batch_date"),
            F.coalesce(F.sha2("content", 256), F.lit("")).alias("digest"))
        same = ["digest", "batch_date"]
        loaded = F.lit(False)
        if version.parts(f"files/{feed}"):
            ledger = version.read(f"files/{feed}")
            files = (files.join(ledger, ["file_name", "digest"], "left_anti")
                     .join(ledger.where("status = 'loaded'").select(*same, F.lit(True).alias("loaded")), same, "left"))
            loaded = F.col("loaded").isNotNull()
        order = F.row_number().over(Window.partitionBy(*same).orderBy("file_name", "file_id"))
        status = (F.when(F.col("digest") == "", "no content").when(F.col("batch_date").isNull(), "no month in its name")
                  .when(loaded | (order > 1), "copy of a loaded file").otherwise("loaded"))
        return files.select("file_id", "file_name", "digest", "batch_date", status.alias("status"))

    def run(self) -> Version:
        """Load all new files and return the store's current version."""
        draft = self.store.draft()
        new = {feed: materialize(self.new_files(draft, feed)) for feed in FEEDS}
        new = {feed: files for feed, files in new.items() if not files.isEmpty()}
        if not new:
            return self.store.version()
        contents = {feed: self.inputs.table(f"{feed}_files").select("file_id", "file_name", "content").join(
            files.where("status = 'loaded'").select("file_id", "batch_date"), "file_id") for feed, files in new.items()}
        for feed, files in contents.items():
            with self.log.step(TARGETS[feed], "I", None):
                check_headers(files, self._columns(feed), ENCODINGS[feed])
        for feed, files in contents.items():
            with self.log.step(TARGETS[feed], "I", None):
                self._load(draft, feed, new[feed], files)
        self.log.append_counts()
        return draft.publish()

    def _columns(self, feed: str) -> list[str]:
        return list(dict.fromkeys(r.source_column for r in active_rules(self.inputs.header_rules, feed)))

    def _load(self, draft: Draft, feed: str, new: DataFrame, files: DataFrame) -> None:
        """Parse files once into lines and dropped records, and enter them in the ledger."""
        records = parse_csv(files, self._columns(feed), ENCODINGS[feed], missing=DEFAULT_NA_TOKENS,
                            keep=("file_id", "file_name", "batch_date"),
                            long_record="dropped" if feed in TOLERANT else None)
        if feed not in TOLERANT:
            records = records.withColumn("dropped", F.lit(None).cast("array<string>"))
        load = f"{draft.number:06d}"
        parts = [f"{load}_lines", f"{load}_dropped"]
        part = F.when(F.col("dropped").isNull(), parts[0]).otherwise(parts[1])
        stored = draft.write_parts(f"records/{feed}", records.withColumn("part", part), "part", parts)

        is_line = F.col("dropped").isNull()
        counts = stored.groupBy("file_id").agg(F.count_if(is_line).alias("line_count"),
                                               F.count_if(~is_line).alias("dropped_count"))
        none = {"line_count": 0, "dropped_count": 0}
        draft.write(f"files/{feed}", new.join(counts, "file_id", "left").fillna(none), load)
        name = F.col("file_name")
        self.log.count(TARGETS[feed], "I", stored.where(is_line), source_file=name)
        self.log.count(TARGETS[feed], "INF", stored.where(~is_line), "too many fields", name)
        self.log.count(TARGETS[feed], "INF", new.where("status <> 'loaded'"), F.col("status"), name)


class FileWarehouse(Warehouse):
    """The layers of a warehouse over the lines of loaded files.  A line counts as loaded
    at the start (UTC) of its batch date."""

    def __init__(self, inputs: Warehouse, version: Version):
        super().__init__(inputs.spark, inputs.base_dir)
        self.version = version

    def _lines(self, feed: str) -> DataFrame:
        table = f"records/{feed}"
        lines = self.version.read(table, [p for p in self.version.parts(table) if p.endswith("_lines")])
        return lines.select(
            *[F.col(f"`{r.source_column}`").alias(r.target_column) for r in active_rules(self.header_rules, feed)],
            F.col("file_name").alias("source_file"), "batch_date",
            F.timestamp_seconds(F.unix_date("batch_date") * 86400).alias("loaded_at"), F.lit(0).alias("processed_flag"))

    @cached_property
    def hospital_staged(self) -> DataFrame:
        return self._lines("hospital")

    @cached_property
    def county_dock(self) -> DataFrame:
        return self._lines("county")

    @cached_property
    def hospital_feed(self) -> DataFrame:
        """The lines under their staging names."""
        return self.hospital_staged

    @cached_property
    def county_feed(self) -> DataFrame:
        """The lines under their staging names."""
        return self.county_dock
