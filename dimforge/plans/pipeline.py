"""The warehouse load, run by run, into a :class:`Store`.

A run takes in new feed lines and publishes one new version of all tables:

1. The new lines are staged, each group of lines once.  Hospital lines are scrubbed as
   they are; of the county feed, the batches that got lines are pivoted and scrubbed again.
2. The dimensions are rebuilt from the clean rows of all batches.  Keys are given in
   order of batch, so those of batches before the first one touched stay as they are.
3. The snapshots from the first touched batch on are rebuilt; earlier ones are kept.
4. Every table is checked, and a violation stops the run before anything is published.

New lines are found by comparing how many lines the feeds hold, per batch and time of
arrival, with how many were taken in; feeds only grow.  Lines that arrive for a batch
already loaded thus reopen it, and a run without new lines changes nothing.  Every step
appends its row counts to the log, and a failing one an error event.

A faulty batch can be recalled: its lines are kept apart, and what depended on them is
rebuilt without them, until the batch is restored.
"""

from __future__ import annotations

import datetime as dt
from collections import defaultdict
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dimforge.functions.days import days_after
from dimforge.operators import facts, scd
from dimforge.operators.audit import AuditLog
from dimforge.operators.dimensions import date_key
from dimforge.operators.ingest import mark_processed
from dimforge.operators.quality import constraint_checks
from dimforge.operators.reshape import pivot_attributes
from dimforge.operators.scrub import quarantine_payload, scrub_county, scrub_hospital, split
from dimforge.operators.store import Draft, Store, Version
from dimforge.plans.warehouse import COUNTY_KEYS, Warehouse
from dimforge.session import materialize

FEEDS = ("hospital", "county")
# Where each feed's lines are staged, and what the log calls that table.
STAGED = {"hospital": "staging/hospital", "county": "dock/county"}
TARGETS = {"hospital": "staging.hospital", "county": "dock.county"}
# Tables that hold a batch's own lines, and where those of recalled batches are kept.
LINES = [*STAGED.values(), *[f"{kind}/{feed}" for kind in ("clean", "quarantine") for feed in FEEDS]]
APART = "recalled/"


class ConstraintViolation(RuntimeError):
    """A table failed a check, so nothing was published."""


def check_before_publish(checks: DataFrame) -> None:
    """Stop when any check has violations."""
    failed = [(r["check_name"], r["violations"]) for r in checks.where(~F.col("passed")).collect()]
    if failed:
        raise ConstraintViolation(f"not published: {failed}")


def arrival_run(batch_date: Column, loaded_at: Column, runs: list[dt.date]) -> Column:
    """The run in which a line arrives: the latest of ``runs`` not after the UTC day of
    its ``loaded_at``, but none before the line's own batch."""
    reached = F.filter(F.array(*[F.lit(r) for r in runs]), lambda run: days_after(run, loaded_at) >= 0)
    return F.greatest(batch_date, F.array_max(reached))


def _group(batch_date: Column, run: Column) -> Column:
    """The name of a group of lines: those of one batch that arrived in one run."""
    return F.concat_ws("_", batch_date.cast("string"), run.cast("string"))


def _batch_of(group: str) -> dt.date:
    return dt.date.fromisoformat(group.partition("_")[0])


def _run_of(group: str) -> dt.date:
    return dt.date.fromisoformat(group.partition("_")[2])


def staged_batches(version: Version, *feeds: str) -> list[dt.date]:
    """The batches of which a version holds lines."""
    return sorted({_batch_of(group) for feed in feeds for group in version.parts(STAGED[feed])})


def together(*steps: Callable[[], object]) -> None:
    """Run independent steps at the same time, so that their small jobs share the cluster."""
    with ThreadPoolExecutor(len(steps)) as pool:
        for step in [pool.submit(step) for step in steps]:
            step.result()


class LoadedWarehouse(Warehouse):
    """The layers of a warehouse over the clean rows in a version of the store."""

    def __init__(self, inputs: Warehouse, version: Version):
        super().__init__(inputs.spark, inputs.base_dir)
        self.version = version

    @property
    def batches(self) -> list[dt.date]:
        """The batch dates of both feeds so far."""
        return staged_batches(self.version, *FEEDS)

    def _dates(self, feed: str) -> DataFrame:
        return self.spark.createDataFrame([(d,) for d in staged_batches(self.version, feed)], "batch_date date")

    @cached_property
    def hospital_batches(self) -> DataFrame:
        return self._dates("hospital")

    @cached_property
    def county_batches(self) -> DataFrame:
        return self._dates("county")

    @cached_property
    def hospital_feed(self) -> DataFrame:
        """The calendar and the date dimension need the batch dates alone."""
        return self.hospital_batches

    @cached_property
    def county_feed(self) -> DataFrame:
        return self.county_batches

    @cached_property
    def hospital_clean(self) -> DataFrame:
        return self.version.read("clean/hospital")

    @cached_property
    def county_clean(self) -> DataFrame:
        return self.version.read("clean/county")

    @cached_property
    def hospital_states(self) -> DataFrame:
        """Pinned: the dimension, its keys, three facts and the log read them."""
        return materialize(scd.hospital_states(self.hospital_clean))


class Pipeline:
    """Incremental load of the tables in ``base_dir`` into ``store_root``."""

    def __init__(self, spark: SparkSession, base_dir: str, store_root: str,
                 process_name: str = "warehouse_load", now: dt.datetime | None = None):
        self.spark = spark
        self.inputs = Warehouse(spark, base_dir)
        self.lines = {"hospital": self.inputs.hospital_staged, "county": self.inputs.county_dock}
        self.store = Store(spark, store_root)
        self.log = AuditLog(spark, self.store.path("etl_log"), process_name)
        self.now = now or dt.datetime.now(dt.timezone.utc)

    # ------------------------------------------------------------ what is new
    @cached_property
    def runs(self) -> list[dt.date]:
        """The batch dates of both feeds: one run each when loading by arrival."""
        return sorted(r["batch_date"] for r in self.inputs.calendar.select("batch_date").collect())

    def _groups(self, lines: DataFrame) -> DataFrame:
        run = arrival_run(F.col("batch_date"), F.col("loaded_at"), self.runs)
        return lines.withColumn("group", _group(F.col("batch_date"), run))

    def received(self) -> dict[str, dict[str, int]]:
        """Of each feed, the number of lines per group (a few per batch)."""
        return {feed: {r["group"]: r["count"] for r in self._groups(lines).groupBy("group").count().collect()}
                for feed, lines in self.lines.items()}

    def run(self, until: dt.date | None = None, by_arrival: bool = False) -> list[dt.date]:
        """Take in all new lines and return the runs that this took, oldest first.

        A run takes in a batch with all its lines or, with ``by_arrival``, the lines of
        any batch that arrived after the previous batch date.  Runs after ``until`` wait.
        """
        received = self.received()
        notes = self.store.version().notes
        known = notes.get("received", {})
        recalled = {_batch_of(group) for groups in notes.get("recalled", {}).values() for group in groups}
        runs: dict[dt.date, dict[str, dict[str, int]]] = defaultdict(lambda: {feed: {} for feed in FEEDS})
        for feed in FEEDS:
            for group, count in received[feed].items():
                if known.get(feed, {}).get(group) != count and _batch_of(group) not in recalled:
                    runs[(_run_of if by_arrival else _batch_of)(group)][feed][group] = count
        done = [date for date in sorted(runs) if until is None or date <= until]
        for date in done:
            draft = self.store.draft()
            draft.notes["run"] = date.isoformat()
            self.load(draft, runs[date])
            draft.publish()
        return done

    def load(self, draft: Draft, new: dict[str, dict[str, int]]) -> None:
        """Take groups of lines into a draft, rebuild what depends on them and check it."""
        self.ingest(draft, new)
        self._rebuild(draft, min(_batch_of(group) for groups in new.values() for group in groups))

    def recall(self, batch: dt.date) -> Version:
        """Publish the warehouse without a batch.  Its lines are kept apart, and runs leave
        the batch alone until it is restored."""
        return self._move(batch, "", APART, "received", "recalled")

    def restore(self, batch: dt.date) -> Version:
        """Publish the warehouse with a recalled batch again."""
        return self._move(batch, APART, "", "recalled", "received")

    def _move(self, batch: dt.date, source: str, target: str, old_note: str, new_note: str) -> Version:
        draft = self.store.draft()
        groups = {feed: {g: n for g, n in draft.notes.get(old_note, {}).get(feed, {}).items() if _batch_of(g) == batch}
                  for feed in FEEDS}
        if not any(groups.values()):
            raise ValueError(f"the store holds no {old_note} lines of {batch}")
        for table in LINES:
            draft.move_parts(source + table, target + table,
                             [part for part in draft.parts(source + table) if _batch_of(part) == batch])
        for feed, moved in groups.items():
            draft.notes[old_note][feed] = {g: n for g, n in draft.notes[old_note][feed].items() if g not in moved}
            draft.notes.setdefault(new_note, {})[feed] = draft.notes.get(new_note, {}).get(feed, {}) | moved
            if moved:
                self.log.count(TARGETS[feed], "INF", draft.read(target + STAGED[feed], moved),
                               "recalled" if target else "restored")
        self._rebuild(draft, batch)
        return draft.publish()

    def _rebuild(self, draft: Draft, first: dt.date) -> None:
        """Rebuild what depends on the batches from ``first`` on, and check it."""
        w = LoadedWarehouse(self.inputs, draft)
        batches = [first, *[b for b in w.batches if b > first]]
        self._rebuild_dimensions(draft, w, batches)
        self._rebuild_facts(draft, w, batches)
        recent = lambda table: draft.read(table, [b.isoformat() for b in batches])
        checks = constraint_checks(
            *[draft.read(f"dims/{name}") for name in ("county", "hospital", "state", "type", "date")],
            recent("facts/hospital_access"), recent("facts/state_ownership_access"))
        together(self.log.append_counts,
                 self.log.guarded("checks", "INF", first, lambda: check_before_publish(checks)))

    # ------------------------------------------------------------ staging and scrubs
    def ingest(self, draft: Draft, new: dict[str, dict[str, int]]) -> None:
        """Stage and scrub groups of new lines."""
        together(*[lambda feed=feed, scrub=scrub: self._ingest_feed(draft, feed, new[feed], scrub)
                   for feed, scrub in (("hospital", self._scrub_hospitals), ("county", self._scrub_counties)) if new[feed]])
        known = draft.notes.get("received", {})
        draft.notes["received"] = {feed: known.get(feed, {}) | new[feed] for feed in FEEDS}

    def _ingest_feed(self, draft: Draft, feed: str, groups: dict[str, int], scrub: Callable) -> None:
        batches = sorted({_batch_of(g) for g in groups})
        with self.log.step(TARGETS[feed], "I", batches[0]):
            lines = self._groups(self.lines[feed].where(F.col("batch_date").isin(batches)))
            staged = draft.write_parts(STAGED[feed], lines.where(F.col("group").isin(list(groups))), "group", groups)
            self.log.count(TARGETS[feed], "I", staged, source_file=F.col("source_file"))
        target = f"staging.{feed}_infirmary"
        with self.log.step(target, "INF", batches[0]):
            scrubbed, parts, payload = scrub(draft, staged, groups, batches)
            clean, rejected = split(scrubbed)
            record = quarantine_payload(rejected, [*payload, "reason"], self.now, keep=("part",))
            held = draft.write_parts(f"quarantine/{feed}", record, "part", parts)
            draft.write_parts(f"clean/{feed}", mark_processed(clean, self.now), "part", parts)
            self.log.count(target, "INF", held, message=F.col("reason"))

    def _scrub_hospitals(self, draft: Draft, staged: DataFrame, groups: dict[str, int],
                         batches: list[dt.date]) -> tuple[DataFrame, list[str], list[str]]:
        """New lines alone: each is judged by itself."""
        scrubbed = self._groups(scrub_hospital(staged, self.inputs.rules)).withColumnRenamed("group", "part")
        return scrubbed, list(groups), [c for c in staged.columns if c != "processed_flag"]

    def _scrub_counties(self, draft: Draft, staged: DataFrame, groups: dict[str, int],
                        batches: list[dt.date]) -> tuple[DataFrame, list[str], list[str]]:
        """All lines of the batches that got new ones: a county's row takes several."""
        dock = draft.read(STAGED["county"], [g for g in draft.parts(STAGED["county"]) if _batch_of(g) in batches])
        pivot = pivot_attributes(dock, COUNTY_KEYS, "attribute", "value")
        states = self.inputs.state_ref.where(F.col("batch_date").isin(batches))
        scrubbed = materialize(scrub_county(pivot, states, strict=True))
        return (scrubbed.withColumn("part", F.col("batch_date").cast("string")), [b.isoformat() for b in batches],
                pivot.columns)

    # ------------------------------------------------------------ dimensions
    def _rebuild_dimensions(self, draft: Draft, w: LoadedWarehouse, batches: list[dt.date]) -> None:
        """Write all dimensions, and count what each of ``batches`` inserted and changed."""
        log = self.log
        recent = lambda rows, since="batch_date": (
            rows.select(F.col(since).alias("batch_date")).where(F.col("batch_date").isin(batches)))

        def county() -> None:
            dim = draft.write("dims/county", w.county_dim)
            log.count("dbo.county_dim", "I", recent(dim, "scd2_start_date"))
            closed = dim.where("current_flag = 'N'").withColumn("closed_by", F.date_add("scd2_end_date", 1))
            log.count("dbo.county_dim", "U", recent(closed, "closed_by"))

        def hospital() -> None:
            draft.write("dims/hospital", w.hospital_dim)
            new = w.hospital_states.where("batch_date = first_batch_date")
            log.count("dbo.hospital_dim", "I", recent(new), expected=batches)
            log.count("dbo.hospital_dim", "U", recent(w.hospital_states.where("changed")), expected=batches)

        def state() -> None:
            draft.write("dims/state", w.state_dim)
            for code, action in (("I", "insert"), ("U", "update")):
                log.count("dbo.state_dim", code, recent(w.state_presence.where(F.col("action") == action)))

        def lookup(name: str, target: str, rows: DataFrame) -> None:
            log.count(target, "I", recent(draft.write(f"dims/{name}", rows), "first_batch_date"), expected=batches)

        with log.step("dbo.hospital_dim", "U", batches[0]):
            w.hospital_states.count()
        together(
            lambda: draft.write("dims/date", w.date_dim),
            log.guarded("dbo.county_dim", "U", batches[0], county),
            log.guarded("dbo.hospital_dim", "U", batches[0], hospital),
            log.guarded("dbo.state_dim", "U", batches[0], state),
            log.guarded("dbo.hospital_ownership_dim", "I", batches[0],
                        lambda: lookup("ownership", "dbo.hospital_ownership_dim", w.ownership_dim)),
            log.guarded("dbo.hospital_type_dim", "I", batches[0],
                        lambda: lookup("type", "dbo.hospital_type_dim", w.type_dim)))

    # ------------------------------------------------------------ facts
    def _rebuild_facts(self, draft: Draft, w: LoadedWarehouse, batches: list[dt.date]) -> None:
        """Write the snapshots of ``batches``."""
        first, names = F.lit(batches[0]), [b.isoformat() for b in batches]
        day = F.to_date(F.col("date_dim_id").cast("string"), "yyyyMMdd")
        recent = lambda rows, column="batch_date": rows.where(F.col(column) >= first)
        states, counties = recent(w.hospital_states), recent(w.county_snapshots, "as_of_date")
        dim = {name: draft.read(f"dims/{name}") for name in ("date", "hospital", "state", "type", "ownership")}
        by_state = (w.state_presence, dim["state"].select("state_code", "state_dim_id"), w.hospital_states,
                    recent(w.hospital_latest_clean))
        snapshots = (w.calendar, recent(w.hospital_batches))

        def write(table: str, fact: DataFrame) -> None:
            stored = draft.write_parts(f"facts/{table}", fact.withColumn("part", day.cast("string")), "part", names)
            if table != "state_access":
                self.log.count(f"dbo.{table}_fact", "I", stored.select(day.alias("batch_date")), expected=batches)

        def hospital_access() -> None:
            write("hospital_access", facts.hospital_access_fact(
                states, hospital_keys(draft), recent(w.hospital_clean), dim["type"], counties, dim["date"]))
            unmatched = (facts.unmatched_hospitals(states, counties)
                         .withColumn("_each", F.explode(F.sequence(F.lit(1), F.col("unmatched")))).where("unmatched > 0"))
            self.log.count("dbo.hospital_access_fact", "INF", unmatched, message="unmatched hospitals")

        steps = {
            "hospital_access": hospital_access,
            "state_ownership_access": lambda: write("state_ownership_access", facts.state_ownership_fact_from_counts(
                facts.state_ownership_counts(*by_state, dim["ownership"], *snapshots), dim["date"])),
            "state_access": lambda: write("state_access", facts.state_ownership_fact_raw(
                *by_state, *snapshots, dim["date"])),
        }
        together(*[self.log.guarded(f"dbo.{table}_fact", "I", batches[0], step) for table, step in steps.items()])


def hospital_keys(version: Version) -> DataFrame:
    """The surrogate key of each facility in the hospital dimension."""
    return version.read("dims/hospital").select("facility_id", "hospital_dim_id")


# ---------------------------------------------------------------- comparing versions

SCORES = ("risk_access_index", "high_risk_area", "availability_score", "quality_score")
_FACT = ["snapshot_date", "facility_id", "hospital_type_name"]


def _named_facts(version: Version, parts: Iterable[str]) -> DataFrame:
    """Hospital access facts of some snapshots under their natural keys."""
    return (version.read("facts/hospital_access", parts)
            .join(hospital_keys(version).hint("merge"), "hospital_dim_id")
            .join(F.broadcast(version.read("dims/type")), "hospital_type_dim_id")
            .select(F.to_date(F.col("date_dim_id").cast("string"), "yyyyMMdd").alias("snapshot_date"),
                    "facility_id", "hospital_type_name", F.struct(*SCORES).alias("scores")))


def changed_facts(old: Version, new: Version) -> DataFrame:
    """Hospital access facts of snapshots in ``old`` that ``new`` added, removed or scored
    differently.  Snapshots whose data folder is the same in both aren't read."""
    table = "facts/hospital_access"
    before, after = old.parts(table), new.parts(table)
    dates = [d.isoformat() for d in staged_batches(old, *FEEDS)]
    parts = [d for d in dates if before.get(d) != after.get(d)]
    was = _named_facts(old, parts).withColumnRenamed("scores", "was")
    now = _named_facts(new, parts).withColumnRenamed("scores", "now")
    change = (F.when(F.col("was").isNull(), "added").when(F.col("now").isNull(), "removed").otherwise("changed"))
    return (was.join(now, _FACT, "full").where(~F.col("was").eqNullSafe(F.col("now")))
            .select(*_FACT, change.alias("change"),
                    *[F.col(f"{side}.{s}").alias(f"{name}_{s}") for s in SCORES
                      for side, name in (("was", "old"), ("now", "new"))]))
