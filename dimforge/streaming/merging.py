"""Tables that a stream merges new lines into, in the order in which the lines arrived.

A micro-batch is stored once, in parts named by quarter of arrival, batch date and
micro-batch.  Its quarters are then merged one after the other, and each merge publishes a
version of the table.  The version also tells what still waits, so a run that was stopped
goes on where it left off, and a micro-batch that is delivered again isn't stored twice.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dimforge.operators.store import Draft, Store

ARRIVED = "arrived"


def arrival_quarter(loaded_at: str = "loaded_at"):
    """The first day of the quarter in which a line arrived, as text."""
    return F.date_trunc("quarter", loaded_at).cast("date").cast("string")


def batch_of(part: str) -> dt.date:
    """The batch date of a stored part."""
    return dt.date.fromisoformat(part.split("_")[1])


def merge_in_order(store: Store, batch_id: int, rows: DataFrame,
                   merge: Callable[[Draft, list[str], list[str]], None]) -> None:
    """Store the rows of a micro-batch, then merge them quarter by quarter.

    ``rows`` tell their quarter of arrival in a text column ``quarter`` and have a batch
    date.  ``merge(draft, new, merged)`` gets the names of the parts to merge and of
    all that are merged after it, and writes the table.
    """
    draft = store.draft()
    if draft.notes.get("stored", -1) < batch_id:
        name = F.concat_ws("_", "quarter", "batch_date", F.lit(batch_id))
        before = draft.parts(ARRIVED)
        draft.write_parts(ARRIVED, rows.withColumn("part", name).drop("quarter"), "part")
        parts = sorted(draft.parts(ARRIVED).keys() - before.keys())
        draft.notes |= {"stored": batch_id, "waiting": parts}
        draft.publish()
    while waiting := store.version().notes["waiting"]:
        draft = store.draft()
        new = [p for p in waiting if p.split("_")[0] == waiting[0].split("_")[0]]
        later = [p for p in waiting if p not in new]
        merge(draft, new, [p for p in draft.parts(ARRIVED) if p not in later])
        draft.notes["waiting"] = later
        draft.publish()
