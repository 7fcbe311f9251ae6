"""What differs between two versions of the loaded warehouse.

Surrogate keys may be given anew by a load, so rows are told apart by natural keys and
compared without surrogate ones.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dimforge.operators.store import Version

SURROGATE_KEYS = {"county_dim_id", "hospital_dim_id", "state_dim_id", "hospital_type_dim_id", "hospital_ownership_dim_id"}
FACTS = ("hospital_access", "state_ownership_access")
MEMBER = ("table_name", "member", "valid_from", "category")


def _members(version: Version, snapshots: dict[str, Iterable[str]]) -> DataFrame:
    """Rows of the dimensions, and of some snapshots of the facts, under natural keys."""
    dims = {name: version.read(f"dims/{name}") for name in ("state", "county", "hospital", "type", "ownership")}
    access, ownership = (version.read(f"facts/{name}", snapshots[name]) for name in FACTS)
    access = (access.join(dims["hospital"].select("hospital_dim_id", "facility_id").hint("merge"), "hospital_dim_id")
              .join(F.broadcast(dims["type"].select("hospital_type_dim_id", "hospital_type_name")), "hospital_type_dim_id"))
    ownership = (ownership.join(F.broadcast(dims["state"].select("state_dim_id", "state_code")), "state_dim_id")
                 .join(F.broadcast(dims["ownership"].select("hospital_ownership_dim_id", "ownership_group")),
                       "hospital_ownership_dim_id", "left"))  # the key of unknown groups has no member
    day = F.to_date(F.col("date_dim_id").cast("string"), "yyyyMMdd")

    def named(table: str, rows: DataFrame, member: str, valid_from: Column | None = None,
              category: str | None = None) -> DataFrame:
        values = F.struct(*[c for c in rows.columns if c not in SURROGATE_KEYS])
        return rows.select(
            F.lit(table).alias("table_name"), F.col(member).alias("member"),
            (F.lit(None).cast("date") if valid_from is None else valid_from).alias("valid_from"),
            (F.lit(None).cast("string") if category is None else F.col(category)).alias("category"),
            F.to_json(values, {"ignoreNullFields": "false"}).alias("content"))

    return reduce(DataFrame.unionByName, [
        named("state_dim", dims["state"], "state_code"),
        named("county_dim", dims["county"], "fips_code", F.col("scd2_start_date")),
        named("hospital_dim", dims["hospital"], "facility_id"),
        named("hospital_access_fact", access, "facility_id", day, "hospital_type_name"),
        named("state_ownership_access_fact", ownership, "state_code", day, "ownership_group")])


def changed_members(old: Version, new: Version) -> DataFrame:
    """Dimension and fact rows that ``new`` added, removed or changed.  Snapshots whose data
    folder is the same in both versions aren't read."""
    snapshots = {}
    for name in FACTS:
        before, after = old.parts(f"facts/{name}"), new.parts(f"facts/{name}")
        snapshots[name] = [d for d in sorted(before | after) if before.get(d) != after.get(d)]
    both = (_members(old, snapshots).withColumnRenamed("content", "was")
            .unionByName(_members(new, snapshots).withColumnRenamed("content", "now"), allowMissingColumns=True))
    change = F.when(F.col("was").isNull(), "added").when(F.col("now").isNull(), "removed").otherwise("changed")
    return (both.groupBy(*MEMBER).agg(F.max("was").alias("was"), F.max("now").alias("now"))
            .where(~F.col("was").eqNullSafe(F.col("now"))).select(*MEMBER, change.alias("change")))
