"""Reference SQL (DuckDB dialect) stating what some queries return.

``sql/<query>.sql`` is the final SELECT of a query over the raw tables
(registered as views under their table names).  Its first line may name the
shared common-table-expression blocks it reads (``-- needs: a, b``); each
block lives in ``sql/blocks/<name>.sql`` as ``name AS (...)`` and may itself
name blocks it needs.  The loader puts the blocks in dependency order in one
``WITH`` clause, so every returned statement is standalone.
"""

from __future__ import annotations

import re
from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")
BLOCK_DIR = SQL_DIR / "blocks"
_NEEDS = re.compile(r"^--\s*needs:\s*(.*)$", re.MULTILINE)


def _needs(text: str) -> list[str]:
    m = _NEEDS.search(text)
    return [n.strip() for n in m.group(1).split(",") if n.strip()] if m else []


def _body(text: str) -> str:
    return _NEEDS.sub("", text).strip()


def _resolve(names: list[str], seen: list[str]) -> None:
    for name in names:
        if name in seen:
            continue
        text = (BLOCK_DIR / f"{name}.sql").read_text()
        _resolve(_needs(text), seen)
        if name not in seen:
            seen.append(name)


def compose(text: str) -> str:
    """A query file with its blocks as one standalone statement."""
    order: list[str] = []
    _resolve(_needs(text), order)
    body = _body(text)
    if not order:
        return body
    blocks = ",\n".join(_body((BLOCK_DIR / f"{n}.sql").read_text()) for n in order)
    return f"WITH {blocks}\n{body}"


# Queries that return the same rows as another query's statement.
SAME_AS = {
    "stage_append": "ingest_hospital_feed",
    "staging_reload": "ingest_hospital_feed",
    "attribute_pivot": "county_attribute_pivot",
    "scrub_hospital": "scrub_hospital_batch",
    "scrub_county": "scrub_county_batch",
    "scd1_state_dim": "state_dim_scd1",
    "scd2_county_dim": "county_dim_scd2",
    "scd3_hospital_dim": "hospital_dim_scd3",
    "ownership_dim": "ownership_dim_load",
    "hospital_type_dim": "hospital_type_dim_load",
    "date_dim": "date_dim_build",
    "hospital_access_fact": "hospital_access_fact_load",
    "snapshot_replace": "hospital_access_fact_load",
    "state_ownership_fact": "state_ownership_fact_load",
    "state_ownership_fact_raw": "state_ownership_fact_raw_load",
}


def oracle_queries() -> dict[str, str]:
    """Query name -> standalone DuckDB SQL, for every query file present."""
    out = {p.stem: compose(p.read_text()) for p in sorted(SQL_DIR.glob("*.sql"))}
    out.update({name: out[same] for name, same in SAME_AS.items() if same in out})
    return dict(sorted(out.items()))
