"""dimforge: a PySpark dimensional-warehouse engine.

It ingests delivered feeds through table-driven header rules, pivots and
validates them, quarantines bad rows with their reasons, maintains slowly
changing dimensions (types 1, 2 and 3), builds dated fact snapshots and answers
ranking and distribution queries.  Everything is a DataFrame operator; the
first pipeline measures hospital access against county income and poverty.
"""

__all__ = ["session"]
