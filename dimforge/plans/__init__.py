"""Named queries over the warehouse and the batch pipeline that publishes it.

``Warehouse`` builds every layer of one table folder as a lazy lineage;
``queries`` and ``operator_queries`` hold the named queries; ``pipeline``
loads batches incrementally into a versioned store; ``oracles`` and ``sql/``
hold DuckDB statements the tests compare the queries with.
"""

from dimforge.plans.warehouse import Warehouse

__all__ = ["Warehouse"]
