"""Structured Streaming versions of the warehouse loads.

Feeds are read with ``readStream`` as files arrive; every micro-batch is
handled by ``foreachBatch`` and writes into a folder named by its batch id, so
a micro-batch replayed after a restart overwrites its own output instead of
adding a copy (exactly-once with the query checkpoint).
"""
