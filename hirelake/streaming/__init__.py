"""Structured Streaming jobs over the interview, change and sign-up feeds.

Each job reads its feed as an append-only stream and applies every
micro-batch with ``foreachBatch`` to stored tables. Source progress is kept
in the query's checkpoint folder; the stored tables are updated with merge
rules that give the same result when a batch is applied twice, so a stop
and restart at any point neither loses nor repeats a record in the final
tables.
"""
