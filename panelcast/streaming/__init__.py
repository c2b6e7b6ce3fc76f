"""Structured Streaming versions of the loads: landed files in, stored tables out.

Each stream runs a ``foreachBatch`` job that first stages the micro-batch
(de-duplicated against what is already staged, so replays add nothing) and
then publishes from the staged data. Progress is checkpointed, so a stopped
stream restarts where it left off and yields the same final table as the
batch job.
"""
