"""Structured Streaming jobs that keep Silver tables and the results
derived from them current as raw rows arrive.

Every job uses the same shape: a file-source stream, a ``foreachBatch``
sink that merges the micro-batch into a versioned Silver table under the
Silver rules, recomputes the derived results only for the groups the batch
touched, and commits both together with the batch id.  Progress is
checkpointed by Spark; a batch replayed after a failure is recognised by
its id and skipped, so a restart neither loses nor doubles rows.
"""
