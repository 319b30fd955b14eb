"""Structured Streaming versions of the continuously maintained tables.

Each job reads a table folder as a file stream with its declared schema,
keeps its progress (source offsets and aggregation state) in a checkpoint
under the shared folder, and publishes results through ``foreachBatch``
writes that are idempotent per batch id, so a restart after a failure
neither loses nor repeats rows. ``run`` functions process everything
available and stop (``availableNow``); a scheduler can call them repeatedly,
or the same builders can run continuously with a processing-time trigger.
"""
