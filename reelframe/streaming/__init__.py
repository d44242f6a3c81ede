"""Structured Streaming versions of the feed and dump jobs.

Each job takes a streaming DataFrame (any source: files landing in a folder, a message
bus).  Every micro-batch appends its own rows, already reduced, through ``foreachBatch``; after
a run the new ones are merged into the result once.  A batch is committed by a
marker, so one that is run again after a failure changes nothing and a restart from the
checkpoint never counts a line twice.
"""
