"""Loads driven by Structured Streaming file sources.

Each stream reads files landed in a folder and hands all that are new to the
same load the batch jobs use (``foreachBatch``). Progress is kept in a
checkpoint below the session's shared folder, so a restarted stream skips
files it has finished; files whose batch was cut short are read again, and the
loads absorb the repeat.

The file source orders files by modification time, which says little about
what they hold. So the loads go by the extract time, file key or fetch time in
the rows instead.
"""
