"""eventpipe: ingest and summarise JSON events with Spark, in batch or as streams.

Live messages and the lines of uploaded files are merged, decoded and routed;
good records go to a typed raw table, a wide-column cell table and per-window
counts, and every failure goes to one dead-letter table.
"""

__version__ = "0.1.0"
