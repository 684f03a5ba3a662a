"""Structured Streaming jobs that consume the feeds.

Each job stores its checkpoint and tables in one ``output`` folder. By default it processes
all available data and returns the current result; when rerun on the same folder, it
resumes without losing or duplicating records. No job uses a watermark, because
corrections can arrive years late and must not be dropped. State is kept in Spark's
RocksDB state store, so the cost of a micro-batch is proportional to its own record count.
"""
