"""cargobay: file ingestion and operational analytics on Apache Spark.

The library turns landed files (CSV, ZIP archives, XLSX workbooks) into validated
tables, keeps a catalogue of stored objects from bucket listings and storage
events, maintains keyed tables with upserts, snapshots and change feeds, and
computes log and metric rollups with threshold alarms.

Every operator is a plain ``DataFrame -> DataFrame`` function; the jobs in
``cargobay.plans`` wire operators to input tables and the pipelines in
``cargobay.streaming`` run the same operators under Structured Streaming.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming", "session"]
