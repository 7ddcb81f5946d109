"""The flight and text jobs over files as they land, restartable from saved progress.

A *landing folder* receives one Parquet file per delivered file (or a few),
each with the line-table schema, in landing order.  Every job reads it with
Spark's file stream source and keeps its progress in a checkpoint folder:

* ingest jobs append rows through Spark's file sink, which commits each
  batch exactly once;
* running aggregates keep their totals in the state store and write the
  updated keys of each batch to a change log, tagged with the batch id;
  the current table is the latest row per key, so a batch replayed after a
  crash rewrites identical rows and changes nothing.
"""
