"""Structured Streaming forms of the jobs.

Every stream reads the landed feed with the fixed post schema and writes
through ``foreachBatch``:

* each micro-batch's partial aggregates ("panes") go to a Parquet table
  partitioned by (pane hour, batch id); a replayed batch replaces exactly
  its own partitions, so nothing is counted twice after a restart;
* results are recomputed from all panes only for the window-end hours the
  batch touched and replace those hour partitions of the result table.

Rows are counted however late they arrive, because panes are never
dropped.  Spark's own checkpoint tracks which landed files were taken.
"""
