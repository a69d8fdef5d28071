"""Structured Streaming jobs over a stream of text lines.

Every job reads lines with an explicit schema, keeps its progress in a
checkpoint folder and writes to sinks that are safe to replay, so a job can be
stopped, restarted or lose executors without losing or repeating input:

- file sinks (``append``) record committed files in their own log;
- ``foreachBatch`` sinks overwrite the folder of their micro-batch id, so a
  micro-batch that runs again replaces its own output;
- stateful aggregations keep their state in the checkpoint and publish every
  update; readers take the newest value per key.

Time buckets (5-second batches, hours) are taken from the lines' own arrival
timestamps rather than from the wall clock, so a replay yields the same
buckets as the live run.  Because a line can be delivered again long after it
first arrived, bucket counts are kept as per-micro-batch partial sums and
combined on read, which is exact however late a copy arrives.
"""
