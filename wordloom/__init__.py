"""wordloom: text analytics on Spark DataFrames and Structured Streaming.

The package normalises and tokenises text, removes stop words, ranks words in a
corpus or in every batch of a restartable stream, profiles tables, estimates
shares from repeatable hash samples, and trains and applies bag-of-words
classifiers.  Everything is expressed with DataFrame operations so that
Catalyst plans it and whole-stage code generation runs it on the JVM.

Layout:

- ``wordloom.functions``: ``Column -> Column`` building blocks (text profiles,
  hash uniforms).
- ``wordloom.sources``: readers for tables, whole-text folders, CSV exports and
  line streams.
- ``wordloom.operators``: ``DataFrame -> DataFrame`` operators (stop words,
  word frequencies, profiling, sampling, sketches, classifiers).
- ``wordloom.streaming``: Structured Streaming jobs with checkpointed,
  idempotent sinks.
- ``wordloom.plans``: the named queries, each a function of
  ``(spark, data_dir)`` that reads the tables and composes operators.
- ``wordloom.jobs``: command-line job entry points.
"""

__version__ = "0.1.0"
