"""Session settings the jobs rely on, and the shared work folder.

Library code never creates or stops a session.  It reads
``spark.checkpoint.dir`` from the caller's session: the shared folder (HDFS,
S3, ...) where lineage is cut by writing intermediate tables and where stream
checkpoints and sink tables go by default.  On a cluster it must be set; only
a ``local`` session without one gets a fresh folder of its own.

Time buckets (5 seconds, 1 minute, 1 hour) are aligned to the epoch by
``window()`` whatever the session time zone; calendar days (the ingest
partitions) follow the session time zone, so UTC is recommended.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings for a session that runs these jobs: adaptive execution with skew
# handling and partition coalescing, UTC calendar days, Arrow for pandas
# exchange, RocksDB for the state of long-running streams, and sessions that
# are merged before their shuffle.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true",
}


def checkpoint_dir(spark: SparkSession) -> str:
    """The session's shared checkpoint folder, set up if needed.

    Uses the folder already given to the SparkContext, else the
    ``spark.checkpoint.dir`` setting.  A local session with neither gets a new
    temporary folder; any other session raises, because a machine-local folder
    is not visible to a cluster's executors.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir")
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        configured = tempfile.mkdtemp(prefix="wordloom-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def work_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder under the shared checkpoint folder for one run."""
    base = checkpoint_dir(spark)
    return os.path.join(base, f"{purpose}-{uuid.uuid4().hex[:12]}")


def materialize(df, purpose: str):
    """Write ``df`` once as Parquet under the shared folder and read it back.

    This cuts the lineage like ``checkpoint()`` but computes the plan a single
    time (a reliable checkpoint of an uncached plan computes it twice), and the
    written table survives the loss of any executor.
    """
    path = work_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def local_frame(spark: SparkSession, rows, schema):
    """A small DataFrame from driver-side rows, held in the plan itself.

    ``spark.createDataFrame(list)`` builds a Python RDD whose tasks start
    Python workers; an Arrow table becomes a local relation that the JVM reads
    directly.  For bounded driver-side data only (vocabularies, label sets,
    fixed word lists, metadata).  ``schema`` is a DDL string or ``StructType``.
    """
    import pyarrow as pa
    from pyspark.sql import types as T
    from pyspark.sql.pandas.types import to_arrow_type

    struct = schema if isinstance(schema, T.StructType) else T._parse_datatype_string(schema)
    rows = list(rows)
    columns = list(zip(*rows)) if rows else [() for _ in struct.fields]
    arrays = [pa.array(list(col), type=to_arrow_type(f.dataType)) for col, f in zip(columns, struct.fields)]
    table = pa.Table.from_arrays(arrays, names=[f.name for f in struct.fields])
    return spark.createDataFrame(table, schema=struct)
