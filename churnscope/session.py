"""Session helpers: shared storage for checkpoints and job output."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

OUTPUT_DIR_CONF = "churnscope.output.dir"


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder of the cluster.

    It comes from ``SparkContext.getCheckpointDir`` or ``spark.checkpoint.dir``.
    Only a local session without either gets a fresh private folder; a cluster
    session without one is an error, because a machine-local folder would not
    survive the loss of an executor.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    conf = sc.getConf().get("spark.checkpoint.dir", None)
    if not conf:
        conf = spark.conf.get("spark.checkpoint.dir", None)
    if conf:
        sc.setCheckpointDir(conf)
        return sc.getCheckpointDir()
    if _is_local(spark):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="churnscope-ckpt-"))
        return sc.getCheckpointDir()
    raise RuntimeError(
        "spark.checkpoint.dir is not set; point it at shared storage (for example HDFS or S3)"
    )


def checkpoint(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder and cut its lineage."""
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def stored(df: DataFrame) -> DataFrame:
    """``df`` written as compressed Parquet beside the checkpoints and read back.

    Like :func:`checkpoint`, but tables of numbers take a fraction of the space, and readers
    load only the columns they use.  Partitions and their order are not kept.
    """
    spark = df.sparkSession
    path = f"{checkpoint_dir(spark).rstrip('/')}/table-{uuid.uuid4().hex}"
    df.write.option("compression", "zstd").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def output_root(spark: SparkSession) -> str:
    """The path of a fresh folder for one job's written tables; the first write creates it.

    ``churnscope.output.dir`` names the parent when set; otherwise the folder is
    created beside the checkpoint folder, which is shared storage.
    """
    base = spark.conf.get(OUTPUT_DIR_CONF, None)
    if not base:
        ckpt = checkpoint_dir(spark)
        base = ckpt.rstrip("/").rsplit("/", 1)[0] + "/churnscope-output"
    return f"{base.rstrip('/')}/run-{uuid.uuid4().hex[:12]}"


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
