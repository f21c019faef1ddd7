"""Shared folders for topic stores, checkpoints and result tables.

Jobs write under the session's ``spark.checkpoint.dir``, which on a cluster names a folder every
executor reaches (HDFS, object store). Nothing is written to a machine-local temporary folder.
Files go through Hadoop's FileSystem API, so any Hadoop-compatible store works.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder; it must be set."""
    path = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not path:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; set it to a folder that every executor can reach"
        )
    return path.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make ``DataFrame.checkpoint()`` write under the session's shared folder.

    A SparkContext takes ``spark.checkpoint.dir`` only when it starts; when the setting was
    given to a running session instead, the context gets a sub-folder of it here.
    """
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    folder = f"{shared_dir(spark)}/cohortlens/checkpoints"
    spark.sparkContext.setCheckpointDir(folder)
    return folder


def new_run_dir(spark: SparkSession, label: str) -> str:
    """A fresh folder for one run of a job, under the shared folder."""
    return f"{shared_dir(spark)}/cohortlens/{label}-{uuid.uuid4().hex}"


def stored(df: DataFrame, label: str, *, by: str | None = None) -> DataFrame:
    """Write ``df`` once as Parquet under the shared folder and read it back.

    The written table cuts the lineage, is computed only once however often it is read, and
    survives lost executors. With ``by``, its rows are dealt into buckets by that column, so that
    later joins on the column don't shuffle this table again.
    """
    spark = df.sparkSession
    path = new_run_dir(spark, label)
    if by is None:
        df.write.option("compression", "zstd").parquet(path)
        return spark.read.schema(df.schema).parquet(path)
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    name = f"stored_{uuid.uuid4().hex}"
    writer = df.repartition(buckets, by).write.bucketBy(buckets, by)
    writer.option("compression", "zstd").option("path", path).saveAsTable(name)
    table = spark.table(name)
    # The catalog entry is only needed to resolve the buckets; the files stay.
    spark.sql(f"DROP TABLE {name}")
    return table


def _path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _path(spark, path)
    return bool(fs.exists(p))


def make_dirs(spark: SparkSession, path: str) -> None:
    fs, p = _path(spark, path)
    fs.mkdirs(p)


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Create (or replace) a small file holding ``text``."""
    fs, p = _path(spark, path)
    out = fs.create(p, True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def read_text(spark: SparkSession, path: str) -> str:
    fs, p = _path(spark, path)
    stream = fs.open(p)
    try:
        jvm = spark.sparkContext._jvm
        return str(jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
    finally:
        stream.close()


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    """Names of the sub-folders of ``path`` (empty when it does not exist)."""
    fs, p = _path(spark, path)
    if not fs.exists(p):
        return []
    return [str(s.getPath().getName()) for s in fs.listStatus(p) if s.isDirectory()]
