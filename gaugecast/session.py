"""Session settings and the shared storage location used by the jobs.

Jobs that write tables (current readings, quarantine, labelled history, models,
forecast documents) put them under the cluster's shared checkpoint folder, which
the session names in ``spark.checkpoint.dir``.  The library never picks a
machine-local folder of its own.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

UTC = "UTC"

# Times passed between jobs as text are written by Spark, in the session's zone.
TIME_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSS"


def prepare(spark: SparkSession) -> SparkSession:
    """Pin the settings every job relies on.

    Timestamps are UTC instants; local clocks are derived columns only, so the
    session zone must be UTC.  AQE is kept on so small dimension joins are
    turned into broadcasts only after their runtime size has been measured.
    """
    spark.conf.set("spark.sql.session.timeZone", UTC)
    spark.conf.set("spark.sql.adaptive.enabled", "true")
    spark.conf.set("spark.sql.adaptive.skewJoin.enabled", "true")
    return spark


def storage_root(spark: SparkSession) -> str:
    """Return the shared folder named by the session's checkpoint setting.

    The setting comes first because the folder that Spark derives from it carries a new
    id in each application, while stored models and tables must be found again later.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder shared by the cluster"
        )
    return root.rstrip("/")


def run_folder(spark: SparkSession, name: str) -> str:
    """A new folder under the shared root for one run of the named job."""
    return f"{storage_root(spark)}/gaugecast/{name}-{uuid.uuid4().hex[:12]}"


def stable_folder(spark: SparkSession, name: str, key: str) -> str:
    """A folder under the shared root that is the same for equal ``key`` values.

    Used for artefacts that later jobs reuse, such as trained models for one
    input folder and one set of training parameters.
    """
    digest = uuid.uuid5(uuid.NAMESPACE_URL, key).hex[:16]
    return f"{storage_root(spark)}/gaugecast/{name}-{digest}"


def fingerprint(spark: SparkSession, paths: list[str]) -> str:
    """A text that changes whenever a file of the given tables is added, removed or written anew."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(paths)
    each = F.xxhash64("path", "length", "modificationTime")
    return "-".join(map(str, files.agg(F.count(F.lit(1)), F.bit_xor(each), F.sum(each % 2**40)).first()))


def table_exists(spark: SparkSession, path: str) -> bool:
    """True when a completed Spark write (its ``_SUCCESS`` marker) is at ``path``."""
    jvm = spark.sparkContext._jvm
    marker = jvm.org.apache.hadoop.fs.Path(path.rstrip("/") + "/_SUCCESS")
    fs = marker.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(marker))


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return bool(p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p))


def replace_file(spark: SparkSession, source: str, target: str) -> None:
    """Move the one file that ``source`` matches to ``target``, in place of what is there, in one step."""
    hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    place = hadoop.Path(target)
    fs = place.getFileSystem(conf)
    (found,) = fs.globStatus(hadoop.Path(source))
    fs.mkdirs(place.getParent())
    overwrite = spark.sparkContext._gateway.new_array(hadoop.Options.Rename, 1)
    overwrite[0] = hadoop.Options.Rename.OVERWRITE
    place = fs.makeQualified(place)
    hadoop.FileContext.getFileContext(place.toUri(), conf).rename(found.getPath(), place, overwrite)


def remove_own_folder(spark: SparkSession, path: str) -> None:
    """Delete a scratch folder this run created itself (never a caller's path)."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(p, True)


def replace_partitions(
    spark: SparkSession, rows: DataFrame, path: str, partition: str, sort_by: tuple[str, ...] = (), values: Iterable = ()
) -> None:
    """Replace the partitions of ``path`` that ``rows`` holds or ``values`` names, leaving the others.

    ``rows`` is usually computed from the partitions it replaces, so it is first
    written to a fresh staging folder; the dynamic partition overwrite then
    reads only the staged copy, never the files it is replacing.  Files are
    sorted by ``sort_by`` so range filters skip row groups.  Partitions of ``values``
    without rows are left empty.
    """
    staging = f"{path.rstrip('/')}_staging/{uuid.uuid4().hex}"
    rows.write.mode("overwrite").partitionBy(partition).parquet(staging)
    staged = spark.read.schema(rows.schema).parquet(staging)
    gone = set(values) - {r[0] for r in staged.select(partition).distinct().collect()} if values else ()
    staged = staged.repartition(partition)
    if sort_by:
        staged = staged.sortWithinPartitions(*sort_by)
    (
        staged.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(partition)
        .parquet(path)
    )
    empty_partitions(rows, path, partition, gone)
    remove_own_folder(spark, staging)


def empty_partitions(rows: DataFrame, path: str, partition: str, values: Iterable) -> None:
    """Overwrite partitions of ``path`` with no rows, since a dynamic overwrite only replaces those with some."""
    for value in values:
        rows.sparkSession.createDataFrame([], rows.drop(partition).schema).write.mode("overwrite").parquet(f"{path.rstrip('/')}/{partition}={value}")
