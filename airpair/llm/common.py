"""Helpers that several corpus operators share."""

from __future__ import annotations

from collections.abc import Callable
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airpair.streaming.scratch import run_folder

#: Where the copies lie that this process has written and not released.
_folders: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()
#: Has Spark delete the shuffle files of a query as soon as it ends.
_FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
WORD_BREAK = r"[\x20\x09-\x0D]+"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once per row, however often the body uses it."""
    return F.element_at(F.transform(F.array(value), body), 1)


def words(text: Column) -> Column:
    """The words of a text, split at spaces and control blanks; null gives none."""
    return F.filter(F.split(F.coalesce(text, F.lit("")), WORD_BREAK), lambda w: w != "")


def saved(df: DataFrame) -> DataFrame:
    """Write ``df`` as Parquet under the shared checkpoint folder and go on from the written copy.

    The copy outlives lost executors.  It stays there until it is released;
    what results still read remains, so clear the folder when the session is over.
    What was shuffled for it is gone when this returns, so disks hold the
    shuffles of one step and not of all.
    """
    path, conf = run_folder(df.sparkSession, "step"), df.sparkSession.conf
    was = conf.get(_FREE_SHUFFLES, "false")
    conf.set(_FREE_SHUFFLES, "true")
    try:
        df.write.parquet(path)
    finally:
        conf.set(_FREE_SHUFFLES, was)
    copy = df.sparkSession.read.schema(df.schema).parquet(path)
    _folders[copy] = path
    return copy


def release(*tables: DataFrame) -> None:
    """Delete copies that :func:`saved` returned and nothing reads any more."""
    for copy in tables:
        path = copy.sparkSession._jvm.org.apache.hadoop.fs.Path(_folders.pop(copy))
        path.getFileSystem(copy.sparkSession._jsc.hadoopConfiguration()).delete(path, True)


def identified(docs: DataFrame, *columns: str) -> DataFrame:
    """Add ``_id_a``, ``_id_b``: 128 bits that only rows equal in ``columns`` share; nulls count as values."""
    cols = [F.col(c) for c in columns]
    nulls = [F.col(c).isNull() for c in columns]
    return docs.withColumns({"_id_a": F.xxhash64(*cols, *nulls), "_id_b": F.xxhash64(F.lit(1), *cols, *nulls)})
