"""Result files of streaming runs read back as numbered lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

LINE_SCHEMA = T.StructType([
    T.StructField("path", T.StringType()), T.StructField("line_no", T.LongType()), T.StructField("line", T.StringType()),
])


def qualify(spark: SparkSession, path: str) -> str:
    """``path`` as its file system writes it (scheme included), the form ``scan_result_files`` returns."""
    jvm = spark._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return str(p.getFileSystem(spark._jsc.hadoopConfiguration()).makeQualified(p).toString()).rstrip("/")


def scan_result_files(spark: SparkSession, roots: list[str]) -> DataFrame:
    """Every line of every file under the given output roots as (path, line_no, line).

    A root that does not exist contributes no rows.  Files are read whole and
    split into numbered lines; each is one task's output of one batch.
    """
    jvm = spark._jvm
    conf = spark._jsc.hadoopConfiguration()
    present = [r for r in roots if jvm.org.apache.hadoop.fs.Path(r).getFileSystem(conf).exists(jvm.org.apache.hadoop.fs.Path(r))]
    if not present:
        return spark.createDataFrame([], LINE_SCHEMA)
    files = spark.read.option("recursiveFileLookup", "true").text(present, wholetext=True)
    # A file ending in a newline has no line after that newline.
    body = F.regexp_replace(F.col("value"), "\n$", "")
    lines = files.select(F.input_file_name().alias("path"), F.posexplode(F.split(body, "\n")).alias("_i", "line"))
    # Local files come back as file:///...; the file system writes file:/...
    path = F.regexp_replace(F.col("path"), "^file:///", "file:/")
    return lines.select(path.alias("path"), (F.col("_i") + 1).cast("long").alias("line_no"), "line")
