"""Reading delivered dump files: semicolon-separated UTF-8 text with a header.

Every column is read as a nullable string, bound by its header name (never by
position, so a reordered file reads the same), and never type-inferred: codes
keep their leading zeros and ``1.0`` stays different from ``1.00``. An empty
field is NULL; leading spaces, accents and Unicode forms are kept byte for
byte. Gzip-compressed files are read transparently (each by one task, as gzip
cannot be split; the deduplication shuffle that follows spreads the work).
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapdelta.functions.columns import FILE_ID, qcols

SEPARATOR = ";"
HEADERS_AT_ONCE = 16

# File id taken from the file name: the leading digits of its base name.
FILE_ID_PATTERN = r"([0-9]+)[^/]*$"


def _first_line(spark: SparkSession, path: str) -> str | None:
    """The first line of a text file, decompressed by its name's ending; reads no more than a buffer of it."""
    jvm, conf = spark.sparkContext._jvm, spark.sparkContext._jsc.hadoopConfiguration()
    file = jvm.org.apache.hadoop.fs.Path(path)
    codec = jvm.org.apache.hadoop.io.compress.CompressionCodecFactory(conf).getCodec(file)
    stream = file.getFileSystem(conf).open(file)
    try:
        text = codec.createInputStream(stream) if codec else stream
        return jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(text, "UTF-8")).readLine()
    finally:
        stream.close()


def _by_header(spark: SparkSession, paths: list[str]) -> list[list[str]]:
    """The files below ``paths`` grouped by their header line; files without any line are left out.

    One job lists the files. Their first lines are then read through the file system, many at
    a time and without a job each. There are as many files as deliveries.
    """
    found = [r[0] for r in spark.read.format("binaryFile").load(paths).select("path").collect()]
    groups = defaultdict(list)
    with ThreadPoolExecutor(HEADERS_AT_ONCE) as pool:
        for path, header in zip(found, pool.map(partial(_first_line, spark), found), strict=True):
            if header:
                groups[header.removeprefix("\ufeff")].append(path)
    return list(groups.values())


def read_dump_csv(spark: SparkSession, paths: str | Sequence[str], payload: Sequence[str] | None = None, file_ids: bool = False, **options) -> DataFrame:
    """Delivered dump files as a table of strings, columns matched by header name.

    The files may differ in column order. With ``payload``, columns are returned in
    that order and a file lacking one of them is an error. ``file_ids`` adds the
    ``file_id`` in each file's name. Options such as ``quote`` pass through to the reader.
    """
    reader = spark.read.option("header", True).option("sep", SEPARATOR).option("encoding", "UTF-8")
    reader = reader.option("inferSchema", False).option("enforceSchema", False).option("mode", "PERMISSIVE")
    for k, v in options.items():
        reader = reader.option(k, v)
    paths = [paths] if isinstance(paths, str) else list(paths)
    parts = []
    for group in _by_header(spark, paths) or [paths]:
        part = reader.csv(group)
        if payload is not None:
            missing = [c for c in payload if c not in part.columns]
            if missing:
                raise ValueError(f"dump files lack column(s) {missing}")
            part = part.select(*qcols(payload))
        parts.append(with_file_id(part) if file_ids else part)
    return reduce(DataFrame.unionByName, parts)


def with_file_id(df: DataFrame) -> DataFrame:
    """Add ``file_id`` parsed from the name of the file each row was read from."""
    name = F.col("_metadata.file_name")
    return df.select(F.regexp_extract(name, FILE_ID_PATTERN, 1).cast("bigint").alias(FILE_ID), *qcols(df.columns))
