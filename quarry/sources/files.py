"""File formats beyond Parquet and folder layouts: delimited text, JSON lines, ORC, Avro, escaped
text lines, Hadoop sequence files, libsvm; partitioned folders, bucketed, managed and external tables;
file discovery with name patterns and corrupt-file tolerance."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.session import scratch_path

# The Avro source's class name; the short name needs the external module registered.
AVRO_FORMAT = "org.apache.spark.sql.avro.AvroFileFormat"
NULL_MARK = "\\N"


def write_libsvm(df: DataFrame, label: str, vector: str, path: str) -> None:
    """Write 'label i:v ...' lines: 1-based ascending indices, zero slots omitted."""
    entries = F.filter(F.transform(F.col(vector), lambda x, i: F.struct((i + 1).alias("i"), x.alias("v"))),
                       lambda e: e["v"] != 0)
    text = F.concat_ws(" ", F.col(label).cast("double").cast("string"),
                       F.array_join(F.transform(entries, lambda e: F.concat(e["i"].cast("string"), F.lit(":"),
                                                                            e["v"].cast("string"))), " "))
    df.select(text.alias("value")).write.mode("overwrite").text(path)


def write_delimited(df: DataFrame, path: str, sep: str = "|") -> None:
    """Write rows as ``sep``-separated CSV lines; NULL is written as \\N so it stays apart from ''."""
    (df.write.mode("overwrite").option("sep", sep).option("header", False).option("nullValue", NULL_MARK)
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).option("quoteAll", True)
     .option("escape", '"').csv(path))


def read_delimited(spark: SparkSession, path: str, schema: T.StructType, sep: str = "|") -> DataFrame:
    return (spark.read.schema(schema).option("sep", sep).option("header", False).option("nullValue", NULL_MARK)
            .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).option("escape", '"')
            .option("multiLine", True).option("mode", "PERMISSIVE").csv(path))


def _escape(c: Column) -> Column:
    s = c.cast("string")
    esc = F.replace(F.replace(F.replace(F.replace(s, F.lit("\\"), F.lit("\\b")), F.lit("|"), F.lit("\\p")),
                              F.lit("\n"), F.lit("\\n")), F.lit("\r"), F.lit("\\r"))
    return F.when(c.isNull(), F.lit(NULL_MARK)).otherwise(esc)


def _unescape(c: Column) -> Column:
    un = F.replace(F.replace(F.replace(F.replace(c, F.lit("\\p"), F.lit("|")), F.lit("\\n"), F.lit("\n")),
                             F.lit("\\r"), F.lit("\r")), F.lit("\\b"), F.lit("\\"))
    return F.when(c == NULL_MARK, F.lit(None)).otherwise(un)


def to_text_lines(df: DataFrame, sep: str = "|") -> Column:
    """One line per row: fields escaped (backslash, separator, line breaks) and joined by ``sep``;
    NULL is \\N, so the line splits back unambiguously."""
    return F.concat_ws(sep, *[_escape(F.col(c)) for c in df.columns])


def from_text_lines(lines: DataFrame, col: str, schema: T.StructType, sep: str = "|") -> DataFrame:
    """Inverse of ``to_text_lines``: split, unescape and cast each field to ``schema``."""
    parts = F.split(F.col(col), "\\" + sep if sep in ".|^$*+?()[]{}\\" else sep, -1)
    return lines.select(*[_unescape(parts[i]).cast(f.dataType).alias(f.name) for i, f in enumerate(schema.fields)])


def write_text_lines(df: DataFrame, path: str, sep: str = "|") -> None:
    df.select(to_text_lines(df, sep).alias("value")).write.mode("overwrite").text(path)


def read_text_lines(spark: SparkSession, path: str, schema: T.StructType, sep: str = "|") -> DataFrame:
    return from_text_lines(spark.read.text(path), "value", schema, sep)


def stored_as_text(df: DataFrame, purpose: str, sep: str = "|") -> DataFrame:
    """Write ``df`` as text lines in a new folder below the checkpoint root and return a DataFrame reading them."""
    path = scratch_path(df.sparkSession, purpose)
    write_text_lines(df, path, sep)
    return read_text_lines(df.sparkSession, path, df.schema, sep)


def write_sequence_file(df: DataFrame, path: str, sep: str = "|") -> None:
    """Hadoop SequenceFile of (row number, escaped text line).  Sequence files have no DataFrame
    writer, so the (number, line) pairs cross to the RDD writer; numbering stays distributed."""
    from quarry.operators.sampling import number_rows
    lines = df.select(to_text_lines(df, sep).alias("line"), F.monotonically_increasing_id().alias("__o"))
    numbered = number_rows(lines, ["__o"], "n")
    numbered.select("n", "line").rdd.map(lambda r: (int(r[0]), r[1])).saveAsSequenceFile(path)


def read_sequence_file(spark: SparkSession, path: str, schema: T.StructType, sep: str = "|") -> DataFrame:
    pairs = spark.sparkContext.sequenceFile(path).toDF(["n", "line"])
    return from_text_lines(pairs, "line", schema, sep)


def write_format(df: DataFrame, fmt: str, path: str) -> None:
    """Write ``df`` to ``path`` in one of: csv, json, parquet, orc, avro, text, sequence."""
    if fmt == "csv":
        write_delimited(df, path, "|")
    elif fmt == "text":
        write_text_lines(df, path)
    elif fmt == "sequence":
        write_sequence_file(df, path)
    elif fmt == "avro":
        df.write.mode("overwrite").format(AVRO_FORMAT).save(path)
    elif fmt == "json":
        df.write.mode("overwrite").option("ignoreNullFields", True).json(path)
    else:
        df.write.mode("overwrite").format(fmt).save(path)


def read_format(spark: SparkSession, fmt: str, path: str, schema: T.StructType) -> DataFrame:
    """Read back what ``write_format`` wrote, with the declared ``schema``."""
    if fmt == "csv":
        return read_delimited(spark, path, schema, "|")
    if fmt == "text":
        return read_text_lines(spark, path, schema)
    if fmt == "sequence":
        return read_sequence_file(spark, path, schema)
    if fmt == "avro":
        return spark.read.format(AVRO_FORMAT).schema(schema).load(path)
    return spark.read.schema(schema).format(fmt).load(path)


def scan_files(spark: SparkSession, path: str, schema: T.StructType, fmt: str = "parquet", glob: str | None = None,
               recursive: bool = True, ignore_corrupt: bool = True) -> DataFrame:
    """Read every file below ``path`` whose name matches ``glob``, searching sub-folders and skipping
    files that cannot be read; each row carries the file it came from in ``_source_file``."""
    r = spark.read.format(fmt).schema(schema).option("recursiveFileLookup", recursive).option("ignoreCorruptFiles", ignore_corrupt)
    if glob:
        r = r.option("pathGlobFilter", glob)
    return r.load(path).withColumn("_source_file", F.col("_metadata.file_path"))


def list_files(spark: SparkSession, path: str, glob: str | None = None, recursive: bool = True) -> DataFrame:
    """(path, length) of the files below ``path`` matching ``glob``; file contents are not read."""
    r = spark.read.format("binaryFile").option("recursiveFileLookup", recursive)
    if glob:
        r = r.option("pathGlobFilter", glob)
    return r.load(path).select("path", "length")


def skipped_files(spark: SparkSession, path: str, rows: DataFrame, glob: str | None = None) -> DataFrame:
    """Files that matched but contributed no row to ``rows`` (unreadable, or empty)."""
    used = rows.select(F.col("_source_file").alias("path")).distinct()
    return list_files(spark, path, glob).join(used, "path", "left_anti")


def ensure_database(spark: SparkSession, name: str, location: str | None = None) -> None:
    """Create catalog database ``name`` (at ``location`` when given) if it does not exist."""
    loc = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {name}{loc}")
