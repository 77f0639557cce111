"""Reader of raw delimited activity files as the source delivers them.

Files carry a header line, are UTF-8 (a byte-order mark is tolerated),
quote fields that contain the delimiter, a quote or a line break, and write
null as an empty field.  Some lines are cut short; their missing trailing
fields read as null.  The raw table's schema is applied as given (no
inference); amounts stay text.

Fields may hold line breaks, so a reader that starts inside a file can't tell
where a record begins.  The quotes before that place tell it: an odd number
leaves a field open.  They are counted first, and files of any size are then
read in parts by many tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from claimcheck.session import materialize, path_exists
from claimcheck.sources.tables import RAW_SCHEMA

TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss[.SSSSSS]"
INGEST_COLUMNS = (
    "crs_id", "Year", "donor_code", "DonorName", "ProjectTitle", "USD_Commitment",
    "USD_Disbursement", "ClimateMitigation", "ClimateAdaptation", "Environment",
    "Biodiversity", "reported_at",
)
_BAD = "_malformed"


def _join_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(block, tail, text): the records of every block of a file, from its lines in order.

    ``tail`` is null for whole records.  It is false for the end of a record
    that an earlier block began, and true for a beginning that a later one ends.
    A file's first record is its header, which is left out.
    """
    block, open_, begun, header, held = None, False, True, False, []

    def ended() -> list:
        return [(block, begun, "\n".join(held))] if held else []

    for batch in batches:
        numbers = batch.column("block").to_numpy()
        odd = pc.count_substring(batch.column("value"), '"').to_numpy() % 2
        cuts = np.flatnonzero(np.diff(numbers)) + 1
        whole, parts = np.zeros(len(numbers), bool), []
        for low, high in zip([0, *cuts], [*cuts, len(numbers)]):
            if low == high:
                continue
            if numbers[low] != block:
                parts += ended()
                block, open_, held = int(numbers[low]), batch.column("open")[int(low)].as_py(), []
                begun, header = not open_, batch.column("first")[int(low)].as_py()
            after = (np.cumsum(odd[low:high]) + open_) % 2 == 1
            before = np.r_[open_, after[:-1]]
            whole[low:high] = ~before & ~after
            if header and whole[low]:
                whole[low] = header = False
            for at in np.flatnonzero(before | after):
                held.append(batch.column("value")[int(low + at)].as_py())
                if not after[at]:
                    parts += [] if header else [(block, None if begun else False, "\n".join(held))]
                    held, begun, header = [], True, False
            open_ = bool(after[-1])
        lines = batch.filter(pa.array(whole))
        yield pa.RecordBatch.from_arrays([lines.column("block"), pa.nulls(len(lines), pa.bool_()), lines.column("value")], _RECORD)
        yield _record_batch(parts)
    yield _record_batch(ended())


_RECORD = ["block", "tail", "text"]


def _record_batch(rows: list) -> pa.RecordBatch:
    columns = zip(*rows) if rows else ([], [], [])
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.int32(), pa.bool_(), pa.string()))], _RECORD)


def read_records(spark: SparkSession, folder: str) -> DataFrame:
    """(text): the records of all files, without header lines and empty lines."""
    # files are divided alike each time that this session reads them, whatever executors come and go
    reader = spark.newSession()
    reader.conf.set("spark.sql.files.minPartitionNum", str(spark.sparkContext.defaultParallelism))
    lines = reader.read.text(folder, lineSep="\n").select(
        "value", F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("start"))
    quotes = F.sum(F.length("value") - F.length(F.replace("value", F.lit('"'), F.lit(""))))
    before = Window.partitionBy("file").orderBy("start").rowsBetween(Window.unboundedPreceding, -1)
    # one row for each block that a task reads
    blocks = materialize(lines.groupBy("file", "start").agg(quotes.alias("quotes")).select(
        "file", "start", (F.col("start") == 0).alias("first"),
        (F.coalesce(F.sum("quotes").over(before), F.lit(0)) % 2 == 1).alias("open"),
        F.row_number().over(Window.orderBy("file", "start")).alias("block")))
    pieces = materialize(lines.join(F.broadcast(blocks), ["file", "start"]).select("value", "block", "open", "first")
                         .mapInArrow(_join_lines, "block int, tail boolean, text string"))
    # a block has at most two parts of records that others hold the rest of
    record = F.count_if("tail").over(Window.orderBy("block", "tail"))
    cut = (pieces.filter("tail is not null").withColumn("record", record).groupBy("record")
           .agg(F.array_sort(F.collect_list(F.struct("block", "tail", "text"))).alias("parts"))
           .select(F.array_join("parts.text", "\n").alias("text")))
    text = pieces.filter("tail is null").select("text").unionByName(cut)
    return text.select(F.regexp_replace("text", "\r$", "").alias("text")).filter("text != ''")


def read_raw_delimited(spark: SparkSession, folder: str, delimiter: str = ",") -> DataFrame:
    """Typed raw rows plus ``padded`` (true for lines cut short).

    Raises FileNotFoundError when the folder does not exist.
    """
    if not path_exists(spark, folder):
        raise FileNotFoundError(f"raw input folder not found: {folder}")
    schema = T.StructType([*RAW_SCHEMA.fields, T.StructField(_BAD, T.StringType())])
    options = {"sep": delimiter, "quote": '"', "escape": '"', "multiLine": "true", "mode": "PERMISSIVE",
               "columnNameOfCorruptRecord": _BAD, "timestampNTZFormat": TIMESTAMP_FORMAT}
    df = read_records(spark, folder).select(F.from_csv("text", schema.simpleString()[7:-1].replace(":", " "), options).alias("r")).select("r.*")
    strings = [f.name for f in RAW_SCHEMA.fields if isinstance(f.dataType, T.StringType)]
    for c in strings:
        df = df.withColumn(c, F.when(F.col(c) == "", F.lit(None)).otherwise(F.col(c)))
    # a malformed value also marks its line, so look for the last column itself
    texts = ", ".join(f"`{f.name}` string" for f in RAW_SCHEMA.fields)
    last = F.from_csv(_BAD, texts, {"sep": delimiter, "quote": '"', "escape": '"'})[RAW_SCHEMA.fields[-1].name]
    return df.withColumn("padded", F.col(_BAD).isNotNull() & last.isNull()).drop(_BAD)


def raw_file_ingest(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    """(typed rows in the ingest columns, one-row count of padded lines)."""
    df = read_raw_delimited(spark, folder)
    counts = df.agg(F.count(F.lit(1)).alias("rows"),
                    F.count("crs_id").alias("rows_with_id"),
                    F.count(F.when(F.col("padded"), 1)).alias("padded_lines"))
    return df.select(*INGEST_COLUMNS), counts


_EXPORT = {"header": True, "quote": '"', "escape": '"', "encoding": "UTF-8", "ignoreLeadingWhiteSpace": False,
           "ignoreTrailingWhiteSpace": False, "timestampNTZFormat": TIMESTAMP_FORMAT}
BYTE_ORDER_MARK = "\ufeff"


def write_delimited(df: DataFrame, path: str, delimiter: str = ",") -> None:
    """Write ``df`` as delimited UTF-8 text that spreadsheet programs open right.

    Every file starts with a byte-order mark and a header line; the mark is
    written as the first letter of the first column's name.  Stages pass
    parquet between them.  The file count follows the DataFrame's partitions.
    """
    first = df.columns[0]
    (df.withColumnRenamed(first, BYTE_ORDER_MARK + first).write.mode("overwrite")
     .options(**_EXPORT, sep=delimiter).csv(path))


def read_delimited(spark: SparkSession, path: str, schema: T.StructType, delimiter: str = ",") -> DataFrame:
    """Rows of files that ``write_delimited`` wrote, with the given schema."""
    return spark.read.schema(schema).options(**_EXPORT, sep=delimiter, multiLine=True).csv(path)
