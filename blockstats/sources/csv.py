"""CSV in the study's exchange format.

Exports have a header, text double-quoted with inner quotes doubled, numbers bare, missing
values as an unquoted ``NA`` and, by default, a leading unnamed column of 1-based row numbers.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from urllib.parse import quote

import pyarrow as pa
import pyarrow.csv as pacsv
import pyarrow.fs as pafs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from blockstats.operators.numbering import row_numbers
from blockstats.session import ship_package

NA = "NA"
# Block in which a file is parsed. Where a row does not fit, parsing goes on from there in larger blocks.
BLOCK_BYTES, MOST_BLOCK_BYTES = 1 << 20, 1 << 30


def _field(c: str, dtype: T.DataType) -> Column:
    col = F.col(f"`{c}`")
    if isinstance(dtype, T.StringType):
        text = F.concat(F.lit('"'), F.replace(col, F.lit('"'), F.lit('""')), F.lit('"'))
    else:
        text = col.cast("string")
    return F.coalesce(text, F.lit(NA))


def _quoted(name: str) -> str:
    return '"' + name.replace('"', '""') + '"'


def csv_sink(df: DataFrame, path: str, order_by: Sequence[str] | None = None, row_names: bool = True,
             single_file: bool = False) -> str:
    """Writes ``df`` as CSV text at ``path``, replacing any earlier copy.

    With ``row_names`` the rows are numbered 1..n in ``order_by`` order (distributed numbering)
    and the header's first field is empty. Lines are built JVM-side and written as text, so line breaks
    in quoted fields stay as they are. Every part file starts with the header and reads on its own.
    Rows are range-partitioned and sorted on the order.
    ``single_file`` merges the sorted ranges into one file: meant for the bounded block-year
    exports that analysts take as one file. Without it each range of the order is written in
    parallel as its own headed part file, in part-file order, which is the form for exports that
    grow with the data.
    """
    order = list(order_by or [])
    header_fields = [_quoted(c) for c in df.columns]
    body = df
    if row_names:
        if not order:
            raise ValueError("row numbers need an order")
        body = row_numbers(df, order, "_row")
        header_fields = ['""', *header_fields]
        order = ["_row"]
    line = F.concat_ws(",", *[_field(f.name, f.dataType) for f in body.schema.fields])
    if order:
        body = body.orderBy(*[F.col(c).asc_nulls_last() for c in order])
    if single_file:
        body = body.coalesce(1)
    header = ",".join(header_fields)
    # the lower 33 bits of these ids count the rows of each part
    first = F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1)) == 0
    body.select(F.when(first, F.concat(F.lit(header + "\n"), line)).otherwise(line).alias("value")) \
        .write.mode("overwrite").text(path)
    spark = df.sparkSession
    if spark.read.text(path).isEmpty():
        spark.createDataFrame([(header,)], "value string").coalesce(1).write.mode("overwrite").text(path)
    return path


def csv_text(spark: SparkSession, path: str, columns: Sequence[str]) -> DataFrame:
    """Every field of the CSV files at ``path`` as text under the given names, header rows left out.

    Only an unquoted ``NA`` is null; quoted ``"NA"`` is text. Quoted fields may hold line breaks, so each
    file is parsed by one task, which streams it in blocks. A row of another width fails the read.
    Files are opened through Arrow's file systems.
    """
    ship_package(spark)
    places = [f"c{i}" for i in range(len(columns))]

    def read(stream, done: int, block: int):
        return pacsv.open_csv(
            stream,
            pacsv.ReadOptions(column_names=places, skip_rows_after_names=1 + done, block_size=block, use_threads=False),
            pacsv.ParseOptions(newlines_in_values=True, ignore_empty_lines=False),
            pacsv.ConvertOptions(column_types={c: pa.string() for c in places}, null_values=[NA],
                                 strings_can_be_null=True, quoted_strings_can_be_null=False))

    def parse(batches):
        for batch in batches:
            for file in batch.column(0).to_pylist():
                uri = "file://" + file[len("file:"):] if re.match("file:/(?!/)", file) else file
                system, name = pafs.FileSystem.from_uri(quote(uri, safe=":/"))
                done, block = 0, BLOCK_BYTES
                while block:
                    try:
                        with system.open_input_stream(name) as stream:
                            for rows in read(stream, done, block):
                                done += rows.num_rows
                                yield rows
                        block = 0
                    except pa.ArrowInvalid as error:
                        if "straddling" not in str(error) or block >= MOST_BLOCK_BYTES:
                            raise
                        block *= 8

    files = spark.read.format("binaryFile").load(path).where("length > 0").select("path")
    return files.mapInArrow(parse, ", ".join(f"{c} string" for c in places)).toDF(*columns)


def csv_scan(spark: SparkSession, path: str, schema: T.StructType | str) -> DataFrame:
    """Reads CSV with a header under a declared schema: ``NA`` is missing, ``""`` is empty text.

    Text is kept as written, with its spaces and line breaks. Blank fields of other types are null; a
    value that does not fit its type fails the read.
    """
    fields = (T.StructType.fromDDL(schema) if isinstance(schema, str) else schema).fields
    text = csv_text(spark, path, [f.name for f in fields])
    return text.select(*[_typed(f.name, f.dataType) for f in fields])


def _typed(name: str, dtype: T.DataType) -> Column:
    text = F.col(f"`{name}`")
    return text if isinstance(dtype, T.StringType) else F.nullif(F.trim(text), F.lit("")).cast(dtype).alias(name)


def csv_header(spark: SparkSession, path: str) -> list[str]:
    """Column names in the header of the CSV file, or folder of headed parts, at ``path``."""
    return spark.read.option("header", True).option("escape", '"').option("multiLine", True).csv(path).columns


def infer_types(text: DataFrame) -> T.StructType:
    """For each text column the first of boolean, bigint, double and string that fits all its values.

    Nulls and blanks fit any type, so a column of nothing else is boolean. All rows count, in one
    aggregate; numbers may have spaces around them.
    """
    fits = []
    for i, name in enumerate(text.columns):
        value = F.col(f"`{name}`")
        blank = value.rlike(r"^ *\z")
        tests = [value.rlike(r"^(T|F|TRUE|FALSE|True|False|true|false)\z"),
                 value.rlike(r"^ *[+-]?[0-9]+ *\z") & F.trim(value).try_cast("bigint").isNotNull(),
                 value.rlike(r"^ *([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?|NaN|-?Infinity) *\z")]
        fits += [F.coalesce(F.bool_and(blank | test), F.lit(True)).alias(f"{i}_{k}") for k, test in enumerate(tests)]
    found = text.agg(*fits).first()
    types = [T.BooleanType(), T.LongType(), T.DoubleType()]
    return T.StructType([
        T.StructField(name, next((t for k, t in enumerate(types) if found[f"{i}_{k}"]), T.StringType()))
        for i, name in enumerate(text.columns)])


def csv_table(spark: SparkSession, path: str) -> DataFrame:
    """Reads CSV with a header, its column types inferred from all rows."""
    text = csv_text(spark, path, csv_header(spark, path))
    return text.select(*[_typed(f.name, f.dataType) for f in infer_types(text).fields])


def read_numbered_csv(spark: SparkSession, path: str, schema: T.StructType | str) -> DataFrame:
    """Reads an export written with row names; ``schema`` starts with the row-number column."""
    return csv_scan(spark, path, schema)
