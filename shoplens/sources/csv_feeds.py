"""CSV feed readers: typed by header name, inferred from values, or bound by
position to a raw staging table.

Every reader is a lazy scan.  Bad fields fail the Spark job that first runs
the scan (``raise_error`` inside the projection), so a load that writes to a
staging location first never leaves a half-parsed table behind.  Parsing
stays in JVM expressions: no Python touches a row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

DATE_FORMAT = "yyyy-MM-dd"
# Landing times are written with their UTC offset so they parse to the same
# instant whatever the session time zone.
TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"


class FeedFormatError(ValueError):
    """A feed file does not have the columns its table declares."""


def _raw_csv(spark: SparkSession, path: str, null_value: str = "",
             schema: T.StructType | None = None, options: dict[str, str] | None = None
             ) -> DataFrame:
    reader = (spark.read.option("header", True).option("nullValue", null_value)
              .option("mode", "FAILFAST"))
    if schema is not None:
        reader = reader.schema(schema).option("enforceSchema", True)
    for k, v in (options or {}).items():
        reader = reader.option(k, v)
    return reader.csv(path)


def _fail(message: str, raw: Column) -> Column:
    return F.raise_error(F.concat(F.lit(message), F.coalesce(raw, F.lit("<empty>"))))


def parse_column(raw: Column, dtype: T.DataType, name: str, required: bool,
                 date_format: str = DATE_FORMAT,
                 timestamp_format: str = TIMESTAMP_FORMAT) -> Column:
    """Parse one text column to ``dtype``, failing the job on a value that
    does not parse, or on an empty field when ``required``."""
    if isinstance(dtype, T.DateType):
        # A time of day after the date is dropped.
        parsed = F.coalesce(F.try_to_date(raw, date_format),
                            F.try_to_timestamp(raw, F.lit(f"{date_format} HH:mm:ss")).cast("date"))
        if date_format == DATE_FORMAT:
            # A cast is much faster, but takes other forms too; dates print in this one.
            plain = raw.try_cast(dtype)
            parsed = F.when(plain.cast("string") == raw, plain).otherwise(parsed)
    elif isinstance(dtype, T.TimestampType):
        parsed = F.try_to_timestamp(raw, F.lit(timestamp_format))
    elif isinstance(dtype, T.StringType):
        parsed = raw
    else:
        parsed = raw.try_cast(dtype)
    bad = F.when(raw.isNotNull(), _fail(f"column {name}: cannot read as {dtype.simpleString()}: ", raw))
    if required:
        bad = bad.otherwise(_fail(f"column {name}: empty field", raw))
    return F.coalesce(parsed, bad.cast(dtype)).alias(name)  # parses each field once


def read_typed_csv(spark: SparkSession, path: str, schema: T.StructType,
                   required: Sequence[str] = (), date_format: str = DATE_FORMAT,
                   null_value: str = "", options: dict[str, str] | None = None) -> DataFrame:
    """A CSV feed with a header, typed by ``schema`` and bound by header name.

    The file may list its columns in any order; extra columns are ignored and
    a missing one raises ``FeedFormatError``.  When ``path`` holds several
    files, every file's header must match the first one's (checked while
    reading), so no file binds its fields to the wrong columns.  An empty
    field is NULL, except in ``required`` columns where it fails the job, as
    does any value that does not parse (non-numeric integer, unparseable date).
    """
    header = _raw_csv(spark, path, null_value, options=options).columns
    missing = [f.name for f in schema.fields if f.name not in header]
    if missing:
        raise FeedFormatError(f"{path}: header lacks columns {missing}; has {header}")
    text = T.StructType([T.StructField(c, T.StringType(), True) for c in header])
    raw = _raw_csv(spark, path, null_value, schema=text,
                   options={**(options or {}), "enforceSchema": "false"})
    return raw.select(*[
        parse_column(F.col(f.name), f.dataType, f.name, f.name in required, date_format)
        for f in schema.fields])


_WHOLE = r"^\s*[+-]?[0-9]+\s*$"
_DECIMAL = r"^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"


def infer_csv_schema(raw: DataFrame) -> T.StructType:
    """Column types from the values of an all-text frame, in one aggregate:
    only whole numbers (within 64 bits) gives BIGINT, numbers with decimals
    DOUBLE, anything else STRING.  Empty fields do not vote; dates stay text.
    """
    checks = []
    for c in raw.columns:
        v = F.col(f"`{c}`")
        present = v.isNotNull()
        checks.append(F.count_if(present & ~(v.rlike(_WHOLE) & v.try_cast("bigint").isNotNull()))
                      .alias(f"{c}__not_whole"))
        checks.append(F.count_if(present & ~v.rlike(_DECIMAL)).alias(f"{c}__not_decimal"))
    counts = raw.agg(*checks).first()
    fields = []
    for c in raw.columns:
        if counts[f"{c}__not_whole"] == 0:
            dtype = T.LongType()
        elif counts[f"{c}__not_decimal"] == 0:
            dtype = T.DoubleType()
        else:
            dtype = T.StringType()
        fields.append(T.StructField(c, dtype, True))
    return T.StructType(fields)


def read_inferred_csv(spark: SparkSession, path: str, null_value: str = "") -> DataFrame:
    """A CSV feed whose column types are inferred from its values (one extra
    pass over the file), with names and order from the header; with several
    files, every header must match the first."""
    header = _raw_csv(spark, path, null_value).columns
    text = T.StructType([T.StructField(c, T.StringType(), True) for c in header])
    raw = _raw_csv(spark, path, null_value, schema=text, options={"enforceSchema": "false"})
    schema = infer_csv_schema(raw)
    return raw.select(*[F.trim(F.col(f"`{f.name}`")).cast(f.dataType).alias(f.name)
                        if not isinstance(f.dataType, T.StringType) else F.col(f"`{f.name}`")
                        for f in schema.fields])


def read_positional_csv(spark: SparkSession, path: str, columns: Sequence[str],
                        target: T.StructType, max_chars: dict[str, int] | None = None,
                        null_value: str = "", tag_rows: bool = False) -> DataFrame:
    """A CSV file bound by position to ``columns`` (the header line is skipped,
    not matched), cast to the types ``target`` declares for those columns.

    Integers out of range for their type, non-numeric numbers and texts
    longer than ``max_chars`` fail the job.  Text columns keep the value as
    written; decimals keep their written digits.  ``tag_rows`` adds the file
    split and row tags that ``number_tagged_rows`` numbers in file order.
    """
    text_schema = T.StructType([T.StructField(c, T.StringType(), True) for c in columns])
    raw = _raw_csv(spark, path, null_value, schema=text_schema)
    types = {f.name: f.dataType for f in target.fields}
    out = []
    for c in columns:
        dtype = types[c]
        col = parse_column(F.col(c), dtype, c, required=False)
        limit = (max_chars or {}).get(c)
        if limit is not None:
            col = F.when(F.length(F.col(c)) > limit,
                         _fail(f"column {c}: longer than {limit} characters: ", F.col(c))
                         ).otherwise(col).alias(c)
        out.append(col)
    if tag_rows:
        out += [F.col("_metadata.file_path").alias("_split_file"),
                F.col("_metadata.file_block_start").alias("_split_start"),
                F.monotonically_increasing_id().alias("_row_tag")]
    return raw.select(*out)


def with_serial_id(df: DataFrame, name: str, start: int = 0) -> DataFrame:
    """Number the rows ``start + 1``, ``start + 2``, ... in file order, without
    gaps or repeats.

    Rows are tagged with their file split and a per-task increasing id; a
    small table of per-split counts (one row per split, not per row) turns
    into running offsets, and each row's number is its split's offset plus
    its position inside the split.  ``df`` must be a direct file scan.
    The tagged rows are read twice, so callers should stage ``df`` first when
    the source is expensive.
    """
    tagged = df.select("*", F.col("_metadata.file_path").alias("_split_file"),
                       F.col("_metadata.file_block_start").alias("_split_start"),
                       F.monotonically_increasing_id().alias("_row_tag"))
    return number_tagged_rows(tagged, name, start)


def number_tagged_rows(tagged: DataFrame, name: str, start: int = 0) -> DataFrame:
    """Second half of ``with_serial_id`` for rows already carrying
    ``_split_file``, ``_split_start`` and ``_row_tag``."""
    split = ["_split_file", "_split_start"]
    splits = tagged.groupBy(*split).agg(F.count(F.lit(1)).alias("_rows"),
                                        F.min("_row_tag").alias("_first_tag"))
    # One row per file split, so this unpartitioned running sum is small.
    in_order = Window.orderBy(*split).rowsBetween(Window.unboundedPreceding, -1)
    offsets = splits.select(*split, "_first_tag",
                            F.coalesce(F.sum("_rows").over(in_order), F.lit(0)).alias("_offset"))
    body = [c for c in tagged.columns if c not in (*split, "_row_tag")]
    numbered = tagged.join(F.broadcast(offsets), split, "inner").select(
        (F.lit(start) + F.col("_offset") + (F.col("_row_tag") - F.col("_first_tag")) + 1)
        .cast("long").alias(name), *body)
    return numbered
