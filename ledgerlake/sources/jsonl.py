"""JSON Lines change files.

Reading keeps every line: a line that is not one JSON object is not dropped
but surfaces with its text, so bad deliveries can be set aside with a reason.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

from ledgerlake.functions.parsing import amount_decimal, iso_timestamp
from ledgerlake.operators.validate import transaction_reason
from ledgerlake.schemas import TXN_WIRE_FIELDS

CORRUPT = "corrupt_line"


def read_jsonl_inferred(spark: SparkSession, path: str) -> DataFrame:
    """Read a folder of JSON Lines files, the reader inferring names and
    types; unreadable lines land in `corrupt_line`."""
    return (spark.read.option("columnNameOfCorruptRecord", CORRUPT)
            .option("mode", "PERMISSIVE").json(path))


def file_lines(reader: DataFrameReader | DataStreamReader, path: str) -> DataFrame:
    """Lines of text files, read at once or as a stream, with the file and the
    split that each comes from; `number_lines` takes them."""
    return reader.text(path).select(
        F.col("value").alias("line"), F.col("_metadata.file_path").alias("src_file"),
        F.col("_metadata.file_block_start").alias("split"))


def number_lines(lines: DataFrame) -> DataFrame:
    """Lines with their 1-based number in their file.

    A large file is read in several splits, each by one task.  The ids that Spark
    gives to rows go up by one within a task, so a line's number follows from the
    first id of its split and the lines of earlier splits of its file: one short row
    for each split, sent to all tasks, while the lines stay where they were read."""
    raw = lines.withColumn("_pos", F.monotonically_increasing_id())
    per_split = raw.groupBy("src_file", "split").agg(F.min("_pos").alias("_first"), F.count(F.lit(1)).alias("_n"))
    earlier = Window.partitionBy("src_file").orderBy("split").rowsBetween(
        Window.unboundedPreceding, -1)
    offsets = per_split.select("src_file", "split", (F.coalesce(F.sum("_n").over(earlier), F.lit(0)) - F.col("_first") + 1).alias("_off"))
    return (raw.join(F.broadcast(offsets), ["src_file", "split"])
            .select("src_file", (F.col("_off") + F.col("_pos")).cast("int").alias("line_no"), "line"))


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Raw lines of text files with their file and 1-based line number."""
    return number_lines(file_lines(spark.read, path))


def _clean(line):
    # drop a leading byte-order mark and outer white space
    return F.regexp_replace(F.regexp_replace(line, "^﻿", ""), r"^\s+|\s+$", "")


def _is_object(text):
    return text.startswith("{") & text.endswith("}")


# A JSON number right after "field":, kept as written.  The readers of JSON give
# numbers a type before they make text of them, which changes digits or zeros.
_NUMBER = r"(-?(?:0|[1-9][0-9]*)(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?)\s*[,}]"


def _exact_number(field: str):
    """A field's text, and for a number the digits as written.  Nested objects
    may hold the same name, so the number must equal the field's own value."""
    own = F.try_variant_get("_v", f"$.{field}", "variant")
    value = F.try_variant_get("_v", f"$.{field}", "string").try_cast("decimal(38,18)")
    written = F.filter(F.regexp_extract_all("_text", F.lit(f'"{field}"\\s*:\\s*{_NUMBER}'), F.lit(1)),
                       lambda n: n.try_cast("decimal(38,18)").eqNullSafe(value))
    is_number = F.schema_of_variant(own).rlike("^(BIGINT|DECIMAL|DOUBLE|FLOAT)")
    return F.when(is_number, F.coalesce(F.get(written, F.lit(0)), f"_p.{field}")).otherwise(F.col(f"_p.{field}"))


def parse_lines(lines: DataFrame, fields=TXN_WIRE_FIELDS, keep=()) -> DataFrame:
    """Parse raw JSON lines (columns src_file, line_no, line) into text fields.

    Fields are taken by name in any order; a JSON number keeps its decimal
    text, true/false become 'true'/'false', absent or null fields are null,
    other fields are ignored.  A line that is not one JSON object gives null
    fields and `corrupt_line` holding the line as given.  `keep` names columns
    of `lines` to carry along."""
    schema = ArrayType(StructType([StructField(f, StringType()) for f in fields]))
    text = _clean(F.col("line"))
    # As the only element of an array, a line with anything after its object fails.
    parsed = F.from_json(F.concat(F.lit("["), text, F.lit("]")), schema,
                         {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"})
    df = (lines.withColumn("_text", text).withColumn("_all", parsed)
          .withColumn("_p", F.get("_all", F.lit(0))).withColumn("_v", F.try_parse_json("_text")))
    bad = ~F.coalesce(_is_object(F.col("_text")) & (F.size("_all") == 1) & F.col("_p").isNotNull(), F.lit(False))
    cols = [F.when(bad, F.lit(None).cast("string")).otherwise(_exact_number(f)).alias(f)
            for f in fields]
    keep = [c for c in lines.columns if c not in {"src_file", "line_no", *fields} and c in keep]
    return df.select("src_file", "line_no", *keep, *cols,
                     F.when(bad, F.col("line")).alias(CORRUPT))


# A JSON string with its quotes, and a field with a text, number or word as its value.
_STRING = r'"[^"\\]*+(?:\\.[^"\\]*+)*+"'
_NAME_PART = rf'{_STRING}\s*+:\s*+'
_FIELD = rf'{_NAME_PART}(?:{_STRING}|[^\s"{{}}\[\],:]++)'


def replace_value(line: str, field: str, values: list[str], new: str) -> Column:
    """A line that holds one JSON object, with `new` as the value of `field` where it
    is one of `values`; every other character stays.  Fields of nested objects
    are other fields.

    The line is cut into fields, texts and what lies between them, so that brackets
    within texts don't count when the depth is followed."""
    pieces = F.regexp_extract_all(line, F.lit(rf'(?s){_FIELD}|{_STRING}|[^"]++'), F.lit(0))
    start = F.struct(F.lit(0).alias("depth"), F.lit("").alias("text"))

    def add(done: Column, piece: Column) -> Column:
        is_text = piece.startswith('"')
        opened = F.length(F.regexp_replace(piece, r"[^{\[]", "")) - F.length(F.regexp_replace(piece, r"[^}\]]", ""))
        own = F.from_json(F.concat(F.lit("{"), piece, F.lit("}")), StructType([StructField(field, StringType())]))[field]
        named = F.regexp_replace(piece, rf"(?s)^({_NAME_PART}).*$", f'$1"{new}"')
        return F.struct((done["depth"] + F.when(is_text, 0).otherwise(opened)).alias("depth"),
                        F.concat(done["text"], F.when(is_text & (done["depth"] == 1) & own.isin(values), named).otherwise(piece)).alias("text"))
    return F.aggregate(pieces, start, add, lambda done: done["text"])


def line_reason(change_reason: Column) -> Column:
    """First reason a parsed line cannot be used, or None: it is empty, not one
    JSON object, or holds a change that fails a rule."""
    unreadable = F.when(_clean(F.col(CORRUPT)) == "", "empty").otherwise("not_json")
    return F.when(F.col(CORRUPT).isNotNull(), unreadable).otherwise(change_reason)


def parse_late_lines(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Typed, valid late change lines (one per distinct src_file, line_no) and
    the set-aside lines with their text and reason."""
    distinct = lines.dropDuplicates(["src_file", "line_no"])
    parsed = parse_lines(distinct, keep=["line"])
    parsed = parsed.withColumn("reason", line_reason(transaction_reason(parsed)))
    good = parsed.where(F.col("reason").isNull()).select(
        "src_file", "line_no", "tx_id", iso_timestamp("event_time").alias("event_time"),
        "merchant_id", "user_id", amount_decimal("amount").alias("amount"), "currency", "status",
        "op")
    bad = parsed.where(F.col("reason").isNotNull()).select("src_file", "line_no", "line", "reason")
    return good, bad


def write_jsonl(df: DataFrame, path: str, partition_by=("batch_no", "kind"), compression: str = "none") -> None:
    """Write records as UTF-8 JSON Lines, one folder per partition value;
    null fields are written as JSON null, text stays text.  Rows are
    rebalanced on the folder columns, so each folder gets few files and an
    outsized one is split."""
    if partition_by:
        df = df.hint("rebalance", *partition_by)
    (df.write.mode("overwrite").option("ignoreNullFields", False).option("encoding", "UTF-8").option("compression", compression)
     .partitionBy(*partition_by).json(path))


def change_kind(src_file):
    """Kind of change named by a delivered file: new, upd or del."""
    return F.nullif(F.regexp_extract(src_file, r"_(new|upd|del)\.jsonl$", 1), F.lit(""))


def write_change_feed(changes: DataFrame, path: str) -> None:
    """Write each distinct delivered line once as a JSON object of the eight
    wire fields (all text, amount included), one folder per batch and kind.  The
    files are compressed with gzip, as plain ones take many times the space."""
    lines = changes.dropDuplicates(["src_file", "line_no"])
    out = lines.select(*[F.col(c).cast("string").alias(c) for c in TXN_WIRE_FIELDS],
                       "batch_no", change_kind(F.col("src_file")).alias("kind"))
    write_jsonl(out, path, partition_by=("batch_no", "kind"), compression="gzip")


def read_change_feed(spark: SparkSession, path: str) -> DataFrame:
    """Read a written change feed back with batch_no and kind from the
    folder names and all fields as text."""
    schema = StructType([StructField(f, StringType()) for f in TXN_WIRE_FIELDS])
    df = spark.read.schema(schema).json(path)
    # partition columns are discovered from the folder names
    return df.select(F.col("batch_no").cast("int"), F.col("kind").cast("string"),
                     *TXN_WIRE_FIELDS)
