"""CSV exports and text previews of small results."""

from __future__ import annotations

from pyspark.sql import DataFrame

CSV_TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'Z'"


def export_csv(df: DataFrame, path: str, single_file: bool = False) -> None:
    """Replace the folder at `path` (any Hadoop file-system URI) with UTF-8
    CSV and one header line.  Dates as yyyy-MM-dd, timestamps as ISO-8601 UTC,
    decimals with their scale, nulls as empty fields.  `single_file` funnels
    the rows through one task: only for small check results."""
    out = df.coalesce(1) if single_file else df
    (out.write.mode("overwrite").option("header", True).option("encoding", "UTF-8")
     .option("dateFormat", "yyyy-MM-dd").option("timestampFormat", CSV_TIME_FORMAT)
     .option("nullValue", "").option("emptyValue", '""').option("escape", '"')
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(path))


def read_csv_export(spark, path: str, schema) -> DataFrame:
    """Read an export back with the table's types.  Empty fields are null and
    quoted empty ones empty text, so no other text may stand for null."""
    return (spark.read.option("header", True).option("multiLine", True).option("escape", '"')
            .option("nullValue", "\u0000").option("emptyValue", "").option("dateFormat", "yyyy-MM-dd")
            .option("timestampFormat", CSV_TIME_FORMAT).schema(schema).csv(path))


def _cell(v) -> str:
    return "NULL" if v is None else str(v)


def text_table(df: DataFrame, n: int) -> str:
    """Render up to n rows as a fixed-width text table, values not truncated.
    Only the bounded preview reaches the Spark driver."""
    rows = df.limit(n).collect()
    cols = df.columns
    cells = [[_cell(v) for v in r] for r in rows]
    widths = [max([len(c)] + [len(r[i]) for r in cells]) for i, c in enumerate(cols)]
    line = "+" + "+".join("-" * (w + 2) for w in widths) + "+"
    out = [line, "| " + " | ".join(c.ljust(w) for c, w in zip(cols, widths)) + " |", line]
    out += ["| " + " | ".join(v.ljust(w) for v, w in zip(r, widths)) + " |" for r in cells]
    out.append(line)
    return "\n".join(out) + "\n"


def save_preview(df: DataFrame, n: int, path: str) -> str:
    """Write the text table of up to n rows as one text file in the folder
    `path` (any Hadoop file-system URI); returns the text."""
    text = text_table(df, n)
    lines = [(ln,) for ln in text.rstrip("\n").split("\n")]
    (df.sparkSession.createDataFrame(lines, "value string").coalesce(1)
     .write.mode("overwrite").text(path))
    return text
