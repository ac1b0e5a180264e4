"""Read order lines from CSV exports with varying schemas and possibly malformed rows.

Spark's CSV reader applies one header to all files and silently repairs malformed quoting. Exports
are therefore read as text lines, paired with their own file's header, and validated with column
expressions. Each record is one comma-delimited line with RFC 4180 quoting; nothing is trimmed.

Both readers return *records*: ``file_name``, ``line`` and the ``layout`` of the file's header. Both
exclude files whose ``file_name`` appears in the ``skip`` DataFrame.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyline.functions.reshape import create_single_row_df
from tallyline.sources.order_lines import LINE_COLUMNS, typed_lines
from tallyline.stats.joins import lookup_join
from tallyline.storage.files import glob_names
from tallyline.storage.scratch import materialize

RECORD_COLUMNS = ("file_name", "line", "layout")
# Strings that represent null in the exports.
MISSING_MARKERS = ("", "NA", "N/A", "NULL", "NaN")
NUMBER_COLUMNS = ("quantity", "placed_gmv")
PLAIN_NUMBER = r"\A-?[0-9]{1,15}(\.[0-9]{1,2})?\z"
BYTE_ORDER_MARK = r"\A\x{FEFF}"
# Possessive quantifiers keep matching linear-time and avoid stack overflows on long fields.
FIELD = r'"(?:[^"]++|"")*+"|[^",]*+'
WELL_QUOTED = rf"\A(?:{FIELD})(?:,(?:{FIELD}))*+\z"
# Files larger than this are parsed by multiple tasks.
LARGE_FILE_BYTES = 8 * 1024**2


def _parse_fields(line: Column) -> Column:
    """Parse a line into unquoted fields, or return null if its quoting is malformed."""
    raw_fields = F.regexp_extract_all(
        F.concat(line, F.lit(",")), F.lit(f"({FIELD}),"), 1
    )

    def unquote(field: Column) -> Column:
        inner = F.replace(
            F.substring(field, 2, F.length(field) - 2), F.lit('""'), F.lit('"')
        )
        return F.when(field.startswith('"'), inner).otherwise(field)

    return F.when(~line.contains('"'), F.split(line, ",")).when(
        line.rlike(WELL_QUOTED), F.transform(raw_fields, unquote)
    )


def _with_header_layout(files: DataFrame) -> DataFrame:
    """Add a ``layout`` struct of the header's field count and column positions (null if absent)."""
    positions = [
        f"int(nullif(array_position(names, '{name}'), 0)) {name}"
        for name in LINE_COLUMNS
    ]
    return (
        files.withColumn("names", _parse_fields(F.col("header")))
        .withColumn(
            "layout", F.expr(f"struct(array_size(names) width, {', '.join(positions)})")
        )
        .drop("names")
    )


def _exclude_files(rows: DataFrame, skip: DataFrame | None) -> DataFrame:
    return rows if skip is None else rows.join(skip, "file_name", "left_anti")


def _split_texts(texts: DataFrame) -> DataFrame:
    """Split whole-file ``csv_text`` values into records; no header join is needed."""
    lines = F.split(F.regexp_replace("csv_text", BYTE_ORDER_MARK, ""), r"\r?\n")
    file_lines = texts.select("file_name", F.array_remove(lines, "").alias("lines"))
    return (
        _with_header_layout(file_lines.withColumn("header", F.get("lines", 0)))
        .select(
            "file_name", "layout", F.posexplode_outer("lines").alias("position", "line")
        )
        .filter("position > 0")
        .select(*RECORD_COLUMNS)
    )


def _join_headers(text_lines: DataFrame) -> DataFrame:
    """Build records by joining each LF-delimited ``value`` to its file's header layout.

    The header is the non-empty line with the lowest ``position``. Positions are only stable within
    one scan, since file splits can change. The header is therefore filtered out by value, and any
    later duplicates of it are restored. An unterminated last line is handled the same way, so it
    keeps any trailing carriage return.
    """
    is_non_empty = r"value NOT IN ('', '\r')"
    # Apart from values and line feeds, a file can only contain a 3-byte byte-order mark (BOM).
    is_unterminated = "sum(octet_length(value) + 1) - max(file_size) IN (1, -2)"
    files = text_lines.groupBy("file_name").agg(
        F.expr(f"min_by(value, position) FILTER (WHERE {is_non_empty}) AS first"),
        F.expr(f"if({is_unterminated}, max_by(value, position), NULL) AS last"),
        F.expr(
            f"min(position) FILTER (WHERE {is_non_empty}) < max(position) AS has_data"
        ),
        F.count("*").alias("n_lines"),
    )
    files = materialize(
        _with_header_layout(
            files.filter("has_data").withColumn(
                "header", _strip_carriage_return("first")
            )
        )
    )
    lines = lookup_join(
        text_lines.select("file_name", "value"), files, "file_name", "inner"
    )

    def to_records(rows: DataFrame, line_col: str) -> DataFrame:
        return rows.select("file_name", F.col(line_col).alias("line"), "layout")

    last_lines = to_records(files.filter("last IS NOT NULL"), "last")
    matches_boundary = F.expr("value = first OR value <=> last")
    duplicates = to_records(lines.filter(matches_boundary), "value")
    duplicates = duplicates.exceptAll(to_records(files, "first").union(last_lines))
    terminated = to_records(lines.filter(~matches_boundary), "value").union(duplicates)
    return (
        terminated.withColumn("line", _strip_carriage_return("line"))
        .union(last_lines)
        .filter("line != ''")
    )


def _strip_carriage_return(value: str) -> Column:
    """Strip the trailing carriage return left by a CRLF line ending."""
    return F.expr(
        rf"if(endswith({value}, '\r'), left({value}, length({value}) - 1), {value})"
    )


def records_from_texts(exports: DataFrame, skip: DataFrame | None = None) -> DataFrame:
    """Extract records from files stored one per row as ``file_name`` and ``csv_text``."""
    texts = _exclude_files(exports, skip)
    is_large = F.octet_length("csv_text") > LARGE_FILE_BYTES
    rebalanced = _split_texts(texts.filter(is_large)).hint("rebalance")
    return _split_texts(texts.filter(~is_large)).unionByName(rebalanced)


def records_from_files(
    spark: SparkSession, path: str, skip: DataFrame | None = None
) -> DataFrame:
    """Read records from a CSV file or a directory of CSV files.

    Small files are read whole and never shuffled. Large files are read line by line in splits,
    where Spark itself strips a leading BOM. Both paths produce the same records. Spark ignores
    files whose names start with ``_`` or ``.``; each such CSV yields a record with a null ``line``.
    """
    file_name = "url_decode(replace(_metadata.file_name, '+', '%2B')) AS file_name"
    is_large = F.col("_metadata.file_size") > LARGE_FILE_BYTES
    texts = spark.read.text(path, wholetext=True).filter(~is_large)
    texts = texts.selectExpr(file_name, "value AS csv_text")
    position = (
        "struct(_metadata.file_block_start, monotonically_increasing_id()) AS position"
    )
    text_lines = spark.read.text(path, lineSep="\n").filter(is_large)
    text_lines = text_lines.selectExpr(
        file_name, position, "value", "_metadata.file_size"
    )
    records = _split_texts(_exclude_files(texts, skip)).union(
        _join_headers(_exclude_files(text_lines, skip))
    )
    if hidden_files := glob_names(spark, f"{path}/[_.]*.[cC][sS][vV]"):
        hidden_records = create_single_row_df(
            spark, F.explode(F.lit(hidden_files)).alias("file_name")
        )
        return records.unionByName(
            _exclude_files(hidden_records, skip), allowMissingColumns=True
        )
    return records


def validate_records(records: DataFrame) -> DataFrame:
    """Map each record's fields to the order-line columns as strings and validate them.

    ``reason`` is null for valid lines. Invalid lines keep their raw text in ``rejected_line``.
    """
    markers = ", ".join(f"'{marker}'" for marker in MISSING_MARKERS)
    field_exprs = [
        f"try_element_at(fields, layout.{name}) AS {name}" for name in LINE_COLUMNS
    ]
    normalized = {
        name: F.expr(f"if({name} IN ({markers}), NULL, {name})")
        for name in LINE_COLUMNS
    }
    reason = (
        F.when(F.isnull("line"), "hidden file name")
        .when(F.isnull("layout.width"), "unreadable header")
        .when(F.isnull("fields"), "broken quoting")
        .when(F.array_size("fields") > F.col("layout.width"), "too many fields")
    )
    for name in NUMBER_COLUMNS:
        reason = reason.when(~F.col(name).rlike(PLAIN_NUMBER), f"unreadable {name}")
    return (
        records.withColumn("fields", _parse_fields(F.col("line")))
        .selectExpr("*", *field_exprs)
        .withColumns(normalized)
        .withColumn("reason", reason)
        .selectExpr(
            "file_name",
            *LINE_COLUMNS,
            "reason",
            "if(reason IS NULL, NULL, line) AS rejected_line",
        )
    )


def accepted_lines(validated: DataFrame) -> DataFrame:
    """Return the valid lines from :func:`validate_records`, cast to the order-line schema.

    An invalid date becomes null and does not cause the line to be rejected.
    """
    return typed_lines(
        validated.filter("reason IS NULL").select("file_name", *LINE_COLUMNS)
    )


def rejected_lines(validated: DataFrame) -> DataFrame:
    """Return the raw text of each invalid line with its file name and rejection reason."""
    return validated.filter("reason IS NOT NULL").selectExpr(
        "file_name", "rejected_line AS line", "reason"
    )
