"""Read and parse CSV extracts of users and orders. Each line is validated independently."""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat,
    get,
    greatest,
    least,
    length,
    lit,
    monotonically_increasing_id,
    regexp_extract_all,
    regexp_replace,
    replace,
    shiftrightunsigned,
    size,
    split,
    url_decode,
    when,
    xxhash64,
)

from lapsewatch.functions.evaluation import isolate_codegen
from lapsewatch.operators.ordered import BLOCK_COL, accumulate, row_number
from lapsewatch.sources.files import RecordStore

_WELL_FORMED_FIELD = r'(?:"(?:[^"]++|"")*+"|[^",]*+)'


@dataclass(frozen=True)
class Field:
    """A column of an extract. ``form`` is a regex that the raw text must fully match."""

    name: str
    type: str = "string"
    form: str | None = None

    def value(self, text: Column) -> Column:
        """Cast ``text`` to the field's type; return null if it is null or doesn't match ``form``."""
        if self.form is None:
            return text
        return when(text.rlike(rf"\A(?:{self.form})\z"), text.try_cast(self.type))


@dataclass(frozen=True)
class ExtractFormat:
    """The declared schema of an extract. Its ``key`` field identifies a record and is required."""

    key: str
    fields: tuple[Field, ...]

    @property
    def names(self) -> list[str]:
        return [field.name for field in self.fields]


_INTEGER_PATTERN = r"-?\d+"
_DATE_PATTERN = r"(?!0000)\d{4}-\d{2}-\d{2}"

USERS_FORMAT = ExtractFormat(
    "user_id",
    (
        Field("user_id", "bigint", _INTEGER_PATTERN),
        Field("signup_date", "date", _DATE_PATTERN),
        Field("region"),
        Field("canal"),
    ),
)

ORDERS_FORMAT = ExtractFormat(
    "order_id",
    (
        Field("user_id", "bigint", _INTEGER_PATTERN),
        Field("order_id"),
        Field("order_date", "date", _DATE_PATTERN),
        Field("amount", "decimal(18,2)", r"-?\d{1,16}(?:\.\d{1,2})?"),
        Field("category"),
        Field("coupon_flag", "int", "[01]"),
    ),
)


def _relative_path(spark: SparkSession, folder: str) -> Column:
    """Return each row's file path relative to ``folder``, or its name if ``folder`` is the file."""
    base_path = re.sub(r"[^/]*[*?[{].*", "", folder) or "."
    encoded_path = regexp_replace("_metadata.file_path", "^[^/]*(?://[^/]*)?/", "")
    segments = split(url_decode(replace(encoded_path, lit("+"), lit("%2B"))), "/")
    start = least(lit(RecordStore(spark, base_path).depth() + 1), size(segments))
    return array_join(F.slice(segments, start, size(segments)), "/")


def read_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Recursively read CSV files as one row per line, matching the ``*_csv_lines`` table schema.

    ``file_name`` is the path relative to ``folder`` and ``exported_at`` is the file's modification
    time. ``line_id`` depends only on that path and the line number, so a redelivered file gets the
    same IDs. Large files are read and numbered per input split.
    """
    raw_df = spark.read.text(folder, recursiveFileLookup=True).select(
        _relative_path(spark, folder).alias("file_name"),
        col("_metadata.file_modification_time").alias("exported_at"),
        col("_metadata.file_block_start").alias(BLOCK_COL),
        monotonically_increasing_id().alias("read_order"),
        col("value").alias("raw_line"),
    )
    numbered_df = accumulate(
        raw_df, ["file_name"], ["read_order"], line_no=row_number()
    )
    file_id = shiftrightunsigned(xxhash64("file_name"), 2)
    return numbered_df.select(
        (file_id + col("line_no")).alias("line_id"),
        "file_name",
        "exported_at",
        col("line_no").cast("int"),
        "raw_line",
    )


def _unquote(field: Column) -> Column:
    unquoted = replace(field.substr(lit(2), length(field) - 2), lit('""'), lit('"'))
    return when(field.startswith('"'), unquoted).otherwise(field)


def parse_lines(lines: DataFrame, extract_format: ExtractFormat) -> DataFrame:
    """Parse each non-header line into typed columns and add a ``reject_reason``.

    The reason is 'malformed' unless the line has exactly the declared number of well-formed fields,
    and 'bad_value' if its key is empty or a field fails validation. Empty fields become null,
    whitespace is not trimmed, and all fields of a rejected line are null.
    """
    line = col("raw_line")
    is_well_formed = line.rlike(
        r"\A" + ",".join([_WELL_FORMED_FIELD] * len(extract_format.fields)) + r"\z"
    )
    # Spark's built-in CSV parser would repair broken quoting and drop control characters.
    fields = regexp_extract_all(concat(line, lit(",")), lit(f"({_WELL_FORMED_FIELD}),"))
    tokenized_df = lines.filter("line_no != 1").withColumn(
        "fields", when(is_well_formed, fields)
    )
    typed_columns, parse_failures = {}, []
    for index, field in enumerate(extract_format.fields):
        raw_value = get("fields", index)
        is_non_empty = ~raw_value.isin("", '""')
        typed_columns[field.name] = isolate_codegen(
            when(is_non_empty, field.value(_unquote(raw_value)))
        )
        parse_failures.append(is_non_empty & col(field.name).isNull())

    has_bad_value = greatest(col(extract_format.key).isNull(), *parse_failures)
    reason = when(col("fields").isNull(), "malformed").when(has_bad_value, "bad_value")
    is_valid = col("reject_reason").isNull()
    return (
        tokenized_df.withColumns(typed_columns)
        .withColumn("reject_reason", reason)
        .withColumns({name: when(is_valid, col(name)) for name in extract_format.names})
        .drop("fields")
    )


def read_extract(
    spark: SparkSession, path: str, extract_format: ExtractFormat
) -> DataFrame:
    """Read a CSV file or directory with the declared schema, failing on any nonconforming line.

    Use this for clean files; the ingestion job quarantines invalid lines instead.
    """
    schema = ", ".join(f"{field.name} {field.type}" for field in extract_format.fields)
    reader = spark.read.schema(schema).options(
        header="true", escape='"', enforceSchema="false"
    )
    return reader.csv(path, mode="FAILFAST")
