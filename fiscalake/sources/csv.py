"""Read bulk-load CSV: UTF-8, a header, comma delimiters, quotes escaped by doubling and an unquoted \\N for null.

Spark's built-in CSV reader is too permissive for loads: it skips blank lines, lets an unclosed quote consume the rest
of a file, and cannot distinguish an empty value or a quoted \\N from null. Files are therefore parsed from raw text.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fiscalake.operators.projection import conform_to_schema
from fiscalake.sources.csv_blocks import read_records_by_block

# Files up to this size are split into records in memory. Larger files are read in blocks by parallel tasks.
WHOLE_FILE_BYTES = 32 << 20

# Matches one record: unquoted and quoted segments, up to an unquoted line ending or the end of the file.
_RECORD_PATTERN = r'(?!\z)((?:[^"\r\n]++|"[^"]*+"?)*+)\r?\n?'

# Matches one quoted or unquoted field and its trailing comma.
_VALUE_PATTERN = r'\G((?:"[^"]*+")++|[^",\r\n]*+),'


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read CSV files with the given schema. A mismatched header, malformed record or invalid value fails the job.

    Records may end in LF, CRLF or CR; line endings inside quotes are preserved. An empty field is an empty
    string, which is not a valid number or date. Raises immediately if `path` contains no non-empty file.
    """
    record = F.col("record")
    raw_values = F.col("written")
    is_well_formed = (F.size(raw_values) == len(schema)) & (
        F.array_join(raw_values, ",") == record
    )
    values = F.when(is_well_formed, F.transform(raw_values, _parse_value)).otherwise(
        _raise_parse_error("record")
    )
    is_valid_header = F.transform(values, lambda name: F.lower(name)) == F.lit(
        [name.lower() for name in schema.names]
    )
    parsed_df = (
        _read_numbered_records(spark, path)
        .withColumn(
            "written",
            F.regexp_extract_all(
                F.concat(record, F.lit(",")), F.lit(_VALUE_PATTERN), 1
            ),
        )
        .where(
            F.when(F.col("number") > 0, True)
            .when(is_valid_header, False)
            .otherwise(_raise_parse_error("header"))
        )
        .select(values.alias("values"))
    )
    return conform_to_schema(
        parsed_df.select(
            *(F.get("values", i).alias(name) for i, name in enumerate(schema.names))
        ),
        schema,
    )


def read_csv_records(spark: SparkSession, path: str) -> DataFrame:
    """Return the raw text of every data record, exactly as a database will receive it, in the `record` column."""
    return _read_numbered_records(spark, path).where("number > 0").select("record")


def _read_numbered_records(spark: SparkSession, path: str) -> DataFrame:
    """Read each `record` with its source `file` and its `number` within that file; the header is number 0."""
    files_df = spark.read.format("binaryFile").load(path)
    large_file = F.when(F.col("length") > WHOLE_FILE_BYTES, F.struct("path", "length"))
    file_count, large_files = files_df.agg(
        F.count("*"), F.collect_list(large_file)
    ).first()
    if not file_count:
        raise FileNotFoundError(f"{path} holds no CSV file")

    text = F.regexp_replace(F.validate_utf8("value"), r"\A\uFEFF", "")
    numbered_records = F.posexplode(
        F.regexp_extract_all(text, F.lit(_RECORD_PATTERN), 1)
    ).alias("number", "record")
    small_files_df = spark.read.text(path, wholetext=True).where(
        F.col("_metadata.file_size") <= WHOLE_FILE_BYTES
    )
    records_df = small_files_df.select(
        F.col("_metadata.file_path").alias("file"), numbered_records
    )
    if not large_files:
        return records_df
    record = F.validate_utf8(F.col("record").cast("string"))
    return records_df.union(
        read_records_by_block(spark, dict(sorted(large_files))).withColumn(
            "record", record
        )
    )


def _parse_value(written: Column) -> Column:
    unquoted = F.replace(
        F.substring(written, 2, F.length(written) - 2), F.lit('""'), F.lit('"')
    )
    return F.when(written.startswith('"'), unquoted).when(written != "\\N", written)


def _raise_parse_error(record_type: str) -> Column:
    return F.raise_error(
        F.format_string(
            f"%s, record %d: not a valid {record_type}: %.200s",
            "file",
            "number",
            "record",
        )
    )
