"""Write CSV files for bulk loading into a database."""

import time

from pyspark.sql import DataFrame

from fiscalake.sinks.report import LoadReport, write_and_count, report_load

# The CSV dialect expected by a database's COPY ... (FORMAT csv, HEADER, NULL '\N').
DIALECT = {
    "header": True,
    "encoding": "UTF-8",
    "lineSep": "\n",
    "escape": '"',
    "nullValue": "\\N",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Files with multiline records are not splittable, so keep them small.
RECORDS_PER_FILE = 100_000


def write_csv(
    df: DataFrame, path: str, records_per_file: int = RECORDS_PER_FILE
) -> LoadReport:
    """Write `df` to a new directory of CSV files, each with a header.

    Nulls are written as an unquoted \\N. A value is quoted only if it contains a comma, a quote or a line break.
    """
    # Override the comment character, or the writer would also quote a first field that starts with '#'.
    options = {**DIALECT, "comment": '"', "maxRecordsPerFile": records_per_file}
    start_time = time.monotonic()
    return report_load(
        path,
        write_and_count(df, lambda writer: writer.options(**options).csv(path)),
        start_time,
    )
