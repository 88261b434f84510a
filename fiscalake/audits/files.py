"""Pre-load validation of delivered dBase files."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fiscalake.functions.binary import byte_range, map_offsets
from fiscalake.operators.projection import literal
from fiscalake.sources.dbf import Deliveries, header
from fiscalake.sources.dbf.completeness import MISSING, NO_MEMO, delivery_status
from fiscalake.sources.dbf.decode import DELETED_FLAG
from fiscalake.sources.dbf.scan import BLOCK_BYTES
from fiscalake.staging.spec import TableSpec


def dbf_file_audit(deliveries: Deliveries, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Validate each table file against its header, and count live and deleted records in valid files.

    A corrupt file gets the `status` 'no_header' or 'cut_short' and never fails the job. Only deletion
    flags are inspected, in the task that fetched them, so no file content is shuffled.
    """
    is_valid = F.col("status") == header.OK
    files = deliveries.files.where(F.col("nombre").endswith(".dbf"))
    blocks = deliveries.fetch(
        header.split_record_ranges(files, block_bytes, fail_if_damaged=False)
    )
    flags = map_offsets(
        "bytes",
        F.greatest("record_length", F.lit(1)),
        lambda data, offset: byte_range(data, offset, 1),
    )
    deleted_count = F.size(F.filter(flags, lambda flag: flag == F.lit(DELETED_FLAG)))
    return (
        blocks.groupBy("ruta", "size_bytes", "status", "record_count")
        .agg(F.sum(F.when(is_valid, deleted_count)).alias("deleted_records"))
        .select(
            "ruta",
            "size_bytes",
            "status",
            F.when(F.col("status") != header.NO_HEADER, F.col("record_count")).alias(
                "declared_records"
            ),
            (F.col("record_count") - F.col("deleted_records")).alias("live_records"),
            "deleted_records",
        )
    )


def dbf_schema_drift(deliveries: Deliveries, specs: Iterable[TableSpec]) -> DataFrame:
    """Count, per field, the files where it is 'missing' (only in the spec) or 'unused' (only in the file).

    Missing fields silently load as null, so this audit is what surfaces them.
    """
    specs = list(specs)
    expected_fields_sql = ", ".join(
        f"({literal(spec.source)}, {literal(spec.name)}, array({', '.join(map(literal, spec.fields))}))"
        for spec in specs
    )
    schemas = (
        deliveries.named(*(spec.source for spec in specs))
        .groupBy("nombre", "descriptors")
        .agg(F.count("*").alias("files"))
        .selectExpr(
            "*", f"inline(array({expected_fields_sql})) AS (source, table_name, asked)"
        )
        .where(F.col("source") == F.col("nombre"))
        .withColumn("found", header.fields()["name"])
    )
    issues = F.create_map(
        F.lit("missing"),
        F.array_except("asked", "found"),
        F.lit("unused"),
        F.array_except("found", "asked"),
    )
    findings = (
        schemas.select(
            "table_name", "files", F.explode(issues).alias("issue", "fields")
        )
        .withColumn("field_name", F.explode("fields"))
        .groupBy("table_name", "field_name", "issue")
        .agg(F.sum("files").alias("files_affected"))
    )
    return findings.join(
        schemas.groupBy("table_name").agg(F.sum("files").alias("files_total")),
        "table_name",
    )


def delivery_completeness(
    deliveries: Deliveries, specs: Iterable[TableSpec]
) -> DataFrame:
    """Report whether each delivery passes the nightly run's completeness check, and which required files fail.

    `declared_records` is the sum of the header record counts of the delivery's valid files.
    """
    statuses = delivery_status(deliveries, {spec.source for spec in specs})
    is_valid = F.col("status") == header.OK
    declared_counts = deliveries.listing.groupBy("entrega", "nombre").agg(
        F.sum("record_count").alias("records")
    )

    def list_files_with_status(*error_statuses: str) -> Column:
        names = F.sort_array(
            F.collect_list(
                F.when(F.col("status").isin(*error_statuses), F.col("nombre"))
            )
        )
        return F.nullif(F.array_join(names, ", "), F.lit(""))

    return (
        statuses.join(declared_counts, ["entrega", "nombre"], "left")
        .groupBy("entrega")
        .agg(
            F.bool_and(is_valid).alias("is_complete"),
            F.count_if(is_valid).alias("sound_files"),
            list_files_with_status(MISSING).alias("missing_files"),
            list_files_with_status(header.NO_HEADER, header.CUT_SHORT).alias(
                "damaged_files"
            ),
            list_files_with_status(NO_MEMO).alias("files_without_memo"),
            F.sum(F.when(is_valid, F.col("records")).otherwise(0)).alias(
                "declared_records"
            ),
        )
    )
