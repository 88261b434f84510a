"""Load individual staging tables from a data folder, and preview filters before loading.

Each load returns the contents of the table it wrote. Without a `warehouse_dir`, the table is written
to a temporary directory that lasts for the session.
"""

from collections.abc import Collection, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fiscalake.folder import DEFAULT_YEARS, DataFolder
from fiscalake.jobs.ingest import ingest_table
from fiscalake.operators.filters import RowPredicate, YearWindow, count_filter_results
from fiscalake.sinks.table import Warehouse, WriteMode
from fiscalake.staging.spec import TableSpec
from fiscalake.staging.tables import EXTRACT_SPECS

# Example filters on certificate headers that show how allowlists handle types, blanks and unknown fields.
EXAMPLE_FILTERS = {
    "active_type_2": {"estado_reg": ["A"], "tipo_certi": ["2"]},
    "number_for_text": {"tipo_certi": [2]},
    "mixed_list": {"tipo_certi": [2, "1"]},
    "blank_allowed": {"cod_error": ["", "17"]},
    "empty_list": {"estado_reg": []},
    "absent_field": {"estado_registro": ["A"]},
    "no_filter": {},
}

# A register of all spending files. Extracts use lowercase field names and have no
# observations field, so `area` and `observacion` load as null.
FILE_REGISTER_SPEC = TableSpec(
    source="expediente",
    target="registro_expedientes",
    columns=[
        "ano_eje",
        "numero",
        "numero_copia",
        "estado",
        "fecha_doc",
        "area",
        "observacion",
    ],
    field_map={
        "numero": "expediente",
        "numero_copia": "expediente",
        "estado": "estado_env",
        "area": "SEC_AREA",
    },
)

# Phases with a non-null supplier and payment date. A blank supplier still passes the filter.
SCHEDULED_PHASES_SPEC = TableSpec(
    source="expediente_fase",
    target="fases_programadas",
    columns=["ano_eje", "sec_ejec", "expediente", "secuencia", "ruc", "mejor_fecha"],
    field_map={"mejor_fecha": "mejor_fech"},
    filters={"ruc": None, "mejor_fech": None},
)

# Movements whose transmission was rejected, or that arrived more than 30 days after the document date.
REJECTED_OR_LATE_PREDICATE = "estado_env = 'R' OR datediff(fecha_bd_o, fecha_doc) > 30"


def load_staging_table(
    spark: SparkSession,
    data_dir: str,
    table: str = "certificado_secuencia",
    years: YearWindow = DEFAULT_YEARS,
    warehouse_dir: str | None = None,
    mode: WriteMode = "replace",
) -> DataFrame:
    """Stage one of the eight record tables from its extract, in replace or append mode."""
    warehouse = Warehouse(spark, warehouse_dir)
    ingest_table(
        DataFolder(spark, data_dir).records(table),
        EXTRACT_SPECS[table],
        warehouse,
        years,
        mode,
    )
    return warehouse.read(table)


def ingest_certificado(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Stage the headers of active type 2 certificates."""
    return load_staging_table(spark, data_dir, "certificado", **options)


def ingest_certificado_fase(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Stage certificate phases."""
    return load_staging_table(spark, data_dir, "certificado_fase", **options)


def ingest_certificado_secuencia(
    spark: SparkSession, data_dir: str, **options
) -> DataFrame:
    """Stage certificate movements."""
    return load_staging_table(spark, data_dir, "certificado_secuencia", **options)


def ingest_certificado_meta(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Stage certificate line items."""
    return load_staging_table(spark, data_dir, "certificado_meta", **options)


def ingest_expediente(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Stage spending file headers."""
    return load_staging_table(spark, data_dir, "expediente", **options)


def ingest_expediente_fase(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Stage spending file phases."""
    return load_staging_table(spark, data_dir, "expediente_fase", **options)


def ingest_expediente_secuencia(
    spark: SparkSession, data_dir: str, **options
) -> DataFrame:
    """Stage spending file movements."""
    return load_staging_table(spark, data_dir, "expediente_secuencia", **options)


def ingest_expediente_meta(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Stage spending file line items."""
    return load_staging_table(spark, data_dir, "expediente_meta", **options)


def ingest_custom_spec(
    spark: SparkSession,
    data_dir: str,
    spec: TableSpec = FILE_REGISTER_SPEC,
    years: YearWindow = DEFAULT_YEARS,
    warehouse_dir: str | None = None,
) -> DataFrame:
    """Load an additional table from an extract using a custom spec."""
    warehouse = Warehouse(spark, warehouse_dir)
    ingest_table(
        DataFolder(spark, data_dir).extract(spec.source), spec, warehouse, years
    )
    return warehouse.read(spec.name)


def row_predicate_hook(
    spark: SparkSession, data_dir: str, test: RowPredicate | None = None, **options
) -> DataFrame:
    """Load spending movements that match a predicate on the full raw record (default: rejected or late)."""
    spec = TableSpec(
        source="expediente_secuencia",
        target="movimientos_observados",
        columns=[
            "ano_eje",
            "sec_ejec",
            "expediente",
            "secuencia",
            "correlativo",
            "fecha_doc",
            "monto_nacional",
        ],
        field_map={"correlativo": "correlativ", "monto_nacional": "monto_naci"},
        where=F.expr(REJECTED_OR_LATE_PREDICATE) if test is None else test,
    )
    return ingest_custom_spec(spark, data_dir, spec, **options)


def presence_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return spending phases with a non-null supplier and payment date in the source, across all years."""
    return SCHEDULED_PHASES_SPEC.stage(
        DataFolder(spark, data_dir).records(SCHEDULED_PHASES_SPEC.source)
    )


def allowlist_filter(
    spark: SparkSession,
    data_dir: str,
    extract: str = "certificado",
    filters: Mapping[str, Mapping[str, Collection | None]] = EXAMPLE_FILTERS,
) -> DataFrame:
    """Count the raw records that each filter would accept and reject."""
    return count_filter_results(DataFolder(spark, data_dir).extract(extract), filters)
