"""Scan the dBase files in a data folder and run SQL over its tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fiscalake.folder import DEFAULT_YEARS, INBOX, QUALIFIED_NAMES, SCHEMAS, DataFolder
from fiscalake.operators.filters import YearWindow
from fiscalake.scratch import materialize
from fiscalake.sources.dbf import header, read_dbf
from fiscalake.sources.dbf.completeness import delivery_status
from fiscalake.sources.dbf.scan import find_memo_fields, scan_table
from fiscalake.sources.query import SqlQuery
from fiscalake.staging.tables import DBASE_SPECS, source_schema

# Spending file notes: a Visual FoxPro table that uses binary field types and a memo file.
NOTES_FILE = "expediente_nota.dbf"
_NOTE_KEY = "ANO_EJE string, EXPEDIENTE string"
_NOTE_VALUE_FIELDS = (
    "NUM_NOTA int, VIGENTE boolean, IMPORTE decimal(19,4), FACTOR double, PORCENTAJE decimal(10,4), "
    "REGISTRADO timestamp_ntz"
)

_PHASE_FIELDS = (
    "ANO_EJE string, SEC_EJEC string, CERTIFICAD string, SECUENCIA string, RUC string, MONTO_NACI decimal(19,2), "
    "GLOSA string"
)

COMMITMENTS_BY_SOURCE_SQL = """
    SELECT p.ano_eje, f.desc_fuente, count(*) AS phases, sum(p.monto_nacional) AS committed
    FROM expediente_fase p JOIN dm_fuente f ON trim(p.fuente_financ) = f.fuente_siaf
    WHERE p.ciclo = 'G' AND p.fase = 'C'
    GROUP BY p.ano_eje, f.desc_fuente
"""

UNCOMMITTED_FUNDS_SQL = """
    WITH certified AS (
        SELECT ano_eje, certificado, sum(monto_nacional) AS amount
        FROM certificado_secuencia WHERE cod_doc IN ('086', '000') GROUP BY ALL
    ), committed AS (
        SELECT ano_eje, certificado, sum(monto_nacional) AS amount
        FROM expediente_fase WHERE ciclo = 'G' AND fase = 'C' GROUP BY ALL
    ), remaining AS (
        SELECT ano_eje, certificado, certified.amount - coalesce(committed.amount, 0) AS amount
        FROM certified LEFT JOIN committed USING (ano_eje, certificado)
    )
    SELECT ano_eje, certificado, CAST(amount AS DECIMAL(29, 2)) AS uncommitted FROM remaining WHERE amount > 0
"""


def _with_record_position(records_df: DataFrame) -> DataFrame:
    projected_df = records_df.drop("_delivery")
    return projected_df.toDF(
        "ruta", "record_no", *(name.lower() for name in projected_df.columns[2:])
    )


def dbf_scan(
    spark: SparkSession, data_dir: str, table: str = "certificado_fase"
) -> DataFrame:
    """Read the non-deleted records from all delivered files of a record table, without filtering or cleaning."""
    spec = DBASE_SPECS[table]
    return _with_record_position(
        read_dbf(
            DataFolder(spark, data_dir).deliveries(), spec.source, source_schema(spec)
        )
    )


def dbf_scan_binary_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the integer, logical, currency, floating-point and datetime fields of the spending file notes."""
    return _with_record_position(
        read_dbf(
            DataFolder(spark, data_dir).deliveries(),
            NOTES_FILE,
            f"{_NOTE_KEY}, {_NOTE_VALUE_FIELDS}",
        )
    )


def dbf_scan_memo(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the text of the spending file notes from each delivery's memo file."""
    deliveries = DataFolder(spark, data_dir).deliveries()
    return _with_record_position(
        read_dbf(
            deliveries, NOTES_FILE, f"{_NOTE_KEY}, TEXTO string", memo_fields=["TEXTO"]
        )
    )


def dbf_scan_dialects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read certificate phases from the valid inbox files, whether their text fields are padded, varchar or memo."""
    inbox = DataFolder(spark, data_dir).deliveries([INBOX])
    name = DBASE_SPECS["certificado_fase"].source
    invalid_df = materialize(
        delivery_status(inbox, [name]).where(F.col("status") != header.OK), "faulty"
    )
    valid = inbox.without(invalid_df)
    schema = StructType.fromDDL(_PHASE_FIELDS)
    return _with_record_position(
        scan_table(valid, name, schema, find_memo_fields(valid, name, schema.names))
    )


def sql_source(
    spark: SparkSession,
    data_dir: str,
    sql: str = COMMITMENTS_BY_SOURCE_SQL,
    years: YearWindow = DEFAULT_YEARS,
) -> DataFrame:
    """Run SQL over the staging tables, master tables and marts. Defaults to commitments by funding source."""
    folder = DataFolder(spark, data_dir, years)
    query = SqlQuery(spark, sql, search_path=list(SCHEMAS))
    table_names = query.tables_among(
        folder.names().difference(QUALIFIED_NAMES.values()).union(QUALIFIED_NAMES)
    )
    return query.over(
        {name: folder[QUALIFIED_NAMES.get(name, name)] for name in table_names}
    )


def uncommitted_funds(
    spark: SparkSession, data_dir: str, years: YearWindow = DEFAULT_YEARS
) -> DataFrame:
    """Return the certified funds that no spending file has committed and that could be released."""
    return sql_source(spark, data_dir, UNCOMMITTED_FUNDS_SQL, years)
