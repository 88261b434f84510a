"""Multi-table jobs that run on a data folder. Each returns results computed from the tables it wrote.

Without a `warehouse_dir`, tables are written to a session-scoped scratch directory. The archive contains
deliveries that were already accepted, so archive loads report an incomplete delivery and load its available files.
"""

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fiscalake.folder import ARCHIVE, DEFAULT_YEARS, INBOX, DataFolder
from fiscalake.jobs import ingest, marts, quarantine
from fiscalake.jobs.nightly import run_nightly
from fiscalake.operators.filters import YearWindow
from fiscalake.operators.totals import union_by_name
from fiscalake.plans.star import MARTS
from fiscalake.session import run_concurrently
from fiscalake.sinks.table import Warehouse, WriteMode
from fiscalake.sources.dbf.completeness import IfIncomplete, IncompleteDeliveryError
from fiscalake.sources.masters import MASTERS
from fiscalake.staging.spec import check_targets
from fiscalake.staging.tables import DBASE_SPECS, EXTRACT_SPECS

CERTIFICATE_PHASES = """
    SELECT ano_eje, certificad AS certificado, secuencia, es_comprom, ruc, glosa, monto, monto_naci
    FROM certificado_fase
"""

_CLASSIFIED_TOTALS = """
    SELECT ano_eje, id_clasificador, count(*) AS line_count, CAST(sum(monto_nacional) AS DECIMAL(29, 2)) AS amount
    FROM {lines}
    WHERE {condition} AND id_clasificador IN (SELECT codigo_siaf FROM core.clasificador)
    GROUP BY ano_eje, id_clasificador
"""
TOTALS_BY_CLASSIFIER = {
    "certified.totals": _CLASSIFIED_TOTALS.format(
        lines="funds.detail", condition="TRUE"
    ),
    "accrued.totals": _CLASSIFIED_TOTALS.format(
        lines="spending.detail", condition="ciclo = 'G' AND fase = 'D'"
    ),
}

_TOTALS_BY_BUDGET_LINE = """
    SELECT ano_eje, sec_ejec, id_clasificador, sec_func,
           CAST(sum(coalesce(monto_nacional, 0)) AS DECIMAL(29, 2)) AS amount
    FROM {lines}
    GROUP BY ALL
"""
_CERTIFYING_LINES = """
    staging.certificado_meta
    LEFT SEMI JOIN (SELECT * FROM staging.certificado_secuencia WHERE cod_doc IN ('086', '000'))
    USING (ano_eje, sec_ejec, certificado, secuencia, correlativo)
"""
BUDGET_LINE_TOTALS = {
    "funds.totals": _TOTALS_BY_BUDGET_LINE.format(lines=_CERTIFYING_LINES),
    "spending.totals": _TOTALS_BY_BUDGET_LINE.format(
        lines="staging.expediente_meta WHERE ciclo = 'G' AND fase = 'D'"
    ),
}

_BUDGET_LINE = ["ano_eje", "sec_ejec", "id_clasificador", "sec_func"]
_SPENDING_LINE = ", ".join(f"spending.totals.{column}" for column in _BUDGET_LINE)
_BUDGET_LINE_JOIN_CONDITION = " AND ".join(
    f"funds.totals.{column} = spending.totals.{column}" for column in _BUDGET_LINE
)
UNFUNDED_SPENDING = f"""
    SELECT {_SPENDING_LINE}, 'overspent' AS status, funds.totals.amount AS certified, spending.totals.amount AS accrued
    FROM spending.totals JOIN funds.totals ON {_BUDGET_LINE_JOIN_CONDITION}
    WHERE funds.totals.amount < spending.totals.amount
    UNION ALL
    SELECT {_SPENDING_LINE}, 'uncertified', NULL, spending.totals.amount
    FROM spending.totals
    WHERE NOT EXISTS (SELECT 1 FROM funds.totals WHERE {_BUDGET_LINE_JOIN_CONDITION})
"""

# A run that skips incomplete deliveries, followed by a run for other years that fails on them.
LENIENT_THEN_STRICT = ((DEFAULT_YEARS, "skip"), (YearWindow(2021, 2023), "stop"))


def ingest_table_from_dbf(
    spark: SparkSession,
    data_dir: str,
    table: str = "certificado_secuencia",
    years: YearWindow = DEFAULT_YEARS,
    warehouse_dir: str | None = None,
) -> DataFrame:
    """Load one staging table from its dBase files, and return its rows."""
    warehouse = Warehouse(spark, warehouse_dir)
    deliveries = DataFolder(spark, data_dir).deliveries()
    ingest.ingest_all(
        deliveries, warehouse, years, [DBASE_SPECS[table]], if_incomplete="load"
    )
    return warehouse.read(table)


def materialize_query(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Materialize the committed certificate phases for all years, in national currency, from a SQL query."""
    target = Warehouse(spark, warehouse_dir).table("compromisos")
    marts.materialize_query(
        CERTIFICATE_PHASES,
        {"certificado_fase": DataFolder(spark, data_dir).records("certificado_fase")},
        target,
        where=F.col("es_comprom") == "S",
        # The flag is redundant after filtering; mapping it to a nonexistent column clears it.
        value_map={"monto": "monto_naci", "es_comprom": "sin_campo"},
    )
    return target.read()


def materialize_across_schemas(
    spark: SparkSession,
    data_dir: str,
    queries: Mapping[str, str] = TOTALS_BY_CLASSIFIER,
    years: YearWindow = DEFAULT_YEARS,
    warehouse_dir: str | None = None,
) -> DataFrame:
    """Materialize certified and accrued totals as same-named tables in two schemas, using schema-qualified SQL."""
    data = DataFolder(spark, data_dir, years)
    warehouse = Warehouse(spark, warehouse_dir)
    sources = {
        "funds.detail": data["certificado_meta"],
        "spending.detail": data["expediente_meta"],
        "core.clasificador": data["clasificador"],
    }
    reports = marts.materialize_queries(queries, warehouse, sources)
    return union_by_name(
        warehouse.read(report.table).select(F.lit(report.table).alias("target"), "*")
        for report in reports
    )


def reconcile_across_schemas(
    spark: SparkSession,
    data_dir: str,
    sql: str = UNFUNDED_SPENDING,
    target: str = "audit.unfunded_spending",
    years: YearWindow = DEFAULT_YEARS,
    warehouse_dir: str | None = None,
) -> DataFrame:
    """Materialize the budget lines whose spending is uncertified or exceeds their certified funds.

    Certified and accrued totals per budget line are written first, as `funds.totals` and `spending.totals`.
    The default `sql` compares the two, but any query over them can be supplied.
    """
    data = DataFolder(spark, data_dir, years)
    warehouse = Warehouse(spark, warehouse_dir)
    check_targets([*BUDGET_LINE_TOTALS, target])
    staging_tables = data.pick(
        ["certificado_secuencia", "certificado_meta", "expediente_meta"]
    )
    sources = {f"staging.{name}": df for name, df in staging_tables.items()}
    *_, report = marts.materialize_queries(
        {**BUDGET_LINE_TOTALS, target: sql}, warehouse, sources
    )
    return warehouse.read(report.table)


def ingest_with_quarantine(
    spark: SparkSession,
    data_dir: str,
    years: YearWindow = DEFAULT_YEARS,
    warehouse_dir: str | None = None,
) -> DataFrame:
    """Stage the spending movements, quarantine invalid rows, and reconcile row counts with the source."""
    raw_df = DataFolder(spark, data_dir).extract(quarantine.MOVEMENTS)
    return quarantine.ingest_with_quarantine(
        raw_df, years, Warehouse(spark, warehouse_dir)
    )
