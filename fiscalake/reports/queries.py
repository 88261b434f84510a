"""Report entry points. Each reads a data folder: a warehouse, or Parquet extracts from which the marts are built."""

from collections.abc import Callable
from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from fiscalake.folder import DEFAULT_YEARS, DataFolder
from fiscalake.functions.codes import year_number
from fiscalake.operators.filters import YearWindow
from fiscalake.plans.star import MARTS
from fiscalake.reports import budget, lineage, payments, spending, suppliers


def budget_execution_by_area(
    spark: SparkSession, data_dir: str, years: YearWindow = DEFAULT_YEARS
) -> DataFrame:
    """Return budget, certified and accrued amounts per year, area and funding source."""
    data = DataFolder(spark, data_dir, years)

    def get_amounts(
        mart: str, aggregate_fn: Callable[..., DataFrame], *columns: str
    ) -> DataFrame:
        if data.is_stored(mart):
            mart_df = data[mart].select(year_number(), *columns, MARTS[mart].amount)
            return mart_df.toDF("anio", "area", "source", "amount")
        return replace(MARTS[mart], build=aggregate_fn).over(data)

    certified_df = get_amounts(
        "dm_certificado", budget.certified_by_area, "cod_siaf_area", "siaf_id_fuente"
    )
    accrued_df = get_amounts(
        "dm_expediente", budget.accrued_by_area, "area_siaf", "fuente_siaf"
    )
    return budget.budget_execution_by_area(
        data["hechos_pim"], certified_df, accrued_df, years
    )


def budget_execution_by_class(
    spark: SparkSession, data_dir: str, years: YearWindow = DEFAULT_YEARS
) -> DataFrame:
    """Return budget and accrued spending per year and expense class."""
    data = DataFolder(spark, data_dir, years)
    return budget.budget_execution_by_class(
        data["hechos_pim"], data["dm_generica"], data["dm_expediente"], years
    )


def budget_modification_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten areas with the largest budget modifications in each year."""
    return budget.budget_modification_ranking(DataFolder(spark, data_dir)["hechos_pim"])


def certificate_balance(
    spark: SparkSession, data_dir: str, years: YearWindow = DEFAULT_YEARS
) -> DataFrame:
    """What is left of each certificate, and which are overspent."""
    data = DataFolder(spark, data_dir, years)
    return budget.certificate_balance(
        data["certificado_secuencia"], data["dm_expediente"]
    )


def goal_execution(
    spark: SparkSession, data_dir: str, years: YearWindow = DEFAULT_YEARS
) -> DataFrame:
    """Return certified and accrued amounts per year and institutional goal."""
    data = DataFolder(spark, data_dir, years)
    return budget.goal_execution(
        data["dm_certificado"], data["expediente_meta"], data["goals_by_code"]
    )


def area_budget_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up the modified budget through every level of the organisation hierarchy."""
    data = DataFolder(spark, data_dir)
    return budget.area_budget_rollup(data["area"], data["vw_pim"])


def monthly_spending_to_date(
    spark: SparkSession, data_dir: str, years: YearWindow = DEFAULT_YEARS
) -> DataFrame:
    """Return monthly and year-to-date accrued spending per area."""
    return spending.monthly_spending_to_date(
        DataFolder(spark, data_dir, years)["dm_expediente"]
    )


def spending_year_over_year(
    spark: SparkSession, data_dir: str, years: YearWindow = DEFAULT_YEARS
) -> DataFrame:
    """Compare spending per area and expense class with the previous year."""
    return spending.spending_year_over_year(
        DataFolder(spark, data_dir, years)["dm_expediente"]
    )


def spending_cube(
    spark: SparkSession, data_dir: str, years: YearWindow = DEFAULT_YEARS
) -> DataFrame:
    """Build a cube of accrued spending over year, area, funding source and expense class."""
    return spending.spending_cube(DataFolder(spark, data_dir, years)["dm_expediente"])


def approx_amount_quantiles(
    spark: SparkSession, data_dir: str, years: YearWindow = DEFAULT_YEARS
) -> DataFrame:
    """Return approximate percentiles of line amounts per expense classifier."""
    return spending.approx_amount_quantiles(
        DataFolder(spark, data_dir, years)["expediente_meta"]
    )


def phase_funnel(
    spark: SparkSession, data_dir: str, years: YearWindow = DEFAULT_YEARS
) -> DataFrame:
    """Return each unit's spending by phase: commitment, accrual, payment order and payment."""
    return payments.phase_funnel(
        DataFolder(spark, data_dir, years)["expediente_secuencia"]
    )


def payment_lead_time(
    spark: SparkSession, data_dir: str, years: YearWindow = DEFAULT_YEARS
) -> DataFrame:
    """Return each unit's lead time in days from first accrual to first payment."""
    return payments.payment_lead_time(
        DataFolder(spark, data_dir, years)["expediente_secuencia"]
    )


def unpaid_accrual_ageing(
    spark: SparkSession, data_dir: str, years: YearWindow = DEFAULT_YEARS
) -> DataFrame:
    """Return the ageing of unpaid accruals as of the end of the last year in `years`."""
    movements_df = DataFolder(spark, data_dir, years)["expediente_secuencia"]
    return payments.unpaid_accrual_ageing(
        movements_df, closing=date(years.last, 12, 31)
    )


def top_suppliers(
    spark: SparkSession, data_dir: str, years: YearWindow = DEFAULT_YEARS
) -> DataFrame:
    """Return the top ten suppliers by accrued amount per year and unit."""
    return suppliers.top_suppliers(
        DataFolder(spark, data_dir, years)["expediente_fase"]
    )


def approx_distinct_suppliers(
    spark: SparkSession, data_dir: str, years: YearWindow = DEFAULT_YEARS
) -> DataFrame:
    """Estimate the distinct supplier count per year and unit, per year, and overall."""
    return suppliers.approx_distinct_suppliers(
        DataFolder(spark, data_dir, years)["expediente_fase"]
    )


def approx_frequent_suppliers(
    spark: SparkSession, data_dir: str, years: YearWindow = DEFAULT_YEARS
) -> DataFrame:
    """Estimate which suppliers appear in at least 0.5% of all accruals."""
    return suppliers.approx_frequent_suppliers(
        DataFolder(spark, data_dir, years)["expediente_fase"]
    )


def phase_lineage(
    spark: SparkSession, data_dir: str, years: YearWindow = DEFAULT_YEARS
) -> DataFrame:
    """Trace each phase of a spending file back to its root phase."""
    return lineage.phase_lineage(DataFolder(spark, data_dir, years)["expediente_fase"])


def entrusted_file_chains(
    spark: SparkSession, data_dir: str, years: YearWindow = DEFAULT_YEARS
) -> DataFrame:
    """Trace each entrusted spending file back to the file where its funds originated."""
    return lineage.entrusted_file_chains(
        DataFolder(spark, data_dir, years)["expediente"]
    )


def funding_clusters(
    spark: SparkSession, data_dir: str, years: YearWindow = DEFAULT_YEARS
) -> DataFrame:
    """Return the connected components of certificates linked by shared spending files."""
    return lineage.funding_clusters(
        DataFolder(spark, data_dir, years)["expediente_fase"]
    )
