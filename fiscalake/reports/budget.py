"""Reports comparing budgeted, certified and accrued amounts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fiscalake.functions.codes import (
    area_or_default,
    is_accrual,
    is_certifying,
    year_number,
)
from fiscalake.functions.money import (
    difference,
    zero_if_null,
    ratio,
    total,
    total_or_zero,
)
from fiscalake.operators.filters import YearWindow
from fiscalake.operators.graph import ancestors
from fiscalake.operators.projection import normalize_nulls
from fiscalake.operators.ranking import top_n_per_group
from fiscalake.operators.totals import sum_tables_by_key
from fiscalake.plans import certificates, dimensions, spending
from fiscalake.plans.certificates import CERTIFICATE_JOIN_KEY


def _fill_null_amounts(totals: DataFrame, *amount_cols: str) -> DataFrame:
    return totals.withColumns({name: zero_if_null(name) for name in amount_cols})


def _filter_budget_by_years(hechos_pim: DataFrame, years: YearWindow) -> DataFrame:
    return hechos_pim.withColumnRenamed("id_periodo_pla", "anio").where(
        F.col("anio").between(years.first, years.last)
    )


def _mart_totals(
    movements: DataFrame, phases: DataFrame, lines: DataFrame, movement_key: list[str]
) -> DataFrame:
    """Compute a detail mart's `amount` subtotals with year, `area` and `source`, without building the mart.

    Line sums and movement and phase counts are pre-aggregated per key to avoid join fan-out.
    """
    phase_key = movement_key[:-1]
    joined = (
        lines.groupBy(*movement_key)
        .agg(total("monto_nacional").alias("amount"))
        .join(
            movements.groupBy(*movement_key, "area").agg(
                F.count("*").alias("movements")
            ),
            movement_key,
        )
        .join(
            phases.groupBy(*phase_key, "source").agg(F.count("*").alias("phases")),
            phase_key,
        )
    )
    return normalize_nulls(
        joined.select(
            year_number().alias("anio"),
            area_or_default("area").alias("area"),
            "source",
            (F.col("amount") * (F.col("movements") * F.col("phases"))).alias("amount"),
        )
    )


def certified_by_area(
    certificado_fase: DataFrame,
    certificado_secuencia: DataFrame,
    certificado_meta: DataFrame,
    bridge: DataFrame,
    fuente: DataFrame,
    clasificador: DataFrame,
    goals: DataFrame,
) -> DataFrame:
    """Compute certified subtotals that reconcile with `dm_certificado`, using the same inputs."""
    classified_lines = certificado_meta.join(
        dimensions.active_classifiers(clasificador), "id_clasificador"
    )
    return _mart_totals(
        certificates.movements_with_areas(
            certificado_secuencia, bridge
        ).withColumnRenamed("cod_siaf_area", "area"),
        certificates.phases_with_source(certificado_fase, fuente).withColumnRenamed(
            "siaf_codigo", "source"
        ),
        classified_lines.join(goals, ["ano_eje", "sec_func"]),
        certificates.MOVEMENT_JOIN_KEY,
    )


def accrued_by_area(
    expediente: DataFrame,
    expediente_fase: DataFrame,
    expediente_secuencia: DataFrame,
    expediente_meta: DataFrame,
    clasificador: DataFrame,
) -> DataFrame:
    """Amounts that add up as those of `dm_expediente` do, from the same inputs."""
    movements = spending.accrued_movements(expediente_secuencia)
    classifier_lookup = dimensions.classifier_codes(clasificador)
    return _mart_totals(
        spending.movements_by_area(
            movements, spending.file_areas(expediente)
        ).withColumnRenamed("sec_area", "area"),
        spending.certified_phases(expediente_fase).withColumnRenamed(
            "fuente_financ", "source"
        ),
        spending.accrued_lines(expediente_meta).join(
            classifier_lookup, "id_clasificador", "left"
        ),
        spending.SAME_MOVEMENT,
    )


def budget_execution_by_area(
    hechos_pim: DataFrame, certified: DataFrame, accrued: DataFrame, years: YearWindow
) -> DataFrame:
    """Compare opening budget, modified budget, certified and accrued amounts per year, area and funding source."""
    keys = ["anio", "cod_siaf_area", "fuente_siaf"]
    totals = sum_tables_by_key(
        keys,
        _filter_budget_by_years(hechos_pim, years).selectExpr(
            *keys, "monto_pia AS pia", "monto_pim AS pim"
        ),
        certified.toDF(*keys, "certified"),
        accrued.withColumn("source", F.trim("source")).toDF(*keys, "accrued"),
    )
    filled_totals = _fill_null_amounts(totals, "pia", "pim", "certified", "accrued")
    return filled_totals.withColumn("execution_rate", ratio("accrued", "pim"))


def budget_execution_by_class(
    hechos_pim: DataFrame,
    dm_generica: DataFrame,
    dm_expediente: DataFrame,
    years: YearWindow,
) -> DataFrame:
    """Compare modified budget and accrued spending per year and expense class.

    Budget rows reference classes by ID and spending rows by code; `dm_generica` maps IDs to codes.
    """
    class_lookup = dm_generica.groupBy("id_generica").agg(
        F.min("cod_generica").alias("cod_generica")
    )
    budget = (
        _filter_budget_by_years(hechos_pim, years)
        .groupBy("anio", "id_generica")
        .agg(total("monto_pim").alias("pim"))
    )
    totals = sum_tables_by_key(
        ["anio", "cod_generica"],
        budget.join(class_lookup, "id_generica", "left").drop("id_generica"),
        dm_expediente.select(year_number(), "generica", "monto_nacional").toDF(
            "anio", "cod_generica", "accrued"
        ),
    )
    return _fill_null_amounts(totals, "pim", "accrued").withColumns(
        {
            "unspent": difference("pim", "accrued"),
            "execution_rate": ratio("accrued", "pim"),
        }
    )


def budget_modification_ranking(hechos_pim: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the `top_n` areas per year by absolute change from opening to modified budget."""
    keys = ["id_periodo_pla", "cod_siaf_area"]
    changes = (
        hechos_pim.dropna(subset=keys)
        .groupBy(*keys)
        .agg(
            total_or_zero("monto_pia").alias("pia"),
            total_or_zero("monto_pim").alias("pim"),
        )
        .withColumn("change_amount", difference("pim", "pia"))
        .withColumn("change_rate", ratio("change_amount", "pia"))
    )
    ranked = top_n_per_group(
        changes,
        ["id_periodo_pla"],
        [F.abs("change_amount").desc(), "cod_siaf_area"],
        top_n,
    )
    return ranked.select("id_periodo_pla", "place", *changes.columns[1:])


def certificate_balance(
    certificado_secuencia: DataFrame, dm_expediente: DataFrame
) -> DataFrame:
    """What is left of each certificate after accrued spending, with a `status` that names the case."""

    def select_amounts(df: DataFrame, output_col: str) -> DataFrame:
        with_certificate = df.where(F.col("certificado").isNotNull())
        return with_certificate.select(
            *CERTIFICATE_JOIN_KEY, zero_if_null("monto_nacional").alias(output_col)
        )

    totals = sum_tables_by_key(
        CERTIFICATE_JOIN_KEY,
        select_amounts(certificado_secuencia.where(is_certifying()), "certified"),
        select_amounts(dm_expediente, "accrued"),
    )
    balance = difference("certified", "accrued")
    status = (
        F.when(F.isnull("certified"), "uncertified")
        .when(F.isnull("accrued"), "unused")
        .when(balance < 0, "overspent")
        .when(balance == 0, "spent")
        .otherwise("open")
    )
    return _fill_null_amounts(
        totals.withColumns({"balance": balance, "status": status}),
        "certified",
        "accrued",
    )


def goal_execution(
    dm_certificado: DataFrame, expediente_meta: DataFrame, goals: DataFrame
) -> DataFrame:
    """Compare certified and accrued amounts per year and goal. A code mapped to two goals counts towards both."""
    join_key = ["ano_eje", "sec_func"]
    accrued = (
        expediente_meta.where(is_accrual())
        .groupBy(*join_key)
        .agg(total("monto_nacional").alias("accrued"))
    )
    totals = sum_tables_by_key(
        ["ano_eje", "idmeta"],
        dm_certificado.selectExpr(
            "ano_eje", "idmeta", "monto_clasificador AS certified"
        ),
        accrued.join(goals.select(*join_key, "idmeta").distinct(), join_key).drop(
            "sec_func"
        ),
    )
    return _fill_null_amounts(totals, "certified", "accrued").withColumn(
        "execution_rate", ratio("accrued", "certified")
    )


def area_budget_rollup(area: DataFrame, vw_pim: DataFrame) -> DataFrame:
    """Roll up the modified budget per year, returning totals for each area alone and for its entire subtree."""
    area_ancestors = ancestors(
        area.where(F.col("id_area").isNotNull()), "id_area", "id_parent_area"
    )
    area_budgets = (
        vw_pim.where(F.col("id_periodo_pla").isNotNull())
        .groupBy("id_area", "id_periodo_pla")
        .agg(total("monto_pim").alias("pim"))
    )
    return (
        area_budgets.join(area_ancestors, "id_area")
        .groupBy("ancestor", "id_periodo_pla")
        .agg(
            total_or_zero("pim", F.col("id_area") == F.col("ancestor")).alias(
                "own_pim"
            ),
            total_or_zero("pim").alias("subtree_pim"),
            F.count("*").alias("funded_areas"),
        )
        .withColumnRenamed("ancestor", "id_area")
    )
