"""Join coverage and fan-out audits: staged lines that the marts drop or duplicate."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fiscalake.functions.codes import is_certifying
from fiscalake.functions.money import TOTAL_TYPE, total, total_or_zero
from fiscalake.operators.totals import group_for_lookup
from fiscalake.plans import certificates, spending
from fiscalake.plans.dimensions import active_classifiers, classifier_codes


def certificate_line_coverage(
    certificado_fase: DataFrame,
    certificado_secuencia: DataFrame,
    certificado_meta: DataFrame,
    fuente: DataFrame,
    clasificador: DataFrame,
    goals: DataFrame,
) -> DataFrame:
    """Count each year's certificate lines by the first `dm_certificado` join that drops them.

    Each lookup table is first aggregated to one row per join key, so every line is counted
    once and the outcomes sum to the staging table's totals.
    """
    movements = group_for_lookup(
        certificado_secuencia,
        certificates.MOVEMENT_JOIN_KEY,
        F.count_if(is_certifying()).alias("certifying"),
    )
    phases = group_for_lookup(
        certificates.phases_with_source(certificado_fase, fuente, "left"),
        certificates.PHASE_JOIN_KEY,
        F.count("siaf_codigo").alias("sources"),
    )
    classifiers = group_for_lookup(
        active_classifiers(clasificador),
        ["id_clasificador"],
        F.count("*").alias("classifiers"),
    )
    known_goals = group_for_lookup(
        goals, ["ano_eje", "sec_func"], F.count("*").alias("goals")
    )
    outcome = (
        F.when(F.isnull("certifying"), "no_movement")
        .when(F.col("certifying") == 0, "other_document")
        .when(F.isnull("sources"), "no_phase")
        .when(F.col("sources") == 0, "no_source")
        .when(F.isnull("classifiers"), "no_classifier")
        .when(F.isnull("goals"), "no_goal")
        .otherwise("in_mart")
    )
    return (
        certificado_meta.join(movements, certificates.MOVEMENT_JOIN_KEY, "left")
        .join(phases, certificates.PHASE_JOIN_KEY, "left")
        .join(classifiers, "id_clasificador", "left")
        .join(known_goals, ["ano_eje", "sec_func"], "left")
        .groupBy("ano_eje", outcome.alias("outcome"))
        .agg(F.count("*").alias("line_count"), total("monto_nacional").alias("amount"))
    )


def spending_line_fanout(
    expediente: DataFrame,
    expediente_fase: DataFrame,
    expediente_secuencia: DataFrame,
    expediente_meta: DataFrame,
    clasificador: DataFrame,
) -> DataFrame:
    """Count each year's accrued lines by the number of `copies` that `dm_expediente` makes of them.

    A line's copies are the product of its numbers of matches, so the mart itself is never built.
    """
    area_counts = group_for_lookup(
        spending.file_areas(expediente).distinct(),
        spending.FILE_JOIN_KEY,
        F.count("*").alias("areas"),
    )
    phase_counts = group_for_lookup(
        spending.certified_phases(expediente_fase),
        spending.SAME_PHASE,
        F.count("*").alias("phases"),
    )
    movements = (
        spending.accrued_movements(expediente_secuencia)
        .distinct()
        .join(area_counts, spending.FILE_JOIN_KEY, "left")
        .join(phase_counts, spending.SAME_PHASE)
    )
    match_counts = group_for_lookup(
        movements,
        spending.SAME_MOVEMENT,
        F.sum(F.coalesce("areas", F.lit(1)) * F.col("phases")).alias("matches"),
    )
    code_counts = group_for_lookup(
        classifier_codes(clasificador), ["id_clasificador"], F.count("*").alias("codes")
    )
    fanout = F.coalesce("matches", F.lit(0)) * F.coalesce("codes", F.lit(1))
    return (
        spending.accrued_lines(expediente_meta)
        .join(match_counts, spending.SAME_MOVEMENT, "left")
        .join(code_counts, "id_clasificador", "left")
        .groupBy("ano_eje", fanout.alias("copies"))
        .agg(
            F.count("*").alias("line_count"),
            total_or_zero("monto_nacional").alias("source_amount"),
        )
        .withColumn(
            "mart_amount", (F.col("source_amount") * F.col("copies")).cast(TOTAL_TYPE)
        )
    )
