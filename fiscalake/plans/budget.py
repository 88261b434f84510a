"""The planned budget mart."""

from pyspark.sql import DataFrame

from fiscalake.operators.projection import normalize_nulls


def hechos_pim(
    vw_pim: DataFrame, area: DataFrame, clasificador: DataFrame, fuente: DataFrame
) -> DataFrame:
    """Return the opening (`monto_pia`) and modified (`monto_pim`) budget by area, source and class.

    Rows are not aggregated, and only those with an unmatched dimension ID are dropped. `generica`
    holds the class name here, whereas the other marts store the class code.
    """
    return normalize_nulls(
        vw_pim.join(area.select("id_area", "cod_siaf_area"), "id_area")
        .join(clasificador.select("id_clasificador", "nomb_clasif"), "id_clasificador")
        .join(fuente.select("id_fuente", "siaf_codigo"), "id_fuente")
        .selectExpr(
            "id_periodo_pla",
            "id_fuente",
            "siaf_codigo AS fuente_siaf",
            "id_area",
            "cod_siaf_area",
            "id_clasificador AS id_generica",
            "nomb_clasif AS generica",
            "monto_pia",
            "monto_pim",
        )
    )
