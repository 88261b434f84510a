"""The eight master data tables, which are maintained by other systems and read-only for the marts."""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


class Master(NamedTuple):
    """A master table definition: its source extract, the partition column for database reads, and its DDL schema."""

    extract: str
    split_by: str
    columns: str

    @property
    def column_names(self) -> list[str]:
        return [column.split()[0] for column in self.columns.split(", ")]


MASTERS = {
    "area": Master(
        "maestro",
        "id_area",
        "id_area bigint, area_name string, cod_siaf_area string, area_display_name string, id_parent_area bigint",
    ),
    "fuente": Master(
        "maestro",
        "id_fuente",
        "id_fuente bigint, siaf_codigo string, desc_fuente string, esta_fuente string",
    ),
    "clasificador": Master(
        "maestro",
        "id_clasificador",
        "id_clasificador bigint, codigo_siaf string, cod_clasif string, nomb_clasif string, id_nivel int, "
        "activo_clasif int",
    ),
    "meta_institucional": Master(
        "maestro",
        "id_meta_institucional",
        "id_meta_institucional bigint, nomb_met_ins string",
    ),
    "meta_institucional_siaf": Master(
        "maestro",
        "id_meta_institucional",
        "id_meta_institucional bigint, sec_func string, id_anio int",
    ),
    "memo_requerimiento": Master(
        "requerimiento",
        "id_memo_requerimiento",
        "id_memo_requerimiento bigint, id_anio int, id_area bigint",
    ),
    "vw_certificacion": Master(
        "requerimiento",
        "id_memo_requerimiento",
        "id_memo_requerimiento bigint, id_anio int, siaf_certificado string, esta_cert string, tipo_cert string",
    ),
    "vw_pim": Master(
        "vw_pim",
        "id_area",
        "id_periodo_pla int, id_area bigint, id_fuente bigint, id_clasificador bigint, "
        "monto_pia decimal(19,2), monto_pim decimal(19,2)",
    ),
}


def read_master(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a master table from its Parquet extract.

    Extracts that contain several tables use `relacion` as the discriminator column.
    """
    extract, _, schema_ddl = MASTERS[name]
    path = f"{data_dir}/{extract}.parquet"
    if extract == name:
        return spark.read.schema(schema_ddl).parquet(path)
    combined_df = spark.read.schema(f"relacion string, {schema_ddl}").parquet(path)
    return combined_df.where(F.col("relacion") == name).drop("relacion")
