"""Columns, keys and staging specs for the eight record tables.

A *certificate* (`certificado`) reserves funds and a *spending file* (`expediente`) spends them.
Each has a header, phases (`_fase`), movements within a phase (`_secuencia`), and lines that
break a movement down by expense classifier and goal (`_meta`).

Only the column names are listed. Source field names and data types are derived from them.
"""

from collections.abc import Callable

from pyspark.sql.types import DataType, DateType, StringType, StructField, StructType

from fiscalake.functions.money import AMOUNT, EXCHANGE_RATE_TYPE
from fiscalake.staging.spec import YEARS_PLACEHOLDER, TableSpec

# The columns of each staging table, in order.
_COLUMNS = {
    "certificado": """
        ano_eje certificado sec_ejec tipo_certificado estado_registro cod_error cod_mensa estado_envio
    """,
    "certificado_fase": """
        ano_eje sec_ejec certificado secuencia secuencia_padre fuente_financ etapa tipo_id ruc es_compromiso
        monto monto_comprometido monto_nacional glosa estado_registro cod_error cod_mensa estado_envio
        saldo_nacional ind_anulacion tipo_financiamiento tipo_operacion sec_area
    """,
    "certificado_secuencia": """
        ano_eje sec_ejec certificado secuencia correlativo cod_doc num_doc fecha_doc estado_registro
        estado_envio ind_certificacion estado_registro2 estado_envio2 monto monto_comprometido monto_nacional
        moneda tipo_cambio cod_error cod_mensa tipo_registro fecha_bd_oracle estado_ctb secuencia_solicitud
        fecha_creacion_clt fecha_modificacion_clt flg_interfase
    """,
    "certificado_meta": """
        ano_eje sec_ejec certificado secuencia correlativo id_clasificador sec_func monto monto_comprometido
        monto_nacional estado_registro cod_error cod_mensa estado_envio monto_nacional_ajuste sys_cod_clasif
        sys_id_clasificador
    """,
    "expediente": """
        ano_eje sec_ejec expediente mes_eje cod_doc num_doc fecha_doc fecha_ing usuario_ing fecha_mod
        usuario_mod tipo_operacion sec_ejec2 modalidad_compra clase_menor_cuantia sec_area flag_encargo
        expediente_encargante cod_mensa estado estado_envio archivo tipo_proceso id_proceso id_contrato
        sec_ejec_contrato fase_contractual procedencia expediente_financiamiento
    """,
    "expediente_fase": """
        ano_eje sec_ejec expediente ciclo fase secuencia secuencia_padre secuencia_anterior mes_ctb
        monto_nacional monto_saldo origen fuente_financ mejor_fecha tipo_id ruc tipo_pago tipo_recurso
        tipo_compromiso organismo proyecto estado estado_envio archivo tipo_giro tipo_financiamiento
        cod_doc_ref fecha_doc_ref num_doc_ref certificado certificado_secuencia sec_ejec_ruc
    """,
    "expediente_secuencia": """
        ano_eje sec_ejec expediente ciclo fase secuencia correlativo cod_doc num_doc fecha_doc moneda
        tipo_cambio monto monto_saldo monto_nacional monto_extranjero fecha_ing usuario_ing fecha_mod
        usuario_mod num_record serie_doc ano_proceso mes_proceso dia_proceso grupo edicion ano_cta_cte banco
        cta_cte fecha_autorizacion cod_mensa estado_ctb estado_ctb_anterior estado estado_anterior
        estado_envio archivo reg_multiple cta_bco_ejec flg_interfase ind_contabiliza tipo_cambio_ps
        sec_proceso cod_doc_b fecha_doc_b num_doc_b fecha_bd_oracle mes_afectacion_calendario
        secuencia_solicitud fecha_creacion_clt fecha_modificacion_clt usuario_creacion_clt
        usuario_modificacion_clt fecha_autorizacion_giro verifica_1
    """,
    "expediente_meta": """
        ano_eje sec_ejec expediente ciclo fase secuencia correlativo categ_gasto grupo_gasto modalidad_gasto
        elemento_gasto sec_func monto monto_saldo monto_nacional ind_proceso edicion estado estado_envio
        archivo id_clasificador sys_cod_clasif sys_id_clasificador
    """,
}

# dBase truncates field names to this length.
FIELD_NAME_LENGTH = 10

# Fields that dBase gave a numeric suffix because their truncated names collided.
_NUMBERED_FIELDS = {
    "certificado_meta": {"monto_nacional_ajuste": "monto_nac2"},
    "expediente": {
        "expediente_encargante": "expedient2",
        "expediente_financiamiento": "expedient3",
    },
    "expediente_fase": {
        "secuencia_padre": "secuencia2",
        "certificado_secuencia": "certifica2",
    },
    "expediente_secuencia": {
        "estado_ctb_anterior": "estado_ct2",
        "tipo_cambio_ps": "tipo_camb2",
        "usuario_modificacion_clt": "usuario_m2",
        "fecha_autorizacion_giro": "fecha_aut2",
    },
}

# Columns mapped to their untruncated name. No dBase field name is that long, so they are always null.
_ALWAYS_NULL_COLUMNS = {
    "certificado_secuencia": (
        "estado_registro2",
        "estado_envio2",
        "secuencia_solicitud",
        "flg_interfase",
    ),
    "certificado_meta": ("sys_cod_clasif", "sys_id_clasificador"),
    "expediente_fase": ("estado_envio",),
    "expediente_secuencia": (
        "ano_proceso",
        "mes_proceso",
        "dia_proceso",
        "estado_envio",
        "sec_proceso",
    ),
    "expediente_meta": ("sys_cod_clasif", "sys_id_clasificador"),
}

# Filters applied in addition to the year window: only active certificates of type 2 are staged.
_FILTERS = {"certificado": {"estado_reg": ["A"], "tipo_certi": ["2"]}}

# Logical primary keys. The source system does not enforce them.
CERTIFICATE_KEY = ["ano_eje", "sec_ejec", "certificado"]
FILE_KEY = ["ano_eje", "sec_ejec", "expediente"]
KEYS = {
    "certificado": CERTIFICATE_KEY,
    "certificado_fase": [*CERTIFICATE_KEY, "secuencia"],
    "certificado_secuencia": [*CERTIFICATE_KEY, "secuencia", "correlativo"],
    "certificado_meta": [
        *CERTIFICATE_KEY,
        "secuencia",
        "correlativo",
        "id_clasificador",
        "sec_func",
    ],
    "expediente": FILE_KEY,
    "expediente_fase": [*FILE_KEY, "ciclo", "fase", "secuencia"],
    "expediente_secuencia": [*FILE_KEY, "ciclo", "fase", "secuencia", "correlativo"],
    "expediente_meta": [
        *FILE_KEY,
        "ciclo",
        "fase",
        "secuencia",
        "correlativo",
        "id_clasificador",
        "sec_func",
    ],
}

# The parent of each detail table; the two join on the parent's key.
PARENT_TABLES = {
    "certificado_fase": "certificado",
    "certificado_secuencia": "certificado_fase",
    "certificado_meta": "certificado_secuencia",
    "expediente_fase": "expediente",
    "expediente_secuencia": "expediente_fase",
    "expediente_meta": "expediente_secuencia",
}

# A movement's latest version is chosen by latest arrival date, then latest modification date, then highest amount.
VERSION_ORDER = ["fecha_bd_oracle", "fecha_modificacion_clt", "monto_nacional"]


def _source_field_name(table: str, column: str) -> str:
    if column in _ALWAYS_NULL_COLUMNS.get(table, ()):
        return column
    return _NUMBERED_FIELDS.get(table, {}).get(column, column[:FIELD_NAME_LENGTH])


def _infer_column_type(column: str) -> DataType:
    if column.startswith(("monto", "saldo")):
        return AMOUNT
    if column.startswith("tipo_cambio"):
        return EXCHANGE_RATE_TYPE
    return DateType() if "fecha" in column else StringType()


def _build_table_spec(
    table: str, source: str, convert_case: Callable[[str], str]
) -> TableSpec:
    columns = _COLUMNS[table].split()
    filters = {"ano_eje": YEARS_PLACEHOLDER, **_FILTERS.get(table, {})}
    return TableSpec(
        source=source,
        target=table,
        columns=columns,
        field_map={
            column: convert_case(_source_field_name(table, column))
            for column in columns
        },
        filters={convert_case(name): allowed for name, allowed in filters.items()},
        types={column: _infer_column_type(column) for column in columns},
    )


# Field names are uppercase in dBase files and lowercase in Parquet extracts of decoded records.
DBASE_SPECS = {
    table: _build_table_spec(table, f"{table}.dbf", str.upper) for table in _COLUMNS
}
EXTRACT_SPECS = {
    table: _build_table_spec(table, table, str.lower) for table in _COLUMNS
}


def source_schema(spec: TableSpec) -> StructType:
    """Return the schema of the source fields read by one of this module's specs."""
    fields = zip(spec.fields, spec.columns)
    return StructType(
        [
            StructField(f, spec.types[c])
            for f, c in fields
            if len(f) <= FIELD_NAME_LENGTH
        ]
    )


def staged_schema(table: str) -> StructType:
    """Return the schema of a staging table."""
    return StructType(
        [
            StructField(name, data_type)
            for name, data_type in EXTRACT_SPECS[table].types.items()
        ]
    )
