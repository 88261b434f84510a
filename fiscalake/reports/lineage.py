"""Lineage reports on the relationships between phases, spending files and certificates."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fiscalake.functions.codes import is_spending
from fiscalake.operators.graph import (
    connected_components,
    select_min_valid_parent,
    trace_to_root_by_scope,
    trace_to_root,
)
from fiscalake.operators.totals import group_for_lookup
from fiscalake.plans.certificates import CERTIFICATE_JOIN_KEY
from fiscalake.plans.spending import FILE_JOIN_KEY
from fiscalake.scratch import materialize
from fiscalake.staging.tables import FILE_KEY


def phase_lineage(expediente_fase: DataFrame) -> DataFrame:
    """Trace each phase to its root within its spending file. Root and depth are null if the chain has a cycle."""
    phases = expediente_fase.dropna(subset=[*FILE_KEY, "secuencia"])
    lineage = trace_to_root_by_scope(
        phases, FILE_KEY, "secuencia", "secuencia_anterior"
    )
    return lineage.withColumnRenamed("root", "root_secuencia")


def entrusted_file_chains(expediente: DataFrame) -> DataFrame:
    """Trace each entrusted spending file to the `origin` of its funds, flagging cycles with `in_loop`."""
    edges = select_min_valid_parent(
        expediente.dropna(subset=FILE_JOIN_KEY),
        ["ano_eje"],
        "expediente",
        "expediente_encargante",
    )
    return (
        trace_to_root(edges, ["ano_eje"], "expediente", "expediente_encargante")
        .where("depth IS DISTINCT FROM 0")
        .selectExpr(
            *FILE_JOIN_KEY, "root AS origin", "depth", "root IS NULL AS in_loop"
        )
    )


def funding_clusters(expediente_fase: DataFrame) -> DataFrame:
    """Group certificates into connected components based on shared spending files.

    Each file is represented by its minimum certificate (`anchor`), with edges to its other certificates.
    This removes file nodes from the graph, and single-certificate files add no edges between certificates.
    """
    links = (
        expediente_fase.where(is_spending())
        .select(*FILE_JOIN_KEY, "certificado")
        .dropna()
        .distinct()
    )
    anchors = group_for_lookup(
        links, FILE_JOIN_KEY, F.min("certificado").alias("anchor")
    )
    edges = materialize(
        links.join(anchors, FILE_JOIN_KEY)
        .groupBy(*CERTIFICATE_JOIN_KEY, "anchor")
        .agg(F.count("*").alias("files")),
        "ties",
    )
    components = connected_components(edges, ["ano_eje"], "certificado", "anchor")
    anchor_file_count = F.sum(
        F.when(F.col("certificado") == F.col("anchor"), F.col("files")).otherwise(0)
    )
    members = (
        edges.groupBy(*CERTIFICATE_JOIN_KEY)
        .agg(anchor_file_count.alias("files"))
        .join(
            components.withColumnRenamed("node", "certificado"),
            CERTIFICATE_JOIN_KEY,
            "left",
        )
        .withColumn("cluster_id", F.coalesce("component", "certificado"))
    )
    cluster_key = ["ano_eje", "cluster_id"]
    sizes = group_for_lookup(
        members,
        cluster_key,
        F.count("*").alias("certificate_count"),
        F.sum("files").alias("file_count"),
    )
    return members.join(sizes, cluster_key).select(
        *CERTIFICATE_JOIN_KEY, "cluster_id", "certificate_count", "file_count"
    )
