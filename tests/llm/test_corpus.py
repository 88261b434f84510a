"""Tests for filtering documents by ID set and joining them to their labels."""

import pytest
from pyspark.sql import functions as F

from fiscalake.llm import corpus
from fiscalake.llm.corpus import filter_by_doc_ids, without
from fiscalake.llm.learning import labelled_texts
from tests.helpers import to_multiset, create_df

# Boundary values for several ID blocks and for the full 64-bit range.
IDS = [-(2**63), -65, -64, -1, 0, 1, 62, 63, 64, 127, 2**32, 2**32 + 1, 2**63 - 1]


@pytest.mark.parametrize(
    "broadcast_bytes, chosen", [(1 << 20, IDS[::2]), (0, IDS[1::2]), (0, [])]
)
def test_doc_id_filters_are_exact(spark, monkeypatch, broadcast_bytes, chosen):
    monkeypatch.setattr(corpus, "BROADCAST_BYTES", broadcast_bytes)
    rows = [(doc_id, "kept", "kept") for doc_id in [*IDS, 63, None]]
    docs_df = create_df(spark, "doc_id long, block string, bits string", *rows)
    ids_df = create_df(
        spark, "doc_id long", *((doc_id,) for doc_id in [*chosen, *chosen, None])
    )
    assert to_multiset(filter_by_doc_ids(docs_df, ids_df)) == to_multiset(
        [row for row in rows if row[0] in chosen]
    )
    assert to_multiset(without(docs_df, ids_df)) == to_multiset(
        [row for row in rows if row[0] not in chosen]
    )


def test_joins_each_document_to_its_label(spark):
    label_rows = [(doc_id, i % 2) for i, doc_id in enumerate(IDS) if doc_id != 62]
    labels_df = create_df(
        spark,
        "doc_id long, mark int",
        *label_rows,
        (63, 0),
        (62, None),
        (62, 7),
        (None, 1),
        (5, 1),
    )
    docs_df = create_df(
        spark, "doc_id long, text string", *((doc_id, None) for doc_id in IDS)
    )
    assert to_multiset(labelled_texts(docs_df, labels_df, "mark")) == to_multiset(
        [(doc_id, "", label) for doc_id, label in label_rows]
    )


def test_broadcasts_dense_id_set_but_not_sparse_set_of_same_size(spark, monkeypatch):
    monkeypatch.setattr(corpus, "BROADCAST_BYTES", 6_400)
    docs_df = spark.range(10).toDF("doc_id")
    for step, expect_broadcast in ((1, True), (64, False)):
        filtered_df = filter_by_doc_ids(
            docs_df, spark.range(6_400).select((F.col("id") * step).alias("doc_id"))
        )
        assert (
            "strategy=broadcast"
            in filtered_df._jdf.queryExecution().analyzed().toString()
        ) == expect_broadcast
