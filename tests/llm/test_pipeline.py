"""Test the corpus pipeline on synthetic documents, with one test case per stage."""

from __future__ import annotations

from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col

import corpus_pipeline
from linkrank.llm import queries
from linkrank.plans.lineage import stage
from linkrank.sources.tables import get_table_path
from tests.helpers import make_arrow_table, collect_rows
from tests.llm.corpora import (
    make_edge_case_rows,
    generate_prose,
    add_conflicting_columns,
)

DOCUMENTS_SCHEMA = (
    "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT"
)


def write_corpus(data_dir, rows, trusted=()) -> str:
    labels = make_arrow_table(
        [(doc_id, 1) for doc_id in trusted], "doc_id BIGINT, quality BIGINT"
    )
    pq.write_table(
        make_arrow_table(rows, DOCUMENTS_SCHEMA),
        get_table_path(str(data_dir), "documents"),
    )
    pq.write_table(labels, get_table_path(str(data_dir), "labels"))
    return str(data_dir)


def test_each_stage_changes_only_its_target_rows(spark, tmp_path):
    texts = {n: generate_prose(n, 60 + n) for n in range(100)}
    texts |= {
        100 + n: "$$$ ".join(generate_prose(n, 50).upper().split()) for n in range(25)
    }
    texts |= {
        200: texts[1],
        201: texts[2] + " Again.",
        202: f"{generate_prose(202, 90)} kim@example.org",
    }
    rows = [
        (doc_id, text, "en", f"site{doc_id % 9}", len(text))
        for doc_id, text in texts.items()
    ]
    data_dir = write_corpus(tmp_path, rows, trusted=range(0, 100, 2))
    dropped_ids = {
        "quality": range(100, 125),
        "exact_dedup": [1],
        "near_dedup": [201],
        "pii": [],
    }

    docs = queries.load_table(spark, data_dir, "documents")
    for name, transform in corpus_pipeline.STAGES[:-1]:
        docs = stage(transform(spark, docs, data_dir))
        rows = [row for row in rows if row[0] not in dropped_ids[name]]
        if name == "pii":
            masked_text = f"{generate_prose(202, 90)} [EMAIL]"
            rows[-1] = (202, masked_text, "en", "site4", len(masked_text))
        assert sorted(collect_rows(docs)) == rows

    packed_df = corpus_pipeline.run(spark, data_dir)
    assert sorted(collect_rows(packed_df)) == sorted(
        collect_rows(queries.pack_documents(docs))
    )
    assert sorted(collect_rows(packed_df.select("doc_id"))) == [row[:1] for row in rows]


@pytest.mark.parametrize(
    ("name", "rows_out"),
    [
        ("quality", 13),
        ("exact_dedup", 9),
        ("near_dedup", 11),
        ("pii", 13),
        ("packing", 13),
    ],
)
def test_handles_edge_case_rows_and_conflicting_columns(
    spark, tmp_path, name, rows_out
):
    data_dir = write_corpus(tmp_path, make_edge_case_rows())
    docs = add_conflicting_columns(queries.load_table(spark, data_dir, "documents"))
    result = dict(corpus_pipeline.STAGES)[name](spark, docs, data_dir)
    if name == "packing":
        assert result.filter(col("start") == 0).count() == rows_out
    else:
        assert result.dtypes == docs.dtypes
        actual = Counter(row[:2] for row in result.collect())
        assert actual.total() == rows_out and actual <= Counter(make_edge_case_rows())


def test_handles_empty_input(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(tmp_path, [])).collect() == []
