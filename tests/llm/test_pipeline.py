import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import explode, lit

import corpus_pipeline
from tests.llm.corpus import make_edge_case_rows, insulting, junk, prose
from tests.support import make_arrow_table, make_df, collect_rows

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"
LABELS_SCHEMA = "doc_id bigint, quality int, toxic int"


def make_document_rows(rows):
    return [
        (*row, "en", f"site{n % 7}", len(row[1] or "")) for n, row in enumerate(rows)
    ]


@pytest.fixture(scope="module")
def tables(tmp_path_factory):
    """Write a corpus that is 10% low quality and 10% toxic. Ids from 1000 are (near-)duplicates."""
    output_dir = tmp_path_factory.mktemp("corpus")
    rows = [
        (n, {0: junk, 1: insulting}.get(n % 10, prose)(n, 60 + n % 70))
        for n in range(500)
    ]
    rows += [(1000, rows[402][1]), (1001, f"{rows[403][1]} lo"), (1002, rows[401][1])]
    labels = [(n, int(n % 10 != 0), int(n % 10 == 1)) for n in range(400)]
    pq.write_table(
        make_arrow_table(SCHEMA, make_document_rows(rows)),
        output_dir / "documents.parquet",
    )
    pq.write_table(
        make_arrow_table(LABELS_SCHEMA, labels), output_dir / "labels.parquet"
    )
    return str(output_dir)


def test_packs_only_clean_deduplicated_documents(spark, tables):
    packed_doc_ids = corpus_pipeline.run(spark, tables).select(explode("pieces.doc_id"))
    assert {doc_id for (doc_id,) in collect_rows(packed_doc_ids)} == {
        n for n in range(500) if n % 10 > 1
    }


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_stage_handles_edge_case_rows_and_empty_input(spark, tables, name, stage):
    clean_row = (777, prose(777, 90), None, None, None)
    docs = make_df(
        spark,
        SCHEMA,
        [*make_document_rows(make_edge_case_rows()), clean_row, clean_row],
    ).withColumns(
        dict.fromkeys(
            ["keep", "toxic", "row", "rank", "component_id"], lit("in the way")
        )
    )
    result_df = stage(spark, docs, tables)
    assert stage(spark, docs.limit(0), tables).count() == 0
    if name == "packing":
        assert (777,) in collect_rows(result_df.select(explode("pieces.doc_id")))
        return

    output_rows = collect_rows(result_df)
    assert result_df.columns == docs.columns and set(output_rows) <= set(
        collect_rows(docs)
    )
    assert sum(row[0] == 777 for row in output_rows) == (
        1 if name == "near_duplicates" else 2
    )
