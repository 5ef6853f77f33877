import pytest

import corpus_pipeline
from stationcast.llm.queries import read_table
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_TEXTS,
    documents,
    find_near_duplicate_clusters,
    prose,
    find_removed_byte_offsets,
    with_conflicting_columns,
)
from tests.support import create_df, collect_sorted_rows


def read_stage_results(spark, folder):
    return [
        corpus_pipeline.read_stage_output(spark, str(folder), name)
        for name, _ in corpus_pipeline.STAGES
    ]


def test_each_stage_consumes_previous_stage_output(
    spark, tiny_dir, tmp_path, tokenizer, monkeypatch
):
    encoded_rows = collect_sorted_rows(
        corpus_pipeline.run(spark, tiny_dir, str(tmp_path))
    )
    source_df = read_table(spark, tiny_dir, "documents")
    stage_dfs = read_stage_results(spark, tmp_path)[:-1]
    assert all(
        df.dtypes == source_df.dtypes and df.filter("n_chars != length(text)").isEmpty()
        for df in stage_dfs
    )
    raw, filtered, doc_deduped, passage_deduped, mixed = (
        dict(collect_sorted_rows(docs, "doc_id", "text"))
        for docs in (source_df, *stage_dfs)
    )

    assert filtered.items() < raw.items() and len(filtered) > 0.75 * len(raw)
    assert (
        doc_deduped
        == {
            doc_id: filtered[doc_id]
            for doc_id in find_near_duplicate_clusters(filtered).values()
        }
        != filtered
    )
    for doc_id, removed_offsets in find_removed_byte_offsets(doc_deduped, 100).items():
        masked_bytes = bytes(
            0xFF if offset in removed_offsets else byte
            for offset, byte in enumerate(doc_deduped[doc_id].encode())
        )
        assert (
            passage_deduped.get(doc_id, "").strip()
            == masked_bytes.decode(errors="ignore").strip()
        )
    assert mixed.items() < passage_deduped.items() and passage_deduped != doc_deduped
    token_ids_by_doc = {
        doc_id: tokenizer.encode(text, add_special_tokens=False).ids
        for doc_id, text in mixed.items()
    }
    assert encoded_rows == [
        (doc_id, token_ids, len(token_ids))
        for doc_id, token_ids in token_ids_by_doc.items()
    ]

    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [(name, None) for name, _ in corpus_pipeline.STAGES]
    )
    assert (
        collect_sorted_rows(corpus_pipeline.run(spark, tiny_dir, str(tmp_path)))
        == encoded_rows
    )


EDGE_CASE_ROWS = [
    *enumerate(EDGE_CASE_TEXTS),
    (10, prose(1)),
    (10, prose(1)),
    (None, prose(2)),
    (11, prose(3, 50_000)),
]


@pytest.mark.parametrize(
    ("rows", "expected"),
    [([], []), (EDGE_CASE_ROWS, [(None,), (10,), (11,)])],
    ids=["empty", "odd"],
)
def test_all_stages_handle_edge_case_and_empty_tables(spark, tmp_path, rows, expected):
    docs = with_conflicting_columns(documents(spark, rows)).selectExpr(
        "*", "string(NULL) AS lang"
    )
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    create_df(
        spark, {"doc_id": "bigint", "quality": "int"}, [(10, None)]
    ).write.parquet(str(tmp_path / "labels.parquet"))
    assert (
        collect_sorted_rows(
            corpus_pipeline.run(spark, str(tmp_path), str(tmp_path / "out")), "doc_id"
        )
        == expected
    )
    assert set(
        collect_sorted_rows(
            read_stage_results(spark, tmp_path / "out")[-2], *CONFLICTING_COLUMNS
        )
    ) <= {tuple(CONFLICTING_COLUMNS)}
