"""Test each corpus pipeline stage. The injected texts and the password are synthetic."""

from random import Random

import pytest

import corpus_pipeline
from chartlake.llm.tables import read_table
from chartlake.sources.scratch import materialize
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    with_conflicting_columns,
    with_metadata,
)
from tests.support import values


def test_each_stage_removes_targeted_content_and_keeps_clean_documents(
    spark, sample_dir
):
    docs, rng = read_table(spark, sample_dir, "documents"), Random(1)
    high_quality_df = docs.join(
        read_table(spark, sample_dir, "labels").filter("quality = 1"), "doc_id"
    )
    texts = values(high_quality_df.filter("lang = 'en'"), "text")
    words = [word for (text,) in texts for word in text.split(" ")]
    words = [word for word in words if not any(map(str.isdigit, word))]
    clean_text, benchmark_prefix, secret_prefix = (
        " ".join(rng.sample(words, 200)) for _ in range(3)
    )
    injected_texts = {
        -7: clean_text,
        -6: clean_text,
        -5: f"{clean_text} again",
        -4: clean_text.upper().replace(" ", "!! "),
        -3: f"{benchmark_prefix} {read_table(spark, sample_dir, 'benchmark').first().text}",
        -2: f"{secret_prefix} password=madeup123",
    }
    docs, remaining_ids = (
        docs.union(with_metadata(documents(spark, injected_texts.items()))),
        [],
    )
    for _, stage in corpus_pipeline.STAGES[:-1]:
        input_dtypes, docs = docs.dtypes, materialize(stage(spark, docs, sample_dir))
        assert docs.dtypes == input_dtypes
        remaining_ids.append(
            [id for (id,) in values(docs.filter("doc_id < 0"), "doc_id")]
        )
    assert remaining_ids == [[-7, -6, -5, -3, -2], [-7, -3, -2], [-7, -2], [-7, -2]]
    masked_text = f"{secret_prefix} password=<SECRET>"
    assert values(docs.filter("doc_id = -2"), "text", "n_chars") == [
        (masked_text, len(masked_text))
    ]
    packing_plan_df = corpus_pipeline.pack_sequences(spark, docs, sample_dir)
    assert values(packing_plan_df.filter("piece = 0"), "doc_id") == values(
        docs, "doc_id"
    )


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_stage_handles_edge_cases_and_preserves_extra_columns(
    spark, sample_dir, name, stage
):
    rows = [*enumerate(EDGE_CASE_TEXTS, start=-9), (-6, "one"), (None, "two")]
    docs = with_conflicting_columns(with_metadata(documents(spark, rows)))
    result_df = materialize(stage(spark, docs, sample_dir))
    if name == "best_fit_packing":
        assert result_df.filter("piece = 0").count() == len(rows)
    else:
        assert result_df.dtypes == docs.dtypes
        assert result_df.filter("keep = 'mine'").count() == len(rows) - (
            name == "ngram_jaccard_join"
        )


def test_empty_corpus_returns_empty_packing_plan(spark, sample_dir, tmp_path):
    for name in ("documents", "labels", "benchmark"):
        read_table(spark, sample_dir, name).limit(0).write.parquet(
            f"{tmp_path}/{name}.parquet"
        )
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
