import os
from hashlib import sha256

import pytest

import corpus_pipeline
from hydrofeed.llm import jobs
from tests.llm.rows import ODD, prose

pytestmark = pytest.mark.skipif(not os.environ.get("TOKENIZER_DIR"), reason="TOKENIZER_DIR is not set")


def test_stages_take_odd_rows_and_keep_the_columns(spark, tmp_path):
    texts = [t for t in prose(80, vocabulary=900, longest=250) if len(t.split()) > 60]
    leak = "which of these made up questions has an answer that nobody could ever have known before today"
    texts += [texts[0], texts[0] + " again", texts[1] + " " + leak, texts[2] + " token=madeup0123456789"] + ODD
    rows = [(None if i % 9 == 8 else i, t, None, "src0", 1) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows + rows[:3], "doc_id long, text string, lang string, source string, content int")
    spark.createDataFrame([(0, leak), (1, None)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    left = docs
    for name, stage in corpus_pipeline.STAGES[:-1]:
        left = stage(spark, left, str(tmp_path))
        left.write.parquet(f"{tmp_path}/{name}")
        left = spark.read.parquet(f"{tmp_path}/{name}")
        assert left.columns == docs.columns
    kept = [r.text for r in left.collect()]
    assert len(kept) == len(set(kept)) and texts[0] in kept and texts[0] + " again" not in kept
    assert not any(leak in t or "madeup0123" in t for t in kept)
    packed = corpus_pipeline.STAGES[-1][1](spark, left, str(tmp_path))
    assert packed.where("start = 0").count() == len(kept)
    assert corpus_pipeline.STAGES[0][1](spark, docs.limit(0), str(tmp_path)).count() == 0


@pytest.mark.parametrize("job", [
    jobs.url_verdicts, jobs.near_duplicate_groups, jobs.secret_spans, jobs.quality_verdicts, jobs.text_likelihoods,
    jobs.packed_sequences, jobs.benchmark_passages, jobs.token_counts, jobs.document_languages, jobs.repeated_passages])
def test_jobs_take_tables_with_odd_rows(spark, tables_root, job):
    assert len(job(spark, str(tables_root / "odd")).collect()) > 0


def test_span_checksums(spark, tmp_path):
    # Made-up credentials.
    spark.createDataFrame([(1, "é token=abcdefabcdefabcdef"), (2, None)], "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    found = {r.doc_id: tuple(r)[1:] for r in jobs.secret_spans(spark, str(tmp_path)).collect()}
    assert found[1] == (1, 0, 1, sha256(b"assign:2:26,hex:8:26").hexdigest(), "assign:2:26,hex:8:26")
    assert found[2] == (0, 0, 0, sha256(b"").hexdigest(), "")
