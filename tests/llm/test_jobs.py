"""CLI smoke tests and checks that apply to every job."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.udf import UserDefinedFunction

from ringvault.llm.__main__ import JOBS, main
from tests.llm.corpus import make_arrow_table, random_text, write_corpus

BUILT_IN_FUNCTIONS_ONLY = {
    "personal_data",
    "redact_personal_data",
    "exact_duplicates",
    "drop_exact_copies",
    "formatted_conversations",
    "benchmark_leaks",
    "source_mix",
}


@pytest.mark.parametrize("job", JOBS)
def test_job_writes_output(spark, sample, tmp_path, monkeypatch, job):
    if job in BUILT_IN_FUNCTIONS_ONLY:
        monkeypatch.setattr(
            UserDefinedFunction, "__init__", lambda *_, **__: pytest.fail("Python")
        )
    main([job, sample, str(tmp_path / "result")])
    assert not spark.read.parquet(str(tmp_path / "result")).isEmpty()


@pytest.mark.parametrize("job", JOBS)
def test_job_returns_no_rows_for_empty_input(spark, tmp_path, job):
    assert JOBS[job](spark, write_corpus(tmp_path)).collect() == []


@pytest.mark.parametrize("job", JOBS)
def test_job_handles_invalid_utf8(spark, tmp_path, job):
    texts = ["token = k9vQ2zL8w ~~ jo@example.org", random_text(1)]
    input_dir = write_corpus(
        tmp_path, labels=[(0, 1, 1), (1, 0, 0)], benchmark=enumerate(texts)
    )
    # The token is fake, and the text is deliberately corrupted with invalid UTF-8 bytes.
    corrupted_texts = pa.array(
        [text.encode().replace(b"~~", b"\xff\xc3") for text in texts]
    ).view("string")
    documents = make_arrow_table("documents", enumerate(texts)).set_column(
        1, "text", corrupted_texts
    )
    pq.write_table(documents, tmp_path / "documents.parquet")
    JOBS[job](spark, input_dir).write.parquet(str(tmp_path / "result"))
