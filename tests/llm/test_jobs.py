"""Test the built-in jobs and the pipeline on sample tables, synthetic documents and empty tables."""

import hashlib
import html
import re
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path
from random import Random

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit

import corpus_pipeline
from tablewarden.jobs import discover_jobs
from tablewarden.llm import jobs
from tablewarden.sources.tables import read_table
from tests.llm.texts import make_edge_case_documents, random_prose
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    connect,
    explain_plan,
    query_rows,
    collect_rows,
    read_visible_files,
)

JOBS = {**discover_jobs(jobs), "pipeline": corpus_pipeline.run}
SQL_FILES = sorted(Path(jobs.__file__).with_name("sql").glob("*.sql"))


@pytest.fixture(scope="module")
def no_rows(sample_dir, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("no_rows")
    for name in (
        "documents",
        "pages",
        "embeddings",
        "benchmark",
        "labels",
        "conversations",
    ):
        pq.write_table(
            pq.read_table(f"{sample_dir}/{name}.parquet")[:0],
            data_dir / f"{name}.parquet",
        )
    return str(data_dir)


@pytest.fixture
def ask(spark, sample_dir):
    """Return a helper that runs a job on the sample tables, then queries those tables and the job's ``result``."""

    def run_and_query(job, sql):
        result_df = job(spark, sample_dir)
        assert not re.search(
            "CartesianProduct|NestedLoopJoin|BatchEvalPython", explain_plan(result_df)
        )
        with connect(sample_dir) as connection:
            return (
                connection.register("result", result_df.toArrow()).sql(sql).fetchall()
            )

    return run_and_query


@pytest.mark.parametrize("file", SQL_FILES, ids=lambda file: file.stem)
def test_job_matches_reference_sql(spark, sample_dir, file):
    assert_matches_sql(JOBS[file.stem](spark, sample_dir), file.read_text(), sample_dir)


def test_jobs_return_no_rows_for_empty_tables(spark, no_rows):
    with ThreadPoolExecutor(4) as pool:
        results = pool.map(
            lambda job: collect_rows(job(spark.newSession(), no_rows)), JOBS.values()
        )
        assert dict(zip(JOBS, results)) == dict.fromkeys(JOBS, [])


def test_warc_round_trip_archives_every_page_with_payload_size_and_revisit_reference(
    ask,
):
    sql = """
        SELECT verified AND payload_bytes = strlen(html) AND payload_digest SIMILAR TO '[A-Z2-7]{32}'
               AND coalesce(refers_to, page_id) = max(page_id) OVER (PARTITION BY html)
        FROM pages FULL JOIN result USING (page_id)
    """
    assert set(ask(jobs.warc_round_trip, sql)) == {(True,)}


def test_license_scan_detects_named_licenses(ask):
    sql = """
        SELECT DISTINCT regexp_extract(text, 'MIT License|Apache License|GNU General|CC BY-NC|All rights'), license
        FROM documents FULL JOIN result USING (doc_id)
    """
    families = {
        "MIT License": "MIT",
        "Apache License": "Apache",
        "GNU General": "GPL",
        "CC BY-NC": "CC-BY-NC",
    }
    assert_same_rows(
        ask(jobs.license_scan, sql),
        {**families, "All rights": "proprietary", "": "unknown"}.items(),
    )


def test_language_id_held_out_accuracy(ask):
    sql = "SELECT avg((lang = lang_pred)::INT) FROM result JOIN documents USING (doc_id) WHERE held_out"
    assert ask(jobs.language_id, sql)[0][0] >= 0.98


def test_quality_classifier_held_out_accuracy_per_class(ask):
    sql = "SELECT avg((quality = predicted)::INT) FROM result NATURAL JOIN labels WHERE held_out GROUP BY quality"
    assert min(ask(jobs.quality_classifier, sql))[0] >= 0.9


def test_extracted_text_matches_article_element(ask):
    for page, text, n_chars in ask(
        jobs.html_extraction,
        "SELECT html, text, n_chars FROM pages NATURAL FULL JOIN result",
    ):
        article = re.search("(?s)<article>(.*)</article>", page)[1]
        assert (text, n_chars) == (
            " ".join(html.unescape(re.sub("<[^>]*>", " ", article)).split()),
            len(text),
        )


def test_byte_bpe_token_counts_and_digests_match_tokenizer(ask, tokenizer, sample_dir):
    sql = "SELECT doc_id, n_tokens, ids_sha256, decoded_sha256 = sha256(text) FROM result JOIN documents USING (doc_id)"
    docs = pq.read_table(f"{sample_dir}/documents.parquet")
    encoded = zip(
        docs["doc_id"].to_pylist(),
        tokenizer.encode_texts(docs["text"].combine_chunks()).to_pylist(),
    )
    expected = [
        (
            doc_id,
            len(ids),
            hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest(),
            True,
        )
        for doc_id, ids in encoded
    ]
    assert_same_rows(ask(jobs.byte_bpe, sql), expected)


def test_each_stage_drops_expected_rows_and_preserves_columns(
    spark, crowded, sample_dir, tmp_path
):
    sql = "SELECT doc_id, text, lang FROM documents JOIN labels USING (doc_id) WHERE doc_id > 99 AND {} ORDER BY 1"
    high_quality_rows = query_rows(
        sample_dir, sql.format("quality = 1 AND n_chars BETWEEN 1500 AND 4000")
    )
    low_quality_row = query_rows(
        sample_dir, sql.format("quality = 0 AND n_chars > 1500")
    )[0]
    [(benchmark_text,)] = query_rows(sample_dir, "SELECT min(text) FROM benchmark")
    rng = Random(1)
    clean_text, filler_text = (
        " ".join(rng.sample(text.split(), len(text.split())))
        for _, text, _ in high_quality_rows[:2]
    )
    duplicate_rows = [
        (50, clean_text, None),
        (50, clean_text, None),
        (51, clean_text, None),
        (52, f"{clean_text} {random_prose(rng, 2)}", None),
    ]
    rows = [
        *high_quality_rows,
        low_quality_row,
        *duplicate_rows,
        (53, f"{filler_text} {benchmark_text}", None),
        *((*row, None) for row in make_edge_case_documents()),
    ]

    docs_df, ids_by_stage = crowded(rows, "doc_id long, text string, lang string"), {}
    columns = docs_df.columns
    for name, stage in corpus_pipeline.STAGES:
        assert docs_df.columns == columns
        stage(spark, docs_df, sample_dir).write.parquet(str(tmp_path / name))
        docs_df = spark.read.parquet(str(tmp_path / name))
        ids_by_stage[name] = [
            doc_id for (doc_id,) in collect_rows(docs_df.select("doc_id"))
        ]

    assert (
        not {low_quality_row[0], 0, 1, 2} & set(ids_by_stage["quality"])
        and 3 not in ids_by_stage["language"]
    )
    assert {50, 51, 52, 53, *(row[0] for row in high_quality_rows)} <= set(
        ids_by_stage["language"]
    )
    assert [
        ids_by_stage["near_duplicates"].count(doc_id) for doc_id in (50, 51, 52, 53)
    ] == [1, 0, 0, 1]
    assert (
        50 in ids_by_stage["decontamination"]
        and 53 not in ids_by_stage["decontamination"]
    )
    assert docs_df.filter("n_tokens > 0 AND n_tokens = size(token_ids)").count() == len(
        ids_by_stage["decontamination"]
    )


def test_language_stage_ignores_input_labels(spark, test_data):
    data_dir = str(test_data / "sf0.001")
    docs_df = read_table(spark, data_dir, "documents").select("doc_id", "text")
    docs_df = docs_df.union(
        spark.sql("SELECT -1, repeat('αβγ δεζηθ ικλ ', 30) UNION ALL SELECT -2, '123'")
    )
    for input_df in (
        docs_df,
        *(
            docs_df.withColumn("lang", lit(label).cast("string"))
            for label in (None, "en")
        ),
    ):
        retained_rows = collect_rows(
            corpus_pipeline.keep_identified_language(spark, input_df, data_dir).select(
                "doc_id"
            )
        )
        assert (
            min(retained_rows) >= (0,) and len(retained_rows) >= 0.9 * docs_df.count()
        )


def test_failed_pipeline_resumes_after_last_completed_stage(
    spark, sample_dir, output, monkeypatch
):
    def fail_stage(*_):
        raise OSError("made-up failure")

    def take_first_ten(_spark, docs_df, _data_dir):
        return docs_df.orderBy("doc_id").limit(10)

    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [("first", take_first_ten), ("tokens", fail_stage)]
    )
    with pytest.raises(OSError, match="made-up failure"):
        corpus_pipeline.run(spark, sample_dir, output.path)
    first_stage_files = read_visible_files(output / "first")
    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [("first", fail_stage), ("tokens", corpus_pipeline.tokenize)],
    )
    result_df = corpus_pipeline.run(spark, sample_dir, output.path, resume=True)
    expected_df = take_first_ten(
        spark, read_table(spark, sample_dir, "documents"), sample_dir
    )
    assert_same_rows(result_df.drop("token_ids", "n_tokens"), expected_df)
    assert read_visible_files(output / "first") == first_stage_files
