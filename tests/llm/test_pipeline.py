import corpus_pipeline
from innledger.sources.scratch import written
from tests.llm.support import make_documents, generate_text, table
from tests.support import tuples

# Column names that the pipeline stages also use internally.
CONFLICTING_COLUMNS = "score label digest keep_id kept count fingerprint component_id _salt start ids".split()


def write_corpus(spark, data_dir, rows, labels):
    docs = make_documents(spark, rows, CONFLICTING_COLUMNS).selectExpr(
        "*", "CAST(NULL AS string) AS lang", "CAST(length(text) AS long) AS n_chars"
    )
    docs.write.parquet(f"{data_dir}/documents.parquet")
    table(spark, "doc_id long, quality int", labels).write.parquet(
        f"{data_dir}/labels.parquet"
    )
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    # The low-quality text and the secret token are synthetic test data.
    clean = {doc_id: generate_text(doc_id, 60) for doc_id in range(40)}
    low_quality = {
        doc_id: generate_text(doc_id, 60).replace(" ", "$$$ ")
        for doc_id in range(40, 70)
    }
    text_with_secret = f"{generate_text(99, 200)} token=madeup"
    injected = {100: clean[1], 101: clean[2].replace(" ", "  "), 102: text_with_secret}
    rows = [*(clean | low_quality | injected).items(), (3, clean[3])]
    docs = write_corpus(
        spark, tmp_path, rows, [(n, int(n in clean)) for n in range(60)]
    )

    expected_dtypes = docs.dtypes
    removed_by_stage = []
    remaining_ids = {doc_id for doc_id, _ in rows}
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = written(stage(spark, docs, str(tmp_path)))
        texts = dict(tuples(docs, "doc_id", "text"))
        assert docs.dtypes == expected_dtypes
        removed_by_stage.append(remaining_ids - texts.keys())
        remaining_ids = set(texts)
    assert removed_by_stage == [
        set(low_quality),
        {1},
        {101},
        set(),
    ] and docs.count() == len(remaining_ids)
    assert texts[102].endswith(" token=[REDACTED]") and texts[2] == clean[2]
    chunks = corpus_pipeline.pack(spark, docs, str(tmp_path))
    assert {doc_id for (doc_id,) in tuples(chunks, "doc_id")} == remaining_ids


def test_handles_blank_documents_without_labels(spark, tmp_path):
    write_corpus(spark, tmp_path, [(1, None), (2, ""), (3, " "), (None, None)], [])
    assert tuples(corpus_pipeline.run(spark, str(tmp_path)), "doc_id", "length") == [
        (2, 1)
    ]


def test_handles_empty_corpus(spark, tmp_path):
    write_corpus(spark, tmp_path, [], [])
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0


def test_every_stage_accepts_an_empty_table(spark, tmp_path):
    write_corpus(spark, tmp_path, [], [(1, 1), (None, None)])
    chunks = corpus_pipeline.run(spark, str(tmp_path))
    assert tuples(chunks, "doc_id", "start", "length", "sequence_id") == []
