from zlib import crc32

import numpy as np

from innledger.llm import quality, queries
from tests.llm.support import make_documents, generate_text, table
from tests.support import tuples

LABELS_SCHEMA = "doc_id long, label int"
FAST_TRAINING_CONFIG = quality.TrainingConfig(
    max_examples=40, steps=1500, bucket_bits=14
)


def generate_spam(seed):
    """Generate synthetic spam text."""
    return generate_text(seed, 40).upper().replace(" ", "!! ")


def test_features_are_words_and_ngrams_within_word_boundaries():
    first, second, combined = (
        quality.extract_hashed_features(text, 30) for text in (b"ab", b"c", b"ab \n c")
    )
    assert (first.size, second.size) == (1 + 3 + 2 + 1, 1 + 2 + 1)
    assert sorted(combined) == sorted([*first, *second])


def test_classifies_held_out_documents(spark, sample_folder):
    scored_rows = queries.quality_scores(spark, sample_folder).collect()
    true_labels = dict(
        tuples(queries.read_table(spark, sample_folder, "labels"), "doc_id", "quality")
    )
    assert (
        len(scored_rows)
        == queries.read_table(spark, sample_folder, "documents").count()
    )
    for row in scored_rows:
        assert row.held_out == (crc32(str(row.doc_id).encode()) % 3 == 1)
        assert 0 <= row.score <= 1 and row.predicted == (row.score >= 0.5)
    for label in (0, 1):
        held_out = [
            row
            for row in scored_rows
            if row.held_out and true_labels.get(row.doc_id) == label
        ]
        assert np.mean([row.predicted == label for row in held_out]) >= 0.9


def test_scores_edge_case_rows_and_training_is_independent_of_partitioning(spark):
    rows = [
        (n, generate_text(n, 40) if n % 2 else generate_spam(n)) for n in range(60)
    ] + [(60, None), (None, "x")]
    labels = [(n, n % 2) for n in range(61)] + [
        (1, 1),
        (3, None),
        (5, 7),
        (None, 1),
        (999, 0),
    ]
    docs_df = make_documents(spark, rows + rows[:3], ["label"])
    labels = table(spark, LABELS_SCHEMA, labels)
    model = quality.train(docs_df, labels, FAST_TRAINING_CONFIG)
    repartitioned_model = quality.train(
        docs_df.repartition(5), labels.repartition(2), FAST_TRAINING_CONFIG
    )
    assert np.array_equal(model.embeddings, repartitioned_model.embeddings)

    unseen_rows = [
        (1, generate_text(99, 200_000)),
        *[(2, generate_text(98, 30))] * 2,
        (3, generate_spam(97)),
    ]
    filtered_df = quality.drop_low_quality(
        make_documents(spark, unseen_rows, ["score"]), model
    )
    assert tuples(filtered_df, "doc_id", "score") == [
        (1, "extra"),
        (2, "extra"),
        (2, "extra"),
    ]
    ((blank_score,),) = set(
        tuples(make_documents(spark, enumerate([None, "", " \n"])), model.score())
    )
    assert 0 < blank_score < 1


def test_empty_training_set_gives_neutral_score(spark):
    model = quality.train(
        make_documents(spark, []), table(spark, LABELS_SCHEMA, []), FAST_TRAINING_CONFIG
    )
    assert tuples(make_documents(spark, [(1, "text")]), model.score()) == [(0.5,)]


def test_detects_keyword_stuffing_regardless_of_repeated_words(spark):
    # The keyword-stuffed texts are synthetic.
    stuffed_texts = {
        n: " ".join(generate_text(n, 4).split() * 15) for n in range(0, 80, 2)
    }
    docs_df = make_documents(
        spark, [(n, stuffed_texts.get(n, generate_text(n, 60))) for n in range(80)]
    )
    model = quality.train(
        docs_df,
        table(spark, LABELS_SCHEMA, [(n, n % 2) for n in range(40)]),
        FAST_TRAINING_CONFIG,
    )
    filtered_df = quality.drop_low_quality(docs_df.filter("doc_id >= 40"), model)
    assert tuples(filtered_df, "doc_id") == [(n,) for n in range(41, 80, 2)]
