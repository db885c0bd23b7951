import random
import zlib

import numpy as np

from fraudprep.functions.draws import random_fraction
from fraudprep.llm import queries
from fraudprep.llm.languages import SVM_COST, LanguageModel, fit_linear_svm
from fraudprep.sources.tables import create_small_df
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_sorted,
    create_docs,
    table,
    with_conflicting_columns,
)

# Synthetic vocabularies. Languages in the same family differ by a single word.
WORDS_BY_LANGUAGE = {
    "da": "og ikke det jeg hvad",
    "no": "og ikke det jeg noen",
    "sv": "og ikke det jeg också",
    "ru": "на не по за что",
    "uk": "на не по за який",
    "xx": "日本 語 テキスト",
}
SCHEMA = "doc_id long, text string, lang string"


def make_labelled_examples(seeds):
    return [
        (seed, " ".join(random.Random(seed).choices(words.split(), k=60)), lang)
        for seed in seeds
        for lang, words in WORDS_BY_LANGUAGE.items()
    ]


def test_svm_minimizes_squared_hinge_loss():
    rng = np.random.default_rng(0)
    features = rng.normal(size=(40, 60)).astype(np.float32) / 8
    labels = rng.choice([-1, 1], 40)
    weights = fit_linear_svm(features, labels)
    hinge_losses = np.maximum(1 - labels * (features @ weights), 0)
    gradient = weights - 2 * SVM_COST * (hinge_losses * labels) @ features
    assert np.linalg.norm(gradient) < 0.05 * np.linalg.norm(weights)


def test_distinguishes_similar_languages_within_family(spark, tmp_path):
    rows = make_labelled_examples(range(60)) + [
        (None, None, "zz"),
        (1, "42", "zz"),
        (2, "og", None),
    ]
    model = LanguageModel.fit(create_small_df(spark, rows, SCHEMA), sample_texts=40)
    assert model.families == {
        "germanic": ["da", "no", "sv"],
        "slavic": ["ru", "uk"],
        "xx": ["xx"],
    }
    assert len(model.machines) == 3 + 3 + 1

    refit_model = LanguageModel.fit(
        create_small_df(spark, 3 * rows[::-1], SCHEMA).repartition(4), 40
    )
    assert all(
        (refit_model.machines[key] == weights).all()
        for key, weights in model.machines.items()
    )

    model.save(spark, str(tmp_path))
    model = LanguageModel.load(spark, str(tmp_path))
    held_out = model.predict(
        create_small_df(spark, make_labelled_examples(range(100, 120)), SCHEMA)
    ).collect()
    assert all(row.lang_pred == row.lang and 0.5 < row.score <= 1 for row in held_out)
    edge_case_rows = collect_sorted(model.predict(create_docs(spark, EDGE_CASE_TEXTS)))
    for text, row in zip(EDGE_CASE_TEXTS, edge_case_rows, strict=True):
        if any(map(str.isalpha, text or "")):
            assert row.lang_pred in WORDS_BY_LANGUAGE and 0 <= row.score <= 1
        else:
            assert (row.lang_pred, row.score) == ("und", 0)


def test_fit_samples_rows_with_lowest_random_fraction_per_language(spark):
    rows = [row for row in make_labelled_examples(range(400)) if row[2] in ("da", "no")]
    docs = create_small_df(spark, rows, SCHEMA)
    sorted_rows = docs.orderBy(random_fraction("text", 0, "language sample")).collect()
    danish, norwegian = (
        [row for row in sorted_rows if row.lang == lang] for lang in ("da", "no")
    )
    expected = LanguageModel.fit(
        create_small_df(spark, danish[:150] + norwegian[:150], SCHEMA)
    )
    key = "germanic", "da", "no"
    assert (LanguageModel.fit(docs, 150).machines[key] == expected.machines[key]).all()


def test_predicts_undetermined_without_training_data(spark):
    model = LanguageModel.fit(create_small_df(spark, [], SCHEMA))
    docs = with_conflicting_columns(
        table(spark, [(None, "words")] * 2), "score", "other"
    )
    assert (
        model.predict(docs).collect()
        == [(None, "words", "mine", "und", "und", 0.0)] * 2
    )
    assert model.predict(create_docs(spark, [])).collect() == []


def test_held_out_accuracy(spark, data_dir, documents):
    rows = queries.predicted_languages(spark, data_dir).collect()
    assert len(rows) == len(documents)
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 3 == 1) for row in rows
    )
    is_correct = [
        row.lang_pred == documents[row.doc_id]["lang"] for row in rows if row.held_out
    ]
    assert np.mean(is_correct) >= 0.98
