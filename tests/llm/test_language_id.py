"""Tests for language identification, using synthetic languages built from different syllables."""

import math
import random
from collections import Counter

import pytest

from ferryline.llm.language_id import identify_languages, train_language_model
from tests.llm.corpus import documents, generate_text, table, add_conflicting_columns
from tests.support import index_rows_by_key, values

SYLLABLES = {
    "aa": "ka to mi ru se na",
    "bb": "sch ung ein ber to",
    "cc": "дo ми ра ño é",
}
LABELLED_SCHEMA = "lang string, text string"


@pytest.fixture(scope="module")
def training():
    rng = random.Random(1)
    rows = [
        (lang, generate_text(rng, 60, syllables))
        for lang, syllables in SYLLABLES.items()
        for _ in range(8)
    ]
    return rows + rows[:3]


@pytest.fixture(scope="module")
def model(spark, training):
    invalid_rows = [(None, "unlabelled words"), ("dd", None), ("dd", "12 34")]
    return train_language_model(
        table(spark, LABELLED_SCHEMA, training + invalid_rows), buckets=1 << 21
    )


def test_identifies_held_out_texts_case_insensitively(spark, model):
    rng = random.Random(2)
    expected = list(SYLLABLES) * 20
    texts = [
        rng.choice([str.upper, str])(generate_text(rng, 8, SYLLABLES[lang]))
        for lang in expected
    ]
    predictions = index_rows_by_key(
        identify_languages(documents(spark, texts), model), "doc_id", "lang_pred"
    )
    assert (model.languages, list(predictions.values())) == (list(SYLLABLES), expected)


def test_scores_match_reference_naive_bayes(spark, training, model):
    def extract_ngrams(text):
        padded = f" {text.lower()} "
        return [
            padded[i : i + n] for n in range(1, 5) for i in range(len(padded) - n + 1)
        ]

    def compute_joint_score(text, lang):
        lang_texts = [train_text for label, train_text in training if label == lang]
        counts = Counter(
            ngram for train_text in lang_texts for ngram in extract_ngrams(train_text)
        )
        total = counts.total() + 0.1 * (1 << 21)
        return len(lang_texts) * math.prod(
            ((counts[ngram] + 0.1) / total) ** 0.25 for ngram in extract_ngrams(text)
        )

    texts = ["to", "toto", "e", "Ein se"]
    predictions = index_rows_by_key(
        identify_languages(documents(spark, texts), model),
        "doc_id",
        "lang_pred",
        "score",
    )
    for text, (lang, score) in zip(texts, predictions.values()):
        joint_scores = {label: compute_joint_score(text, label) for label in SYLLABLES}
        assert lang == max(joint_scores, key=joint_scores.get)
        assert score == pytest.approx(
            joint_scores[lang] / sum(joint_scores.values()), rel=1e-3
        )


def test_long_text_is_not_truncated(spark, model):
    rng = random.Random(3)
    text = f"{generate_text(rng, 50_000, SYLLABLES['aa'])} {generate_text(rng, 200_000, SYLLABLES['bb'])}"
    assert values(identify_languages(documents(spark, [text]), model), "lang_pred") == [
        "bb"
    ]


def test_edge_case_rows_are_classified_independently(spark, model):
    rows = [
        (1, None),
        (2, ""),
        (3, "12 - 34 📎 Ⅷ"),
        (4, "kato"),
        (4, "kato"),
        (None, "schung"),
    ]
    docs_df = add_conflicting_columns(
        table(spark, "doc_id long, text string", rows), "score", "lang_pred", "lang"
    )
    result_df = identify_languages(docs_df, model).selectExpr(
        "doc_id", "lang_pred", "round(score)", "lang"
    )
    assert values(result_df) == [
        (None, "bb", 1, "clash"),
        *((doc_id, "und", 0, "clash") for doc_id in (1, 2, 3)),
        *[(4, "aa", 1, "clash")] * 2,
    ]
    assert identify_languages(docs_df.limit(0), model).isEmpty()


def test_ties_break_alphabetically_and_empty_model_predicts_undetermined(spark):
    tied_df = table(spark, LABELLED_SCHEMA, [("zz", "same text"), ("yy", "same text")])
    for labelled_df, expected in [
        (tied_df, ("yy", 0.5)),
        (tied_df.limit(0), ("und", 0.0)),
    ]:
        result_df = identify_languages(
            documents(spark, ["same"]), train_language_model(labelled_df)
        )
        assert values(result_df, "lang_pred", "score") == [expected]


def test_bucket_count_is_not_reduced_with_100_languages(spark):
    rows = [(f"l{i:02d}", chr(0x4E00 + i) * 9) for i in range(100)]
    model = train_language_model(labelled_df := table(spark, LABELLED_SCHEMA, rows, 1))
    assert model.log_likelihoods.shape == (100, 1 << 17)
    assert identify_languages(labelled_df, model).filter("lang_pred <> lang").isEmpty()
