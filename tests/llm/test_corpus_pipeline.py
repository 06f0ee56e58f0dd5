"""Tests for each corpus pipeline stage. All text, including junk and duplicates, is synthetic."""

import random

import pytest

import corpus_pipeline
from ferryline.llm.queries import read
from tests.llm.corpus import generate_text, table, add_conflicting_columns
from tests.support import index_rows_by_key, values

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
SYLLABLES = {"aa": "ka to mi ru se na", "bb": "sch ung ein ber ge li"}
CONFLICTING_COLUMNS = (
    "score",
    "lang_pred",
    "keep",
    "component_id",
    "n_words",
    "repeats",
    "others",
)


def run_pipeline_stages(spark, docs, folder):
    """Run the stages in order and yield each one's output after a Parquet round trip."""
    spark.range(90).selectExpr(
        "id AS doc_id", "1 AS quality", "0 AS toxic"
    ).write.parquet(str(folder / "labels.parquet"))
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, docs, str(folder)).write.parquet(str(folder / f"{name}.parquet"))
        docs = read(spark, str(folder), name)
        yield docs


def test_each_stage_drops_expected_documents_and_keeps_clean_ones(spark, tmp_path):
    rng = random.Random(1)
    languages = dict(enumerate(list(SYLLABLES) * 60))
    clean_texts = {
        doc_id: generate_text(rng, 150, SYLLABLES[lang])
        for doc_id, lang in languages.items()
    }
    prefix = generate_text(rng, 100)
    passage = " ".join(clean_texts[4].split()[20:80])
    dirty_texts = {
        200: None,
        201: "12 34 ...",
        202: " ".join(f"{word.upper()}!!" for word in generate_text(rng, 90).split()),
        203: clean_texts[0],
        204: f"{clean_texts[2]} ka",
        205: f"{prefix}\n{passage}",
        206: passage,
    }
    rows = [
        (doc_id, text, languages.get(doc_id), None, len(text or ""))
        for doc_id, text in [
            *clean_texts.items(),
            *dirty_texts.items(),
            (7, clean_texts[7]),
            (None, clean_texts[8]),
        ]
    ]
    docs = add_conflicting_columns(
        table(spark, DOCUMENTS_SCHEMA, rows), *CONFLICTING_COLUMNS, "dotted.name"
    )
    *filtered, packed = run_pipeline_stages(spark, docs, tmp_path)

    for stage_df, remaining_ids in zip(
        filtered, [range(202, 207), range(203, 207), [205, 206], [205]], strict=True
    ):
        assert stage_df.dtypes == docs.dtypes
        assert set(values(stage_df, *CONFLICTING_COLUMNS)) == {
            ("clash",) * len(CONFLICTING_COLUMNS)
        }
        assert set(values(stage_df, "doc_id")) - {None} == {
            *clean_texts,
            *remaining_ids,
        }
    assert index_rows_by_key(filtered[-1], "doc_id", "text", "lang", "n_chars") == {
        doc_id: (text, languages.get(doc_id, "aa"), len(text))
        for doc_id, text in (clean_texts | {205: f"{prefix}\n"}).items()
    }
    assert set(values(packed.selectExpr("explode(pieces.doc_id)"))) == {
        *clean_texts,
        205,
    }


def test_removes_repeated_passages_of_at_least_twenty_words(spark, tmp_path):
    words = [f"w{i}" for i in range(100)]
    texts = [
        " ".join(doc_words)
        for doc_words in (words, ["x", *words[5:25], "y"], ["z", *words[40:59]])
    ]
    rows = [(doc_id, text, "aa", None, len(text)) for doc_id, text in enumerate(texts)]
    result = corpus_pipeline.cut_repeated_passages(
        spark, table(spark, DOCUMENTS_SCHEMA, rows), str(tmp_path)
    )
    assert index_rows_by_key(result, "doc_id", "text") == {
        0: texts[0],
        1: "x y",
        2: texts[2],
    }


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_stage_handles_null_rows(spark, sample_tables, name, stage):
    docs = table(spark, DOCUMENTS_SCHEMA, [(None,) * 5, (1, None, None, None, None)])
    drops_null_text = name in ("language_id", "quality_filter")
    assert stage(spark, docs, str(sample_tables)).count() == (
        0 if drops_null_text else 1
    )


def test_corpus_without_language_labels_is_not_dropped(spark, tmp_path, caplog):
    docs = table(
        spark,
        DOCUMENTS_SCHEMA,
        [(1, "some words", None, None, 10), (2, "12", None, None, 2)],
    )
    result = corpus_pipeline.filter_by_language(spark, docs, str(tmp_path))
    assert values(result, "doc_id", "lang") == [(1, "und")]
    assert "no language is told" in caplog.text


def test_very_long_text_is_not_truncated_by_any_stage(spark, tmp_path):
    text = " ".join(f"w{i}" for i in range(200_000))
    docs = table(spark, DOCUMENTS_SCHEMA, [(1, text, "aa", None, len(text))], 1)
    *filtered, packed = run_pipeline_stages(spark, docs, tmp_path)
    assert [values(stage_df, "text") for stage_df in filtered] == [[text]] * 4
    pieces = packed.selectExpr("inline(pieces)")
    assert {sum(values(pieces, "length"))} == set(values(pieces, "doc_tokens"))


def test_empty_input_produces_no_sequences(spark, tmp_path):
    results = run_pipeline_stages(spark, table(spark, DOCUMENTS_SCHEMA, []), tmp_path)
    assert [stage_df.count() for stage_df in results] == [0] * 5


def test_run_packs_most_of_the_sample_documents(spark, sample_tables):
    sequences = corpus_pipeline.run(spark, str(sample_tables))
    packed_doc_count = sequences.selectExpr("explode(pieces.doc_id)").distinct().count()
    assert (
        0.6
        < packed_doc_count / read(spark, str(sample_tables), "documents").count()
        < 0.9
    )
