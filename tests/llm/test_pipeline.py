"""End-to-end tests on a corpus with a case for each of the five stages. The secret in it is fake."""

import pytest

import corpus_pipeline
from tests.comparing import assert_rows_equal
from tests.llm.test_packing import validate_and_measure_padding
from tests.llm.test_toxicity import LABELS_SCHEMA, generate_labelled_text
from tests.llm.texts import EDGE_CASE_ROWS, generate_text
from triplemill.sizing import create_small_df


@pytest.fixture
def run_on(spark, corpus, tmp_path):
    def run_pipeline(rows, labels):
        schema = "doc_id long, text string, lang string, source string, n_chars long"
        docs_df = corpus([(*row, None, None, None) for row in rows], schema)
        docs_df.write.parquet(f"{tmp_path}/documents.parquet")
        create_small_df(spark, labels, LABELS_SCHEMA).write.parquet(
            f"{tmp_path}/labels.parquet"
        )
        return corpus_pipeline.run(spark, str(tmp_path))

    return run_pipeline


def test_packed_output_reflects_every_stage(run_on, either_join):
    labelled_rows = [
        (100 + seed, *generate_labelled_text(1000 + seed)) for seed in range(100)
    ]
    clean_text = labelled_rows[1][1]
    unique_text = generate_text(80, seed=5)
    stage_cases = [
        (300, generate_labelled_text(2000)[0]),
        (301, f"{unique_text}\n{clean_text}!"),
        (302, clean_text),
        (303, clean_text.upper()),
        (304, "log in with password=0a1b7c9d3e5f2a4b6c today"),
    ]
    rows = [*EDGE_CASE_ROWS, *stage_cases, *((i, text) for i, text, _ in labelled_rows)]
    packed_df = run_on(rows, [(i, toxic) for i, _, toxic in labelled_rows])

    expected = set(EDGE_CASE_ROWS) - {
        EDGE_CASE_ROWS[1],
        EDGE_CASE_ROWS[2],
        (None, None),
    }
    expected |= {(i, text) for i, text, toxic in labelled_rows if not toxic}
    expected |= {(301, unique_text), (304, "log in with password=[REDACTED] today")}
    assert validate_and_measure_padding(packed_df, expected) < 0.01


def test_empty_corpus_passes_through_all_stages(run_on):
    assert_rows_equal(run_on([], []), [])
