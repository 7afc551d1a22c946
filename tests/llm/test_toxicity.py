"""Tests for the subword toxicity classifier on synthetic text with mild insults as toxic words."""

import random
import zlib

import numpy as np
import pyarrow as pa
import pytest

from tests.comparing import assert_rows_equal, collect_rows
from tests.llm.texts import EDGE_CASE_ROWS, generate_text
from triplemill.llm import queries, toxicity
from triplemill.llm.corpus import read_table
from triplemill.sizing import create_small_df

INSULTS = ("nincompoop", "blockhead", "scoundrel")
LABELS_SCHEMA = "doc_id long, toxic int"


def generate_labelled_text(seed, insults=INSULTS):
    words = generate_text(150, seed).split()
    is_toxic = seed % 5 == 0
    for index in range(0, 150, 60) if is_toxic else ():
        words[index] = random.Random(seed + index).choice(insults)
    return " ".join(words), int(is_toxic)


@pytest.fixture(scope="module")
def model():
    texts, labels = zip(*map(generate_labelled_text, range(200)))
    return toxicity.fit(pa.array(texts), np.array(labels))


@pytest.mark.parametrize(
    "insults", [INSULTS, ("Nincompooop!", "bl0ckhead", "SCOUNDRELS,")]
)
def test_classifies_unseen_texts_and_misspellings(model, insults):
    texts, labels = zip(
        *(generate_labelled_text(seed, insults) for seed in range(1000, 1100))
    )
    scores = toxicity.score_texts(pa.array(texts), *model.log_odds())
    assert (scores >= toxicity.THRESHOLD).tolist() == list(map(bool, labels))


def test_score_matches_softmax_of_mean_embedding_logits(model):
    text = f"{generate_text(900, seed=7)} blockhead"
    embeddings = dict(zip(model.buckets, model.embeddings))
    features = np.concatenate(
        [toxicity._hash_subwords([word])[1] for word in text.split()]
    )
    mean = np.mean(
        [
            embeddings.get(feature, np.zeros(toxicity.DIMENSIONS))
            for feature in features
        ],
        0,
    )
    exp_logits = np.exp(mean @ model.weights + model.bias)
    score = toxicity.score_texts(pa.array([text]), *model.log_odds())[0]
    assert score == pytest.approx(exp_logits[1] / exp_logits.sum(), rel=1e-3)


def test_scores_edge_cases_and_drops_only_toxic_rows(corpus, model):
    docs_df = corpus([*EDGE_CASE_ROWS, (50, "what a scoundrel")])
    scored = collect_rows(toxicity.score_toxicity(docs_df, model))
    assert all(0 <= score <= 1 for _, score, _ in scored)
    assert_rows_equal(
        [(i, flag) for i, _, flag in scored],
        [(i, 0) for i, _ in EDGE_CASE_ROWS] + [(50, 1)],
    )
    assert_rows_equal(
        toxicity.drop_toxic(docs_df, model), collect_rows(corpus(EDGE_CASE_ROWS))
    )
    assert_rows_equal(toxicity.drop_toxic(corpus([]), model), [])


@pytest.mark.parametrize(
    ("rows", "labels", "score"),
    [
        ([], [], 0.5),
        (EDGE_CASE_ROWS, [(None, 1), (4, None), (7, 0), (7, 0), (1, 0)], 0.25),
    ],
)
def test_score_falls_back_to_prior_when_a_class_is_missing(
    spark, corpus, rows, labels, score
):
    model = toxicity.train_toxicity(
        corpus(rows), create_small_df(spark, labels, LABELS_SCHEMA)
    )
    assert_rows_equal(
        toxicity.score_toxicity(corpus([(1, "any")]), model), [(1, score, 0)]
    )


def test_training_sample_respects_row_and_byte_limits(spark, corpus, monkeypatch):
    monkeypatch.setattr(
        toxicity, "fit", lambda texts, labels: np.bincount(labels).tolist()
    )
    docs_df = corpus([(i, f"{i:0{10 + 90 * (i % 2)}d}") for i in range(40)])
    labels_df = create_small_df(spark, [(i, i % 2) for i in range(40)], LABELS_SCHEMA)
    assert toxicity.train_toxicity(
        docs_df, labels_df, rows_per_class=8, bytes_per_class=300
    ) == [8, 3]


def test_classifies_held_out_sample_documents(spark, medium_tables):
    scored_df = queries.toxicity_scores(spark, medium_tables).where("held_out")
    labelled_df = scored_df.join(read_table(spark, medium_tables, "labels"), "doc_id")
    positive_rates = dict(labelled_df.groupBy("toxic").avg("predicted").collect())
    assert positive_rates[1] > 0.8 and positive_rates[0] < 0.03


def test_held_out_labels_do_not_affect_scores(spark, corpus, tmp_path):
    rows = [(i, *generate_labelled_text(i)) for i in range(60)]
    scores = []
    docs_df = corpus([row[:2] for row in rows])
    for flip in (0, 1):
        labels = [
            (i, toxic ^ flip * (zlib.crc32(b"%d" % i) % 3 == 1)) for i, _, toxic in rows
        ]
        create_small_df(spark, labels, LABELS_SCHEMA).write.parquet(
            f"{tmp_path}/{flip}/labels.parquet"
        )
        model = queries.train_toxicity_with_holdout(docs_df, f"{tmp_path}/{flip}")
        scores.append(collect_rows(toxicity.score_toxicity(docs_df, model)))
    assert_rows_equal(*scores)
