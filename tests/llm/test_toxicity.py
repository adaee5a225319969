"""Test the toxicity classifier on held-out rows. The insults are made up for these tests."""

import random

import numpy as np
import pytest

from carelake.llm.toxicity import labelled_texts, score_toxicity, train_toxicity
from tests.llm.support import documents, generate_text, with_conflicting_columns
from tests.support import create_df, get_physical_plan, rows

INSULTS = ["grubwort", "snivelpox", "dreckling"]
LABELLED_SCHEMA = "text string, toxic int"


def example(rng: random.Random, is_toxic: bool) -> str:
    words = generate_text(rng, rng.randint(5, 200)).split() + (
        rng.choices(INSULTS, k=2) if is_toxic else []
    )
    return " ".join(rng.sample(words, len(words)))


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(7)
    labelled = [(example(rng, i % 6 == 0), int(i % 6 == 0)) for i in range(400)]
    edge_cases = [(None, 0), ("", 0), (INSULTS[0], None), (INSULTS[0], 7), labelled[0]]
    return train_toxicity(
        with_conflicting_columns(
            create_df(spark, LABELLED_SCHEMA, labelled + edge_cases)
        )
    )


def test_classifies_held_out_texts(spark, model):
    rng = random.Random(8)
    scored_df = score_toxicity(
        documents(spark, [example(rng, i % 2) for i in range(200)]), model
    )
    assert rows(scored_df, "doc_id", "predicted") == [(i, i % 2) for i in range(200)]


def test_handles_edge_case_rows(spark, model):
    long_text = generate_text(random.Random(9), 200_000)
    texts = [
        None,
        "",
        long_text,
        f"{long_text} GRUBWORTS, snivelpoxy!",
        "dreckling grubwort",
        "dreckling grubwort",
    ]
    df = with_conflicting_columns(documents(spark, texts), "score")
    _, scores, predicted, passthrough = zip(
        *rows(score_toxicity(df, model), "doc_id", "score", "predicted", "label")
    )
    assert predicted == (0, 0, 0, 1, 1, 1) and set(passthrough) == {"label"}
    assert (
        scores[0] == scores[1] == pytest.approx(1 / (1 + np.exp(-model.intercept)))
        and scores[4] == scores[5]
    )
    assert rows(score_toxicity(documents(spark, []), model)) == []


@pytest.mark.parametrize(
    ("labelled", "score"),
    [([], 1 / 3), ([("fine", 0)] * 3, 1 / 9), ([("vile", 1)] * 3, 7 / 9)],
)
def test_falls_back_to_smoothed_prior_with_fewer_than_two_classes(
    spark, labelled, score
):
    prior_model = train_toxicity(create_df(spark, LABELLED_SCHEMA, labelled))
    assert (
        rows(score_toxicity(documents(spark, ["fine", "vile"]), prior_model), "score")
        == [(pytest.approx(score),)] * 2
    )


def test_uses_all_labels_up_to_max_examples_without_shuffling_text(spark):
    corpus_df = spark.range(1000).selectExpr(
        "id AS doc_id", "string(id) AS text", "'clash' AS toxic"
    )
    labels_df = spark.range(0, 1000, 2).selectExpr(
        "id AS doc_id", "nullif(int(id % 3), 2) AS toxic"
    )
    assert labelled_texts(corpus_df, labels_df).count() == labels_df.dropna().count()
    sampled_df = labelled_texts(corpus_df, labels_df, max_examples=100)
    assert (
        70 < sampled_df.count() <= 100
        and "hashpartitioning" not in get_physical_plan(sampled_df)
    )
