"""Test the suffix tree against a dictionary-based reference implementation and on held-out text."""

import math
import random
from collections import Counter, defaultdict
from pathlib import Path

import pytest

from carelake.llm.key_filter import KeyFilter
from carelake.llm.suffix_tree import (
    INTERPOLATION_WEIGHTS,
    score_texts,
    train_suffix_tree,
)
from tests.llm.support import documents, with_conflicting_columns
from tests.support import create_df, rows

MARK = " "


def generate_patterned_text(rng: random.Random) -> str:
    """Generate random text in which "a b" is usually followed by "yes" and "c b" by "no"."""
    words = ["Hello"]
    for _ in range(rng.randint(0, 60)):
        likely_word = {("a", "b"): "yes", ("c", "b"): "no"}.get(tuple(words[-2:]))
        words.append(
            likely_word
            if likely_word and rng.random() < 0.9
            else rng.choice([*"aabbccde", f"w{rng.randrange(500)}"])
        )
    return " ".join(words)


def iter_token_contexts(text: str, depth: int):
    """Yield each token with its preceding contexts, shortest first."""
    tokens = [MARK, *text.lower().split(), MARK]
    for pos in range(1, len(tokens)):
        yield tokens[pos], [
            tuple(tokens[pos - size : pos]) for size in range(min(depth, pos) + 1)
        ]


def reference_scores(
    train_texts: list[str], texts: list[str], depth: int, min_frequency: float
) -> list[float]:
    counts = defaultdict(Counter)
    for text in train_texts:
        for token, contexts in iter_token_contexts(text, depth):
            for context in contexts:
                counts[context][token] += 1
    totals = {
        context: next_token_counts.total()
        for context, next_token_counts in counts.items()
    }

    def divergence(context, weight):
        def lift(token, count):
            suffix_probability = (counts[context[1:]][token] - 1) / (
                totals[context[1:]] - 1
            )
            return (
                (count - 1) / (totals[context] - 1) / suffix_probability
                if count > 1
                else 0
            )

        return sum(
            n * math.log(1 - weight + weight * lift(token, n))
            for token, n in counts[context].items()
        )

    weights = {}
    for context in [
        c for c in counts if c and totals[c] >= max(20, min_frequency * totals[()])
    ]:
        gain, weight = max(
            (divergence(context, weight), weight) for weight in INTERPOLATION_WEIGHTS
        )
        if gain >= 5:
            weights[context] = weight

    def log_probability(token, contexts):
        probability = (counts[()][token] + 0.5) / (
            totals[()] + 0.5 * (len(counts[()]) + 1)
        )
        for context in filter(weights.get, contexts):
            probability += weights[context] * (
                counts[context][token] / totals[context] - probability
            )
        return math.log10(probability)

    return [
        sum(log_probability(*event) for event in iter_token_contexts(text, depth))
        for text in texts
    ]


@pytest.mark.parametrize(("depth", "min_frequency"), [(4, 1e-5), (2, 0.025), (0, 1e-5)])
def test_scores_match_reference_implementation(spark, configure, depth, min_frequency):
    rng = random.Random(16)
    train_texts = [generate_patterned_text(rng) for _ in range(300)] + [
        generate_patterned_text(rng)
    ] * 25
    texts = [
        *train_texts[-30:],
        *(generate_patterned_text(rng) for _ in range(40)),
        "never seen before",
    ]
    tree = train_suffix_tree(documents(spark, train_texts), depth, min_frequency)
    configure({"spark.sql.shuffle.partitions": "3"})
    scores = [
        score
        for _, score in rows(
            score_texts(documents(spark, texts), tree), "doc_id", "score"
        )
    ]
    assert scores == pytest.approx(
        reference_scores(train_texts, texts, depth, min_frequency)
    )


def test_keeps_only_informative_contexts_and_improves_held_out_scores(spark):
    rng = random.Random(17)
    tree = train_suffix_tree(
        documents(spark, [generate_patterned_text(rng) for _ in range(600)])
    )
    scored_df = score_texts(
        documents(spark, [generate_patterned_text(rng) for _ in range(200)]), tree
    )
    assert (
        scored_df.selectExpr("sum(score - base_score) / sum(n_tokens)").first()[0]
        > 0.08
    )
    assert 4 <= tree.contexts.count() < 40


def test_keeps_rare_contexts_in_large_corpus(spark):
    """A context with 20 occurrences in 2.4 million tokens (under 1 in 100,000) is kept; one with 19 is pruned."""
    texts = ["p a b c yes", "q a b c no", "too few"]
    train_texts = ["x " * 7999] * 300 + texts[:2] * 20 + texts[2:] * 19
    tree = train_suffix_tree(documents(spark, train_texts))
    scores = [
        score
        for _, score in rows(
            score_texts(documents(spark, texts), tree), "doc_id", "score"
        )
    ]
    assert scores == pytest.approx(reference_scores(train_texts, texts, 4, 0))


@pytest.mark.parametrize("bits", [1, 2**20])
def test_key_filter_false_positives_do_not_affect_scores(spark, monkeypatch, bits):
    monkeypatch.setattr(
        "carelake.llm.suffix_tree._context_filter",
        lambda keys, *_: KeyFilter.of(keys, bits),
    )
    rng = random.Random(18)
    train_texts, texts = (
        [generate_patterned_text(rng) for _ in range(count)] for count in (300, 40)
    )
    train_texts += texts[:1] * 25
    scored_df = score_texts(
        documents(spark, texts), train_suffix_tree(documents(spark, train_texts))
    )
    assert [score for _, score in rows(scored_df, "doc_id", "score")] == pytest.approx(
        reference_scores(train_texts, texts, 4, 0)
    )


def test_scores_match_reference_with_multiple_blocks_and_buckets(spark, monkeypatch):
    """Use several blocks per partition and score about three times as much text as the training set."""
    monkeypatch.setattr("carelake.llm.suffix_tree.BLOCK_TOKENS", 2500)
    rng = random.Random(19)
    texts = [generate_patterned_text(rng).replace(" ", " " * 100) for _ in range(700)]
    train_texts = texts[:200]
    tree = train_suffix_tree(documents(spark, train_texts))
    assert tree.buckets == 3
    scores = [
        score
        for _, score in rows(
            score_texts(documents(spark, texts), tree), "doc_id", "score"
        )
    ]
    assert scores == pytest.approx(reference_scores(train_texts, texts, 4, 0))


def test_stored_row_count_does_not_grow_with_shuffle_partitions(spark, configure):
    rng = random.Random(20)
    corpus_df = documents(spark, [generate_patterned_text(rng) for _ in range(100)])

    def count_stored_rows(num_partitions: int) -> int:
        configure({"spark.sql.shuffle.partitions": str(num_partitions)})
        return spark.read.parquet(
            *train_suffix_tree(corpus_df, max_depth=0).counts[0].inputFiles()
        ).count()

    assert count_stored_rows(12) == count_stored_rows(2)


def test_training_leaves_only_model_files_in_checkpoint_dir(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    existing_paths = set(checkpoint_dir.iterdir())
    tree = train_suffix_tree(documents(spark, ["a b"] * 30), max_depth=1)
    model_dirs = {
        checkpoint_dir / Path(file).parent.name
        for df in (tree.contexts, *tree.counts)
        for file in df.inputFiles()
    }
    assert set(checkpoint_dir.iterdir()) == existing_paths | model_dirs


def test_handles_edge_case_rows(spark):
    data = [
        (1, None),
        (2, ""),
        (None, "É A"),
        (3, "é a"),
        (3, "é a"),
        (4, "a a " * 200_000),
    ]
    df = with_conflicting_columns(
        create_df(spark, "doc_id long, text string", data), "score"
    )
    tree = train_suffix_tree(df.filter("doc_id <= 3"))
    assert (tree.tokens, tree.vocabulary) == (8, 3)
    scored_df = score_texts(df, tree)
    assert rows(scored_df, "doc_id", "n_tokens", "n_known") == [
        (None, 3, 2),
        (1, 1, 1),
        (2, 1, 1),
        (3, 3, 3),
        (3, 3, 3),
        (4, 200_001, 1),
    ]
    assert rows(scored_df.filter("doc_id = 1"), "score") == [
        (pytest.approx(math.log10(4.5 / 10)),)
    ]
    assert rows(score_texts(df.limit(0), tree)) == []


def test_tree_trained_on_empty_corpus_has_no_known_tokens(spark):
    tree = train_suffix_tree(documents(spark, []))
    assert rows(score_texts(documents(spark, ["a b"]), tree)) == [(0, 3, 0, 0.0, 0.0)]
