"""Tests that a benchmark item matches if and only if it is within its maximum edit distance of a document substring."""

import random

import pytest
from hypothesis import given
from hypothesis import strategies as st

from carelake.llm.decontamination import (
    decontaminate,
    flag_contamination,
    substring_edit_distance,
)
from tests.llm.support import (
    documents,
    reference_tokenize,
    generate_text,
    with_conflicting_columns,
)
from tests.support import create_df, rows

BENCHMARK_SCHEMA = "item_id long, text string"


def reference_edit_distance(pattern: str, text: str) -> int:
    row = [0] * (len(text) + 1)
    for i, pattern_char in enumerate(pattern, 1):
        previous_row, row = row, [i]
        for j, text_char in enumerate(text):
            row.append(
                min(
                    previous_row[j] + (text_char != pattern_char),
                    previous_row[j + 1] + 1,
                    row[-1] + 1,
                )
            )
    return min(row)


def apply_random_edits(rng: random.Random, text: str, num_edits: int) -> str:
    """The text, corrupted on purpose by insertions, deletions and substitutions."""
    for _ in range(num_edits):
        index = rng.randrange(len(text))
        text = (
            text[:index] + rng.choice(["", "z", "z" + text[index]]) + text[index + 1 :]
        )
    return text


@given(st.text("abc", min_size=1, max_size=90), st.text("abcd", max_size=120))
def test_bit_parallel_edit_distance_matches_reference(pattern, text):
    assert substring_edit_distance(pattern, text) == reference_edit_distance(
        pattern, text
    )


@pytest.mark.parametrize(
    ("error_rate", "batch_bytes"), [(0.1, 2**20), (0.25, 400), (0.0, 2**20)]
)
def test_flagged_items_match_reference(spark, error_rate, batch_bytes):
    rng = random.Random(5)
    items = [generate_text(rng, rng.randint(8, 16), "ab ba c ac") for _ in range(7)]
    texts = [
        f"{generate_text(rng, rng.randint(0, 4), 'ab c')} {apply_random_edits(rng, rng.choice(items), rng.randint(0, 12))}"
        f" {generate_text(rng, rng.randint(0, 4), 'ba ac')}"
        for _ in range(90)
    ]
    benchmark_df = create_df(spark, BENCHMARK_SCHEMA, list(enumerate(items)))
    flagged_df = flag_contamination(
        documents(spark, texts),
        benchmark_df,
        error_rate=error_rate,
        batch_bytes=batch_bytes,
    )
    expected = [
        (doc_id, item_id, distance)
        for doc_id, text in enumerate(texts)
        for item_id, item in enumerate(items)
        if (
            distance := reference_edit_distance(
                item, " ".join(reference_tokenize(text))
            )
        )
        <= int(len(item) * error_rate + 1e-9)
    ]
    assert expected and rows(flagged_df, "doc_id", "inline(matches)") == expected


def test_item_matches_when_any_single_segment_is_unedited(spark):
    rng = random.Random(12)
    segments = ["".join(rng.choices("abcdefghijklmnop", k=9)) for _ in range(7)]
    item = "".join(segments)
    texts = [
        "".join(
            segment if index == doc_id % 7 else apply_random_edits(rng, segment, 1)
            for index, segment in enumerate(segments)
        )
        for doc_id in range(350)
    ]
    flagged_df = flag_contamination(
        documents(spark, texts), create_df(spark, BENCHMARK_SCHEMA, [(1, item)])
    )
    expected = [
        (doc_id, 1, reference_edit_distance(item, text))
        for doc_id, text in enumerate(texts)
    ]
    assert rows(flagged_df, "doc_id", "inline(matches)") == expected


def test_short_items_require_exact_whole_word_match(spark):
    # The questions and their misspelled variants are synthetic.
    items = ["Who wrote Emma?", "水的沸点是多少？", "DNAとは何ですか", "art", "?!"]
    texts = [
        "Quiz: WHO wrote 'Emma'? Discuss.",
        "who wrote emma",
        "who wrote Emmanuel",
        "who wrota Emma",
        "请问水的沸点是多少呢",
        "请问水的冰点是多少呢",
        "ではDNAとは何ですかと聞いた",
        "start artful",
        "start art",
        "",
        "?!",
    ]
    flagged_df = flag_contamination(
        documents(spark, texts),
        create_df(spark, BENCHMARK_SCHEMA, list(enumerate(items))),
    )
    assert rows(flagged_df, "doc_id", "inline(matches)") == [
        (0, 0, 0),
        (1, 0, 0),
        (4, 1, 0),
        (6, 2, 0),
        (8, 3, 0),
    ]


def test_handles_edge_case_rows(spark):
    rng = random.Random(6)
    item = "What is the airspeed of a laden swallow?"
    null_id_item = "An item that has no id at all"
    benchmark_df = create_df(
        spark,
        BENCHMARK_SCHEMA,
        [(1, item), (1, item), (2, None), (3, ""), (4, "yes"), (None, null_id_item)],
    )
    data = [
        (1, None),
        (2, ""),
        (3, "yes"),
        (4, "WHAT is the\nairspeed, of a laden swallow"),
        (5, f"{generate_text(rng, 200_000)} {item}"),
        (None, null_id_item),
        (6, item[:20]),
        (6, item[:20]),
    ]
    df = with_conflicting_columns(
        create_df(spark, "doc_id long, text string", data), "matches"
    )
    flagged_df = flag_contamination(df, with_conflicting_columns(benchmark_df))
    assert rows(flagged_df.filter("contaminated"), "doc_id", "inline(matches)") == [
        (None, None, 0),
        (3, 4, 0),
        (4, 1, 0),
        (5, 1, 0),
    ]
    clean_df = decontaminate(df, benchmark_df)
    assert clean_df.columns == df.columns and rows(clean_df, "doc_id", "matches") == [
        (doc_id, "matches") for doc_id in (1, 2, 6, 6)
    ]


def test_handles_empty_inputs(spark):
    assert rows(
        decontaminate(
            documents(spark, ["text"]), create_df(spark, BENCHMARK_SCHEMA, [])
        )
    ) == [(0, "text")]
    assert (
        rows(
            flag_contamination(
                documents(spark, []),
                create_df(spark, BENCHMARK_SCHEMA, [(1, "x" * 30)]),
            )
        )
        == []
    )
