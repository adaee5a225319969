"""Tests that language identification relies on the text when it is unambiguous, and on metadata otherwise.

The languages and sites are synthetic; the word "nana" is equally frequent in both languages.
"""

import random

import pytest

from carelake.llm.language import (
    identify_languages,
    filter_by_language,
    extract_page_content,
    train_language_model,
)
from tests.llm.support import generate_text, with_conflicting_columns
from tests.support import create_df, get_physical_plan, rows

SYLLABLES = {"de": "sch ung ber kei tzu", "fr": "eau oix lle qué vré"}
PAGES_SCHEMA = "doc_id long, text string, lang string, url string"


def generate_language_text(lang: str, num_words: int = 40, seed: int = 0) -> str:
    return generate_text(random.Random(seed), num_words, SYLLABLES[lang])


@pytest.fixture(scope="module")
def model(spark):
    training_data = [
        (f"nana nana {generate_language_text(lang, seed=seed)}", lang)
        for lang in SYLLABLES
        for seed in range(1, 30)
    ]
    return train_language_model(
        create_df(
            spark,
            "text string, lang string",
            [*training_data, (None, "de"), ("zzz", None)],
        )
    )


def test_combines_text_declared_language_and_url_signals(spark, model):
    background_pages = [
        (None, generate_language_text(lang, seed=seed), lang, f"https://{host}/{seed}")
        for lang, host in [
            ("de", "www.one.example"),
            ("fr", "www.two.example"),
            ("fr", "fr.one.example"),
        ]
        for seed in range(15 if host.startswith("fr.") else 60)
    ]
    target_pages = [
        (1, generate_language_text("fr"), "de", "https://www.one.example/misdeclared"),
        (2, "nana", "de-AT", None),
        (3, "nana", "FR", None),
        (4, "nana", None, "https://user@WWW.one.example:8080/by-host"),
        (5, "nana", None, "https://fr.one.example/host-before-domain"),
        (6, "nana", None, "https://new.one.example/by-domain"),
        (7, "nana", None, "https://new.two.example/by-domain"),
        (8, "nana", None, "https://example.de/by-suffix"),
        (9, "nana", None, "example.fr"),
    ]
    predictions_df = identify_languages(
        create_df(spark, PAGES_SCHEMA, background_pages + target_pages), model
    ).filter("doc_id IS NOT NULL")
    assert [
        language for _, language in rows(predictions_df, "doc_id", "language")
    ] == "fr de fr de fr de fr de fr".split()


def test_page_is_excluded_from_its_own_host_prior(spark, model):
    pages = [(1, "sch", None, "https://alone.example/"), (2, "sch", None, None)]
    (confidence_with_url,), (confidence_without_url,) = rows(
        identify_languages(create_df(spark, PAGES_SCHEMA, pages), model), "confidence"
    )
    assert confidence_with_url == pytest.approx(confidence_without_url)


def test_extracts_text_and_declared_language_from_html(spark):
    pages = [
        (
            1,
            '<html class="x" lang="de-DE"><script>var p="</p>"</script><nav>menu</nav><!-- ad --><p>ein&nbsp;Wort',
        ),
        (
            2,
            "<meta content='fr' http-equiv='Content-Language'><b>mot</b><style>never closed",
        ),
        (3, None),
    ]
    content_df = extract_page_content(
        create_df(spark, "page_id long, html string", pages)
    )
    actual = [
        (text and text.split(), lang)
        for _, text, lang in rows(content_df, "page_id", "text", "lang")
    ]
    assert actual == [(["ein", "Wort"], "de"), (["mot"], "fr"), (None, None)]


def test_handles_edge_case_rows(spark, model):
    data = [
        (1, None, "de", None),
        (2, "", None, ""),
        (3, "123 !!!", "de", "::"),
        (4, "привет мир " * 20, "de", None),
        (5, generate_language_text("de", 100_000), "xx", None),
        (None, generate_language_text("fr"), None, None),
        *[(6, generate_language_text("fr"), "de", None)] * 2,
    ]
    df = with_conflicting_columns(
        create_df(spark, PAGES_SCHEMA, data), "language", "host"
    )
    assert rows(
        identify_languages(df, model), "doc_id", "text_language", "accepted"
    ) == [
        (None, "fr", True),
        (1, "und", False),
        (2, "und", False),
        (3, "und", False),
        (4, "und", False),
        (5, "de", True),
        (6, "fr", True),
        (6, "fr", True),
    ]
    filtered_df = filter_by_language(df, model, ["fr"])
    assert filtered_df.columns == df.columns
    assert rows(filtered_df, "doc_id", "lang", "language") == [
        (doc_id, "fr", "language") for doc_id in (None, 6, 6)
    ]
    assert rows(identify_languages(df.limit(0), model)) == []


def test_filter_avoids_shuffle_and_matches_predictions(spark, model, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    data = [
        (1, generate_language_text("de"), "fr"),
        (2, generate_language_text("fr"), None),
        (3, "nana", "de"),
        (4, "42", "de"),
        (5, None, None),
    ]
    df = create_df(spark, "doc_id long, text string, lang string", data)
    filtered_df = filter_by_language(df, model)
    plan = get_physical_plan(filtered_df)
    assert "Exchange" not in plan and plan.count("ArrowEvalPython") == 1
    accepted = rows(
        identify_languages(df, model).filter("accepted"), "doc_id", "language"
    )
    assert (
        rows(filtered_df, "doc_id", "lang")
        == accepted
        == [(1, "de"), (2, "fr"), (3, "de")]
    )


def test_tie_resolves_to_first_language_and_is_not_accepted(spark, model):
    predictions_df = identify_languages(
        create_df(spark, "doc_id long, text string", [(1, "nana")]), model
    )
    assert rows(predictions_df, "language", "accepted") == [("de", False)]


def test_model_trained_without_labels_rejects_all_documents(spark):
    df = create_df(spark, PAGES_SCHEMA, [(1, "some text", None, None)])
    assert rows(
        identify_languages(df, train_language_model(df)), "language", "accepted"
    ) == [("und", False)]
