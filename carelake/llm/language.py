"""Bayesian language identification from a page's text, declared language and host.

    P(language | page) ~ P(text | language) * P(declared | language) * P(language | host, domain, suffix)

The first factor is a character n-gram model. The others are estimated from text-only predictions across all pages.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carelake.llm.blocks import histogram
from carelake.llm.frames import store, unwrap_row, wrap_row
from carelake.llm.text import character_ngrams, slice_column, normalize_text
from carelake.operators.joins import lookup_join

# Fallback class for texts whose n-grams score no better than chance in any known language.
UNDETERMINED = "und"
NGRAM_SIZES = (3,)
FEATURE_BITS = 16
MAX_LANGUAGES = 256
# Smoothing: the probability mass each language reserves for n-grams not seen in training.
UNSEEN_SHARE = 0.05
# Prior probability that a declared language or country-code suffix is correct, before observing any pages.
HINT_RELIABILITY = 0.8
# Primary language of selected country-code suffixes (ccTLDs).
SUFFIX_LANGUAGES = {
    "ar": "es",
    "at": "de",
    "au": "en",
    "br": "pt",
    "cl": "es",
    "cn": "zh",
    "de": "de",
    "es": "es",
    "fr": "fr",
    "ie": "en",
    "it": "it",
    "jp": "ja",
    "kr": "ko",
    "mx": "es",
    "nl": "nl",
    "nz": "en",
    "pl": "pl",
    "pt": "pt",
    "ru": "ru",
    "se": "sv",
    "tr": "tr",
    "uk": "en",
    "us": "en",
}


@dataclass(frozen=True)
class LanguageModel:
    """Per-language log-likelihood ratios of hashed n-grams against a uniform baseline."""

    languages: tuple[str, ...]
    log_odds: np.ndarray


def train_language_model(labelled_df: DataFrame) -> LanguageModel:
    """Train an n-gram model on every `text` with a `lang`. Duplicates all count, and null text is treated as empty.

    To bound the model size, more than `MAX_LANGUAGES` labels raise a ValueError. With no labels, the model is empty.
    """
    train_df = labelled_df.select(
        "text", _primary_subtag(F.col("lang")).alias("lang")
    ).filter(F.col("lang") != UNDETERMINED)
    languages = sorted(
        row.lang
        for row in train_df.select("lang").distinct().limit(MAX_LANGUAGES + 1).collect()
    )
    if len(languages) > MAX_LANGUAGES:
        raise ValueError(f"There are more than {MAX_LANGUAGES} language labels.")

    def compute_bin_indices(batch: pa.RecordBatch) -> np.ndarray:
        row_indices, features = _extract_ngrams(batch["text"])
        return (
            np.searchsorted(languages, batch["lang"].to_pylist())[row_indices]
            << FEATURE_BITS
            | features
        )

    counts = (
        histogram(train_df, compute_bin_indices, len(languages) << FEATURE_BITS)
        if languages
        else np.zeros(0)
    )
    counts = counts.reshape(len(languages), 2**FEATURE_BITS)
    ratios = counts / np.maximum(counts.sum(axis=1, keepdims=True), 1) * 2**FEATURE_BITS
    return LanguageModel(
        tuple(languages),
        np.log((1 - UNSEEN_SHARE) * ratios + UNSEEN_SHARE).astype(np.float32),
    )


def extract_page_content(pages_df: DataFrame) -> DataFrame:
    """Add the `text` and declared `lang` extracted from each row's `html`, stripping scripts and boilerplate."""
    strip_pattern = r"(?is)<!--.*?(?:-->|\z)|<(script|style|nav|footer|aside)\b.*?(?:</\1\s*>|\z)|<[^<>]*+>|&#?\w++;"
    lang_patterns = [
        r"""(?i)<html\b[^<>]*?[\s:]lang\s*=\s*["']?([a-z]+)""",
        r"""(?i)<meta\b(?=[^<>]*?content-language)[^<>]*?\scontent\s*=\s*["']?([a-z]+)""",
    ]
    declared = F.coalesce(
        *(
            F.nullif(F.regexp_extract("html", pattern, 1), F.lit(""))
            for pattern in lang_patterns
        )
    )
    return unwrap_row(
        wrap_row(
            pages_df, text=F.regexp_replace("html", strip_pattern, " "), lang=declared
        ),
        ["text", "lang"],
    )


def identify_languages(
    docs_df: DataFrame, model: LanguageModel, id_column: str = "doc_id", **options
) -> DataFrame:
    """Return each row's id, `language`, `confidence`, `accepted` flag and text-only prediction `text_language`.

    Requires a `text` column. If present, `lang` is used as the declared language and `url` provides the host.
    Supported options:

    - `min_confidence`: minimum posterior probability for accepting a known language. Defaults to 0.65.
    - `prior_pages`: weight, as a pseudo-count of pages, of the prior passed from corpus to suffix to domain
      to host. Defaults to 10. A page's own text is excluded from its suffix, domain and host counts.
    - `suffix_languages`: the language each suffix favours before any pages are counted.

    A null or unknown declaration or URL contributes no evidence. Null text or text without letters has the text
    language `und` and is never accepted, though the other signals still predict a language. Ties are broken by
    language code order. Null ids and duplicate rows are preserved, and other columns are ignored.
    """
    pages_df = store(_with_language_signals(docs_df, model, F.col(id_column)))
    return _classify_pages(pages_df, pages_df, model, **options).withColumnRenamed(
        "row", id_column
    )


def filter_by_language(
    docs_df: DataFrame,
    model: LanguageModel,
    languages: Sequence[str] | None = None,
    **options,
) -> DataFrame:
    """Keep the rows `identify_languages` accepts, limited to `languages` if given, and set `lang` to the prediction.

    Texts are scored twice, once to estimate the priors and once to filter. This avoids joining predictions back
    to the rows, which are only shuffled if they have a `url` column. Ids may be duplicated or null.
    """
    pages_df = _with_language_signals(docs_df, model, F.struct("*"))
    accepted_df = _classify_pages(
        pages_df, store(pages_df.drop("row")), model, **options
    ).filter("accepted")
    if languages is not None:
        accepted_df = accepted_df.filter(F.col("language").isin(list(languages)))
    return unwrap_row(
        accepted_df.withColumn("row", F.col("row").withField("lang", F.col("language")))
    )


def _classify_pages(
    pages_df: DataFrame,
    corpus_df: DataFrame,
    model: LanguageModel,
    min_confidence: float = 0.65,
    prior_pages: float = 10.0,
    suffix_languages: Mapping[str, str] = SUFFIX_LANGUAGES,
) -> DataFrame:
    """Return each page's `row` with its prediction, using priors estimated from the materialized `corpus_df`."""
    classes = [*model.languages, UNDETERMINED]
    votes = np.zeros((len(classes), len(classes)))
    for declared_index, vote_totals in (
        corpus_df.groupBy("declared").agg(_sum_votes(len(classes))).collect()
    ):
        votes[declared_index] = vote_totals

    corpus_prior = (votes.sum(axis=0) + 1) / (votes.sum() + len(classes))
    prior = F.lit(corpus_prior.tolist())
    if "host" in pages_df.columns:
        pages_df = lookup_join(
            pages_df, store(_host_votes(corpus_df, len(classes))), "host"
        )
        prior = F.coalesce(
            _host_prior(
                _suffix_prior(corpus_prior, classes, suffix_languages), prior_pages
            ),
            prior,
        )

    declaration_likelihoods = F.get(
        F.lit(_declaration_likelihoods(votes, prior_pages).tolist()), "declared"
    )
    context_scores = F.zip_with(
        prior, declaration_likelihoods, lambda p, likelihood: F.log(p * likelihood)
    )
    posterior = _softmax(F.zip_with(context_scores, "text_scores", lambda x, y: x + y))

    def get_top_language(scores_column: str) -> Column:
        return F.element_at(
            F.lit(classes),
            F.array_position(scores_column, F.array_max(scores_column)).cast("int"),
        )

    prediction = F.struct(
        "language",
        "confidence",
        F.expr(
            f"has_letters AND language != '{UNDETERMINED}' AND confidence >= {min_confidence}"
        ).alias("accepted"),
        F.when(F.col("has_letters"), get_top_language("text_scores"))
        .otherwise(UNDETERMINED)
        .alias("text_language"),
    )
    # The generator blocks predicate pushdown, so filtering on the prediction doesn't score the texts again.
    return (
        pages_df.select(
            "row", "has_letters", "text_scores", posterior.alias("posterior")
        )
        .withColumns(
            {
                "language": get_top_language("posterior"),
                "confidence": F.array_max("posterior"),
            }
        )
        .select("row", F.inline(F.array(prediction)))
    )


def _with_language_signals(
    docs_df: DataFrame, model: LanguageModel, row: Column
) -> DataFrame:
    """Return each page's `row` with its language signals, including `host` if there is a `url` column.

    `declared` is a 1-based language index (0 if missing or unknown), and `vote` is the text-only posterior.
    """
    log_odds_bc = docs_df.sparkSession.sparkContext.broadcast(model.log_odds)

    @F.arrow_udf("array<double>")
    def text_scores(texts: pa.Array) -> pa.Array:
        parts = [
            _log_likelihoods(part, log_odds_bc.value) for part in slice_column(texts)
        ]
        offsets = np.arange(len(texts) + 1, dtype=np.int32) * (
            len(log_odds_bc.value) + 1
        )
        return pa.ListArray.from_arrays(
            offsets, np.concatenate([np.empty(0), *(part.ravel() for part in parts)])
        )

    lang, url = (
        F.expr(f"string({name if name in docs_df.columns else 'NULL'})")
        for name in ("lang", "url")
    )
    host = F.lower(
        F.regexp_extract(
            url, r"^\s*(?:\w+:)?(?://)?(?:[^/?#@]*@)?([^/?#:\s]*[^/?#:\s.])", 1
        )
    )
    declared_index = F.array_position(
        F.lit(list(model.languages)).cast("array<string>"), _primary_subtag(lang)
    )
    host_columns = (
        [F.nullif(host, F.lit("")).alias("host")] if "url" in docs_df.columns else []
    )
    return (
        docs_df.select(
            row.alias("row"),
            *host_columns,
            F.coalesce(declared_index, F.lit(0)).cast("int").alias("declared"),
            text_scores("text").alias("text_scores"),
        )
        .withColumn("has_letters", F.exists("text_scores", lambda score: score != 0))
        .withColumn(
            "vote",
            F.transform(
                _softmax(F.col("text_scores")),
                lambda p: p * F.col("has_letters").cast("int"),
            ),
        )
    )


def _log_likelihoods(texts: pa.Array, log_odds: np.ndarray) -> np.ndarray:
    """Return a text-by-class score matrix, divided by sqrt(n-gram count) because n-grams overlap and repeat."""
    row_indices, features = _extract_ngrams(texts)
    scores = [
        np.bincount(row_indices, weights[features], len(texts)) for weights in log_odds
    ]
    length_norm = np.sqrt(np.maximum(np.bincount(row_indices, minlength=len(texts)), 1))
    return np.column_stack([*scores, np.zeros(len(texts))]) / length_norm[:, None]


def _extract_ngrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    return character_ngrams(
        normalize_text(texts, digits=False), NGRAM_SIZES, FEATURE_BITS
    )


def _host_votes(pages_df: DataFrame, num_classes: int) -> DataFrame:
    """Return each `host` with its `suffix` and the vote totals at host, domain and suffix level."""
    domain_pattern = r"([^.]*\.(?:ac|co|com|edu|gov|net|org)\.[a-z]{2}|[^.]*\.?[^.]*)$"
    hosts_df = store(
        pages_df.filter("host IS NOT NULL")
        .groupBy("host")
        .agg(_sum_votes(num_classes).alias("vote"))
        .withColumns(
            {
                "domain": F.regexp_extract("host", domain_pattern, 1),
                "suffix": F.substring_index("host", ".", -1),
            }
        )
    )
    votes_df = hosts_df.withColumnRenamed("vote", "host_votes")
    for level in ("domain", "suffix"):
        votes_df = lookup_join(
            votes_df,
            hosts_df.groupBy(level).agg(
                _sum_votes(num_classes).alias(f"{level}_votes")
            ),
            level,
        )
    return votes_df.drop("domain")


def _host_prior(prior: Column, prior_pages: float) -> Column:
    """Update `prior` with leave-one-out votes from the suffix, domain and host in turn. Null if the host is null."""
    for level in ("suffix", "domain", "host"):
        other_votes = F.zip_with(
            f"{level}_votes",
            "vote",
            lambda total, vote: F.greatest(total - vote, F.lit(0.0)),
        )
        prior = _normalize(
            F.zip_with(other_votes, prior, lambda count, p: count + prior_pages * p)
        )
    return prior


def _suffix_prior(
    corpus_prior: np.ndarray,
    classes: Sequence[str],
    suffix_languages: Mapping[str, str],
) -> Column:
    """Return the corpus language distribution, weighted towards the language mapped to the `suffix`."""
    cases = [
        F.when(
            F.col("suffix").isin(
                [
                    suffix
                    for suffix, hint in suffix_languages.items()
                    if hint == language
                ]
            ),
            F.lit(
                (
                    HINT_RELIABILITY * one_hot + (1 - HINT_RELIABILITY) * corpus_prior
                ).tolist()
            ),
        )
        for language, one_hot in zip(classes, np.eye(len(classes)))
        if language in suffix_languages.values()
    ]
    return F.coalesce(*cases, F.lit(corpus_prior.tolist()))


def _declaration_likelihoods(votes: np.ndarray, prior_pages: float) -> np.ndarray:
    """Estimate P(declared | class) from the vote totals per declaration. Row 0 (no declaration) is uninformative."""
    num_languages = len(votes) - 1
    prior = HINT_RELIABILITY * np.eye(num_languages, num_languages + 1)
    prior += (1 - prior.sum(axis=0)) / max(num_languages, 1)
    counts = votes[1:] + prior_pages * prior
    return np.vstack([np.ones(num_languages + 1), counts / counts.sum(axis=0)])


def _primary_subtag(tag: Column) -> Column:
    return F.nullif(F.lower(F.regexp_extract(tag, r"^\s*([A-Za-z]+)", 1)), F.lit(""))


def _sum_votes(num_classes: int) -> Column:
    # Sum as decimals so the result doesn't depend on aggregation order.
    return F.array(
        *(
            F.sum(F.col("vote")[i].cast("decimal(20, 7)")).cast("double")
            for i in range(num_classes)
        )
    )


def _evaluate_once(value: Column, func) -> Column:
    """Return `func(value)`, evaluating `value` only once however often `func` references it."""
    return F.transform(F.array(value), func)[0]


def _normalize(weights: Column) -> Column:
    def divide_by_sum(values: Column) -> Column:
        total = F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x)
        return _evaluate_once(
            total, lambda denominator: F.transform(values, lambda x: x / denominator)
        )

    return _evaluate_once(weights, divide_by_sum)


def _softmax(scores: Column) -> Column:
    def shift_and_exponentiate(values: Column) -> Column:
        return _evaluate_once(
            F.array_max(values),
            lambda maximum: F.transform(values, lambda x: F.exp(x - maximum)),
        )

    return _normalize(_evaluate_once(scores, shift_and_exponentiate))
