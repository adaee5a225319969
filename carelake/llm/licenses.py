"""Licence detection for every file in a directory tree, using only built-in Spark functions.

Headers and licence files are matched to templates by cosine similarity of sparse TF-IDF vectors. A file that
declares no licence inherits it from the nearest ancestor directory containing a licence file.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carelake.functions.text import text_literal
from carelake.llm.frames import fingerprint, store
from carelake.llm.license_templates import LICENSE_TEMPLATES, ALL_RIGHTS_RESERVED
from carelake.operators.grouping import aggregate, create_literal_df
from carelake.operators.joins import lookup_join

# SPDX value for licence terms that are present but not recognised.
UNRECOGNIZED = "NOASSERTION"
LICENSE_FILE_NAME = (
    r"(?i)^((un)?licen[cs]e|copying)([-_][\w-]+(\.\d+)*)?(\.(txt|md|rst|lesser))?$"
)
# The templates are broadcast, so their total size is capped.
MAX_TEMPLATE_CHARS = 8 * 2**20


def scan_licenses(
    files_df: DataFrame,
    templates: Sequence[tuple[str, str]] = LICENSE_TEMPLATES,
    min_similarity: float = 0.8,
) -> DataFrame:
    """Return each file's `doc_id` and `path` with its detected `license`, `similarity`, `origin` and `stated_in`.

    Each line, each paragraph and the full `text` are compared with `templates`, a sequence of (licence, text)
    pairs. The best match scoring at least `min_similarity` is the file's own licence, with origin `header` or
    `license_file`. "All rights reserved" is used only if nothing else matches. Without a match, the origin is
    `inherited` and `stated_in` is the licence file's path. If there is nothing to inherit, the origin is `none`
    and the other result columns are null.

    An unmatched licence file is `NOASSERTION`, as are the files inheriting from it, because its terms override
    those of parent directories. Ties between matches or between a directory's licence files are broken by licence,
    then path, in code point order. Null text is treated as empty, and a file with a null path inherits nothing.
    Null ids and duplicate rows are preserved, other columns are ignored, and empty input gives empty output.
    """
    if (
        not 0 < sum(len(text) for _, text in templates) <= MAX_TEMPLATE_CHARS
        or not 0 < min_similarity <= 1
    ):
        raise ValueError(
            f"Templates need 1 to {MAX_TEMPLATE_CHARS} characters, and the similarity must be in (0, 1]."
        )
    hashed_df = files_df.select(
        "doc_id", "path", "text", fingerprint("text").alias("content")
    )
    path_segments = F.array_remove(F.array_remove(F.split("path", "/"), ""), ".")
    metadata_df = hashed_df.select(
        "doc_id", "path", "content", path_segments.alias("steps")
    ).selectExpr(
        "doc_id",
        "path",
        "content",
        "array_join(slice(steps, 1, greatest(size(steps) - 1, 0)), '/') AS directory",
        f"coalesce(try_element_at(steps, -1) RLIKE {text_literal(LICENSE_FILE_NAME)}, false) AS is_license_file",
    )
    unrecognized_expr = f"named_struct('weakness', 2, 'distance', double(NULL), 'license', '{UNRECOGNIZED}')"
    scanned_df = store(
        lookup_join(
            metadata_df, _best_matches(hashed_df, templates, min_similarity), "content"
        )
        .withColumn(
            "own",
            F.expr(f"coalesce(own, IF(is_license_file, {unrecognized_expr}, NULL))"),
        )
        .drop("content")
    )
    return lookup_join(
        scanned_df, _inherited_licenses(scanned_df), "directory"
    ).selectExpr(
        "doc_id",
        "path",
        "coalesce(own, above.own).license AS license",
        "1 - coalesce(own, above.own).distance AS similarity",
        """CASE WHEN is_license_file THEN 'license_file' WHEN own IS NOT NULL THEN 'header'
                WHEN above IS NOT NULL THEN 'inherited' ELSE 'none' END AS origin""",
        "IF(own IS NOT NULL, path, above.path) AS stated_in",
    )


def _tokenize(text: Column) -> Column:
    """Split text into lowercase words and version numbers."""
    return F.regexp_extract_all(F.lower(text), F.lit(r"\p{L}++|\d++(?:\.\d++)?"), 0)


def _template_vectors(
    spark: SparkSession, templates: Sequence[tuple[str, str]]
) -> DataFrame:
    """Return one row per `template` and `term`, with the `license`, `idf` and L2-normalized TF-IDF `weight`.

    The raw weight is sqrt(count) * (1 + ln((1 + licences) / (1 + licences containing the term))).
    """
    indexed_templates = [(index, *template) for index, template in enumerate(templates)]
    templates_df = create_literal_df(
        spark, ["template", "license", "wording"], indexed_templates
    )
    doc_frequency = F.size(F.collect_set("license").over(Window.partitionBy("term")))
    l2_norm = F.sqrt(
        F.sum(F.expr("count * idf * idf")).over(Window.partitionBy("template"))
    )
    return (
        templates_df.select(
            "template", "license", F.explode(_tokenize(F.col("wording"))).alias("term")
        )
        .coalesce(1)
        .groupBy("template", "license", "term")
        .count()
        .withColumn("idf", _idf(templates, doc_frequency))
        .select(
            "template",
            "license",
            "term",
            "idf",
            (F.sqrt("count") * F.col("idf") / l2_norm).alias("weight"),
        )
    )


def _idf(templates: Sequence[tuple[str, str]], doc_frequency: Column) -> Column:
    return 1 + F.log((1 + len({name for name, _ in templates})) / (1 + doc_frequency))


def _best_matches(
    files_df: DataFrame, templates: Sequence[tuple[str, str]], min_similarity: float
) -> DataFrame:
    """Return the best licence for each matched `content` hash as `own`, a struct that sorts better matches first."""
    vectors_df = store(_template_vectors(files_df.sparkSession, templates))
    idf_by_term = dict(vectors_df.select("term", "idf").collect())
    vocabulary = ", ".join(map(text_literal, ["", *idf_by_term]))

    # Out-of-vocabulary terms have the highest IDF, so a passage's squared cosine is at most its in-vocabulary fraction.
    # Use this upper bound to prune passages that can't match before any shuffle.
    prefilter = f"size(filter(terms, term -> term IN ({vocabulary}))) >= {min_similarity**2 - 1e-9}D * size(terms)"
    lines = F.transform(
        F.split("text", r"\n\s*\n"),
        lambda paragraph: F.transform(F.split(paragraph, r"\n"), _tokenize),
    )
    paragraphs = "transform(filter(lines, paragraph -> size(paragraph) > 1), paragraph -> flatten(paragraph))"
    full_text = "IF(size(lines) > 1, array(flatten(flatten(lines))), array())"
    passages_df = (
        files_df.select("content", F.explode(F.array(lines)).alias("lines"))
        .selectExpr(
            "content",
            f"posexplode(concat(flatten(lines), {paragraphs}, {full_text})) AS (passage, terms)",
        )
        .filter(f"size(terms) > 0 AND {prefilter}")
        .distinct()
    )

    grouped_terms = passages_df.selectExpr(
        "content", "passage", "explode(terms) AS term"
    ).groupBy("content", "passage", "term")
    postings_df = (
        vectors_df.coalesce(1)
        .groupBy("term", "idf")
        .agg(F.collect_list(F.struct("template", "license", "weight")))
    )
    weighted_df = (
        grouped_terms.count()
        .join(F.broadcast(postings_df.toDF("term", "idf", "uses")), "term", "left")
        .withColumn(
            "value", F.sqrt("count") * F.coalesce("idf", _idf(templates, F.lit(0)))
        )
        .selectExpr(
            "*",
            "value / sqrt(sum(value * value) OVER (PARTITION BY content, passage)) AS unit",
        )
        .selectExpr("content", "passage", "unit", "inline(uses)")
    )
    scores_df = aggregate(
        weighted_df,
        ["content", "passage", "template", "license"],
        cosine="round(sum(unit * weight), 9)",
    )
    best_match_expr = f"min(struct(int(license = '{ALL_RIGHTS_RESERVED}') AS weakness, 1 - cosine AS distance, license))"
    return aggregate(
        scores_df.filter(F.col("cosine") >= min_similarity),
        ["content"],
        own=best_match_expr,
    )


def _inherited_licenses(scanned_df: DataFrame) -> DataFrame:
    """Map each `directory` to `above`, the best licence file in that directory or its nearest ancestor with one."""
    licenses_df = aggregate(
        scanned_df.filter("is_license_file"),
        ["directory AS ancestor"],
        file="min(struct(own, path))",
    )
    ancestors_df = (
        scanned_df.filter("directory IS NOT NULL")
        .select("directory")
        .distinct()
        .selectExpr(
            "directory", "explode(sequence(0, size(split(directory, '/')))) AS depth"
        )
        .selectExpr("*", "substring_index(directory, '/', depth) AS ancestor")
    )
    return aggregate(
        lookup_join(ancestors_df, licenses_df, "ancestor", "inner"),
        ["directory"],
        above="max_by(file, depth)",
    )
