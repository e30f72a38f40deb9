"""Detect each file's licence by TF-IDF cosine similarity to templates, falling back to the nearest licence file.

A file's candidate passages are its comment blocks and docstrings at any position, every line with a licence keyword
(alone and joined with the next line), and the full text of a licence file. Notices embedded in other text are found
with template-length windows that start at each keyword line and at the line before it. The same header recurs in
many files, so passages are deduplicated before scoring. Vectors are stored as (passage, term, weight) rows, and dot
products are computed by joining on the term.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from keyatlas.llm.batches import sanitize_text
from keyatlas.llm.license_templates import ALL_RIGHTS_RESERVED
from keyatlas.operators.frames import with_column_computed_once
from keyatlas.operators.joins import join_lookup
from keyatlas.scratch import materialize

LICENSE_FILE_PATTERN = (
    r"(?i)^(un)?(licen[sc]e|copying)([-_][\w-]*(\.\d+)*)?(\.(md|txt|rst|lesser))?$"
)
LICENSE_KEYWORDS = (
    "licen",
    "copyright",
    "rights reserved",
    "public domain",
    "permission",
    "redistribut",
    "cc0",
)
# Words that introduce or date a licence but do not identify it.
STOP_WORDS = (
    "a",
    "an",
    "and",
    "are",
    "available",
    "c",
    "code",
    "content",
    "distributed",
    "file",
    "identifier",
    "is",
    "of",
    "project",
    "released",
    "spdx",
    "terms",
    "the",
    "this",
    "under",
    "work",
    "january",
    "february",
    "march",
    "april",
    "may",
    "june",
    "july",
    "august",
    "september",
    "october",
    "november",
    "december",
)

# Match each comment style separately so that a stray opening delimiter cannot hide a block of another style.
_COMMENT_PATTERNS = (
    r"(?s)/\*.*?(?:\*/|\z)",
    r"(?s)<!--.*?(?:-->|\z)",
    r"(?s)(\"{3}|'{3}).*?\1",
    r"(?m)(?:^[^\S\n]*+(?:#|//|--|;|%)[^\n]*+\n?)++",
)
# The unit of window length. Comment markers do not count as words.
_WORD = r"[\p{L}\d]\S*+"
# Templates up to this length, such as titles, fit within two consecutive lines.
_WORDS_PER_LINE = 12
# Matches words and version numbers, but not years or other long numbers.
_TERM = r"\p{L}[\p{L}\d]*+|(?<![\d.])\d(?:\.\d)?(?!\d)"
# The "v" of "v2.0", "v. 2.0" and "GPLv3".
_VERSION_PREFIX = r"(?:\b|(?<=gpl))v\.? ?(?=\d)"
_VERSION_IN_IDENTIFIER = r"-(\d\.\d)\b"
_FILE_COLUMNS = ["file_id", "repo", "path"]


def scan_licenses(
    files: DataFrame, templates: DataFrame, min_cosine: float = 0.7
) -> DataFrame:
    """Match ``files`` (``file_id``, ``repo``, ``path``, ``text``) to licence ``templates`` (``license``, ``text``).

    Returns the first three columns, ``license``, the ``cosine`` of the selected passage, the ``license_path`` of the
    file containing it, and ``origin``: ``own``, ``inherited`` or ``none``. A file's own notice takes precedence.
    Otherwise it inherits from the nearest directory at or above it in the same repository that has a licence file.
    If that file is not recognised, the licence is null; there is no fallback to a more distant one.

    With multiple matches, any licence ranks above "all rights reserved", followed by highest cosine, then lowest
    identifier. Null texts match nothing. Rows with the same id, repository and path are treated as one file. Files
    with a null repository or path are excluded from inheritance. Templates with a null and extra columns are ignored.
    """
    files = files.select(*_FILE_COLUMNS, sanitize_text("text").alias("text"))
    files = _with_passages(files, _window_lengths(templates))
    passages = materialize(
        files.select(*_FILE_COLUMNS, F.explode_outer("passages").alias("passage"))
    )
    passages = passages.withColumn("key", F.unhex(F.sha2("passage", 256)))
    candidates = passages.filter(F.isnotnull("passage"))
    best_matches = match_templates(
        candidates.select("key", "passage").distinct(), templates
    )
    matches = best_matches.filter(F.col("cosine") >= min_cosine)

    matched = join_lookup(
        candidates.drop("passage"), matches, ["key"], spread_by=_FILE_COLUMNS
    )
    ranked_match = F.struct(
        F.col("license") == ALL_RIGHTS_RESERVED,
        -F.col("cosine"),
        "license",
        "cosine",
        "path",
    )
    own_matches = matched.select(*_FILE_COLUMNS, ranked_match.alias("own")).unionByName(
        passages.select(_FILE_COLUMNS), allowMissingColumns=True
    )
    file_licenses = materialize(
        own_matches.groupBy(_FILE_COLUMNS)
        .agg(F.min("own").alias("own"))
        .withColumn("directory", _directory_parts())
    )

    directory_keys = ["repo", "directory"]
    resolved = join_lookup(
        file_licenses,
        _nearest_license_files(file_licenses),
        directory_keys,
        "left",
        spread_by=_FILE_COLUMNS,
    )
    effective_match = F.coalesce("own", "inherited")
    return resolved.select(
        *_FILE_COLUMNS,
        effective_match["license"].alias("license"),
        effective_match["cosine"].alias("cosine"),
        F.coalesce(effective_match["path"], "license_file").alias("license_path"),
        F.when(F.isnotnull("own"), "own")
        .when(F.isnotnull("inherited"), "inherited")
        .otherwise("none")
        .alias("origin"),
    )


def match_templates(passages: DataFrame, templates: DataFrame) -> DataFrame:
    """Return, per ``key``, the ``license`` and ``cosine`` of the template most similar to its ``passage``.

    Term weight is (1 + ln count) * (1 + ln((1 + templates) / (1 + templates with the term))), so a passage's result
    does not depend on the rest of the corpus. Passages that share no term with any template are omitted.

    Versions of a licence differ in little more than their number, so a template whose text contains the version from
    its identifier (the 3 in ``GPL-3.0``) only matches passages that also contain it.
    """
    templates = templates.select("license", "text").dropna().distinct()
    n_templates = templates.count()
    template_terms = _term_counts(
        templates.withColumn("key", F.struct("license", F.xxhash64("text"))), "text"
    )
    doc_frequencies = materialize(
        template_terms.groupBy("term").agg(F.count("*").alias("holders"))
    )
    weight = (1 + F.log("count")) * (
        1 + F.log((1 + n_templates) / (1 + F.zeroifnull("holders")))
    )

    def build_unit_vectors(counts: DataFrame) -> DataFrame:
        weighted = join_lookup(
            counts, doc_frequencies, ["term"], "left", spread_by=["key"]
        ).withColumn("weight", weight)
        entries = F.collect_list(
            F.when(F.isnotnull("holders"), F.struct("term", "weight"))
        ).alias("entries")
        vectors = weighted.groupBy("key").agg(
            F.sqrt(F.sum(F.col("weight") ** 2)).alias("norm"), entries
        )
        return vectors.select("key", "norm", F.inline("entries")).select(
            "key", "term", F.col("weight") / F.col("norm")
        )

    passage_vectors = build_unit_vectors(_term_counts(passages, "passage")).toDF(
        "key", "term", "weight"
    )
    template_vectors = materialize(
        _with_version_flags(
            build_unit_vectors(template_terms).toDF(
                "template", "term", "template_weight"
            )
        )
    )
    pairs = join_lookup(
        passage_vectors, template_vectors, ["term"], spread_by=["key"]
    ).groupBy("key", "template")
    cosines = pairs.agg(
        F.round(F.sum(F.col("weight") * F.col("template_weight")), 9).alias("cosine"),
        F.bool_or("settles_version").alias("version_fits"),
    ).filter("version_fits")
    best = cosines.groupBy("key").agg(
        F.min(F.struct(-F.col("cosine"), "template.license", "cosine")).alias("best")
    )
    return best.select("key", "best.license", "best.cosine")


def _with_version_flags(vectors: DataFrame) -> DataFrame:
    """Flag each template's version term, or all of its terms if it has no version term."""
    version = F.replace(
        F.regexp_extract("template.license", _VERSION_IN_IDENTIFIER, 1), F.lit(".0")
    )
    is_version = F.col("term") == version
    has_version = F.bool_or(is_version).over(Window.partitionBy("template"))
    return vectors.withColumn("settles_version", is_version | ~has_version)


def _term_counts(texts: DataFrame, text: str) -> DataFrame:
    normalized = F.regexp_replace(F.lower(text), r"licen[sc]e[sd]?\b", "license")
    normalized = F.regexp_replace(normalized, _VERSION_PREFIX, " version ")
    terms = texts.select(
        "key",
        F.explode(F.regexp_extract_all(normalized, F.lit(_TERM), 0)).alias("term"),
    )
    filtered_terms = terms.filter(~F.col("term").isin(*STOP_WORDS))
    return filtered_terms.groupBy(
        "key", F.replace("term", F.lit(".0")).alias("term")
    ).count()


def _is_license_file() -> Column:
    return F.substring_index("path", "/", -1).rlike(LICENSE_FILE_PATTERN)


def _has_license_keyword(text: Column) -> Column:
    return F.exists(
        F.lit(list(LICENSE_KEYWORDS)), lambda keyword: text.contains(keyword)
    )


def _words(text: Column) -> Column:
    return F.regexp_extract_all(text, F.lit(_WORD), 0)


def _window_lengths(templates: DataFrame) -> list[int]:
    lengths = (
        templates.select("license", "text")
        .dropna()
        .select(F.size(_words(F.col("text"))).alias("words"))
    )
    return sorted(
        row["words"]
        for row in lengths.filter(F.col("words") > _WORDS_PER_LINE).distinct().collect()
    )


def _normalize_line(line: Column) -> Column:
    """Join the line's words with single spaces, stripping unrelated digits that could be mistaken for a version."""
    may_contain_version = _has_license_keyword(line) | line.rlike(r"\bversion\s+\d")
    return F.array_join(
        _words(
            F.when(may_contain_version, line).otherwise(
                F.regexp_replace(line, r"\d", "")
            )
        ),
        " ",
    )


def _windows(lines: Column, lengths: list[int]) -> Column:
    """Return windows of ``lengths`` words from each keyword line and the line before. Every line must have a word."""

    def build_windows_at(line: Column, index: Column) -> Column:
        windows = (
            F.substring_index(F.array_join(F.slice(lines, index + 1, n), " "), " ", n)
            for n in lengths
        )
        return F.when(
            _has_license_keyword(line) | _has_license_keyword(F.get(lines, index + 1)),
            F.array(*windows).cast("array<string>"),
        )

    return F.flatten(F.array_compact(F.transform(lines, build_windows_at)))


def _with_passages(files: DataFrame, window_lengths: list[int]) -> DataFrame:
    def extract_line_passages(line: Column, index: Column) -> Column:
        return F.when(
            _has_license_keyword(line),
            F.array(line, F.concat(line, F.lit(" "), F.get("lines", index + 1))),
        )

    files = with_column_computed_once(files, "text", F.lower("text"))
    files = with_column_computed_once(
        files,
        "lines",
        F.when(_has_license_keyword(F.col("text")), F.split("text", "\n")),
    )
    files = with_column_computed_once(
        files, "plain", F.array_remove(F.transform("lines", _normalize_line), "")
    )
    line_passages = F.transform("lines", extract_line_passages)
    blocks = F.concat(
        *(
            F.regexp_extract_all("text", F.lit(pattern), 0)
            for pattern in _COMMENT_PATTERNS
        ),
        _windows(F.col("plain"), window_lengths),
        F.array(F.when(_is_license_file(), F.col("text"))),
    )
    passages = F.concat(
        F.flatten(F.array_compact(line_passages)),
        F.filter(blocks, _has_license_keyword),
    )
    return files.withColumn(
        "passages",
        F.when(F.isnotnull("lines"), F.array_distinct(F.array_compact(passages))),
    )


def _directory_parts() -> Column:
    """Return the path segments from the repository root to the file's directory."""
    segments = F.filter(F.split("path", "/"), lambda segment: ~segment.isin("", "."))
    return F.slice(segments, 1, F.greatest(F.size(segments) - 1, F.lit(0)))


def _nearest_license_files(file_licenses: DataFrame) -> DataFrame:
    """Return the nearest ``license_file`` at or above each directory, if any, and its ``inherited`` match.

    Ancestors are expanded per directory rather than per file. Join keys for ancestors with many descendants are salted.
    """
    directory_keys = ["repo", "directory"]
    file_licenses = file_licenses.dropna(subset=directory_keys)
    license_dirs = (
        file_licenses.filter(_is_license_file())
        .groupBy("repo", F.col("directory").alias("ancestor"))
        .agg(F.min("own").alias("inherited"), F.min("path").alias("license_file"))
    )
    ancestors = F.transform(
        F.sequence(F.lit(0), F.size("directory")),
        lambda depth: F.slice("directory", 1, depth),
    )
    directory_ancestors = (
        file_licenses.select(directory_keys)
        .distinct()
        .withColumn("ancestor", F.explode(ancestors))
    )
    licensed_ancestors = join_lookup(
        directory_ancestors, license_dirs, ["repo", "ancestor"], spread_by=["directory"]
    )
    nearest = F.max_by(F.struct("inherited", "license_file"), F.size("ancestor"))
    return (
        licensed_ancestors.groupBy(directory_keys)
        .agg(nearest.alias("nearest"))
        .select(*directory_keys, "nearest.*")
    )
