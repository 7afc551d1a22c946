"""Detect and redact credentials in text.

A high-recall regex extracts candidates: values assigned to credential-like names, passwords in
URLs, private keys, and long mixed-character strings. Many are false positives, such as
placeholders, checksums and identifiers. A random forest trained on labelled findings filters those
out using the candidate's length, character class transitions, dictionary word coverage, document
path and surrounding words.

The forest is compiled to a SQL expression, so a scan uses only built-in functions and no shuffle.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase, digits

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from triplemill.llm.corpus import unpack_rows, sanitized_text

THRESHOLD = 0.5
SAMPLE_FINDINGS = 50_000
REDACTION = "[REDACTED]"
CONTEXT_CHARS = 48

# Common words in placeholders, variable names and paths.
DICTIONARY = """
    access account admin api application auth blog build cache change class client com config
    connection create data database default demo dummy enter env environ error example factory fake
    false file get handler here hidden host http index input insert item java key list local login
    manager message model name new none null number object optional page pass password placeholder
    private process project provider public read redacted replace request required response sample
    secret self server service session set settings string system test text the this token true type
    undefined update user value version your
""".split()

_SECRET_WORDS = (
    "pass(?:word|wd|phrase)|pwd|secret|token|key|credentials?|bearer|authorization"
)
_BENIGN_WORDS = r"commit|sha\d*|md5|checksum|digest|hash|etag|integrity|uuid|id|version"
# Key prefixes used by well-known services.
_PROVIDER_PREFIXES = (
    "A[KS]IA|gh[pousr]_|github_pat_|glpat-|xox[abp]-|[sr]k[_-]|AIza|hf_|npm_|eyJ|-----"
)
_ASSIGNMENT = (
    r"""(?i:(?:pass(?:word|wd|phrase)|pwd|secret|token|key|credentials?)["']?[ \t]{0,8}"""
    r"""(?:=>|:=|[:=])[ \t]{0,8}["']?|bearer (?=[\w.+/-]{16}))"""
)
_URL_USER = r"://[^\s:/@]{1,64}:"
_KEY_LINE = "-----{} [A-Z ]{{0,24}}PRIVATE KEY(?: BLOCK)?-----"
_KEY_BODY = rf"(?:[^-]++|-(?!----))*+{_KEY_LINE.format('END')}"
# For a truncated key, keep matching header or base64 lines, with literal or escaped newlines.
_UNTERMINATED_KEY_BODY = (
    r"(?:[ \t]*+(?:(?:[\r\n]|\\[rn])[ \t]*+)++"
    r"(?:(?:Proc-Type|DEK-Info|Version|Comment): [^\r\n\\]*+"
    r"""|[A-Za-z0-9+/=]{16,}+|[A-Za-z0-9+/=]++(?=[ \t]*+(?:[\r\n\\"']|\z))))++"""
)
_QUOTED_VALUE = "|".join(rf"(?<={q})(?:[^{q}\\\r\n]|\\.){{6,}}+(?={q})" for q in "\"'")
# Punctuation is part of an unquoted value unless it precedes the next key=value pair.
_UNQUOTED_CHAR = r"""[^\s"',;&.)]"""
_NEXT_SETTING = r"(?:(?<=[,;&])|(?<=;)[A-Za-z]{1,16}+ )[\w.-]{1,32}+=[^=\s]"
_UNQUOTED_VALUE = (
    rf"(?:{_UNQUOTED_CHAR}|[,;&.)]++(?={_UNQUOTED_CHAR})(?!{_NEXT_SETTING})){{6,}}+"
)
_CANDIDATE = "|".join(
    [
        rf"{_KEY_LINE.format('BEGIN')}(?:{_KEY_BODY}|{_UNTERMINATED_KEY_BODY})",
        rf"(?=[pstkcbPSTKCB]){_ASSIGNMENT}(?:{_QUOTED_VALUE}|{_UNQUOTED_VALUE})",
        rf"{_URL_USER}[^\s/@]{{4,}}+(?=@)",
        r"(?<![\w+/-])(?=[\w+/-]{16})[\w+/-][a-z_+/-]*+[A-Z0-9][\w+/-]*+={0,2}",
    ]
)


@dataclass(frozen=True)
class SecretForest:
    """A trained forest, as SQL for the fraction of trees classifying features ``x`` as a secret."""

    votes_sql: str


def train_secret_forest(
    findings: DataFrame,
    n_trees: int = 25,
    max_depth: int = 8,
    sample_rows: int = SAMPLE_FINDINGS,
) -> SecretForest:
    """Train a random forest on labelled rows of ``path, before, candidate, after, is_secret``.

    Samples at most ``sample_rows`` rows by hash. Rows without a label or a candidate are dropped,
    and other nulls are treated as empty strings. With no usable rows, the model classifies every
    candidate as a secret.
    """
    input_cols = (
        F.coalesce(name, F.lit("")) for name in ("candidate", "before", "after", "path")
    )
    valid_findings = findings.where("is_secret IS NOT NULL AND candidate != ''")
    training_df = valid_findings.select(
        _extract_features(*input_cols).alias("x"), F.expr("int(is_secret) AS label")
    )
    sample = training_df.orderBy(F.xxhash64("x", "label")).limit(sample_rows).persist()
    try:
        if sample.isEmpty():
            return SecretForest("1D")
        classifier = RandomForestClassifier(
            numTrees=n_trees, maxDepth=max_depth, seed=0
        )
        forest = classifier.fit(sample.withColumn("features", array_to_vector("x")))
    finally:
        sample.unpersist()
    tree_exprs = [
        _tree_to_sql(iter(tree.toDebugString.splitlines()[1:])) for tree in forest.trees
    ]
    return SecretForest(f"({' + '.join(tree_exprs)}) / {len(tree_exprs)}")


def scan_secrets(
    docs: DataFrame,
    forest: SecretForest,
    path_column: str = "source",
    threshold: float = THRESHOLD,
) -> DataFrame:
    """Return ``doc_id, text, n_candidates, n_secrets, findings`` per row, with secrets redacted.

    Each finding has the candidate's zero-based ``start`` and ``length`` in code points of the
    original text, its ``score``, and ``is_secret`` (``score >= threshold``). It never includes the
    matched value. Null text stays null and has no findings. A null or missing path is treated as
    empty. Each row is scanned in full and independently, so null ids, duplicates and extra columns
    have no effect.
    """
    return _scan_documents(docs, forest, path_column, threshold).select(
        F.col("row.doc_id").cast("long").alias("doc_id"),
        "text",
        F.size("findings").alias("n_candidates"),
        F.size(F.filter("findings", lambda finding: finding.is_secret)).alias(
            "n_secrets"
        ),
        "findings",
    )


def redact_secrets(
    docs: DataFrame,
    forest: SecretForest,
    path_column: str = "source",
    threshold: float = THRESHOLD,
) -> DataFrame:
    """Return all rows, replacing each secret detected by ``scan_secrets`` with ``REDACTION``."""
    return unpack_rows(
        _scan_documents(docs, forest, path_column, threshold), F.col("text")
    )


def _scan_documents(
    docs: DataFrame, forest: SecretForest, path_column: str, threshold: float
) -> DataFrame:
    """Split each text into regex matches and surrounding gaps, score them, and redact secrets.

    Returns ``row, text, findings``. Arrays are zipped rather than indexed inside a lambda, where
    Catalyst could inline the array expression and recompute it for every element.
    """
    path = (
        F.col(path_column).cast("string")
        if path_column in docs.columns
        else F.lit(None)
    )
    df = docs.select(F.struct("*").alias("row"), sanitized_text(), path.alias("path"))
    df = df.withColumn("matches", F.regexp_extract_all("text", F.lit(_CANDIDATE), 0))
    gaps = F.when(F.size("matches") > 0, F.split("text", _CANDIDATE)).otherwise(
        F.array(F.lit(""))
    )
    left, right = (F.slice("gaps", start, F.size("matches")) for start in (1, 2))
    matches_with_context = F.arrays_zip(
        left.alias("left"), "matches", right.alias("right")
    )

    def parse_match(match: Column) -> Column:
        prefix = F.regexp_extract(match.matches, f"^(?:{_ASSIGNMENT}|{_URL_USER})", 0)
        return F.struct(
            F.concat(match.left, prefix).alias("before"),
            F.substr(match.matches, F.length(prefix) + 1).alias("value"),
            match.right.alias("after"),
        )

    def build_features(part: Column) -> Column:
        return _extract_features(
            part.value, part.before, part.after, F.coalesce("path", F.lit(""))
        )

    df = (
        df.withColumn("gaps", gaps)
        .withColumn("parts", F.transform(matches_with_context, parse_match))
        .withColumn("features", F.transform("parts", build_features))
        .withColumn("scores", F.expr(f"transform(features, x -> {forest.votes_sql})"))
    )

    def redact(part: Column, score: Column) -> Column:
        return F.concat(
            part.before, F.when(score >= threshold, REDACTION).otherwise(part.value)
        )

    def build_finding(scored: Column, end: Column) -> Column:
        length = F.length(scored.parts.value)
        return F.struct(
            (end - length).alias("start"),
            length.alias("length"),
            scored.scores.alias("score"),
            (scored.scores >= threshold).alias("is_secret"),
        )

    segments = F.array_append(
        F.zip_with("parts", "scores", redact), F.element_at("gaps", -1)
    )
    text = F.when(F.size("parts") > 0, F.array_join(segments, "")).otherwise(
        F.col("row.text")
    )
    lengths = F.transform(
        "parts", lambda part: F.length(part.before) + F.length(part.value)
    )
    findings = F.zip_with(
        F.arrays_zip("parts", "scores"), _prefix_sums(lengths), build_finding
    )
    return df.select("row", text.alias("text"), findings.alias("findings"))


def _prefix_sums(values: Column) -> Column:
    """Compute prefix sums by stride doubling, avoiding the quadratic cost of array appends."""

    def add_stride(acc: Column, exponent: Column) -> Column:
        stride = F.pow(2, exponent).cast("int")
        return F.transform(
            acc, lambda x, i: x + F.coalesce(F.get(acc, i - stride), F.lit(0))
        )

    exponents = F.sequence(F.lit(0), F.log2(F.size(values) + 1).cast("int"))
    return F.aggregate(exponents, values, add_stride)


def _extract_features(
    candidate: Column, before: Column, after: Column, path: Column
) -> Column:
    """Build the feature array used for both training and inference."""
    char_classes = F.translate(
        F.regexp_replace(candidate, "[^A-Za-z0-9]", "_"),
        ascii_lowercase + ascii_uppercase + digits,
        "a" * 26 + "A" * 26 + "0" * 10,
    )
    length = F.greatest(F.length(candidate), F.lit(1))
    dictionary_pattern = "|".join(sorted(DICTIONARY, key=len, reverse=True))
    before = F.right(before, F.lit(CONTEXT_CHARS))
    after = F.left(after, F.lit(CONTEXT_CHARS))

    def match_ratio(text: Column, pattern: str) -> Column:
        return 1 - F.length(F.regexp_replace(text, pattern, "")) / length

    def contains_word(text: Column, words: str) -> Column:
        return text.rlike(rf"(?i)(?<!\p{{L}})(?:{words})(?!\p{{L}})")

    features = [
        length,
        match_ratio(char_classes, r"(.)(?!\1|\z)"),
        match_ratio(char_classes, "[aA](?=0)|0(?=[aA])"),
        match_ratio(char_classes, "a(?=A)|A(?=a)"),
        match_ratio(candidate, r"(.)(?=\1)"),
        *(match_ratio(char_classes, char_class) for char_class in "A0_"),
        match_ratio(F.lower(candidate), dictionary_pattern),
        candidate.rlike(f"^(?:{_PROVIDER_PREFIXES})"),
        candidate.rlike("^[<{$%*]"),
        path.rlike("(?i)test|example|fixture|sample|mock|demo"),
        path.rlike(r"(?i)\.env|config|secret|deploy|\.ya?ml|\.ini|\.pem"),
        before.rlike(rf"(?:{_ASSIGNMENT}|{_URL_USER}|(?i:bearer ))\z"),
        contains_word(before, _SECRET_WORDS),
        contains_word(before, _BENIGN_WORDS),
        contains_word(after, _BENIGN_WORDS),
        before.rlike(r"""(?:://|www\.)[^\s"'<>]*\z"""),
        contains_word(candidate, _SECRET_WORDS),
    ]
    return F.array(*(feature.cast("double") for feature in features))


def _tree_to_sql(lines: Iterator[str]) -> str:
    """Convert the next subtree in Spark's ``toDebugString`` output to a SQL expression."""
    line = next(lines).strip()
    if leaf := re.fullmatch(r"Predict: (\S+)", line):
        return f"{leaf[1]}D"
    feature, threshold = re.fullmatch(r"If \(feature (\d+) <= (\S+)\)", line).groups()
    left_sql = _tree_to_sql(lines)
    _ = next(lines)
    right_sql = _tree_to_sql(lines)
    return (
        f"CASE WHEN x[{feature}] <= {threshold}D THEN {left_sql} ELSE {right_sql} END"
    )
