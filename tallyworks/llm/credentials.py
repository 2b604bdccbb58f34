"""Detect and redact passwords and keys in text.

Fixed regex patterns match assignments, access keys and long hexadecimal strings. In addition, each
value in a credential context is scored by its guess cost. This distinguishes real secrets from
prose such as "the password is required", and weak passwords from strong ones.
"""

import re
from collections.abc import Iterator, Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyworks.llm.guess_cost import MAX_WORD, GuessCostEstimator
from tallyworks.llm.spans import merge_spans
from tallyworks.llm.tables import materialise
from tallyworks.llm.vocabulary import frequency_spectrum, most_frequent_tokens
from tallyworks.llm.words import chunks, map_texts

# Maps each kind to (regex, minimum secret length). The regex's last group captures the secret.
SECRET_PATTERNS = {
    "assign": (
        r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?"""
        r"([A-Za-z0-9+/_.=-]+)",
        6,
    ),
    "access": (r"(AKIA[A-Z0-9]{16,})", 20),
    "hex": (r"([0-9a-f]{24,})", 24),
}

REDACTED = "[REDACTED]"

# Context that precedes a credential: a sensitive key name, an HTTP auth scheme or a URL username.
_SECRET_NAME_PATTERN = "pass(?:word|wd|phrase|code)|pwd|secret|token|credentials?|(?:api|access|private)[_-]?key"
_CONTEXT_PATTERN = (
    rf"""(?i:(?P<name>{_SECRET_NAME_PATTERN})(?:[_-]?key)?["']?(?:[ \t]*(?P<sign>:=|=>|[:=])[ \t]*| is:? )"""
    r"""|\bbearer )(?:"(?P<double>[^"\n]+)"|'(?P<single>[^'\n]+)'"""
    r"""|(?P<bare>[^\s"',;]*[^\s"',;.)]))"""
    r"|://[^\s:/@]+:(?P<in_url>[^\s/@]+)@"
)

# Values that are not real credentials: variable references, placeholders and function calls.
_PLACEHOLDER = re.compile(
    r"[$%]?[{<(\[].*|\$[A-Z_]+|%\w+%?|[\w.]+[(\[].*|[xX*.=-]+|(?i:null|none|nil|true|false|todo"
    r"|change_?me|example|your[\w-]*)"
)

_FINDINGS_TYPE = pa.list_(
    pa.struct(
        {
            "kind": pa.string(),
            "start": pa.int64(),
            "end": pa.int64(),
            "guess_cost": pa.float64(),
            "patterns": pa.list_(pa.string()),
        }
    )
)
_SCAN_SCHEMA = (
    "struct<findings: array<struct<kind: string, start: long, end: long, guess_cost: double, "
    "patterns: array<string>>>, redacted: string>"
)


def get_frequent_words(
    docs: DataFrame, limit: int = 30_000, min_count: int = 10
) -> list[str]:
    """Return the most frequent lowercased words, to model an attacker who knows the corpus.

    ``min_count`` keeps the secrets themselves out of the list.
    """

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunks(batches):
            tokens = pc.ascii_split_whitespace(chunk["text"]).flatten()
            distinct_tokens, counts = pc.value_counts(tokens).flatten()
            words = pc.utf8_lower(pc.ascii_trim(distinct_tokens, ".,:;!?\"'()"))
            is_valid = pc.and_(
                pc.utf8_is_alpha(words), pc.less(pc.utf8_length(words), MAX_WORD)
            )
            yield pa.record_batch({"token": words, "n": counts}).filter(is_valid)

    partial_counts = docs.select(F.col("text").cast("string")).mapInArrow(
        count_words, "token string, n long"
    )
    counts = partial_counts.groupBy("token").agg(F.sum("n").alias("count"))
    counts = materialise(counts.filter(F.col("count") >= min_count))
    return most_frequent_tokens(counts, frequency_spectrum(counts), limit)[
        "token"
    ].to_pylist()


def scan_text(
    text: Column, words: Sequence[str] = (), strong_cost: float = 8.0
) -> Column:
    """Scan for secrets and return a struct of ``findings`` and ``redacted`` text (null if none).

    Each finding has a ``kind`` and code point offsets ``start:end``; findings are sorted by start.
    Findings from ``SECRET_PATTERNS`` span the whole match. A value in a credential context is a
    ``credential`` if its ``guess_cost`` (log10 of guesses) is at least ``strong_cost``. Below that
    it is a ``weak_password`` if it is assigned as a password, and is otherwise ignored. ``words``
    is the attacker's dictionary, most likely first. A null or empty text has no findings.
    """
    estimator = GuessCostEstimator(words)
    prefilter = "|".join(
        [*(pattern for pattern, _ in SECRET_PATTERNS.values()), _CONTEXT_PATTERN]
    )

    def scan_chunk(texts: pa.Array) -> pa.Array:
        findings = [[]] * len(texts)
        redacted = [None] * len(texts)
        for row in pc.indices_nonzero(
            pc.match_substring_regex(texts, prefilter)
        ).to_pylist():
            text = texts[row].as_py()
            matches = [
                *_find_pattern_matches(text),
                *_score_candidate_values(text, estimator, strong_cost),
            ]
            if matches:
                findings[row] = sorted(
                    (finding for finding, _ in matches), key=lambda f: f[1]
                )
                redacted[row] = _redact_spans(
                    text, [secret_span for _, secret_span in matches]
                )
        columns = [pa.array(findings, _FINDINGS_TYPE), pa.array(redacted, pa.string())]
        return pa.StructArray.from_arrays(columns, ["findings", "redacted"])

    return map_texts(scan_chunk, _SCAN_SCHEMA, text)


def find_secrets(docs: DataFrame, **options) -> DataFrame:
    """Return ``doc_id`` and ``findings`` for every row, including duplicates.

    The corpus's most frequent words are used as the attacker's dictionary.
    """
    scanned = scan_text(F.col("text"), get_frequent_words(docs), **options)
    return docs.select("doc_id", scanned["findings"].alias("findings"))


def redact_secrets(docs: DataFrame, **options) -> DataFrame:
    """Replace every secret in ``text`` with a redaction marker, keeping all rows and columns."""
    scanned = scan_text(F.col("text"), get_frequent_words(docs), **options)
    return docs.withColumn("text", F.coalesce(scanned["redacted"], "text"))


def _find_pattern_matches(text: str) -> Iterator[tuple[tuple, tuple[int, int]]]:
    for kind, (pattern, min_length) in SECRET_PATTERNS.items():
        for match in re.finditer(pattern, text, re.ASCII):
            if len(match[match.lastindex]) >= min_length:
                yield (kind, *match.span(), None, None), match.span(match.lastindex)


def _score_candidate_values(
    text: str, estimator: GuessCostEstimator, strong_cost: float
) -> Iterator[tuple[tuple, tuple[int, int]]]:
    for match in re.finditer(_CONTEXT_PATTERN, text, re.ASCII):
        value = match[match.lastgroup]
        span = match.span(match.lastgroup)
        is_prose = match.lastgroup == "bare" and not match["sign"] and value.isalpha()
        if is_prose or _PLACEHOLDER.fullmatch(value):
            continue
        cost, segments = estimator.cheapest(value)
        is_password = match["sign"] and match["name"].lower().startswith(
            ("pass", "pwd")
        )
        if cost >= strong_cost or is_password or match["in_url"]:
            kind = "credential" if cost >= strong_cost else "weak_password"
            yield (kind, *span, cost, [segment.pattern for segment in segments]), span


def _redact_spans(text: str, secret_spans: list[tuple[int, int]]) -> str:
    bounds = [
        0,
        *(offset for span in merge_spans(secret_spans) for offset in span),
        len(text),
    ]
    return REDACTED.join(
        text[start:end] for start, end in zip(bounds[::2], bounds[1::2])
    )
