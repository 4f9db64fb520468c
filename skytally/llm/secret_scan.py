"""Find and redact credentials based on their format and the variable names they are assigned to.

Regex patterns alone miss a secret that is stored under a harmless name, or split into parts, and only later
assigned to a sensitive name. To catch these, the scanner parses assignments, propagates constants, and scores
each literal by the most sensitive target that its value reaches.
"""

import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce

from skytally.llm.assignments import Assignment, parse_assignments
from skytally.llm.documents import temp_column_name, with_measures

MIN_SCORE = 0.5
SECRET_KINDS = ("assign", "access", "hex", "literal")

# Maps each regex-based kind to its pattern, whose capture group is the secret, and the minimum secret length.
_PATTERNS = {
    "assign": (
        r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*+[:=]\x20*+["']?([A-Za-z0-9+/_.=-]+)""",
        6,
    ),
    "access": (r"(AKIA[A-Z0-9]+)", 20),
    "hex": (r"([0-9a-f]{24,})", 24),
}

# Sensitivity weights for the words in a variable name.
_SENSITIVE_WORDS = {
    r"pass(word|wd|phrase)s?|pwd|secrets?|credentials?": 1.0,
    r"token|(api|access|private|signing|encryption|master|session|ssh)_?key": 0.9,
    r"pass|auth|authorization|bearer": 0.7,
}
# Name suffixes that indicate metadata about a secret rather than the secret itself.
_METADATA_WORDS = "file|path|dir|url|uri|endpoint|name|id|type|length|size|count|label|prompt|hint|field|header|policy"
# Placeholder values used instead of real secrets in examples.
_PLACEHOLDER_PATTERN = re.compile(
    r"change_?-?me|example|placeholder|redacted|your[_ -]|x{5}|\*{3}|\.{3}|^<.*>$",
    re.IGNORECASE,
)

# Any text with a finding matches this pattern, so other texts are never decoded.
_PREFILTER_PATTERN = (
    r"(?i:pass|pwd|secret|credential|token|key|auth|bearer)|AKIA|[0-9a-f]{24}"
)

_FINDINGS_SCHEMA = """findings array<struct<
    kind: string, start: bigint, end: bigint, value_start: bigint, target: string, score: double>>"""


class Finding(NamedTuple):
    kind: str
    start: int
    end: int
    value_start: int
    target: str | None = None
    score: float = 1.0


_FINDING_ARROW_TYPE = pa.struct(
    zip(Finding._fields, [pa.string(), *[pa.int64()] * 3, pa.string(), pa.float64()])
)


def find_secrets(docs: DataFrame, min_score: float = MIN_SCORE) -> DataFrame:
    """Add a ``findings`` array of ``kind, start, end, value_start, target, score`` structs.

    Findings are sorted by start, then in ``SECRET_KINDS`` order. Ranges are in code points (zero-based,
    end-exclusive), and ranges of different kinds may overlap. An ``assign`` finding starts at the variable name,
    and its secret starts at ``value_start``. A ``literal`` finding comes from the assignment parser and records the
    ``target`` that the literal reaches. Texts are scanned in full, and null or empty texts have no findings. All
    rows are preserved, including duplicates and null ids. An existing ``findings`` column is replaced.
    """

    def scan_batch(texts: pa.Array) -> pa.RecordBatch:
        findings = [[]] * len(texts)
        for index in _find_candidate_indices(texts):
            findings[index] = _scan_text(texts[index].as_py(), min_score)
        return pa.record_batch(
            {"findings": pa.array(findings, pa.list_(_FINDING_ARROW_TYPE))}
        )

    return with_measures(docs, scan_batch, _FINDINGS_SCHEMA)


def redact_secrets(
    docs: DataFrame, min_score: float = MIN_SCORE, mask: str = "[REDACTED]"
) -> DataFrame:
    """Replace the values detected by ``find_secrets`` with ``mask`` and add an ``n_masked`` column.

    Overlapping values are masked once. Texts without findings, including nulls, are unchanged.
    """

    def redact_batch(texts: pa.Array) -> pa.RecordBatch:
        counts = np.zeros(len(texts), np.int64)
        redacted = [None] * len(texts)
        for index in _find_candidate_indices(texts):
            text = texts[index].as_py()
            if segments := _split_around_secrets(text, _scan_text(text, min_score)):
                counts[index], redacted[index] = len(segments) - 1, mask.join(segments)
        return pa.record_batch(
            {"n_masked": counts, redacted_column: pa.array(redacted, pa.string())}
        )

    redacted_column = temp_column_name()
    redacted_df = with_measures(
        docs, redact_batch, f"n_masked bigint, {redacted_column} string"
    )
    return redacted_df.withColumn("text", coalesce(redacted_column, "text")).drop(
        redacted_column
    )


def _find_candidate_indices(texts: pa.Array) -> np.ndarray:
    return np.flatnonzero(pc.match_substring_regex(texts, _PREFILTER_PATTERN))


def _scan_text(text: str, min_score: float) -> list[Finding]:
    findings = [
        Finding(kind, *match.span(), match.start(1))
        for kind, (pattern, min_length) in _PATTERNS.items()
        for match in re.finditer(pattern, text, re.ASCII)
        if len(match[1]) >= min_length
    ]
    findings += _find_sensitive_literals(text, min_score)
    return sorted(
        findings,
        key=lambda finding: (
            finding.start,
            SECRET_KINDS.index(finding.kind),
            finding.end,
        ),
    )


def _split_around_secrets(text: str, findings: list[Finding]) -> list[str]:
    """Return the text segments before, between and after the secrets, or an empty list if there are no secrets."""
    segments, cursor = [], 0
    for start, end in sorted(
        (finding.value_start, finding.end) for finding in findings
    ):
        if start >= cursor:
            segments.append(text[cursor:start])
        cursor = max(cursor, end)
    return segments and [*segments, text[cursor:]]


def _find_sensitive_literals(text: str, min_score: float) -> Iterator[Finding]:
    """Score each assignment using constant propagation, then trace high-scoring ones back to their literals.

    A folded value can double in size at every step, so only its length and character set are tracked.
    """
    value_stats: dict[Assignment, tuple[float, frozenset[int]]] = {}
    scores = {}
    for assignment in parse_assignments(text):
        assignment.literals = [
            span
            for span in assignment.literals
            if not _PLACEHOLDER_PATTERN.search(text[slice(*span)])
        ]
        parts = [
            (float(end - start), frozenset(text[start:end].encode()))
            for start, end in assignment.literals
        ]
        parts += [value_stats[source] for source in assignment.sources]
        value_stats[assignment] = sum(size for size, _ in parts), frozenset().union(
            *(charset for _, charset in parts)
        )
        scores[assignment] = _score_name_sensitivity(
            assignment.target
        ) * _score_secret_likelihood(*value_stats[assignment])

    visited = set()
    for sink in sorted(
        (candidate for candidate in scores if scores[candidate] >= min_score),
        key=scores.get,
        reverse=True,
    ):
        stack = [sink]
        while stack:
            if (assignment := stack.pop()) not in visited:
                visited.add(assignment)
                stack += assignment.sources
                for start, end in assignment.literals:
                    yield Finding(
                        "literal", start, end, start, sink.target, scores[sink]
                    )


def _score_name_sensitivity(name: str) -> float:
    normalized_name = (
        re.sub(r"(?<=[a-z])(?=[A-Z])|[^A-Za-z]+", "_", name).lower().strip("_")
    )
    if re.search(rf"_({_METADATA_WORDS})s?$", normalized_name):
        return 0.0
    weights = (
        weight
        for pattern, weight in _SENSITIVE_WORDS.items()
        if re.search(rf"(^|_)({pattern})(_|$)", normalized_name)
    )
    return max(weights, default=0.0)


def _score_secret_likelihood(length: float, charset: frozenset[int]) -> float:
    """Score how likely a value is to be a secret, favouring length and character variety and penalizing prose."""
    if length < 6 or len(charset) < 4:
        return 0.0
    n_char_classes = len(
        {
            (chr(byte).islower(), chr(byte).isupper(), chr(byte).isdigit())
            for byte in charset
        }
    )
    is_sentence = ord(" ") in charset and charset.isdisjoint(b"0123456789")
    return min(1.0, 0.4 + 0.1 * n_char_classes + length / 80) * (
        0.4 if is_sentence else 1.0
    )
