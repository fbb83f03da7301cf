"""Detect credentials in text using regex patterns and assignments to sensitive names."""

import re
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, coalesce, length

from quarterbook.llm.assignments import parse_assignments
from quarterbook.llm.frames import limit_arrow_batch_size, map_texts

FINDINGS_SCHEMA = (
    "array<struct<start: long, end: long, kind: string, value_start: long, target: string, "
    "score: double>>"
)
PATTERN_KINDS = ("assign", "access", "hex")
FINDING_KINDS = (*PATTERN_KINDS, "literal", "propagated")

# Always reported: a value after a sensitive keyword, an access key ID, or a long hex string.
ASSIGNMENT_PATTERN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']? *+[:=] *+["']?([A-Za-z0-9+/_.=-]+)""",
    re.IGNORECASE | re.ASCII,
)
SECRET_PATTERNS = {
    "access": re.compile("AKIA[A-Z0-9]{16,}"),
    "hex": re.compile("[0-9a-f]{24,}"),
}
MIN_SECRET_LENGTH = 6

# Confidence that a name containing this word, or concatenated word pair, refers to a secret.
SENSITIVE_WORDS = {
    **dict.fromkeys(["password", "passwd", "passphrase", "secret", "credential"], 1.0),
    **dict.fromkeys(
        ["apikey", "privatekey", "accesskey", "signingkey", "encryptionkey"], 1.0
    ),
    **dict.fromkeys(
        ["token", "pwd", "bearer", "authorization", "connectionstring"], 0.9
    ),
    **dict.fromkeys(["pass", "auth", "dsn"], 0.7),
}
# Name suffixes that indicate metadata about a secret rather than the secret itself.
METADATA_WORDS = frozenset(
    "count dir endpoint env expiry field file format header hint label length message name path "
    "pattern policy prompt size timeout type uri url".split()
)
NAME_WORD_PATTERN = re.compile("[A-Z]+(?![a-z])|[A-Z]?[a-z]+")
PLACEHOLDER_PATTERN = re.compile(
    r"(.)\1*|<.*>|\[.*\]|\$?\{.*\}|%.*[%s]|(your|my|example|dummy|insert)[ _-].*|change_?me|"
    r"redacted|password|example|undefined|required|optional",
    re.IGNORECASE,
)
IDENTIFIER_PATTERN = re.compile(r"[^\W\d]+([.-][^\W\d]+)*[.!?:]?")
# Truncate values before scoring so that a chain like `a = a + a` cannot grow without bound.
MAX_SCORED_CHARACTERS = 256


class Finding(NamedTuple):
    """A half-open span of code points. The secret itself begins at `value_start`."""

    start: int
    end: int
    kind: str
    value_start: int
    target: str | None = None
    score: float = 1.0


def name_sensitivity(name: str) -> float:
    """Score from 0 to 1 how likely a variable or setting called `name` is to hold a secret."""
    words = [word.lower() for word in NAME_WORD_PATTERN.findall(name)]
    if not words or words[-1] in METADATA_WORDS:
        return 0.0
    candidates = [
        *words,
        *map(str.__add__, words, words[1:]),
        words[-1].removesuffix("s"),
    ]
    return max(SENSITIVE_WORDS.get(candidate, 0.0) for candidate in candidates)


def value_plausibility(value: str, quoted: bool) -> float:
    """Score from 0 to 1 how likely `value` is a credential, not a placeholder, name or prose."""
    if len(value) < MIN_SECRET_LENGTH or PLACEHOLDER_PATTERN.fullmatch(value):
        return 0.0
    if not quoted and (IDENTIFIER_PATTERN.fullmatch(value) or value.isdigit()):
        return 0.3
    if value.count(" ") > 1:
        return 0.5
    n_char_classes = sum(
        any(map(check, value)) for check in (str.islower, str.isupper, str.isdigit)
    )
    return 0.6 + 0.1 * (n_char_classes + (not value.isalnum()))


def _find_by_pattern(text: str) -> Iterator[Finding]:
    for kind, pattern in SECRET_PATTERNS.items():
        for match in pattern.finditer(text):
            yield Finding(*match.span(), kind, match.start())
    if "=" in text or ":" in text:
        for match in ASSIGNMENT_PATTERN.finditer(text):
            if len(match[2]) >= MIN_SECRET_LENGTH:
                yield Finding(*match.span(), "assign", match.start(2), match[1])


def _find_by_assignment(text: str, min_score: float) -> Iterator[Finding]:
    """Resolve values by constant folding, then propagate scores back to their source literals."""
    if not any(
        marker in text
        for marker in ("=", ":", "</", "#define", "ENV", "--", '",', "',")
    ):
        return
    assignments = parse_assignments(text)
    values, results = [], []
    for assignment in assignments:
        parts = [values[source] for source in assignment.sources]
        parts += [text[start:end] for start, end in assignment.literals]
        values.append("".join(parts)[:MAX_SCORED_CHARACTERS])
        assignment.quoted |= any(
            assignments[source].quoted for source in assignment.sources
        )
        score = name_sensitivity(assignment.target)
        score = score and score * value_plausibility(values[-1], assignment.quoted)
        results.append((round(score, 6), "literal", assignment.target))
    for idx in reversed(range(len(assignments))):
        score, kind, target = results[idx]
        for source in assignments[idx].sources:
            if score > results[source][0]:
                results[source] = (score, "propagated", target)
        if score >= min_score:
            for start, end in assignments[idx].literals:
                yield Finding(start, end, kind, start, target, score)


def find_secrets(text: str | None, min_score: float = 0.5) -> list[Finding]:
    """Return the findings in `text`, sorted by start offset and then in `FINDING_KINDS` order."""
    findings = list(_find_by_pattern(text or ""))
    seen_spans = {(finding.value_start, finding.end) for finding in findings}
    findings += (
        x
        for x in _find_by_assignment(text or "", min_score)
        if (x.start, x.end) not in seen_spans
    )
    return sorted(
        findings, key=lambda finding: (finding.start, FINDING_KINDS.index(finding.kind))
    )


def scan_secrets(docs: DataFrame, min_score: float = 0.5) -> DataFrame:
    """Scan the full `text` of each row in `docs` and return `(doc_id, findings)`; see `Finding`.

    The kinds `assign`, `access` and `hex` are each leftmost, non-overlapping regex matches. A
    `literal` is assigned directly to a sensitive `target`; a `propagated` one reaches it through
    constants. Both are scored as name sensitivity times value plausibility, and are skipped if a
    pattern already matched the value. Null or empty texts have no findings. Duplicate rows are
    preserved, other columns are not read, and no shuffle is required.
    """

    def scan_chunk(chunk: pa.RecordBatch) -> tuple:
        return ([find_secrets(text, min_score) for text in chunk["text"].to_pylist()],)

    return map_texts(
        docs.select("doc_id", "text"), scan_chunk, f"findings {FINDINGS_SCHEMA}"
    )


def redact_secrets(
    docs: DataFrame, mask: str = "[REDACTED]", min_score: float = 0.5
) -> DataFrame:
    """Return `docs` with each secret in `text` replaced by `mask`.

    Overlapping secrets share one mask, and the names preceding them are preserved. Null texts stay
    null. If `n_chars` is present, it is recomputed for redacted rows. Other values are unchanged.
    """

    def redact(text: str | None) -> str | None:
        parts, cursor = [], 0
        for start, end in sorted(
            (x.value_start, x.end) for x in find_secrets(text, min_score)
        ):
            if start >= cursor:
                parts += [text[cursor:start], mask]
            cursor = max(cursor, end)
        return "".join([*parts, text[cursor:]]) if parts else None

    @arrow_udf("string")
    def redact_udf(texts: pa.Array) -> pa.Array:
        return pa.array([redact(text.as_py()) for text in texts], pa.string())

    redacted = redact_udf("text")
    columns = {"text": coalesce(redacted, "text")}
    if "n_chars" in docs.columns:
        columns["n_chars"] = coalesce(length(redacted), "n_chars")
    return limit_arrow_batch_size(docs).withColumns(columns)
