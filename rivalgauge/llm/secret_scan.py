"""Detect and redact credentials in text.

High-recall regexes generate candidates, and a random forest filters out false positives such as
checksums, identifiers and placeholders. Features include the candidate's length, character
transitions and dictionary coverage, the document path and the surrounding words. Scanning and
redaction run in the task that reads the text, so no shuffle is needed.
"""

import math
import re
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, xxhash64
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from rivalgauge.llm.arrays import chunks
from rivalgauge.llm.forest import RandomForest, fit_forest
from rivalgauge.llm.texts import text_slices

MASK = "[REDACTED]"
MAX_FINDINGS = 20_000
CONTEXT_CHARS = 48

# Keywords that indicate a credential, a harmless random-looking value, or a placeholder.
_PASSWORD_WORDS = frozenset("pass passphrase passwd password pwd secret".split())
_SECRET_WORDS = _PASSWORD_WORDS | frozenset(
    """apikey auth authorization bearer credential credentials key private sig signature
    token""".split()
)
_NON_SECRET_WORDS = frozenset(
    """base build cache checksum commit digest etag fingerprint guid hash id image integrity md
    order pub public ref request rev revision serial sha sum trace tracking uuid version""".split()
)
_PLACEHOLDER = re.compile(
    r"changeme|dummy|example|placeholder|redacted|replace|sample|your|xxxx|\*\*\*|\.\.\."
    r"|^[<{%]\W?[a-z _.-]+\W*$|^\$\W?[a-z_]+\W?$|^[a-z_.]+[(\[]",
    re.IGNORECASE,
)
# Prefixes of well-known service API keys, JWTs and PEM files.
KEY_PREFIXES = tuple(
    "AKIA ASIA AIza eyJ ghp_ gho_ ghs_ github_pat_ glpat- hf_ npm_ sk- sk_live_ xoxb- xoxp-".split()
)
_PEM_PREFIX = "-----BEGIN"
# Path patterns where credentials are usually real (production) or usually fake (samples).
_PRODUCTION_PATH = re.compile(
    r"\.env|config|credential|deploy|prod|secret|settings", re.IGNORECASE
)
_SAMPLE_PATH = re.compile(
    r"docs?/|example|fixture|lock|readme|sample|test", re.IGNORECASE
)

_LONG_TOKEN = re.compile(
    r"""(?<![\w+/-])[\w+/-]{16,}+(?:\.[\w-]{12,}+)*+(?:={1,2}+(?!["']?\w))?""", re.ASCII
)
_LOOKS_RANDOM = re.compile(r"[A-Za-z]\d|\d[A-Za-z]|[a-z][A-Z]")
_ASSIGNMENT = re.compile(r"[=:]>?[ \t]*+(?![=:\s]|//|Bearer |Basic )")
# A secret keyword preceding a value in code, a CLI flag, an XML element or prose.
_SECRET_KEYWORD_PREFIX = re.compile(
    r"(?:pass(?:word|wd|phrase)|secret|token|api[_-]?key)(?:"
    r"""["'\]]{0,2}(?:: \w{1,12})? ?(?::?=|[,(]) ?(?=["'])"""
    r"|>(?P<element>[^<>\n]{6,}+)</"
    r"|(?P<spoken>(?: is)? ))",
    re.IGNORECASE | re.ASCII,
)
# A complete quoted value, or an unquoted value up to whitespace or the next assignment.
_VALUE = re.compile(
    r""""((?:[^"\\\n]|\\.)*+)"|'((?:[^'\\\n]|\\.)*+)'"""
    r"""|(?!["'])((?:[^\s"',;&.]++|["'](?=\w)|[,;&.]++(?=[^\s"'])(?![A-Za-z_-]++=[^\s=]))++)"""
)
_MIN_VALUE_LENGTH = 6
# The username prefix before a password in a URL or a `-u`/`--user` option.
_LOGIN_AT_END = re.compile(
    r"""(?:://[^\s/:@]*+|\s(?:-u ?|--user[ =])["']?[\w.@-]++):$"""
)
_URL_PASSWORD = re.compile(r"://[^\s/:@]*+:([^\s/]+)@")
_OPTION_PASSWORD = re.compile(
    r"""-(?<=\s-)(?:u ?|-user[ =])["']?[\w.@-]++:([^\s"']{6,}+)"""
)
_PRIVATE_KEY = re.compile(
    r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY[A-Z ]{0,10}-----"
    r"(?:(?:[^-]++|-(?!----))*+-----END [A-Z ]{0,40}-----|(?:\s++[\w+/=]{16,}+)++)"
)
_WORD = re.compile("[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
# Word boundaries inside compound names such as "pgpassword" and "secretkey".
_COMPOUND_WORD_BOUNDARY = re.compile(
    r"\B(?=(?:password|passwd|secret|token)\b)|(?<=access|secret)(?=key\b)"
)
# "Password" in Spanish, German and French.
_PASSWORD_TRANSLATED = re.compile(
    "contrase[nñ]a|kennwort|passwort|mot.?de.?passe", re.IGNORECASE
)
_NAME_AT_END = re.compile(r"(?i:mot de )?[\w.-]+(?=[\"' \t]*$)")

_SCAN_SCHEMA = """
    redacted string, n_candidates int,
    secrets array<struct<start: int, length: int, probability: double>>"""


def _split_words(text: str) -> list[str]:
    text = _PASSWORD_TRANSLATED.sub(" password ", text)
    return _COMPOUND_WORD_BOUNDARY.sub(
        " ", " ".join(_WORD.findall(text)).lower()
    ).split()


def _has_secret_name(text: str, operator_pos: int) -> bool:
    name = _NAME_AT_END.search(text, max(0, operator_pos - CONTEXT_CHARS), operator_pos)
    return bool(name) and not _SECRET_WORDS.isdisjoint(_split_words(name[0]))


def _find_named_value_spans(text: str) -> Iterator[tuple[int, int]]:
    """Yield the full span of each value after a secret keyword, without rescanning matched text."""
    operators = (
        op for op in _ASSIGNMENT.finditer(text) if _has_secret_name(text, op.start())
    )
    starts = [(op.end(), False) for op in operators]
    last_end = 0
    for keyword in _SECRET_KEYWORD_PREFIX.finditer(text):
        if keyword["element"]:
            yield keyword.span("element")
        else:
            starts.append((keyword.end(), bool(keyword["spoken"])))
    for start, is_prose in sorted(starts):
        if start >= last_end and (match := _VALUE.match(text, start)):
            value = match[match.lastindex]
            last_end = match.end()
            if len(value) >= _MIN_VALUE_LENGTH and (
                not is_prose or _LOOKS_RANDOM.search(value)
            ):
                yield match.span(match.lastindex)


def _iter_raw_spans(text: str) -> Iterator[tuple[int, int]]:
    for match in _LONG_TOKEN.finditer(text):
        if _LOOKS_RANDOM.search(match[0]) or match[0].startswith(KEY_PREFIXES):
            yield match.span()
    yield from _find_named_value_spans(text)
    for pattern in (_URL_PASSWORD, _OPTION_PASSWORD):
        yield from (match.span(1) for match in pattern.finditer(text))
    yield from (match.span() for match in _PRIVATE_KEY.finditer(text))


def find_candidate_spans(text: str) -> list[tuple[int, int]]:
    """Return the spans that may contain a credential, merging any that overlap."""
    spans: list[tuple[int, int]] = []
    for start, end in sorted(_iter_raw_spans(text)):
        if spans and start < spans[-1][1]:
            spans[-1] = spans[-1][0], max(end, spans[-1][1])
        else:
            spans.append((start, end))
    return spans


def _dictionary_coverage(value: str, dictionary: frozenset[str]) -> float:
    """Return the fraction covered by dictionary words of 4 to 12 letters, longest match first."""
    covered = 0
    for letters in re.findall("[a-z]{4,}", value.lower()):
        pos = 0
        while pos <= len(letters) - 4:
            ends = range(min(len(letters), pos + 12), pos + 3, -1)
            length = (
                next((end for end in ends if letters[pos:end] in dictionary), pos) - pos
            )
            covered, pos = covered + length, pos + max(length, 1)
    return covered / len(value)


def _keyword_distance(words: Iterable[str], keywords: frozenset[str]) -> int:
    return next(
        (index for index, word in enumerate(words) if word in keywords), CONTEXT_CHARS
    )


def _extract_features(
    value: str, before: str, after: str, path: str, dictionary: frozenset[str]
) -> list:
    length = len(value)
    n_pairs = max(len(value) - 1, 1)
    char_classes = [
        char.isdigit() + 2 * char.islower() + 3 * char.isupper() for char in value
    ]
    before = before[-CONTEXT_CHARS:]
    after = after[:CONTEXT_CHARS]
    prev_words = _split_words(before)[::-1]
    next_words = _split_words(after)
    secret_dist = _keyword_distance(prev_words, _SECRET_WORDS)
    non_secret_dist = _keyword_distance(prev_words, _NON_SECRET_WORDS)
    return [
        length,
        -sum(
            count / length * math.log2(count / length)
            for count in Counter(value).values()
        ),
        *(char_classes.count(char_class) / length for char_class in range(4)),
        sum(char in "0123456789abcdefABCDEF-" for char in value) / length,
        sum(left != right for left, right in pairwise(char_classes)) / n_pairs,
        sum(0 <= ord(right) - ord(left) <= 1 for left, right in pairwise(value))
        / n_pairs,
        _dictionary_coverage(value, dictionary),
        bool(_PLACEHOLDER.search(value)),
        value.startswith((*KEY_PREFIXES, _PEM_PREFIX)),
        bool(_PRODUCTION_PATH.search(path)),
        bool(_SAMPLE_PATH.search(path)),
        secret_dist,
        non_secret_dist,
        secret_dist < min(non_secret_dist, 4),
        prev_words[:2] in (["key", "public"], ["key", "pub"]),
        _keyword_distance(next_words, _SECRET_WORDS) < 3,
        _keyword_distance(next_words, _NON_SECRET_WORDS) < 3,
        before.rstrip("\"' \t>").endswith(("=", ":")),
        bool(_LOGIN_AT_END.search(before)),
        _keyword_distance(prev_words, _PASSWORD_WORDS) < 2,
        not _SECRET_WORDS.isdisjoint(_split_words(value)),
        # Sentences have short words and start with a capital, unlike most passphrases.
        value.count(" ") / length,
        sum(len(word) < 4 and word.isalpha() for word in value.split()),
        " " in value and value[0].isupper(),
    ]


def _redact_text(text: str, secrets: list[dict]) -> str:
    starts = [0, *(secret["start"] + secret["length"] for secret in secrets)]
    ends = [*(secret["start"] for secret in secrets), len(text)]
    return MASK.join(text[start:end] for start, end in zip(starts, ends))


@dataclass(frozen=True)
class SecretScanner:
    """A random forest secret classifier and the dictionary used to compute its features."""

    forest: RandomForest
    dictionary: frozenset[str]

    def probabilities(
        self, findings: list[tuple[str, str, str, str]]
    ) -> Iterator[float]:
        """Yield the probability that each `(value, before, after, path)` finding is a secret."""
        for batch in chunks(len(findings), 4096):
            features = [
                _extract_features(*finding, self.dictionary)
                for finding in findings[batch]
            ]
            yield from self.forest.probability(np.array(features, float)).tolist()

    def scan(self, text: Column, path: Column) -> Column:
        """Return a struct of `n_candidates`, `secrets` and `redacted` (null if no secrets)."""
        schema = StructType.fromDDL(_SCAN_SCHEMA)
        arrow_type = to_arrow_type(schema)

        @arrow_udf(schema)
        def scan_udf(texts: pa.Array, paths: pa.Array) -> pa.Array:
            results = []
            for batch in text_slices(texts):
                inputs = (
                    column[batch].fill_null("").to_pylist() for column in (texts, paths)
                )
                results.append(pa.array(list(self._scan(*inputs)), arrow_type))
            return pa.concat_arrays(results)

        return scan_udf(text, path)

    def _scan(self, texts: list[str], paths: list[str]) -> Iterator[dict]:
        candidates = [find_candidate_spans(text) for text in texts]
        window = CONTEXT_CHARS
        findings = [
            (
                text[start:end],
                text[max(0, start - window) : start],
                text[end : end + window],
                path,
            )
            for text, path, spans in zip(texts, paths, candidates)
            for start, end in spans
        ]
        probabilities = self.probabilities(findings)
        for text, spans in zip(texts, candidates):
            secrets = [
                {"start": start, "length": end - start, "probability": probability}
                for (start, end), probability in zip(spans, probabilities)
                if probability >= 0.5
            ]
            redacted = _redact_text(text, secrets) if secrets else None
            yield {"redacted": redacted, "n_candidates": len(spans), "secrets": secrets}


def build_dictionary(tokens: Iterable[bytes]) -> frozenset[str]:
    """Extract words of at least four letters from a byte-level tokenizer's vocabulary."""
    words = (token[1:] for token in tokens if token.startswith(b" ") and len(token) > 4)
    return frozenset(word.decode().lower() for word in words if word.isalpha())


def fit_scanner(
    findings: DataFrame, dictionary: frozenset[str], max_findings: int = MAX_FINDINGS
) -> SecretScanner:
    """Fit a scanner on up to `max_findings` labelled findings, sampled by hash.

    `findings` must have `value`, `before`, `after`, `path` and `is_secret` columns. Rows without a
    value or label are dropped, other nulls become empty strings, and rows are deduplicated.
    Raises `ValueError` if no findings remain.
    """
    columns = ["value", "before", "after", "path", "is_secret"]
    valid = findings.select(columns).where(
        (col("value") != "") & col("is_secret").isNotNull()
    )
    sample = valid.fillna("").distinct().orderBy(xxhash64(*columns)).head(max_findings)
    if not sample:
        raise ValueError("there are no labelled findings to learn from")
    features = np.array(
        [_extract_features(*finding[:-1], dictionary) for finding in sample], float
    )
    return SecretScanner(
        fit_forest(features, np.array([row.is_secret for row in sample])), dictionary
    )


def _build_scan_column(
    scanner: SecretScanner, text_column: str, path_column: str | None
) -> Column:
    path = col(path_column).cast("string") if path_column else lit("")
    return scanner.scan(col(text_column), path)


def scan_secrets(
    docs: DataFrame,
    scanner: SecretScanner,
    text_column: str = "text",
    path_column: str | None = None,
) -> DataFrame:
    """Scan each text in full and add `n_candidates`, `secrets` and `redacted` columns.

    Each secret has a zero-based `start` and a `length`, both in code points of the original text,
    and a predicted `probability`; 0.5 or higher counts as a secret. Null text stays null, null and
    empty texts have no candidates, and a null path is treated as empty. Returns one row per input
    row, including duplicates, and overwrites existing columns with the same names.
    """
    scan = _build_scan_column(scanner, text_column, path_column)
    scan_columns = {name: scan[name] for name in ("n_candidates", "secrets")}
    return docs.withColumns(
        scan_columns | {"redacted": coalesce(scan["redacted"], text_column)}
    )


def redact_secrets(
    docs: DataFrame,
    scanner: SecretScanner,
    text_column: str = "text",
    path_column: str | None = None,
) -> DataFrame:
    """Redact `text_column` as in `scan_secrets`, keeping the same rows and columns."""
    scan = _build_scan_column(scanner, text_column, path_column)
    return docs.withColumn(text_column, coalesce(scan["redacted"], text_column))
