"""Detect credentials using fixed regex patterns and formats inferred from labelled examples.

Each token is mapped to a sequence of character classes, its *shape*. A probabilistic automaton is inferred for
each kind of credential, plus a background model for the corpus's ordinary long tokens. A long token is reported
if it is far more likely under a credential format than under the background model, even with no keyword nearby.
"""

from __future__ import annotations

import math
import re
import string
from bisect import bisect_left
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plumbline.llm.automata import Automaton
from plumbline.llm.sampling import balanced_sample
from plumbline.runtime import materialize

# Fixed patterns by kind: (regex whose last group captures the secret, minimum secret length).
PATTERNS = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        6,
    ),
    "access": (r"(AKIA[A-Z0-9]{16,})", 20),
    "hex": (r"([0-9a-f]{24,})", 24),
}
INFERRED, ORDINARY = "inferred", "ordinary"
KINDS = (*PATTERNS, INFERRED)
# A candidate is a long run of these characters, with any Base64 padding. Access keys and hex lie within such runs.
TOKEN_CHARACTER = "[A-Za-z0-9+/_-]"
MIN_TOKEN_LENGTH = 16
CANDIDATE_PATTERN = re.compile(f"{TOKEN_CHARACTER}{{{MIN_TOKEN_LENGTH},}}={{0,2}}")
TOKEN_MASK = b"".join(
    b"x" if re.match(TOKEN_CHARACTER, chr(byte)) else b" " for byte in range(256)
)
MASKED_RUN_PATTERN = re.compile(b"x" * MIN_TOKEN_LENGTH + b"x*")
# The symbol for each character class. Any other character maps to itself.
CHARACTER_CLASSES = {
    "9": string.digits,
    "f": "abcdefABCDEF",
    "z": string.ascii_lowercase[6:],
    "Z": string.ascii_uppercase[6:],
}
SHAPE_TRANSLATION_TABLE = {
    ord(char): symbol for symbol, chars in CHARACTER_CLASSES.items() for char in chars
}
ALPHABET_SIZE = len(CHARACTER_CLASSES) + len("+/_-=.")
MIN_LIKELIHOOD_RATIO = 20.0
# A token's per-symbol negative log-likelihood may be up to this multiple of the highest among a format's examples.
LIKELIHOOD_FLOOR_MARGIN = 1.25
MAX_EXAMPLES, MAX_EXAMPLE_LENGTH = 8_000, 256
PLACEHOLDER = "<SECRET>"
SPAN_TYPE = pa.struct({"kind": pa.string(), "start": pa.int64(), "end": pa.int64()})


class Span(NamedTuple):
    """The location of a secret in a text, as code point offsets with an exclusive end."""

    kind: str
    start: int
    end: int


@dataclass(frozen=True)
class TokenFormat:
    """The automaton for one kind of credential, with the minimum length and per-symbol log-likelihood to match."""

    automaton: Automaton
    min_length: int
    floor: float

    @classmethod
    def infer(cls, shapes: list[str]) -> TokenFormat:
        """Infer a format from example shapes."""
        automaton = Automaton.infer(shapes, ALPHABET_SIZE)
        min_score = min(
            automaton.log_likelihood(shape) / len(shape) for shape in shapes
        )
        return cls(
            automaton, min(map(len, shapes)), LIKELIHOOD_FLOOR_MARGIN * min_score
        )

    def log_likelihood(self, shape: str) -> float:
        """Return the log-likelihood of ``shape``, or ``-inf`` if it does not match the format."""
        score = (
            self.automaton.log_likelihood(shape)
            if len(shape) >= self.min_length
            else -math.inf
        )
        return score if score >= self.floor * len(shape) else -math.inf


def find_pattern_spans(text: str, *, whole_matches: bool = False) -> list[Span]:
    """Return each fixed pattern's leftmost non-overlapping matches with a long enough secret, sorted by start and kind.

    A span covers only the secret. With ``whole_matches``, an assignment's span starts at its keyword.
    """
    runs = _find_long_token_runs(text)
    assignment_regions = [(0, len(text))] if ":" in text or "=" in text else []
    spans = [
        Span(kind, *match.span(0 if whole_matches else match.lastindex))
        for kind, (pattern, min_length) in PATTERNS.items()
        for region in (assignment_regions if kind == "assign" else runs)
        for match in re.compile(pattern).finditer(text, *region)
        if len(match[match.lastindex]) >= min_length
    ]
    return sorted(spans, key=lambda span: span.start)


@dataclass(frozen=True)
class SecretScanner:
    """A secret detector with credential formats, a background model and a likelihood ratio threshold."""

    formats: list[TokenFormat]
    ordinary: Automaton
    min_odds: float = MIN_LIKELIHOOD_RATIO

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        credentials: DataFrame | None = None,
        *,
        max_examples: int = MAX_EXAMPLES,
        min_odds: float = MIN_LIKELIHOOD_RATIO,
    ) -> SecretScanner:
        """Fit on the tokens that the fixed patterns label in all of ``docs``, and on ``credentials`` (kind, token).

        The automata are inferred from at most ``max_examples`` distinct tokens of up to 256 characters,
        balanced across kinds. Only their shapes are stored or collected, never the secrets. Without any
        credential examples, the scanner matches only the fixed patterns.
        """

        @F.arrow_udf("array<struct<kind: string, token: string>>")
        def label_tokens(texts: pa.Array) -> pa.Array:
            labelled = [
                list(_extract_labelled_tokens(text or "")) for text in texts.to_pylist()
            ]
            return pa.array(
                labelled,
                pa.list_(pa.struct({"kind": pa.string(), "token": pa.string()})),
            )

        tokens = docs.select(F.inline_outer(label_tokens(docs["text"])))
        if credentials is not None:
            tokens = tokens.unionByName(credentials.select("kind", "token"))
        shape = F.translate(
            "token",
            "".join(map(chr, SHAPE_TRANSLATION_TABLE)),
            "".join(SHAPE_TRANSLATION_TABLE.values()),
        )
        valid_tokens = tokens.filter(F.length("token").between(1, MAX_EXAMPLE_LENGTH))
        examples = materialize(
            valid_tokens.select(
                "kind", shape.alias("shape"), F.xxhash64("token").alias("id")
            ).distinct()
        )
        shapes = defaultdict(list)
        for row in balanced_sample(
            examples, "kind", F.col("id"), max_examples
        ).collect():
            shapes[row.kind].append(row.shape)
        formats = [
            TokenFormat.infer(kind_shapes)
            for kind, kind_shapes in shapes.items()
            if kind != ORDINARY
        ]
        # Exclude likely unlabelled secrets so they don't contaminate the background model. Always keep words and numbers.
        background = [
            s
            for s in shapes[ORDINARY]
            if s.isdigit()
            or "9" not in s
            or _max_log_likelihood(formats, s) == -math.inf
        ]
        return cls(formats, Automaton.infer(background, ALPHABET_SIZE), min_odds)

    def log_odds(self, token: str) -> float:
        """Return the token's log-likelihood ratio between the best credential format and the background model."""
        shape = token.translate(SHAPE_TRANSLATION_TABLE)
        return _max_log_likelihood(self.formats, shape) - self.ordinary.log_likelihood(
            shape
        )

    def find(self, text: str, *, whole_matches: bool = False) -> list[Span]:
        """Return the spans matched by the fixed patterns and the inferred formats, sorted by start and kind."""
        fixed, threshold = find_pattern_spans(text), math.log(self.min_odds)
        inferred = [
            Span(INFERRED, *m.span())
            for m in _find_candidate_tokens(text, fixed)
            if self.log_odds(m[0]) >= threshold
        ]
        if whole_matches and fixed:
            fixed = find_pattern_spans(text, whole_matches=True)
        return sorted(fixed + inferred, key=lambda span: span.start)

    def spans(self, text: Column, *, whole_matches: bool = False) -> Column:
        """Apply :meth:`find` to a column. Null text yields an empty array."""

        @F.arrow_udf("array<struct<kind: string, start: long, end: long>>")
        def find_all(texts: pa.Array) -> pa.Array:
            spans = [
                self.find(text or "", whole_matches=whole_matches)
                for text in texts.to_pylist()
            ]
            return pa.array(spans, pa.list_(SPAN_TYPE))

        return find_all(text)

    def redacted(self, text: Column, placeholder: str = PLACEHOLDER) -> Column:
        """Replace each run of overlapping secret spans with one placeholder, preserving nulls."""

        @F.arrow_udf("string")
        def redact_all(texts: pa.Array) -> pa.Array:
            redacted_texts = [
                text and _redact(text, self.find(text), placeholder)
                for text in texts.to_pylist()
            ]
            return pa.array(redacted_texts, pa.string())

        return redact_all(text)


def scan_secrets(
    docs: DataFrame, scanner: SecretScanner, *, whole_matches: bool = False
) -> DataFrame:
    """Return ``doc_id`` and the secret ``spans`` in the full text of each row. Null or empty text has no spans.

    Null and duplicate ids pass through, and other columns are ignored. With ``whole_matches``, the span of an
    assignment starts at its keyword.
    """
    return docs.select(
        "doc_id",
        scanner.spans(docs["text"], whole_matches=whole_matches).alias("spans"),
    )


def redact_secrets(docs: DataFrame, scanner: SecretScanner) -> DataFrame:
    """Redact secrets in ``text``, keeping all rows and columns. Update ``n_chars``, if present, for changed rows."""
    redacted = scanner.redacted(docs["text"])
    updates = {"text": redacted}
    if "n_chars" in docs.columns:
        updates["n_chars"] = F.when(
            redacted != docs["text"], F.length(redacted)
        ).otherwise(docs["n_chars"])
    return docs.withColumns(updates)


def _max_log_likelihood(formats: list[TokenFormat], shape: str) -> float:
    return max((fmt.log_likelihood(shape) for fmt in formats), default=-math.inf)


def _find_long_token_runs(text: str) -> list[tuple[int, int]]:
    """Return the offsets of long token runs. Masking to one byte per code point allows a fast literal search."""
    return [
        run.span()
        for run in MASKED_RUN_PATTERN.finditer(
            text.encode("ascii", "replace").translate(TOKEN_MASK)
        )
    ]


def _find_candidate_tokens(text: str, excluded: list[Span]) -> Iterator[re.Match[str]]:
    """Return the long tokens that overlap none of the ``excluded`` spans, which must be sorted by start."""
    starts = [span.start for span in excluded]
    max_ends = [0, *accumulate((span.end for span in excluded), max)]
    tokens = (
        CANDIDATE_PATTERN.match(text, start) for start, _ in _find_long_token_runs(text)
    )
    return (
        match
        for match in tokens
        if max_ends[bisect_left(starts, match.end())] <= match.start()
    )


def _extract_labelled_tokens(text: str) -> Iterator[tuple[str, str]]:
    spans = find_pattern_spans(text)
    yield from ((span.kind, text[span.start : span.end]) for span in spans)
    yield from ((ORDINARY, match[0]) for match in _find_candidate_tokens(text, spans))


def _redact(text: str, spans: list[Span], placeholder: str) -> str:
    parts, cursor = [], 0
    for span in spans:
        if span.start >= cursor:
            parts += [text[cursor : span.start], placeholder]
        cursor = max(cursor, span.end)
    return "".join(parts) + text[cursor:]
