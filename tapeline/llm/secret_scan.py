"""Detect and redact credentials in text.

Three regexes detect secrets by format alone. In addition, long base64 or hex runs and JWT-like
tokens are decoded, and reported only if they parse as a private key or signed token. Runs that
decode to text, such as a key file embedded in a cluster config, are scanned recursively. Keys
between BEGIN and END markers are detected even if quoted, commented out or collapsed to one line.
"""

import re
from collections.abc import Callable, Iterator
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, length

from tapeline.llm.batches import select_id_and_text, sanitize_text, make_text_udf
from tapeline.llm.key_structures import (
    decode_base64,
    is_signed_token,
    detect_private_key_kind,
)

_SECRET_NAME = "(?i:password|passwd|secret|token|api_?key)"
# Maps each secret kind to its regex and the minimum length of its value (capture group 1).
_PATTERNS = {
    "assign": (
        re.compile(_SECRET_NAME + r"""["']? *[:=] *["']?([\w+/.=-]+)""", re.ASCII),
        8,
    ),
    "access": (re.compile("(AKIA[A-Z0-9]+)"), 16),
    "hex": (re.compile("([0-9a-f]{32,})"), 32),
}
PATTERN_KINDS = tuple(_PATTERNS)

# A standard or URL-safe base64 character. Five dashes are a PEM armour delimiter instead.
_BASE64 = "[A-Za-z0-9+/_-]"
_ARMOUR = "-----"
# A line break, either literal or escaped as in source code, plus the next line's indentation.
_BREAK = r"(?:\r?\n|(?:\\r)?\\n)[ \t]*"
_LINE_BREAK = re.compile(_BREAK)
_BASE64_LINES = re.compile(
    rf"(?:\\n)?(?P<all>(?P<long>{_BASE64}{{40,}}+(?:{_BREAK}{_BASE64}{{40,}}+)*+)"
    rf"(?:{_BREAK}{_BASE64}+)?={{0,2}})"
)
_ARMOURED = re.compile(
    rf"({_ARMOUR}BEGIN [A-Z0-9 ]++{_ARMOUR})((?:(?!{_ARMOUR}).)*+)(?={_ARMOUR}END )",
    re.DOTALL,
)
# Separators allowed between a key's lines: escapes, HTML tags, a lone + or //, and non-base64 text.
_FORMATTING_NOISE = re.compile(
    rf"(?:\\[rn]|</?(?:br|p|div) ?/?>|(?<!{_BASE64})[+/]{{1,3}}(?![\w+/=-])|[^\w+/=-])++",
    re.ASCII,
)
# An encrypted PEM key declares its cipher and an IV, whose length is the cipher's block size.
_CIPHER_HEADER = re.compile(
    r"DEK-Info\s+[\w-]{1,20}-CBC\s+((?:[0-9A-Fa-f]{16}){1,2})\s+"
)
_HEX_BYTES = re.compile(rf"[0-9A-Fa-f]{{40,}}+(?:{_BREAK}[0-9A-Fa-f]{{2,}}+\b)*+")
_JWT_CANDIDATE = re.compile(
    r"(?<![\w-])(?=(e[wy][\w-]{14,}+\.[\w-]++\.[\w-]{43,}))", re.ASCII
)
# Two levels cover an encoded key file inside a config file that is itself encoded.
_MAX_DECODE_DEPTH = 2
# Prefilter that matches every text with a finding and runs much faster, as a finite automaton.
_CANDIDATE_PATTERN = f"{_SECRET_NAME}[\"']? *[:=]|AKIA|{_BASE64}{{32}}"

_FINDING_TYPE = pa.struct(
    {
        "kind": pa.string(),
        "start": pa.int64(),
        "end": pa.int64(),
        "value_start": pa.int64(),
    }
)


class Finding(NamedTuple):
    """A secret's kind and span. Offsets are in code points, and ``end`` is exclusive.

    For assignments, ``start`` points to the name and ``value_start`` to the value. For all other
    findings, the two are equal.
    """

    kind: str
    start: int
    end: int
    value_start: int


def scan_secrets(docs: DataFrame) -> DataFrame:
    """Return ``doc_id`` and a ``findings`` array for every row, including duplicate or null ids.

    The kinds are ``assign`` (a value assigned to a name such as password), ``access``, ``hex``, and
    the validated ``rsa_key``, ``dsa_key``, ``ec_key``, ``pkcs8_key``, ``openssh_key``,
    ``openpgp_key``, ``encrypted_key`` and ``signed_token``. Encoded text containing validated
    secrets is reported as one finding, with the kind of the first. Findings of different kinds may
    overlap. They are sorted by start offset; on ties, regex kinds come first, in the order above.
    Null text has no findings.
    """
    scan_udf = _make_prefiltered_udf(find_secrets, [], pa.list_(_FINDING_TYPE))
    return select_id_and_text(docs).select("doc_id", scan_udf("text").alias("findings"))


def redact_secrets(
    docs: DataFrame, placeholder: str = "[REDACTED]", length_column: str | None = None
) -> DataFrame:
    """Replace each secret value in ``text`` with ``placeholder``, merging overlapping spans.

    If given, ``length_column`` is set to the new length in redacted rows. Other data is unchanged.
    """

    def redact(text: str) -> str | None:
        parts, position = [], 0
        for start, end in sorted((f.value_start, f.end) for f in find_secrets(text)):
            if start >= position:
                parts += [text[position:start], placeholder]
            position = max(position, end)
        return "".join([*parts, text[position:]]) if parts else None

    redacted = _make_prefiltered_udf(redact, None, pa.string())(sanitize_text())
    updated_columns = {"text": coalesce(redacted, "text")}
    if length_column:
        updated_columns[length_column] = coalesce(length(redacted), length_column)
    return docs.withColumns(updated_columns)


def find_secrets(text: str) -> list[Finding]:
    findings = [
        Finding(kind, *match.span(), match.start(1))
        for kind, (pattern, min_length) in _PATTERNS.items()
        for match in pattern.finditer(text)
        if len(match[1]) >= min_length
    ]
    findings += [
        Finding(kind, start, end, start)
        for kind, start, end in _find_validated_secrets(text)
    ]
    return sorted(findings, key=lambda finding: finding.start)


def _find_validated_secrets(
    text: str, depth: int = 0
) -> Iterator[tuple[str, int, int]]:
    masked = _mask_armour(text)
    block_sizes = {
        header.end(): len(header[1]) // 2 for header in _CIPHER_HEADER.finditer(masked)
    }
    for match in _BASE64_LINES.finditer(masked):
        block_size = block_sizes.get(match.start())
        # A short last line may be the end of the key or the next word, so try with and without it.
        for group in ("all", "long"):
            decoded = decode_base64(_LINE_BREAK.sub("", match[group]))
            is_block_aligned = block_size and decoded and len(decoded) % block_size == 0
            if kind := (
                "encrypted_key"
                if is_block_aligned
                else _detect_secret_kind(decoded, depth)
            ):
                yield kind, *match.span(group)
                break
    for match in _HEX_BYTES.finditer(text):
        for candidate in (match[0], _LINE_BREAK.split(match[0], maxsplit=1)[0]):
            digits = _LINE_BREAK.sub("", candidate)
            if len(digits) % 2 == 0 and (
                kind := _detect_secret_kind(bytes.fromhex(digits), depth)
            ):
                yield kind, match.start(), match.start() + len(candidate)
                break
    for match in _JWT_CANDIDATE.finditer(text):
        if is_signed_token(match[1]):
            yield "signed_token", *match.span(1)


def _mask_armour(text: str) -> str:
    """Mask armour delimiters and normalise line breaks between them, preserving all offsets."""

    def to_padded_newline(noise_match: re.Match) -> str:
        return "\n".ljust(len(noise_match[0]))

    text = _ARMOURED.sub(
        lambda match: match[1] + _FORMATTING_NOISE.sub(to_padded_newline, match[2]),
        text,
    )
    return text.replace(_ARMOUR, "#" * len(_ARMOUR))


def _detect_secret_kind(decoded: bytes, depth: int) -> str | None:
    """Return the kind of private key the bytes encode, or of the first nested secret, if any."""
    if kind := detect_private_key_kind(decoded):
        return kind
    if depth == _MAX_DECODE_DEPTH:
        return None
    try:
        nested_secrets = _find_validated_secrets(decoded.decode(), depth + 1)
    except UnicodeDecodeError:
        return None
    return min(nested_secrets, key=lambda secret: secret[1], default=[None])[0]


def _make_prefiltered_udf(
    func: Callable[[str], object], default: object, result_type: pa.DataType
) -> Callable:
    """Build a UDF that applies ``func`` to texts matching the prefilter; others get ``default``."""

    def process_batch(texts: pa.Array) -> pa.Array:
        results = [default] * len(texts)
        for row in pc.indices_nonzero(
            pc.match_substring_regex(texts, _CANDIDATE_PATTERN)
        ).to_pylist():
            results[row] = func(texts[row].as_py())
        return pa.array(results, result_type)

    return make_text_udf(process_batch, result_type)
