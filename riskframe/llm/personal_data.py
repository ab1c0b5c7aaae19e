"""Detection and redaction of personal data (PII) by anchor expansion.

One Aho-Corasick pass over a text finds anchors: at-signs, URL schemes, keywords, and the two- or
three-character prefixes of each kind of number. From every anchor, a small parser expands outwards
to the candidate's boundaries and validates it. Text between anchors is never rescanned, and a
parser never re-reads what it has consumed, so the running time is linear in the text length.
"""

import ipaddress
import re
import string
from collections import defaultdict
from collections.abc import Callable, Collection, Iterable
from dataclasses import dataclass
from functools import cache
from itertools import product

import ahocorasick
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskframe.llm.workers import (
    select_id_and_text,
    map_texts,
    ship_package,
    slices,
    text_or_empty,
)

# Maps (text, anchor start, anchor end, first unconsumed offset) to a candidate's span, or None.
Parser = Callable[[str, int, int, int], tuple[int, int] | None]

_DIGITS = string.digits
_HEX = f"{_DIGITS}abcdef"
_MAILBOX = string.ascii_lowercase + _DIGITS + "._%+-"
_DOMAIN = r"[a-z0-9-]++(?:\.[a-z0-9-]++)++"
_MASKED_DOMAIN = r" ?[a-z0-9-]++(?:(?:\.| ?[\[(]dot[\])] ?)[a-z0-9-]++)++"
_NUMBER_LABEL = r"(?: (?:number|no\.?|nr\.?|id))?(?: is)?[ :#=]{1,4}"
_ASSIGNMENT = r"""["']? {0,3}[:=] {0,3}["']?"""
_IBAN = re.compile(rf"{_NUMBER_LABEL}([a-z]{{2}}[0-9]{{2}}(?: ?[a-z0-9]){{11,30}})")
_HOUSE = re.compile(r"(?<![\w.,-])[0-9]{1,5}[a-z]?(?: [a-z0-9]{2,20}){1,2}\Z")
_MAX_HOUSE_CHARS = 48


def _find_run_start(text: str, position: int, floor: int, allowed_chars: str) -> int:
    while position > floor and text[position - 1] in allowed_chars:
        position -= 1
    return position


def _make_email_parser(domain_regex: str) -> Parser:
    """Build a parser that matches a local part before the anchor and a domain after it."""
    pattern = re.compile(domain_regex)

    def parse(text, start, end, floor):
        local_part_start = _find_run_start(text, start, floor, _MAILBOX)
        match = pattern.match(text, end) if local_part_start < start else None
        return match and (local_part_start, match.end())

    return parse


def _make_pattern_parser(regex: str, leading_chars: str = "") -> Parser:
    """Build a parser that matches ``regex`` from the anchor or any ``leading_chars`` before it."""
    pattern = re.compile(regex)

    def parse(text, start, _, floor):
        match = pattern.match(text, _find_run_start(text, start, floor, leading_chars))
        return match and match.span()

    return parse


def _make_keyword_parser(separator_regex: str, value_regex: str) -> Parser:
    """Build a parser for the value after a keyword, ignoring keywords that end a longer word."""
    pattern = re.compile(f"{separator_regex}({value_regex})")

    def parse(text, start, end, _):
        match = None if text[start - 1 : start].isalnum() else pattern.match(text, end)
        return match and match.span(1)

    return parse


def _parse_iban(
    text: str, _start: int, end: int, _floor: int
) -> tuple[int, int] | None:
    """Match the longest run of whole groups after the keyword that passes the mod-97 check."""
    if not (match := _IBAN.match(text, end)):
        return None
    groups = match[1].split(" ")
    while len(iban := "".join(groups)) >= 15:
        if int("".join(str(int(char, 36)) for char in iban[4:] + iban[:4])) % 97 == 1:
            return match.start(1), match.start(1) + len(" ".join(groups))
        groups.pop()
    return None


def _parse_street_address(
    text: str, start: int, end: int, floor: int
) -> tuple[int, int] | None:
    """Match a house number and a one- or two-word name followed by a street suffix."""
    if text[end : end + 1].isalnum():
        return None
    match = _HOUSE.search(text, max(floor, start - _MAX_HOUSE_CHARS), start)
    return match and (match.start(), end)


def _make_digit_count_validator(
    min_digits: int, max_digits: int
) -> Callable[[str], bool]:
    return lambda item: min_digits <= sum(map(item.count, _DIGITS)) <= max_digits


def _is_ipv4(item: str) -> bool:
    octets = (octet.lstrip("0").zfill(3) for octet in item.split("."))
    return all(len(octet) == 3 and octet <= "255" for octet in octets)


def _is_ipv6(item: str) -> bool:
    try:
        ipaddress.IPv6Address(item)
    except ValueError:
        return False
    # A match with fewer than three groups is more likely a slice or a scoped name in source code.
    return sum(map(bool, item.split(":"))) >= 3


def _passes_luhn_check(item: str) -> bool:
    if not _make_digit_count_validator(16, 19)(item):
        return False
    digits = [int(char) for char in reversed(item) if char in _DIGITS]
    luhn_sum = sum(digits[::2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[1::2]
    )
    return luhn_sum % 10 == 0


def _expand_variants(*parts: Iterable[str]) -> tuple[str, ...]:
    return tuple(map("".join, product(*parts)))


@dataclass(frozen=True)
class _PiiDetector:
    anchors: tuple[str, ...]
    parse: Parser
    is_valid: Callable[[str], bool] = bool


# Anchors and patterns are lower case because the text is lower-cased before matching.
_PII_DETECTORS = {
    "email": _PiiDetector(("@",), _make_email_parser(_DOMAIN)),
    "ip": _PiiDetector(
        _expand_variants(_DIGITS, ".", _DIGITS),
        _make_pattern_parser(r"[0-9]++(?:\.[0-9]++){3}", _DIGITS),
        _is_ipv4,
    ),
    "card": _PiiDetector(
        _expand_variants(_DIGITS, ("", " ", "-"), _DIGITS),
        _make_pattern_parser(r"[0-9](?:[ -]?[0-9])++"),
        _passes_luhn_check,
    ),
    "phone": _PiiDetector(
        _expand_variants("+", _DIGITS),
        _make_pattern_parser(r"\+[0-9][ ().0-9-]+[0-9]"),
        _make_digit_count_validator(8, 15),
    ),
    "masked_email": _PiiDetector(
        _expand_variants(("", " "), ("[at]", "(at)")),
        _make_email_parser(_MASKED_DOMAIN),
    ),
    "ipv6": _PiiDetector(
        _expand_variants(":", f"{_HEX}:"),
        _make_pattern_parser(r"[0-9a-f:]*[0-9a-f]|[0-9a-f:]+", _HEX),
        _is_ipv6,
    ),
    "login_url": _PiiDetector(
        ("://",),
        _make_pattern_parser(
            r"[a-z]++://[^\s/:@]++:[^\s/@]++@[a-z0-9.-]*[a-z0-9]",
            string.ascii_lowercase,
        ),
    ),
    "local_phone": _PiiDetector(
        ("tel", "sms", "fax", "phone", "telephone", "mobile"),
        _make_keyword_parser(_NUMBER_LABEL, r"\(?[0-9][ ().0-9-]+[0-9]"),
        _make_digit_count_validator(7, 15),
    ),
    "street": _PiiDetector(
        (" street", " avenue", " road", " boulevard", " lane"), _parse_street_address
    ),
    "iban": _PiiDetector(("iban",), _parse_iban),
    "account": _PiiDetector(
        ("account", "acct", "routing", "passport", "ssn", "social security"),
        _make_keyword_parser(_NUMBER_LABEL, r"[a-z]{0,2}[0-9](?:[ -]?[0-9])++"),
        _make_digit_count_validator(6, 20),
    ),
    "secret": _PiiDetector(
        ("password", "passwd", "secret", "token", "api_key", "apikey"),
        _make_keyword_parser(_ASSIGNMENT, r"""[^\s"',;]{8,}+"""),
        lambda item: not item.rstrip(".").isalpha(),
    ),
    "access_key": _PiiDetector(
        ("akia",),
        _make_pattern_parser(r"(?<!\w)akia[a-z0-9]{16}(?!\w)"),
        _make_digit_count_validator(1, 16),
    ),
}

PII_KINDS = tuple(_PII_DETECTORS)
# These kinds are detected by format alone; the others need an adjacent keyword or URL scheme.
BASE_PII_KINDS = ("email", "ip", "card", "phone")


@cache
def _build_anchor_automaton() -> ahocorasick.Automaton:
    detectors_by_anchor = defaultdict(list)
    for kind, detector in _PII_DETECTORS.items():
        for anchor in detector.anchors:
            detectors_by_anchor[anchor].append((kind, detector))
    automaton = ahocorasick.Automaton()
    for anchor, detectors in detectors_by_anchor.items():
        automaton.add_word(anchor, (len(anchor), detectors))
    automaton.make_automaton()
    return automaton


def _find_spans(text: str) -> list[tuple[str, int, int]]:
    spans, consumed_offsets = [], defaultdict(int)
    for last_index, (length, detectors) in _build_anchor_automaton().iter(text):
        start = last_index + 1 - length
        for kind, detector in detectors:
            floor = consumed_offsets[kind]
            if start >= floor and (
                bounds := detector.parse(text, start, last_index + 1, floor)
            ):
                consumed_offsets[kind] = bounds[1]
                if detector.is_valid(text[slice(*bounds)]):
                    spans.append((kind, *bounds))
    return sorted(spans, key=lambda span: (PII_KINDS.index(span[0]), span[1]))


def _find_batch_spans(texts: pa.Array) -> list[list[tuple[str, int, int]]]:
    return [_find_spans(text) for text in pc.ascii_lower(texts).to_pylist()]


def _scan_batch(batch: pa.RecordBatch) -> dict:
    return {"doc_id": batch["doc_id"], "spans": _find_batch_spans(batch["text"])}


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Return each row's ``doc_id`` and PII ``spans`` (kind, start, end), sorted by kind and start.

    Offsets are in code points and the end is exclusive. Spans of one kind are leftmost matches and
    never overlap; a candidate that fails validation is discarded, and no part of it is retried.
    Spans of different kinds may overlap. No shuffle is required.

    A null or empty text has no spans, and long texts are not truncated. Duplicate rows and rows
    with null ids each produce an output row. Other columns are ignored. Empty input produces empty
    output.
    """
    schema = "doc_id long, spans array<struct<kind: string, start: int, end: int>>"
    return map_texts(select_id_and_text(docs), _scan_batch, schema)


def _redact_spans(text: str, spans: Iterable[tuple[str, int, int]]) -> str:
    parts, position = [], 0
    for kind, start, end in sorted(spans, key=lambda span: (span[1], -span[2])):
        if start >= position:
            parts += text[position:start], f"[{kind.upper()}]"
        position = max(position, end)
    return "".join([*parts, text[position:]])


def redact_personal_data(
    docs: DataFrame, kinds: Collection[str] = PII_KINDS
) -> DataFrame:
    """Replace each PII span with a tag such as ``[EMAIL]``, preserving the input columns.

    Overlapping spans are merged and use the tag of the earliest span, or the longest on a tie. All
    other characters are unchanged, and ``n_chars`` is recomputed if present. No shuffle is required.

    A null text stays null, and long texts are not truncated. Every row is kept, and other columns
    pass through regardless of their names. Empty input produces empty output.
    """
    if unknown := sorted(set(kinds) - set(PII_KINDS)):
        raise ValueError(f"No kind of personal data is called {', '.join(unknown)}.")
    ship_package(docs.sparkSession)

    @F.arrow_udf("string")
    def redact(texts: pa.Array) -> pa.Array:
        redacted = (
            _redact_spans(text, (span for span in spans if span[0] in kinds))
            for batch in slices(pa.record_batch({"text": texts}))
            for text, spans in zip(
                batch["text"].to_pylist(), _find_batch_spans(batch["text"]), strict=True
            )
        )
        return pa.array(redacted, pa.string())

    redacted_docs = docs.withColumn(
        "text", F.when(F.col("text").isNotNull(), redact(text_or_empty()))
    )
    if "n_chars" not in docs.columns:
        return redacted_docs
    return redacted_docs.withColumn(
        "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)
    )
