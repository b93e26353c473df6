"""PII detection and redaction.

A regex finds candidate spans, a validator checks each candidate's checksum or format, and nearby context words
raise or lower its confidence score. Every regex runs in linear time, even on text with long runs of letters or
digits.
"""

import ipaddress
import re
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame

from skyledger.llm.texts import apply_text_udf

# Context window around a span, in characters, and the score boost and penalty for context words found in it.
_CONTEXT_BEFORE, _CONTEXT_AFTER = 48, 24
_SUPPORT, _DOUBT = 0.35, 0.2

_LETTERS_PATTERN = re.compile(r"[^\W\d_]+")
_NON_DIGITS_PATTERN = re.compile(r"[^0-9]+")


class Span(NamedTuple):
    """A detected PII span. Offsets are zero-based code point indices, and ``end`` is exclusive."""

    kind: str
    start: int
    end: int
    score: float


@dataclass(frozen=True)
class Recognizer:
    """Detection rule for one kind of PII.

    ``pattern`` is matched left to right without overlap. A match rejected by ``confirm`` is dropped, and no part of
    it is rescanned. If the pattern has a capture group, that group is the span, and matches in which the group does
    not participate only consume text. ``cue`` is a prefilter: texts that do not match it are skipped.
    """

    kind: str
    cue: str
    pattern: str
    score: float
    confirm: Callable[[str], bool] = bool
    supporting_words: str = ""
    doubting_words: str = ""

    def spans(self, text: str) -> Iterator[Span]:
        """Yield a scored span for each match that passes validation."""
        pattern = re.compile(self.pattern)
        for match in pattern.finditer(text):
            start, end = match.span(pattern.groups)
            if start >= 0 and self.confirm(text[start:end]):
                yield Span(self.kind, start, end, self._score(text, start, end))

    def _score(self, text: str, start: int, end: int) -> float:
        context = f"{text[max(0, start - _CONTEXT_BEFORE) : start]} {text[end : end + _CONTEXT_AFTER]}"
        words = set(_LETTERS_PATTERN.findall(context.lower()))
        has_boost = not words.isdisjoint(self.supporting_words.split())
        has_penalty = not words.isdisjoint(self.doubting_words.split())
        return round(
            min(
                1.0, max(0.0, self.score + _SUPPORT * has_boost - _DOUBT * has_penalty)
            ),
            2,
        )


def passes_luhn(digits: str) -> bool:
    """Return whether the digits pass the Luhn checksum used by payment cards."""
    doubled_sum = sum(sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (doubled_sum + sum(map(int, digits[::-2]))) % 10 == 0


def passes_mod_97(account: str) -> bool:
    """Return whether an IBAN has a valid length and mod-97 checksum. Letters map to the values 10 to 35."""
    account = account.replace(" ", "")
    number = "".join(str(int(character, 36)) for character in account[4:] + account[:4])
    return 15 <= len(account) <= 34 and int(number) % 97 == 1


def _make_digit_validator(
    min_len: int, max_len: int, check: Callable[[str], bool] = bool
) -> Callable[[str], bool]:
    def validate(found: str) -> bool:
        digits = _NON_DIGITS_PATTERN.sub("", found)
        return min_len <= len(digits) <= max_len and check(digits)

    return validate


def _is_ipv4(found: str) -> bool:
    octets = [octet.lstrip("0") or "0" for octet in found.split(".")]
    return all(len(octet) <= 3 and int(octet) <= 255 for octet in octets)


def _is_ipv6(found: str) -> bool:
    try:
        ipaddress.IPv6Address(found)
    except ValueError:
        return False
    return sum(map(bool, found.split(":"))) >= 3


def _is_valid_ssn(found: str) -> bool:
    area, group, serial = map(int, found.split("-"))
    return 0 < area < 900 and area != 666 and group > 0 and serial > 0


def _is_routing_number(found: str) -> bool:
    return (
        sum(int(digit) * weight for digit, weight in zip(found, (3, 7, 1) * 3)) % 10
        == 0
    )


def _looks_random(found: str) -> bool:
    return (
        len(set(found)) >= 8
        and any(map(str.isdigit, found))
        and any(map(str.isalpha, found))
    )


_CARD_CONTEXT_WORDS = (
    "card credit debit visa mastercard amex cvv expires karte carte tarjeta"
)
_PHONE_CONTEXT_WORDS = (
    "phone tel telephone call mobile cell fax whatsapp telefon téléphone teléfono"
)
_NETWORK_CONTEXT_WORDS = "ip address host client server login"
_SERIAL_CONTEXT_WORDS = "isbn order invoice serial tracking sku"

RECOGNIZERS = (
    Recognizer(
        "email",
        cue="@",
        # The second alternative consumes tokens not followed by @, so they are not rescanned from every offset.
        pattern=r"([A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++)"
        r"|(?:[A-Za-z0-9._%+-]++(?!@)[^A-Za-z0-9._%+-]*+)++|[A-Za-z0-9._%+-]++",
        score=0.85,
        supporting_words="email mail contact write courriel correo",
        doubting_words="example placeholder",
    ),
    Recognizer(
        "ip",
        cue="[0-9]",
        pattern=r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}",
        score=0.7,
        confirm=_is_ipv4,
        supporting_words=_NETWORK_CONTEXT_WORDS,
        doubting_words="version release build section",
    ),
    Recognizer(
        "card",
        cue="[0-9]",
        pattern=r"[0-9](?:[ -]?[0-9])++",
        score=0.75,
        confirm=_make_digit_validator(16, 19, passes_luhn),
        supporting_words=_CARD_CONTEXT_WORDS,
        doubting_words=_SERIAL_CONTEXT_WORDS,
    ),
    Recognizer(
        "phone",
        cue="[0-9]",
        pattern=r"\+[0-9][ ().0-9-]+[0-9]",
        score=0.7,
        confirm=_make_digit_validator(8, 15),
        supporting_words=_PHONE_CONTEXT_WORDS,
        doubting_words=_SERIAL_CONTEXT_WORDS,
    ),
    Recognizer(
        "iban",
        cue="[0-9]",
        pattern=r"\b[A-Z]{2}[0-9]{2}(?:[A-Z0-9]{11,30}|(?: [A-Z0-9]{4}){2,7}(?: [0-9][A-Z0-9]{0,2})?)\b",
        score=0.85,
        confirm=passes_mod_97,
        supporting_words="iban account bank transfer konto compte cuenta",
    ),
    Recognizer(
        "short_card",
        cue="[0-9]",
        pattern=r"[0-9](?:[ -]?[0-9])++",
        score=0.3,
        confirm=_make_digit_validator(13, 15, passes_luhn),
        supporting_words=_CARD_CONTEXT_WORDS,
        doubting_words=_SERIAL_CONTEXT_WORDS,
    ),
    Recognizer(
        "local_phone",
        cue="[0-9]",
        pattern=r"(?<![\w+])(?<![0-9][ .-])(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}\b",
        score=0.4,
        supporting_words=_PHONE_CONTEXT_WORDS,
        doubting_words=_SERIAL_CONTEXT_WORDS,
    ),
    Recognizer(
        "ssn",
        cue="[0-9]",
        pattern=r"(?<![\w-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![\w-])",
        score=0.4,
        confirm=_is_valid_ssn,
        supporting_words="ssn social security taxpayer",
        doubting_words=_SERIAL_CONTEXT_WORDS,
    ),
    Recognizer(
        "routing_number",
        cue="[0-9]",
        pattern=r"\b[0-9]{9}\b",
        score=0.2,
        confirm=_is_routing_number,
        supporting_words="routing aba wire ach",
    ),
    Recognizer(
        "ipv6",
        cue=":[0-9A-Fa-f]*:",
        pattern=r"(?<![\w:])(?:[0-9A-Fa-f]{0,4}:){2,7}[0-9A-Fa-f]{1,4}(?![\w:])",
        score=0.6,
        confirm=_is_ipv6,
        supporting_words=_NETWORK_CONTEXT_WORDS,
    ),
    Recognizer(
        "secret",
        cue="[0-9]",
        pattern=r"""[=:] ?["']?([A-Za-z0-9_+-][A-Za-z0-9_+/-]{19,})""",
        score=0.3,
        confirm=_looks_random,
        supporting_words="token secret key apikey password passwd credential bearer auth",
        doubting_words="sha checksum commit digest",
    ),
)


def find_spans(
    text: str, min_score: float = 0.5, recognizers: Sequence[Recognizer] = RECOGNIZERS
) -> list[Span]:
    """Return the spans in ``text`` that score at least ``min_score``, ordered by recognizer and then start offset."""
    matched_cues = {
        cue
        for cue in {recognizer.cue for recognizer in recognizers}
        if re.search(cue, text)
    }
    spans = (
        span
        for recognizer in recognizers
        if recognizer.cue in matched_cues
        for span in recognizer.spans(text)
    )
    return [span for span in spans if span.score >= min_score]


def detect_pii(
    docs: DataFrame,
    min_score: float = 0.5,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
) -> DataFrame:
    """Add a ``pii`` array column of detected spans, each with ``kind``, ``start``, ``end`` and ``score``.

    Spans of different kinds may overlap. Null or empty text yields no spans. By default, addresses, cards and
    international phone numbers are reported in any context, while lower-confidence kinds need a supporting word.
    """

    def detect_spans(text: bytes) -> list[Span]:
        return find_spans(text.decode(errors="replace"), min_score, recognizers)

    return docs.withColumn(
        "pii",
        apply_text_udf(
            detect_spans, "array<struct<kind:string,start:long,end:long,score:double>>"
        ),
    )


def redact_pii(
    docs: DataFrame,
    min_score: float = 0.5,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
) -> DataFrame:
    """Replace each PII span in ``text`` with a placeholder for its kind, such as ``<email>``.

    Overlapping spans are merged and take the kind of the earliest one (the longest on ties). Null text becomes empty.
    """

    def redact(content: bytes) -> str:
        text = content.decode(errors="replace")
        parts = []
        cursor = 0
        for span in sorted(
            find_spans(text, min_score, recognizers),
            key=lambda span: (span.start, -span.end),
        ):
            if span.start >= cursor:
                parts += [text[cursor : span.start], f"<{span.kind}>"]
            cursor = max(cursor, span.end)
        return "".join([*parts, text[cursor:]])

    return docs.withColumn("text", apply_text_udf(redact, "string"))
