"""Regex-based generators of candidate PII spans.

Base generators match the most common formats, and their matches are always redacted. Wide generators
aim only for recall: their spans overlap, and many are dates, amounts or order numbers.

Unbounded quantifiers are possessive, and a match can only begin at the start of a run of its characters.
Otherwise, one long run would take quadratic time or overflow the stack in Java's regex engine.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import array, concat, length, lit, transform, when

from powermarket.functions.columns import struct_of
from powermarket.llm.pii.checksums import extract_digits, has_four_octets, passes_luhn
from powermarket.llm.support.spans import split_on_matches, let, placed

# Spans with the same start offset are sorted in this order.
KINDS = ("email", "ip", "card", "phone", "iban", "ssn", "secret")

# Names, or name suffixes, of variables and config keys that hold credentials.
CREDENTIAL_NAMES = (
    "password",
    "passwd",
    "passphrase",
    "pwd",
    "secret",
    "token",
    "apikey",
    "api_key",
    "access_key",
)

# Matches a credential name and the assignment syntax up to its value.
ASSIGNMENT = rf"""(?i:{"|".join(CREDENTIAL_NAMES)})["']? ?[:=] ?["']?"""


@dataclass(frozen=True)
class CandidateGenerator:
    """A regex for one PII kind, run only on texts that pass its ``sign`` prefilter; see :func:`compute_prefilters`."""

    kind: str
    sign: str
    pattern: str
    is_valid: Callable[[Column], Column] | None = None


def _is_card_number(value: Column) -> Column:
    return length(extract_digits(value)).between(14, 19) & passes_luhn(value)


def _is_phone_number(value: Column) -> Column:
    return length(extract_digits(value)).between(10, 15)


_MAILBOX = "[A-Za-z0-9._%+-]"
_ANY_MAILBOX = r"(?<![\p{L}\p{N}._%+-])[\p{L}\p{N}._%+-]++"
_ANY_LABEL = r"[\p{L}\p{N}-]++"
_SPELLED_AT = rf"(?: ?[\[(]at[\])] ?| at (?={_ANY_LABEL} dot ))"
_SPELLED_DOT = r"(?: ?[\[(]dot[\])] ?| dot )"
_SECRET_CHAR = "[A-Za-z0-9_+/-]"
_WITH_DIGIT_AND_LETTER = "(?=[A-Za-z_+/-]*+[0-9])(?=[0-9_+/-]*+[A-Za-z])"
_KEY_LABEL = "[A-Z ]{1,12}PRIVATE KEY-----"

BASE_GENERATORS = (
    CandidateGenerator(
        "email",
        "at",
        rf"(?:\G|(?<!{_MAILBOX})){_MAILBOX}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    ),
    CandidateGenerator(
        "ip", "digit", r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}", has_four_octets
    ),
    CandidateGenerator("card", "digit", r"[0-9](?:[ -]?[0-9])++", _is_card_number),
    CandidateGenerator("phone", "digit", r"\+[0-9][ ().0-9-]+[0-9]", _is_phone_number),
)

WIDE_GENERATORS = (
    # Unicode addresses with an optional top-level domain; then addresses obfuscated against scrapers.
    CandidateGenerator(
        "email", "at", rf"{_ANY_MAILBOX}@{_ANY_LABEL}(?:\.{_ANY_LABEL})*+"
    ),
    CandidateGenerator(
        "email",
        "spelling",
        rf"{_ANY_MAILBOX}{_SPELLED_AT}{_ANY_LABEL}(?:(?:\.|{_SPELLED_DOT}){_ANY_LABEL})++",
    ),
    # IPv4, including defanged addresses; then IPv6.
    CandidateGenerator(
        "ip",
        "digit",
        r"[0-9](?<![0-9]{2})[0-9]{0,2}(?:(?:\.|\[\.\])[0-9]{1,3}){3}(?![0-9])",
    ),
    CandidateGenerator(
        "ip",
        "colon",
        r"(?<![0-9A-Za-z:])(?:[0-9A-Fa-f]{0,4}:){2,7}[0-9A-Fa-f]{1,4}(?![0-9A-Za-z])",
    ),
    # Contiguous or grouped card numbers, even when adjacent to other numbers.
    CandidateGenerator(
        "card",
        "digit",
        r"[0-9](?<![0-9]{2})(?:[0-9]{12,18}|[0-9]{3}([ .-])[0-9]{4,6}\1[0-9]{4,5}(?:\1[0-9]{4})?)(?![0-9])",
    ),
    # The 3-3-4 digit format; then any 7 to 15 digits with phone number separators.
    CandidateGenerator(
        "phone",
        "digit",
        r"(?=[+(0-9])(?<![0-9])(?:\+[0-9]{1,3}[ .-]?)?(?:\([0-9]{3}\)|[0-9]{3})[ .-]?[0-9]{3}[ .-]?[0-9]{4}(?![0-9])",
    ),
    CandidateGenerator(
        "phone",
        "digit",
        r"(?:\+|\((?=[0-9]{2,5}\)))?[0-9](?<![0-9]{2})(?:[ ()./-]{0,2}[0-9]){6,14}(?![0-9])",
    ),
    CandidateGenerator(
        "iban",
        "digit",
        r"[A-Z](?<![A-Za-z0-9]{2})[A-Z][0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[0-9]{1,3})?(?![A-Za-z0-9])",
    ),
    CandidateGenerator(
        "ssn", "digit", r"[0-9](?<![0-9]{2})[0-9]{2}([ -]?)[0-9]{2}\1[0-9]{4}(?![0-9])"
    ),
    # Long alphanumeric tokens of up to three dot-separated parts; then assigned credentials; then PEM private keys.
    CandidateGenerator(
        "secret",
        "digit",
        rf"(?<!{_SECRET_CHAR}){_WITH_DIGIT_AND_LETTER}{_SECRET_CHAR}{{16,}}+(?:\.{_SECRET_CHAR}{{16,}}+){{0,2}}={{0,2}}",
    ),
    CandidateGenerator(
        "secret",
        "assignment",
        rf"""(?<=[:=] ?["']?)(?<={ASSIGNMENT})[^\s"',;<>]{{6,}}+""",
    ),
    CandidateGenerator(
        "secret",
        "key_block",
        rf"-----BEGIN{_KEY_LABEL}[A-Za-z0-9+/=\s\\]++-----END{_KEY_LABEL}",
    ),
)


def compute_prefilters(text: Column) -> Column:
    """Compute cheap checks that let most texts skip most regexes. A generator matches only if its prefilter passes."""
    return struct_of(
        digit=text.rlike("[0-9]"),
        at=text.contains("@"),
        colon=text.contains(":"),
        assignment=text.contains(":") | text.contains("="),
        key_block=text.contains("PRIVATE KEY"),
        spelling=text.contains("[at") | text.contains("(at") | text.contains(" dot "),
    )


def find_candidate_spans(
    text: Column, prefilters: Column, generators: Sequence[CandidateGenerator]
) -> Column:
    """Return the ``(start, end, value, kind)`` spans matched in a text, in generator order."""

    def concat_valid_spans(matches: Column) -> Column:
        return concat(
            *(
                _validate_spans(generator, matches[index])
                for index, generator in enumerate(generators)
            )
        )

    splits = [
        split_on_matches(when(prefilters[generator.sign], text), generator.pattern)
        for generator in generators
    ]
    return let(transform(array(*splits), placed), concat_valid_spans)


def _validate_spans(generator: CandidateGenerator, spans: Column) -> Column:
    if generator.is_valid:
        spans = F.filter(spans, lambda span: generator.is_valid(span["value"]))
    return transform(spans, lambda span: span.withField("kind", lit(generator.kind)))
