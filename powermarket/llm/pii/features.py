"""Classifier features for a candidate PII span, based on its format and surrounding context."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, lit, lower, regexp_count, when

from powermarket.functions.columns import struct_of
from powermarket.llm.pii.candidates import ASSIGNMENT, CREDENTIAL_NAMES, KINDS
from powermarket.llm.pii.checksums import (
    extract_digits,
    has_four_octets,
    passes_luhn,
    passes_mod_97,
)
from powermarket.llm.support.spans import between, let

CONTEXT_CHARS = 32

# Context keywords that precede each kind of PII, in English, German, French and Spanish.
CUES = {
    "email": ("email", "e-mail", "mail", "contact", "write to", "courriel", "correo"),
    "ip": (
        "ip",
        "host",
        "client",
        "server",
        "address",
        "login from",
        "adresse",
        "dirección",
    ),
    "card": (
        "card",
        "visa",
        "mastercard",
        "amex",
        "paid with",
        "kreditkarte",
        "carte",
        "tarjeta",
    ),
    "phone": (
        "phone",
        "tel",
        "call",
        "mobile",
        "cell",
        "fax",
        "telefon",
        "handy",
        "téléphone",
        "teléfono",
        "móvil",
    ),
    "iban": ("iban", "account", "transfer to", "konto", "compte", "cuenta"),
    "ssn": ("ssn", "social security", "taxpayer"),
    "secret": (
        *CREDENTIAL_NAMES,
        "api key",
        "bearer",
        "passwort",
        "mot de passe",
        "contraseña",
    ),
}

# Context keywords that precede non-PII numbers, in the same languages.
NEGATIVE_CUES = (
    *(
        "order",
        "invoice",
        "ticket",
        "tracking",
        "serial",
        "part",
        "sku",
        "isbn",
        "ean",
        "doi",
        "ref",
    ),
    *(
        "version",
        "build",
        "release",
        "commit",
        "checksum",
        "timestamp",
        "date",
        "total",
        "population",
        "pages",
    ),
    *("bestellung", "rechnung", "commande", "facture", "pedido", "factura"),
)

# Units that follow an amount.
UNITS = (
    "eur",
    "usd",
    "euros",
    "dollars",
    "mwh",
    "kwh",
    "bytes",
    "ms",
    "km",
    "people",
    "rows",
    "views",
)

# Patterns whose match counts within a span are used as features.
_COUNT_PATTERNS = (".", "[0-9]", r"\p{L}", "[0-9]+", " ", r"\.", "-", "/", ":")

# Patterns that describe a span's overall format. Each is a boolean feature.
_SHAPE_PATTERNS = {
    "international prefix": r"^(?:\+|00)",
    "area code in brackets": r"\([0-9]+\)",
    "unmatched bracket": r"^[^()]*+\)|\([^()]*+$",
    "domain ending": r"(?:\.|dot\W{1,2})\p{L}{2,6}$",
    "brackets for at": r"[\[(]at[\])]",
    "shortened zeros": "::",
    "date": r"^(?:(?:19|20)\d\d[-/.]?[01]\d[-/.]?[0-3]\d|[0-3]?\d[-/.][0-3]?\d[-/.](?:19|20)\d\d)(?!\d)",
    "years": r"^\(?(?:(?:19|20)\d\d\W{0,2}){2,4}$",
    "thousands": r"^[1-9]\d{0,2}(?:[ .]\d{3}){2,4}$",
    "decimal": r"^\d++\.\d++$",
    "three and four digits": r"\d{3}\D{1,2}\d{3}\D\d{4}$",
    "lone digit": r"[ .-]\d(?!\d)",
    "issuer's prefix": r"^(?:AKIA|AIza|gh[pousr]_|glpat-|xox[abp]-|sk_live_|eyJ|-----BEGIN)",
    "variable or call": r"^[$%{*]|^[\w.]++[(\[]",
}


def extract_features(span: Column, indexed_text: Column) -> Column:
    """Return the feature vector of a span ``(start, end, value, kind)`` as an array of doubles."""
    context_window = struct_of(
        left=lower(between(indexed_text, span["start"] - CONTEXT_CHARS, span["start"])),
        right=lower(between(indexed_text, span["end"], span["end"] + CONTEXT_CHARS)),
    )

    def build_feature_vector(context: Column) -> Column:
        features = [
            *_extract_format_features(span["kind"], span["value"]),
            *_extract_context_features(span["kind"], context["left"], context["right"]),
        ]
        return array(*(feature.cast("double") for feature in features))

    return let(context_window, build_feature_vector)


def _extract_format_features(kind: Column, value: Column) -> list[Column]:
    passes_validation = (
        when(kind == "card", passes_luhn(value))
        .when(kind == "iban", passes_mod_97(value))
        .when(kind == "ip", has_four_octets(value))
        .otherwise(False)
    )
    return [
        *(kind == name for name in KINDS),
        *(regexp_count(value, lit(pattern)) for pattern in _COUNT_PATTERNS),
        *(value.rlike(pattern) for pattern in _SHAPE_PATTERNS.values()),
        passes_validation,
        F.ascii(extract_digits(value)),
    ]


def _extract_context_features(
    kind: Column, left: Column, right: Column
) -> list[Column]:
    def is_preceded_by(keywords: tuple[str, ...]) -> Column:
        return left.rlike(
            rf"(?<!\p{{L}})(?:{'|'.join(keywords)})(?!\p{{L}})\D{{0,16}}$"
        )

    return [
        coalesce(
            *(
                when(kind == name, is_preceded_by(keywords))
                for name, keywords in CUES.items()
            )
        ),
        is_preceded_by(NEGATIVE_CUES),
        right.rlike(rf"^ ?(?:[%€$]|(?:{'|'.join(UNITS)})(?!\p{{L}}))"),
        # The span is a substring of a longer word, number or path.
        left.rlike(r"[\p{L}\p{N}][-./_]?\z"),
        right.rlike(r"^[-./_:]?[\p{L}\p{N}]"),
        # The span is adjacent to another number.
        left.rlike(r"\d\)? \z"),
        right.rlike(r"^ \d"),
        # The span is assigned to a credential name, or is quoted.
        left.rlike(rf"{ASSIGNMENT}\z"),
        left.rlike(r"""["']\z"""),
    ]
