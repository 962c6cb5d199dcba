"""Synthetic training texts for use when no hand-annotated data exists. All identifiers are fake.

Each text embeds PII and hard negatives, with and without cue words, in random filler. Values are
generated from masks, where ``~`` expands to a random word and each wildcard to one of its choices.
"""

import json
import string
from random import Random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import from_json, inline, lit

from powermarket.llm.pii.candidates import CREDENTIAL_NAMES
from powermarket.llm.pii.features import NEGATIVE_CUES, CUES, UNITS

ANNOTATED_SCHEMA = (
    "text string, spans array<struct<kind: string, start: int, end: int>>"
)

WILDCARDS = {
    "#": string.digits,
    "%": "23456789",
    "^": string.ascii_uppercase,
    "*": "0123456789abcdef",
    "?": string.ascii_letters + string.digits,
    "&": range(256),
}

# Formats that are PII regardless of context.
PLAIN_MASKS = {
    "email": (
        *(
            "~@~.com",
            "~.~@~.co.uk",
            "~.##@~#.~.org",
            "~_~+~@~-~.net",
            "~é~@~.fr",
            "~@~ü~.de",
        ),
        *(
            "~ [at] ~ [dot] com",
            "~.~(at)~.de",
            "~[at]~[dot]org",
            "~ (at) ~ (dot) es",
            "~ at ~ dot com",
        ),
    ),
    "ip": (
        *("&.&.&.&", "&[.]&[.]&[.]&", "&.&.&[.]&"),
        *("2***:***:****:*:****:***:****:****", "2***:***::**:****", "fe80::****"),
    ),
    "card": (
        *(
            "4###############",
            "5###############",
            "37#############",
            "6011############",
            "4############",
        ),
        *(
            "4### #### #### ####",
            "5###-####-####-####",
            "4###.####.####.####",
            "34## ###### #####",
        ),
    ),
    "phone": (
        *(
            "+1 (%##) ###-####",
            "+1-%##-###-####",
            "+1%#########",
            "(%##) ###-####",
            "%##-###-####",
            "%##.###.####",
        ),
        *(
            "+44 %# #### ####",
            "+49 %# #######",
            "+33 % ## ## ## ##",
            "+34 %## ### ###",
            "+31 (0)%# ### ####",
        ),
        *(
            "0%# #### ####",
            "0% ## ## ## ##",
            "0%.##.##.##.##",
            "(0%#) #######",
            "0%##/#######",
            "0049 %## #######",
        ),
    ),
    "iban": (
        *(
            "DE00##################",
            "DE00 #### #### #### #### ##",
            "NL00^^^^##########",
            "BE00 #### #### ####",
        ),
        *(
            "GB00 ^^^^ #### #### #### ##",
            "FR00 #### #### #### #### #### ###",
            "ES00####################",
        ),
    ),
    "ssn": ("###-##-####",),
    "secret": (
        *("AKIA^^^%^^^^^%^^^^^^", "ghp_#" + "?" * 35, "xoxb-###########-" + "?" * 24),
        f"eyJ#{'?' * 32}.eyJ{'?' * 48}.{'?' * 43}",
        f"-----BEGIN PRIVATE KEY-----\n{'?' * 64}\n{'?' * 22}==\n-----END PRIVATE KEY-----",
    ),
}

# Formats that are PII only when preceded by a cue word.
AMBIGUOUS_MASKS = {
    "phone": ("%#########", "0%########", "%##-####", "%## ### ###", "%## ## ## ##"),
    "ssn": ("#########", "### ## ####"),
    "secret": (
        "*" * 32,
        "*" * 40,
        "#" + "?" * 23,
        f"#{'?' * 12}/{'?' * 20}+{'?' * 8}=",
    ),
}

# Values assigned to a credential name: either an actual credential or a placeholder.
PASSWORD_MASKS = (
    "~####",
    "^~^~#!",
    "~_~##",
    "???#????",
    "~-~-~#",
    *AMBIGUOUS_MASKS["secret"],
)
PLACEHOLDER_MASKS = (
    "${^^^_^^^^^}",
    "$^^^^^^",
    "{{~_~}}",
    "~.~(~)",
    "~_~()",
    "~.~[#]",
    "~.~_~",
    "~~~",
)

# Formats that are never PII: dates, times, amounts, product codes, digests, etc.
HARD_NEGATIVE_MASKS = (
    *(
        "20##-0%-1#",
        "19##/0%/2#",
        "1#.0%.20##",
        "0%/2#/19##",
        "20##0%1#",
        "20##-0%-2# 1#:3#:0#",
        "1#:2#:4#",
    ),
    *(
        "19##-20##",
        "19## 19## 20## 20##",
        "#.######",
        "####.####",
        "%.###.###",
        "%# ### ###",
        "%.###.###.###",
    ),
    *(
        "#" * 7,
        "#" * 8,
        "1" + "#" * 9,
        "#" * 12,
        "1" + "#" * 12,
        "#" * 16,
        "#### #### #### ####",
    ),
    *(
        "978-#-###-#####-#",
        "978##########",
        "#-###-#####-#",
        "#####-####",
        "##-######-##",
        "# # ## ## # ## #",
    ),
    *(
        "& & & & &",
        "#.##.####.###",
        "%##.%##.9##.%##",
        "^^##^^^^########",
        "^^############",
        "^^-#########",
    ),
    *(
        "~##########~",
        "~/##########/~",
        "**a##########f**",
        "*e################b*",
        "*" * 18,
        "*" * 32,
        "*" * 40,
    ),
    *(
        "********-****-****-****-************",
        "~@~",
        "~@latest",
        "##@##",
        "~ at ~ dot ~ingly",
        "add::face",
    ),
)

_BRACKETS = (("", ""),) * 6 + (
    ("", "."),
    ("", ","),
    ("(", ")"),
    ('"', '"'),
    ("<", ">"),
    ("\n", "\n"),
)
_CUE_SEPARATORS = (" ", ": ", ": ", " is ", " no. ", " number ", " me on ")
_ASSIGNMENTS = (" = ", "=", ": ", '": ')
_ASSIGNMENT_SHARE = 0.08


def generate_synthetic_examples(
    spark: SparkSession, n_texts: int = 4000, seed: int = 0
) -> DataFrame:
    """Generate ``n_texts`` annotated texts with the schema expected by :func:`~powermarket.llm.pii.detector.fit`."""
    random = Random(seed)
    texts = from_json(
        lit(json.dumps([_text(random) for _ in range(n_texts)])),
        f"array<struct<{ANNOTATED_SCHEMA}>>",
    )
    return (
        spark.range(1)
        .select(inline(texts))
        .repartition(spark.sparkContext.defaultParallelism)
    )


def _text(random: Random) -> dict:
    text, spans = "", []
    for _ in range(random.randint(1, 3)):
        kind, prefix, value, suffix = (
            _generate_assignment
            if random.random() < _ASSIGNMENT_SHARE
            else _generate_item
        )(random)
        text += (
            "".join(
                f"{_generate_word(random)} " for _ in range(random.choice((0, 1, 3, 6)))
            )
            + prefix
        )
        if kind:
            spans.append(
                {"kind": kind, "start": len(text), "end": len(text) + len(value)}
            )
        text += f"{value}{suffix} "
    return {
        "text": (
            text + " ".join(_generate_word(random) for _ in range(random.randint(0, 3)))
        ).rstrip(" "),
        "spans": spans,
    }


def _generate_item(random: Random) -> tuple[str | None, str, str, str]:
    """Generate a ``(kind, prefix, value, suffix)`` tuple, where ``kind`` is None for a hard negative."""
    opening, closing = random.choice(_BRACKETS)

    def sample_prefix(cues: tuple[str, ...], cue_probability: float) -> str:
        cue = random.choice((str.lower, str.title, str.upper))(random.choice(cues))
        return (
            cue + random.choice(_CUE_SEPARATORS)
            if random.random() < cue_probability
            else ""
        ) + opening

    def sample_value(masks: dict[str, tuple[str, ...]]) -> tuple[str, str]:
        kind, mask = random.choice(
            [(kind, mask) for kind in masks for mask in masks[kind]]
        )
        return kind, _with_check_digits(kind, _fill_mask(mask, random))

    draw = random.random()
    if draw < 0.42:
        kind, value = sample_value(PLAIN_MASKS)
        return kind, sample_prefix(CUES[kind], 0.3), value, closing
    if draw < 0.5:
        kind, value = sample_value(AMBIGUOUS_MASKS)
        return kind, sample_prefix(CUES[kind], 1), value, closing
    suffix = f" {random.choice(UNITS)}" if random.random() < 0.15 else closing
    if draw < 0.6:
        return (
            None,
            sample_prefix(NEGATIVE_CUES, 0.4),
            sample_value(AMBIGUOUS_MASKS)[1],
            suffix,
        )
    if draw < 0.66:
        kind = random.choice(("card", "iban"))
        valid_value = _with_check_digits(
            kind, _fill_mask(random.choice(PLAIN_MASKS[kind]), random)
        )
        invalid_value = (
            f"{valid_value[:-1]}{(int(valid_value[-1]) + random.randint(1, 9)) % 10}"
        )
        return None, sample_prefix(CUES[kind], 0.3), invalid_value, closing
    # Cue words such as "call" or "card" can also precede dates and amounts.
    cues = (
        NEGATIVE_CUES
        if draw < 0.88
        else CUES[random.choice([kind for kind in CUES if kind != "secret"])]
    )
    return (
        None,
        sample_prefix(cues, 0.5),
        _fill_mask(random.choice(HARD_NEGATIVE_MASKS), random),
        suffix,
    )


def _generate_assignment(random: Random) -> tuple[str | None, str, str, str]:
    """Generate a credential assignment as found in code or config, in the same format as :func:`_generate_item`."""
    name = random.choice(
        ("", f"{_generate_word(random)}_", _generate_word(random))
    ) + random.choice(CREDENTIAL_NAMES)
    quote = random.choice(("", '"', "'"))
    kind, masks = (
        ("secret", PASSWORD_MASKS)
        if random.random() < 0.6
        else (None, PLACEHOLDER_MASKS)
    )
    return (
        kind,
        name + random.choice(_ASSIGNMENTS) + quote,
        _fill_mask(random.choice(masks), random),
        quote,
    )


def _generate_word(random: Random) -> str:
    return "".join(random.choices(string.ascii_lowercase, k=random.randint(2, 8)))


def _fill_mask(mask: str, random: Random) -> str:
    return "".join(
        (
            _generate_word(random)
            if symbol == "~"
            else str(random.choice(WILDCARDS.get(symbol, symbol)))
        )
        for symbol in mask
    )


def _with_check_digits(kind: str, value: str) -> str:
    if kind == "card":
        digits = [
            int(character) for character in reversed(value[:-1]) if character.isdigit()
        ]
        total = sum(sum(divmod(2 * digit, 10)) for digit in digits[::2]) + sum(
            digits[1::2]
        )
        return f"{value[:-1]}{-total % 10}"
    if kind == "iban":
        number = int(
            "".join(
                str(int(character, 36))
                for character in value[4:] + value[:4]
                if character != " "
            )
        )
        return f"{value[:2]}{98 - number % 97:02}{value[4:]}"
    return value
