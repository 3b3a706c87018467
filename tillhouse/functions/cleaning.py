"""String cleaning rules for values from the point-of-sale service.

Loads use ``clean``. Its rules match the whole value, so notes, URLs and four-decimal rates are
unchanged. The ``legacy`` rules replace substrings anywhere in a value, as earlier loads did; they
are kept to explain and reproduce the data those loads stored.
"""

from tillhouse.functions.sql import literal, literals, full_match

# The service's sentinel for an unknown timestamp, and the placeholder stored instead.
ZERO_DATETIME = "0000-00-00 00:00:00"
PLACEHOLDER_DATETIME = "1999-01-01 12:00:00"

# Strings treated as null when they match the whole value.
NULL_TOKENS = ("None", "''")

_RUPIAH_PATTERN = "IDR -?[0-9][0-9.]*(?:,[0-9]+)?"
_WHOLE_AMOUNT_PATTERN = r"-?[0-9]+\.00"


def clean(text: str) -> str:
    """Normalize a value, leaving it unchanged and untrimmed if no rule matches.

    Null tokens become null, ``true`` and ``false`` become 1 and 0, ``IDR 12.500,50`` becomes
    12500.50, a fraction of exactly ``.00`` is dropped and a zero datetime becomes the placeholder.
    """
    digits = f"replace(substr({text}, 5), '.', '')"
    return f"""CASE
        WHEN {text} IS NULL THEN NULL
        WHEN endswith({text}, '.00') AND {full_match(text, _WHOLE_AMOUNT_PATTERN)}
            THEN substring_index({text}, '.', 1)
        WHEN startswith({text}, 'IDR ') AND {full_match(text, _RUPIAH_PATTERN)} THEN IF(
            endswith({text}, ',00'), substring_index({digits}, ',', 1), replace({digits}, ',', '.'))
        WHEN octet_length({text}) > 5
            THEN IF({text} = '{ZERO_DATETIME}', '{PLACEHOLDER_DATETIME}', {text})
        WHEN {text} IN ({literals(NULL_TOKENS)}) THEN NULL
        ELSE {boolean_flags(text)}
    END"""


def null_tokens(text: str) -> str:
    """Convert null tokens to null. Empty strings are preserved."""
    return f"IF({text} IN ({literals(NULL_TOKENS)}), NULL, {text})"


def boolean_flags(text: str) -> str:
    """Convert ``true`` and ``false`` (case-insensitive) to 1 and 0."""
    return (
        f"CASE lower({text}) WHEN 'true' THEN '1' WHEN 'false' THEN '0' ELSE {text} END"
    )


def empty_to_null(text: str) -> str:
    """Convert an empty string to null."""
    return f"IF({text} = '', NULL, {text})"


def strip_thousands(text: str) -> str:
    """Remove thousands separators (dots) from a formatted amount."""
    return f"replace({text}, '.', '')"


def zero_datetime_to_null(text: str) -> str:
    """Convert a zero datetime to null, for columns that should not use the placeholder."""
    return f"IF({text} = '{ZERO_DATETIME}', NULL, {text})"


def legacy_currency(text: str) -> str:
    """Remove all dots and currency prefixes from any string containing ``IDR``."""
    return f"IF(contains({text}, 'IDR'), replace({strip_thousands(text)}, 'IDR ', ''), {text})"


def legacy_nested_quotes(text: str) -> str:
    """In strings containing ``{``, drop double quotes and turn single quotes into double quotes."""
    quotes, replacement = literal("'\""), literal('"')
    return f"IF(contains({text}, '{{'), translate({text}, {quotes}, {replacement}), {text})"


def legacy_zero_cents(text: str) -> str:
    """Remove every ``.00`` from strings without ``{``. Note that this turns 1.0000 into 100."""
    return f"IF(contains({text}, '{{'), {text}, replace({text}, '.00', ''))"


def legacy_zero_datetime(text: str) -> str:
    """Replace every zero datetime with the placeholder, including inside longer strings."""
    return f"replace({text}, '{ZERO_DATETIME}', '{PLACEHOLDER_DATETIME}')"


# Listed in the order that earlier loads applied them.
LEGACY_RULES = (
    legacy_currency,
    legacy_nested_quotes,
    legacy_zero_cents,
    legacy_zero_datetime,
    null_tokens,
)
