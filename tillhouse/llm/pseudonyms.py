"""Replace PII (identifying numbers, dates and email addresses) with format-preserving pseudonyms.

Values are detected by regex, then validated by check digits, range checks or date parsing. Each
pseudonym comes from a keyed permutation of all valid values in that format. Equal values therefore
get the same pseudonym in every document, distinct values never collide, and no mapping table is
stored or shuffled. A pseudonym preserves the original length and punctuation, and anyone with the
key can reverse it. This is pseudonymization, not anonymization.
"""

import re
from collections.abc import Callable, Iterable
from datetime import date, timedelta
from string import ascii_lowercase, ascii_uppercase, digits

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from tillhouse.llm.columns import unwrap, row_as_struct
from tillhouse.llm.feistel import Feistel, cycle_walk

FIRST_DAY = date(1900, 1, 1)
LAST_DAY = date(2099, 12, 31)
_OCTET_RANGES = {1: range(10), 2: range(10, 100), 3: range(100, 256)}
# Leading digits and lengths for airline cards, bank cards, and fuel cards and national schemes.
_ISSUED_CARD_PATTERN = re.compile("1.{14}|[2-6].{12,18}|[7-9].{15,18}")

_PSEUDONYM_SPANS_TYPE = pa.list_(
    pa.struct([("kind", pa.string()), ("first", pa.int32()), ("stop", pa.int32())])
)
_RESULT_TYPE = pa.struct([("text", pa.string()), ("pseudonyms", _PSEUDONYM_SPANS_TYPE)])


def _extract_digits(value: str) -> str:
    return re.sub("[^0-9]", "", value)


def _replace_preserving_format(
    value: str, replacements: Iterable[str], pattern: str = "[0-9]"
) -> str:
    """Replace each character matching ``pattern`` with the next replacement, keeping the rest."""
    replacements = iter(replacements)
    return re.sub(pattern, lambda _: next(replacements), value)


def _permute_within_char_classes(cipher: Feistel, value: str, tweak: str) -> str:
    """Map digits to digits and letters to same-case letters, leaving other characters unchanged."""
    char_classes = (digits, ascii_lowercase, ascii_uppercase)
    alphabets = [
        next((chars for chars in char_classes if char in chars), char) for char in value
    ]
    return "".join(cipher.move_each(value, alphabets, tweak))


def compute_luhn_check_digit(payload: str) -> str:
    digit_sums = (
        sum(divmod(int(digit) * (2 - i % 2), 10))
        for i, digit in enumerate(payload[::-1])
    )
    return str(-sum(digit_sums) % 10)


def compute_iban_check_digits(country: str, account: str) -> str:
    number = int("".join(str(int(char, 36)) for char in f"{account}{country}00"))
    return f"{98 - number % 97:02}"


def _permute_card_number(cipher: Feistel, value: str) -> str | None:
    """Permute a card number, keeping its leading industry digit and recomputing the check digit."""
    number = _extract_digits(value)
    if (
        not _ISSUED_CARD_PATTERN.fullmatch(number)
        or compute_luhn_check_digit(number[:-1]) != number[-1]
    ):
        return None
    payload = number[0] + _permute_within_char_classes(
        cipher, number[1:-1], f"card {number[0]}"
    )
    return _replace_preserving_format(
        value, payload + compute_luhn_check_digit(payload)
    )


def _permute_iban(cipher: Feistel, value: str) -> str | None:
    country = value[:2]
    check_digits = value[2:4]
    account = value[4:].replace(" ", "")
    if compute_iban_check_digits(country, account) != check_digits:
        return None
    account = _permute_within_char_classes(cipher, account, f"iban {country}")
    return _replace_preserving_format(
        value, country + compute_iban_check_digits(country, account) + account, "[^ ]"
    )


def _permute_ssn(cipher: Feistel, value: str) -> str | None:
    is_valid = re.compile("(?!000|666|9)...-(?!00)..-(?!0000)").match
    if not is_valid(value):
        return None
    return cycle_walk(
        value,
        lambda number: _permute_within_char_classes(cipher, number, "ssn"),
        is_valid,
    )


def _permute_phone(cipher: Feistel, value: str) -> str | None:
    """Permute a phone number, preserving its country code.

    Zones 1 and 7 have one-digit codes. Other zones keep three digits, the maximum code length.
    """
    number = _extract_digits(value)
    if not 10 <= len(number) <= 15:
        return None
    prefix_len = 0 if value[0] != "+" else 1 if number[0] in "17" else 3
    return _replace_preserving_format(
        value,
        number[:prefix_len]
        + _permute_within_char_classes(cipher, number[prefix_len:], "phone"),
    )


def _permute_ip_address(cipher: Feistel, value: str) -> str | None:
    octets, ranges = zip(
        *((int(part), _OCTET_RANGES[len(part)]) for part in value.split(".")),
        strict=True,
    )
    if not all(
        octet in valid_range for octet, valid_range in zip(octets, ranges, strict=True)
    ):
        return None
    return ".".join(map(str, cipher.move_each(octets, ranges, "ipv4")))


def _permute_date(cipher: Feistel, value: str) -> str | None:
    """Permute a date. Slash-separated dates are month-first unless the first field exceeds 12."""
    fields = re.split("[-/.]", value)
    is_slash_format = "/" in value and len(fields[0]) == 2
    month_first = is_slash_format and int(fields[0]) <= 12
    field_order = "Ymd" if len(fields[0]) == 4 else "mdY" if month_first else "dmY"
    try:
        parsed_date = date(*(int(fields[field_order.index(part)]) for part in "Ymd"))
    except ValueError:
        return None
    if not FIRST_DAY <= parsed_date <= LAST_DAY:
        return None

    def permute(day: date) -> date:
        days = cipher.move(
            (day - FIRST_DAY).days, (LAST_DAY - FIRST_DAY).days + 1, "date"
        )
        return FIRST_DAY + timedelta(days)

    # A DD/MM/YYYY date must keep a day above 12, or it would be parsed back as MM/DD/YYYY.
    permuted = cycle_walk(
        parsed_date,
        permute,
        lambda result: month_first or not is_slash_format or result.day > 12,
    )
    return _replace_preserving_format(
        value, permuted.strftime("".join(f"%{part}" for part in field_order))
    )


def _permute_email(cipher: Feistel, value: str) -> str:
    """Permute the local part case-insensitively, preserving its casing and the domain."""
    local_part, domain = value.split("@")
    permuted = _permute_within_char_classes(
        cipher, local_part.lower(), f"email {domain.lower()}"
    )
    cased = (
        new.upper() if old.isupper() else new
        for old, new in zip(local_part, permuted, strict=True)
    )
    return f"{''.join(cased)}@{domain}"


# Maps each PII kind to its regex and pseudonym function, which returns None for invalid values.
# Patterns must not require specific digits or letters, so a pseudonym matches the original span.
PII_FORMATS: dict[str, tuple[str, Callable[[Feistel, str], str | None]]] = {
    "email": (
        r"\w[\w.%+-]{0,63}+@(?:[A-Za-z0-9-]{1,63}\.){1,8}[A-Za-z]{2,24}",
        _permute_email,
    ),
    "iban": (
        r"[A-Z]{2}\d\d(?:[A-Z\d]{11,30}|(?: [A-Z\d]{4}){2,7}(?: \d[A-Z\d]{0,2})?)",
        _permute_iban,
    ),
    "ipv4": (r"(?<!\d\.)\d{1,3}(?:\.\d{1,3}){3}(?!\.\d)", _permute_ip_address),
    "date": (
        r"\d{4}(?P<a>[-/.])\d\d(?P=a)\d\d|\d\d(?P<b>[-/.])\d\d(?P=b)\d{4}",
        _permute_date,
    ),
    "ssn": (r"\d{3}-\d\d-\d{4}", _permute_ssn),
    "phone": (
        r"(?:\+\d{1,3}[ .-]?)?(?:\(\d{3}\) ?|\d{3}[.-])\d{3}[.-]\d{4}|\+\d(?:[ -]?\d){9,14}",
        _permute_phone,
    ),
    "card": (
        r"(?<!\d\.)\d{13,19}|\d{4}(?P<c>[ -])(?:\d{4}(?P=c)\d{4}(?P=c)\d{4}|\d{6}(?P=c)\d{4,5})",
        _permute_card_number,
    ),
}
_PII_ALTERNATION = "|".join(
    f"(?P<{kind}>{pattern})" for kind, (pattern, _) in PII_FORMATS.items()
)
_PII_PATTERN = re.compile(
    rf"(?<!\w)(?:{_PII_ALTERNATION})(?:(?!\w)|(?=T\d\d:))", re.ASCII
)


def replace_values(
    cipher: Feistel, text: str
) -> tuple[str, list[tuple[str, int, int]]]:
    """Return the text with valid PII values permuted, and the kind and span of each replacement."""
    spans = []

    def replace_match(match: re.Match) -> str:
        pseudonym = PII_FORMATS[match.lastgroup][1](cipher, match[0])
        if pseudonym is None:
            return match[0]
        spans.append((match.lastgroup, *match.span()))
        return pseudonym

    return _PII_PATTERN.sub(replace_match, text), spans


def pseudonymize(docs: DataFrame, key: bytes) -> DataFrame:
    """Replace every valid ``PII_FORMATS`` match in ``text`` with its pseudonym.

    Adds a ``pseudonyms`` column listing each replacement's ``kind`` and character span, from
    ``first`` (inclusive) to ``stop`` (exclusive). Values that fail validation are left unchanged.
    Null or empty text is returned as is, with an empty list. All rows, including duplicates, and
    all other columns are preserved.
    """
    return _permute_texts(docs, Feistel(key))


def restore(docs: DataFrame, key: bytes) -> DataFrame:
    """Restore the exact original text, given the key passed to ``pseudonymize``."""
    return _permute_texts(docs, Feistel(key, step=-1)).drop("pseudonyms")


def _permute_texts(docs: DataFrame, cipher: Feistel) -> DataFrame:
    if not cipher.key:
        raise ValueError("the key is empty")

    @F.arrow_udf(from_arrow_type(_RESULT_TYPE))
    def permute(texts: pa.Array) -> pa.Array:
        """Permute PII values. Texts that cannot match return null to avoid a copy to the JVM."""
        candidate_mask = pc.match_substring_regex(texts, "[0-9@]").to_pylist()
        pairs = zip(texts, candidate_mask, strict=True)
        return pa.array(
            [
                replace_values(cipher, text.as_py()) if is_candidate else None
                for text, is_candidate in pairs
            ],
            _RESULT_TYPE,
        )

    permuted = docs.select(row_as_struct(), permute("text").alias("new")).selectExpr(
        "row",
        "coalesce(new.text, row.text) AS text",
        "coalesce(new.pseudonyms, array()) AS pseudonyms",
    )
    return unwrap(permuted, "text", "pseudonyms")
