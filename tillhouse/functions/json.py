"""Strict, lossless JSON parsing built on Spark's two built-in parsers.

``from_json`` is several times faster than the variant parser, but it converts unquoted decimals
to doubles, fails on mixed-type arrays and cannot distinguish ``[1]`` from ``"[1]"``. It is used as
the fast path when none of these limitations apply, with the variant parser as the fallback.

A *record* is a JSON object stored as ``struct<fields, quoted>``. ``fields`` maps each key to its
value as text: the content of a string, a number in plain notation, or the JSON of an array or
object. ``quoted`` lists the keys whose value is a string that only looks like an array or object.
"""

import secrets
from collections.abc import Callable, Sequence

from tillhouse.functions.sql import let, literal, full_match

_STRICT_JSON_OPTIONS = """map(
    'allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false',
    'columnNameOfCorruptRecord', 'corrupt')"""

# Matches values that require the variant parser. False positives only affect performance.
_NEEDS_VARIANT_PATTERN = (
    r"[:,\[]\s*+(?:"
    # A string that starts with a bracket, possibly Unicode-escaped.
    r'"(?:[\[{]|\\u00[57])'
    # An unquoted number with a fraction or exponent, unless it round-trips through a double.
    r"|-?+(?![1-9][0-9]{0,6}+\.[0-9]{0,7}[1-9]\b)[0-9]++[.eE])"
)

# Random so that input cannot forge it. Used as the wrapper sentinel and to mark quoted numbers.
_NUMBER_MARKER = f"seal{secrets.token_hex(8)}"

# Skips strings and short plain numbers to match the next number a variant would store as a double.
_LOSSY_NUMBER_PATTERN = (
    r'\G((?:[^"0-9-]++|"(?:[^"\\]++|\\.)*+"|[-0-9.]{1,38}+(?![-0-9.eE]))*+)'
    r"(-?+(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?+(?:[eE][-+]?+[0-9]++)?+)(?=\s*+[,\]}])"
)
_NUMBER_PARTS_PATTERN = r"^(-?)([0-9]+)\.?([0-9]*)(?:[eE]([-+]?0*[0-9]{1,4}))?$"

# No other JSON value starts with this letter, so it can mark strings.
STRING_TAG = "s"
_STRING_VALUE_START_PATTERN = r'"\s*+:\s*+"'


def parse(text: str, shape: str) -> str:
    """Parse JSON as the Spark type ``shape``, returning null if it is invalid or does not match.

    Both parsers ignore content after the first value, so the input is wrapped before parsing. Extra
    values change the wrapper's size, and closing the wrapper early drops the trailing sentinel.
    """
    wrapped = f"""concat('{{"{_NUMBER_MARKER}":{{"json":[', {text}, '],"{_NUMBER_MARKER}":[]}}}}')"""
    schema = f"{_NUMBER_MARKER} map<string, array<{shape}>>, corrupt string"
    return let(
        "parsed",
        f"from_json({wrapped}, '{schema}', {_STRICT_JSON_OPTIONS})",
        f"""IF(parsed.corrupt IS NULL AND map_keys(parsed.{_NUMBER_MARKER}) = array('json', '{_NUMBER_MARKER}')
                   AND size(parsed.{_NUMBER_MARKER}.json) = 1,
               parsed.{_NUMBER_MARKER}.json[0], NULL)""",
    )


def parse_variant(text: str, shape: str = "variant") -> str:
    """Parse JSON as ``shape``, returning null if invalid. Mismatched values are cast or nulled."""
    return let(
        "parsed",
        f"""try_parse_json(concat('[', {text}, ',"{_NUMBER_MARKER}"]'))""",
        f"""IF(try_variant_get(parsed, '$[1]', 'string') = '{_NUMBER_MARKER}',
               try_variant_get(parsed, '$[0]', '{shape}'), NULL)""",
    )


def parse_exact(text: str, shape: str = "variant") -> str:
    """Parse JSON like ``parse_variant``, preserving numeric precision.

    Numbers with an exponent or more than 38 digits are parsed as marked strings, which
    ``variants_to_record`` and ``variant_to_json`` restore.
    """
    replacement = literal(f'$1"{_NUMBER_MARKER}$2"')
    return parse_variant(
        f"regexp_replace({text}, {literal(_LOSSY_NUMBER_PATTERN)}, {replacement})",
        shape,
    )


def variant_to_json(value: str) -> str:
    """Serialize a variant from ``parse_exact`` as compact JSON with sorted keys."""
    return _restore_marked_numbers(f"to_json({value})")


def _restore_marked_numbers(text: str) -> str:
    """Replace each marked number, quoted or not, with its plain decimal notation."""
    number = let(
        "number", """substring_index(part, '"', 1)""", _normalize_number("number")
    )
    suffix = """regexp_replace(part, '^[^"]*"?', '')"""
    split = f"""split(marked, '"?{_NUMBER_MARKER}')"""
    parts = f"transform({split}, (part, i) -> IF(i = 0, part, {number} || {suffix}))"
    return let(
        "marked",
        text,
        f"IF(contains(marked, '{_NUMBER_MARKER}'), array_join({parts}, ''), marked)",
    )


def parse_mixed(text: str, shape: str) -> str:
    """Parse JSON like ``parse``, falling back to the variant parser on type mismatches."""
    return f"coalesce({parse(text, shape)}, {parse_variant(text, shape)})"


def _extract_at_path(
    parser: Callable[[str, str], str], text: str, path: Sequence[str], shape: str
) -> str:
    """Extract the value of type ``shape`` at the given key path."""
    for key in reversed(path):
        shape = f"struct<{key}: {shape}>"
    return ".".join([parser(text, shape), *path])


def has_object(text: str, key: str) -> str:
    """Check whether ``text`` is valid JSON with an object under ``key``."""
    return f"({_extract_at_path(parse, text, [key], 'struct<>')} IS NOT NULL)"


def count_objects_in_array(text: str, key: str) -> str:
    """Count the objects in the array under ``key``, returning null if there is no such array."""
    return f"array_size(array_compact({_extract_at_path(parse_mixed, text, [key], 'array<struct<>>')}))"


def record(text: str, key: str, selected_fields: Sequence[str] = ()) -> str:
    """Parse the object under ``key`` as a record, with null ``fields`` if there is no such object.

    If ``selected_fields`` is given, other fields may be omitted.
    """
    if selected_fields:
        shape = f"struct<{', '.join(f'{name}: string' for name in selected_fields)}>"
        pairs = ", ".join(f"'{name}', found.{name}" for name in selected_fields)
        extracted = _extract_at_path(parse, text, [key], shape)
        fast = _strings_to_record(
            let("found", extracted, f"IF(found IS NULL, NULL, map({pairs}))")
        )
    else:
        fast = _strings_to_record(
            _extract_at_path(parse, text, [key], "map<string, string>")
        )
    exact = variants_to_record(
        _extract_at_path(parse_exact, text, [key], "map<string, variant>")
    )
    return f"IF({_needs_variant(text)}, {exact}, {fast})"


def records(text: str, *path: str) -> str:
    """Parse the array at ``path`` into one record per element.

    Non-object elements keep their position and have null ``fields``.
    """
    string_maps = _extract_at_path(parse, text, path, "array<map<string, string>>")
    variant_maps = _extract_at_path(
        parse_exact, text, path, "array<map<string, variant>>"
    )
    fast = f"transform({string_maps}, item -> {_strings_to_record('item')})"
    exact = f"transform({variant_maps}, item -> {variants_to_record('item')})"
    return f"coalesce(IF({_needs_variant(text)}, NULL, {fast}), {exact})"


def _needs_variant(text: str) -> str:
    return f"({text} RLIKE {literal(_NEEDS_VARIANT_PATTERN)})"


def _strings_to_record(string_map: str) -> str:
    return f"named_struct('fields', {string_map}, 'quoted', CAST(array() AS array<string>))"


def variants_to_record(variant_map: str) -> str:
    """Convert a ``map<string, variant>`` from ``parse_exact`` to a record."""
    return let(
        "variants",
        variant_map,
        f"""named_struct(
            'fields', transform_values(variants, (k, v) -> {_restore_marked_numbers("CAST(v AS string)")}),
            'quoted', map_keys(map_filter(variants, (k, v) -> {_starts_with_bracket(string("v"))})))""",
    )


def _normalize_number(number: str) -> str:
    """Expand a JSON number's exponent and strip redundant zeros; leave it as is beyond 1e9999."""
    sign, integer, fraction, exponent = (
        f"regexp_extract({number}, {literal(_NUMBER_PARTS_PATTERN)}, {group})"
        for group in range(1, 5)
    )
    padded = f"concat(repeat('0', -shift), {integer}, {fraction}, repeat('0', shift))"
    decimal = f"overlay({padded}, '.', length({integer}) + greatest(shift, 0) + 1, 0)"
    trimmed = (
        f"regexp_replace(trim(TRAILING '0' FROM {decimal}), '^0+(?=[0-9])|[.]$', '')"
    )
    signed = let("digits", trimmed, f"IF(digits = '0', digits, {sign} || digits)")
    normalized = let("shift", f"coalesce(try_cast({exponent} AS int), 0)", signed)
    return f"IF({integer} = '', {number}, {normalized})"


def _starts_with_bracket(text: str) -> str:
    return f"(startswith({text}, '[') OR startswith({text}, '{{'))"


def is_nested(text: str, key: str, quoted_keys: str) -> str:
    """Check whether a record's value under ``key`` is an array or object; null for null input."""
    return (
        f"({_starts_with_bracket(text)} AND NOT array_contains({quoted_keys}, {key}))"
    )


def string(value: str) -> str:
    """Return a string variant's content, or null for other types. Only strings cast to binary."""
    return f"CAST(try_cast({value} AS binary) AS string)"


def integer_digits(value: str) -> str:
    """Return an integer variant's digits, even beyond 64 bits, or null for other types."""
    is_integer = full_match(
        f"schema_of_variant({value})", r"BIGINT|DECIMAL\((?:19|[23][0-9]),0\)"
    )
    return f"IF({is_integer}, CAST({value} AS string), NULL)"


def parse_tagged_object(text: str, key: str) -> str:
    """Parse the object under ``key`` into a map whose values encode their JSON type.

    The first character of a value determines its ``kind``. Strings are prefixed with
    ``STRING_TAG`` and are the only values guaranteed to keep their exact content.
    """
    fast = _extract_at_path(
        parse, _tag_string_values(text), [key], "map<string, string>"
    )
    fallback = _extract_at_path(parse_variant, text, [key], "map<string, variant>")
    return f"coalesce({fast}, {_tag_variants(fallback)})"


def parse_tagged_objects(text: str, key: str) -> str:
    """Parse each element of the array under ``key`` as in ``parse_tagged_object``."""
    fast = _extract_at_path(
        parse, _tag_string_values(text), [key], "array<map<string, string>>"
    )
    fallback = _extract_at_path(
        parse_variant, text, [key], "array<map<string, variant>>"
    )
    return f"coalesce({fast}, transform({fallback}, item -> {_tag_variants('item')}))"


def _tag_string_values(text: str) -> str:
    """Insert ``STRING_TAG`` after each quote that appears to open a string value.

    A false match inserts the tag after a closing quote, which makes the JSON invalid.
    """
    return f"regexp_replace({text}, {literal(_STRING_VALUE_START_PATTERN)}, '$0{STRING_TAG}')"


def _tag_variants(variant_map: str) -> str:
    tagged = f"coalesce('{STRING_TAG}' || {string('v')}, CAST(v AS string))"
    return f"transform_values({variant_map}, (k, v) -> {tagged})"


def kind(tagged: str) -> str:
    """Return the JSON type of a tagged value: string, number, boolean, null, array or object."""
    return f"""CASE coalesce(substr({tagged}, 1, 1), 'n')
        WHEN '{STRING_TAG}' THEN 'string' WHEN 'n' THEN 'null' WHEN 't' THEN 'boolean'
        WHEN 'f' THEN 'boolean' WHEN '[' THEN 'array' WHEN '{{' THEN 'object' ELSE 'number' END"""


def members(value: str) -> str:
    """Return a variant's array elements or object values, or null for a scalar."""
    values = f"map_values(try_cast({value} AS map<string, variant>))"
    return f"coalesce(try_cast({value} AS array<variant>), {values})"


def canonicalize_json(text: str) -> str:
    """Rewrite valid JSON in compact form with sorted keys."""
    return variant_to_json(parse_exact(text))
