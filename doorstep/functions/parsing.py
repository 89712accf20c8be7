"""Strict parsers for numbers, dates, timestamps, CSV and JSON in string columns.

Spark's built-in casts are lenient: they accept ``' 7 '`` as a number and ``'2018'`` as a date.
These expressions return null unless the input matches the exact format.
"""

from doorstep.functions.sql import literal

_DATE = r"(?!0000)\d{4}-\d\d-\d\d"
_DECIMAL = r"[+-]?(\d+(\.\d*)?|\.\d+)"

# Possessive quantifiers keep matching linear and avoid stack overflows on large fields.
_QUOTED_TEXT = r'(?:[^"]++|"")*+'
_CSV_FIELD = rf'(?:"{_QUOTED_TEXT}"?+)?+(?:[^,\r\n]++|\r(?!\n))*+'
_CSV_RECORD = rf"(?:\A\x{{FEFF}})?+(?!\r?\n|\z)({_CSV_FIELD}(?:,{_CSV_FIELD})*+)"

_JSON_OPTIONS = {
    "allowSingleQuotes": False,
    "allowNonNumericNumbers": False,
    **dict.fromkeys(("maxStringLen", "maxNumLen", "maxNestingDepth"), 2**31 - 1),
}


def _strict_cast(text: str, pattern: str, data_type: str) -> str:
    anchored_pattern = literal(rf"\A{pattern}\z")
    return f"IF({text} RLIKE {anchored_pattern}, try_cast({text} AS {data_type}), NULL)"


def parse_int(text: str) -> str:
    """Parse an integer within the INT range."""
    return _strict_cast(text, r"[+-]?\d+", "INT")


def parse_decimal(text: str) -> str:
    """Parse a decimal number without an exponent as a double."""
    return _strict_cast(text, _DECIMAL, "DOUBLE")


def parse_number(text: str) -> str:
    """Parse a decimal number with an optional exponent as a double."""
    return _strict_cast(text, _DECIMAL + r"([eE][+-]?\d+)?", "DOUBLE")


def parse_date(text: str) -> str:
    """Parse a valid date in yyyy-MM-dd format."""
    return _strict_cast(text, _DATE, "DATE")


def parse_minute(text: str) -> str:
    """Parse a valid timestamp in yyyy-MM-ddTHH:mm format."""
    return _strict_cast(text, _DATE + r"T\d\d:\d\d", "TIMESTAMP_NTZ")


def parse_timestamp(text: str) -> str:
    """Parse a valid timestamp in yyyy-MM-dd HH:mm:ss format."""
    return _strict_cast(text, _DATE + r" \d\d:\d\d:\d\d", "TIMESTAMP_NTZ")


def split_csv_records(text: str) -> str:
    """Split CSV into records, header first, keeping quoted newlines and skipping blank lines."""
    return f"regexp_extract_all({text}, {literal(_CSV_RECORD)}, 1)"


def parse_csv_header(text: str) -> str:
    """Extract the column names from the first CSV record."""
    return parse_csv_fields(f"regexp_extract({text}, {literal(_CSV_RECORD)}, 1)")


def parse_csv_fields(record: str) -> str:
    """Split a CSV record into unquoted fields, preserving whitespace and backslashes."""
    field_pattern = literal(f",({_CSV_FIELD})")
    quoted_pattern = literal(rf'\A"({_QUOTED_TEXT})"?')
    return f"""
        IF(contains({record}, '"'),
           transform(
               regexp_extract_all(',' || {record}, {field_pattern}, 1),
               raw -> IF(startswith(raw, '"'),
                         replace(regexp_replace(raw, {quoted_pattern}, '$1'), '""', '"'),
                         raw)),
           split({record}, ','))"""


def parse_json(text: str, data_type: str) -> str:
    """Parse JSON as ``data_type``. A type mismatch nulls that field and possibly the others.

    Duplicate keys keep the last value. String length, number length and nesting are unlimited.
    """
    options = ", ".join(f"'{name}', '{value}'" for name, value in _JSON_OPTIONS.items())
    return f"from_json({text}, {literal(data_type)}, map({options}))"


def split_json_array(text: str) -> str:
    """Split a JSON array into element strings, or return null if it isn't exactly one array.

    Spark ignores trailing content after the first JSON value. To detect it, the input is wrapped
    in an outer array with its own hash as a sentinel. The sentinel is parsed as the second element
    only if the input has no trailing content.
    """
    wrapped = parse_json(
        f"'[' || {text} || ',[' || xxhash64({text}) || ']]'", "array<array<string>>"
    )
    sentinel_matches = f"get(pair, 1) = array(string(xxhash64({text})))"
    return (
        f"transform(array({wrapped}), pair -> IF({sentinel_matches}, pair[0], NULL))[0]"
    )
