"""The CSV dialect for seeds and caches, chosen so that every value round-trips unchanged."""

from uuid import uuid4

_DIALECT = {
    "header": "true",
    "encoding": "UTF-8",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}

# Multiline CSV files aren't splittable across tasks, so keep each file small.
_MAX_RECORDS_PER_FILE = 250_000


def write_options() -> dict[str, str]:
    """Return options that write null as an empty field and an empty string as a pair of quotes."""
    return _DIALECT | {"maxRecordsPerFile": str(_MAX_RECORDS_PER_FILE)}


def read_options() -> dict[str, str]:
    """Return options that read this dialect and fail on a header mismatch or malformed value."""
    return _DIALECT | {
        "multiLine": "true",
        "mode": "FAILFAST",
        "enforceSchema": "false",
        # Unquoted empty fields are always read as null. A sentinel that never occurs in the data
        # prevents quoted empty strings from becoming null too.
        "nullValue": uuid4().hex,
    }
