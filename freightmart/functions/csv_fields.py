"""Spark SQL expressions for parsing the carrier's CSV format.

Fields are comma-delimited. A field enclosed in double quotes may contain commas, line breaks and
escaped (doubled) quotes. An unquoted empty field is null and `""` is the empty string.

Spark's built-in CSV parser and casts accept input that these rules reject (a stray quote, `2024`
as a date), so relying on them would let corrupt records through. The expressions are SQL strings
because the loader composes several of them for each of about a hundred columns.
"""

# Possessive quantifiers never backtrack, so matching takes linear time on text of any length.
_QUOTED_TEXT = r'(?:[^"]++|"")*+'
_FIELD = rf'(?:"{_QUOTED_TEXT}"|[^,"]*+)'
_RECORD = rf"\A(?:{_FIELD},)*+{_FIELD}\z"

# Match the first, middle and last physical lines of a multiline record.
RECORD_START_PATTERN = rf'\A(?:{_FIELD},)*+"{_QUOTED_TEXT}\z'
RECORD_CONTINUATION_PATTERN = (
    rf'\A{_QUOTED_TEXT}(?:",(?:{_FIELD},)*+"{_QUOTED_TEXT})?\z'
)
RECORD_END_PATTERN = rf'\A{_QUOTED_TEXT}"(?:,{_FIELD})*+\r?\z'

_INTEGER = r"[+-]?[0-9]+"
_DATE = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TYPE_PATTERNS = {
    "smallint": _INTEGER,
    "int": _INTEGER,
    "bigint": _INTEGER,
    "decimal": _INTEGER + r"(?:\.[0-9]+)?",
    "date": _DATE,
    "timestamp_ntz": _DATE + r" [0-9]{2}:[0-9]{2}:[0-9]{2}(?:\.[0-9]{1,6})?",
}
_TRUE = "(?i:true|t|yes|y|on|1)"
_FALSE = "(?i:false|f|no|n|off|0)"


def split_fields(record: str) -> str:
    """Return SQL that splits a record into unquoted fields; null on invalid quoting or UTF-8."""
    return f"""
        transform(
            CASE WHEN NOT is_valid_utf8({record}) THEN NULL
                 WHEN NOT contains({record}, '"') THEN split({record}, ',')
                 WHEN {record} RLIKE r'{_RECORD}'
                     THEN regexp_extract_all({record} || ',', r'({_FIELD}),', 1)
            END,
            field -> CASE WHEN startswith(field, '"')
                              THEN replace(substr(field, 2, length(field) - 2), '""', '"')
                          WHEN field != '' THEN field
                     END)"""


def parse_field(raw_expr: str, data_type: str) -> str:
    """Return SQL that parses a field as `data_type`; null if the field is null or invalid."""
    if data_type == "string":
        return raw_expr
    if data_type == "boolean":
        is_true = _matches_pattern(raw_expr, _TRUE)
        is_false = _matches_pattern(raw_expr, _FALSE)
        return f"CASE WHEN {is_true} THEN true WHEN {is_false} THEN false END"
    pattern = _TYPE_PATTERNS[data_type.partition("(")[0]]
    return f"CASE WHEN {_matches_pattern(raw_expr, pattern)} THEN try_cast({raw_expr} AS {data_type}) END"


def _matches_pattern(raw_expr: str, pattern: str) -> str:
    return rf"{raw_expr} RLIKE r'\A *{pattern} *\z'"
