"""SQL expressions that split CSV records into fields and parse fields into typed values.

The regexes use only possessive quantifiers, so stack usage is constant regardless of field length.
"""

from __future__ import annotations

from callsheet.functions.expressions import literal, is_in

# Field values treated as null, whether quoted or not.
MISSING_TOKENS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "#N/A",
    "<NA>",
    "NULL",
    "null",
    "NaN",
    "nan",
    "None",
)

_INTEGER_PATTERN = literal(r"\A *+[+-]?+[0-9]++ *+\z")
_WHOLE_NUMBER_PATTERN = literal(r"\A *+([+-]?+[0-9]++)\.0*+ *+\z")
_DECIMAL_PATTERN = literal(
    r"\A *+[+-]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?+[0-9]++)?+ *+\z"
)
_EXPONENT_PATTERN = literal(r"[eE][+-]?+[0-9]{1,3}+ *+\z")
_BOOLEAN_PATTERN = literal(r"(?i)\A(?:true|false)\z")
_FIELD_PATTERN = literal(r'\G("(?:[^"]++|"")*+"|(?!")[^,\n]*+),')
# Matches text ending inside a quoted field. Only a leading quote opens a quoted field.
UNCLOSED_QUOTE_PATTERN = r'(?:(?:"(?:[^"]++|"")*+"|(?!"))[^,]*+,)*+"(?:[^"]++|"")*+'


def ends_inside_quotes(line: str, *, begins_quoted: bool = False) -> str:
    """Check whether a line ends inside a quoted field, given whether it starts inside one."""
    prefixed_line = f"""('"' || {line})""" if begins_quoted else line
    pattern = literal(rf"\A{UNCLOSED_QUOTE_PATTERN}\z")
    return f"""if(contains({line}, '"'), {prefixed_line} rlike {pattern}, {literal(begins_quoted)})"""


def split_raw_fields(record: str) -> str:
    """Split a record into fields, keeping quotes. Stop at the first field with malformed quoting."""
    return (
        f"""if(contains({record}, '"'),"""
        f" regexp_extract_all({record} || ',', {_FIELD_PATTERN}, 1), split({record}, ','))"
    )


def is_misquoted(record: str, fields: str) -> str:
    """Check for malformed quoting, where rejoining the raw fields does not reproduce the record."""
    return f"""(contains({record}, '"') and array_join({fields}, ',') != {record})"""


def parse_field(raw_field: str) -> str:
    """Unquote a raw field without trimming it, mapping missing-value tokens to null."""
    null_tokens = [*MISSING_TOKENS, *(f'"{token}"' for token in MISSING_TOKENS)]
    return (
        f"case when {is_in(raw_field, null_tokens)} then null"
        f""" when startswith({raw_field}, '"')"""
        f""" then replace(substring({raw_field}, 2, length({raw_field}) - 2), '""', '"') else {raw_field} end"""
    )


def is_integer(text: str) -> str:
    """Check whether the text is an optionally signed integer that fits in 64 bits."""
    fits_bigint = (
        f"(octet_length({text}) < 19 or try_cast({text} as bigint) is not null)"
    )
    return f"(not contains({text}, '.') and {text} rlike {_INTEGER_PATTERN} and {fits_bigint})"


def is_decimal(text: str) -> str:
    """Check whether the text is a number, with an optional decimal point and exponent."""
    return f"({text} rlike {_DECIMAL_PATTERN})"


def is_boolean(text: str) -> str:
    """Check whether the text is 'true' or 'false', ignoring case."""
    return f"({text} rlike {_BOOLEAN_PATTERN})"


def try_parse(text: str, sql_type: str) -> str:
    """Parse text as ``sql_type``, yielding null if invalid. '7.0' is a valid bigint; '7.5' is not."""
    if sql_type == "string":
        return text
    if sql_type == "boolean":
        return f"if({is_boolean(text)}, lower({text}) = 'true', null)"
    if sql_type == "double":
        return f"if({is_decimal(text)}, try_cast({text} as double), null)"
    if sql_type == "bigint":
        # Cast via decimal, because double would lose precision for IDs above 2**53.
        as_decimal = f"try_cast({text} as decimal(38, 18))"
        is_integral = f"{as_decimal} % 1 = 0 and double({as_decimal}) = try_cast({text} as double)"
        return (
            f"case when {text} rlike {_INTEGER_PATTERN} then try_cast({text} as bigint)"
            f" when {is_decimal(text)} and {text} rlike {_EXPONENT_PATTERN}"
            f" then if({is_integral}, try_cast({as_decimal} as bigint), null)"
            f" else try_cast(nullif(regexp_extract({text}, {_WHOLE_NUMBER_PATTERN}, 1), '') as bigint) end"
        )
    raise ValueError(f"Text cannot be parsed as {sql_type}.")
