r"""Parse and format the feeds' CSV dialect.

A field that starts with a double quote extends to the closing quote, which must end the field, and a
doubled quote inside it is an escaped quote. Other quotes and backslashes are literal. An unquoted field that is
empty or ``\N`` is null. Spark's CSV reader silently repairs malformed quoting and skips empty lines,
so these expressions are needed to identify which records to reject.
"""

from collections.abc import Iterable
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F

_NULL_TOKENS = ("", r"\N")
_OPEN_TOKEN = '"(?:[^"]++|"")*+'
_TOKEN = f'{_OPEN_TOKEN}"|(?!")[^,]*+'
# Each match starts where the previous one ended, so matching stops at the first malformed field.
_TOKEN_AND_COMMA = rf"\G({_TOKEN}),"


def strip_carriage_return(line: Column) -> Column:
    """Remove the single trailing carriage return left by a Windows (CRLF) line ending."""
    return F.when(line.endswith("\r"), F.left(line, F.length(line) - 1)).otherwise(line)


def split_tokens(record: Column) -> Column:
    """Split a record into tokens, preserving quotes and stopping at the first field with malformed quoting."""
    regex_tokens = F.regexp_extract_all(
        F.concat(record, F.lit(",")), F.lit(_TOKEN_AND_COMMA)
    )
    return F.when(record.contains('"'), regex_tokens).otherwise(F.split(record, ","))


def has_broken_quoting(record: Column, tokens: Column) -> Column:
    """Return whether ``split_tokens`` stopped before the end of the record."""
    return record.contains('"') & (F.concat_ws(",", tokens) != record)


def ends_inside_quotes(text: Column) -> Column:
    """Return whether an otherwise well-formed record prefix ends inside a quoted field."""
    return text.contains('"') & text.rlike(rf"\A(?:(?:{_TOKEN}),)*+{_OPEN_TOKEN}\z")


def separator_count(text: Column) -> Column:
    """Count the field delimiters in a record prefix, or return null if its quoting is malformed."""
    closed_text = F.when(
        ends_inside_quotes(text), F.concat(text, F.lit('"'))
    ).otherwise(text)
    tokens = split_tokens(closed_text)
    return F.when(~has_broken_quoting(closed_text, tokens), F.size(tokens) - 1)


def parse_token(token: Column) -> Column:
    """Parse a token into its unquoted string value, or null for a null token."""
    unquoted = F.replace(
        token.substr(F.lit(2), F.length(token) - 2), F.lit('""'), F.lit('"')
    )
    return F.when(token.startswith('"'), unquoted).when(
        ~token.isin(*_NULL_TOKENS), token
    )


def format_record(values: Iterable[Column]) -> Column:
    """Format values as a CSV record that round-trips through ``split_tokens`` and ``parse_token``."""
    return F.concat_ws(",", *map(_format_token, values))


def _format_token(value: Column) -> Column:
    """Format a value, quoting only when needed because records without quotes are much faster to split."""
    needs_quotes = reduce(
        or_,
        map(value.contains, ",\r\n"),
        value.isin(*_NULL_TOKENS) | value.startswith('"'),
    )
    quote = F.lit('"')
    quoted = F.concat(quote, F.replace(value, quote, F.lit('""')), quote)
    return F.when(value.isNull(), "").when(needs_quotes, quoted).otherwise(value)
