"""Column expressions that turn a raw line into delimited text fields.

All of them are built-in Spark expressions, so they run inside whole-stage
codegen on the executors; no Python touches a row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tradeflow.specs import NULL_TOKENS, TRIM_CHARS

# One delimited field: either a quoted field, which runs to its closing quote
# ('""' inside stands for one quote) plus any text up to the next separator,
# or an unquoted run of non-separators. An unclosed quote runs to the end.
# Each field is matched with the separator before it.
_FIELD_PATTERN = r'{sep}("(?:[^"]|"")*+(?:"[^{sep}]*)?|[^{sep}]*)'
# The repetition is possessive: it never gives characters back, so a long field needs no deep stack.
_QUOTED_HEAD = r'^"((?:[^"]|"")*+)"?'
_BLANK = r"^[ \t]*$"


def decode_line(line: Column, encoding: str = "ISO-8859-1") -> Column:
    """Raw line bytes as text in the source encoding."""
    return F.decode(line, encoding)


def is_blank(text: Column) -> Column:
    """True for an empty line or one of only spaces and tabs."""
    return text.rlike(_BLANK)


def split_fields(text: Column, separator: str = ";") -> Column:
    """Split a line into its raw (still quoted) fields.

    Lines without a quote take the cheap literal split; others go through the
    quote-aware tokenizer, so a quoted separator never shifts positions.
    """
    sep = _regex_escape(separator)
    pattern = _FIELD_PATTERN.format(sep=sep)
    return F.when(
        ~text.contains('"'), F.split(text, sep, -1)
    ).otherwise(F.regexp_extract_all(F.concat(F.lit(separator), text), F.lit(pattern), 1))


def field_count(text: Column, fields: Column) -> Column:
    """Number of fields of a line; a blank line has none."""
    return F.when(is_blank(text), F.lit(0)).otherwise(F.size(fields))


_TOKEN_LIST = ", ".join("'" + t + "'" for t in NULL_TOKENS)


def null_if_token_named(name: str) -> Column:
    """Null for an empty field or a missing-value token, compared untrimmed.

    One SQL expression over a named column: a single call to build, which
    matters when many fields are extracted."""
    c = f"`{name}`"
    return F.expr(f"CASE WHEN {c} <> '' AND {c} NOT IN ({_TOKEN_LIST}) THEN {c} END")


def unquoted_field(fields: str, position: int) -> Column:
    """One element of a named field array without its quoting, as one SQL
    expression; null when the line has no such field.

    Doubled quotes stand for one quote up to the closing quote only: what
    follows it is kept as it is."""
    f = f"get(`{fields}`, {position})"
    return F.expr(
        f"CASE WHEN startswith({f}, '\"') "
        f"THEN concat(replace(regexp_extract({f}, '{_QUOTED_HEAD}', 1), '\"\"', '\"'), "
        f"regexp_replace({f}, '{_QUOTED_HEAD}', '')) ELSE {f} END"
    )


def trim_text(value: Column) -> Column:
    """Strip surrounding white space, no-break space included."""
    return F.btrim(value, F.lit(TRIM_CHARS))


def _regex_escape(s: str) -> str:
    return "".join("\\" + ch if ch in r"\.^$|?*+()[]{}" else ch for ch in s)
