"""String helpers for parsing values, deriving names from ids and formatting CSV."""

from __future__ import annotations

from collections.abc import Sequence
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F

# Naming convention for per-competitor columns in wide tables and model terms.
COMP_PRICE_PREFIX = "comp_price_raw__"
LOG_COMP_PRICE_PREFIX = "log_comp_price_raw__"
MISSING_SUFFIX = "_missing"
LOG_OWN_PRICE = "log_own_price_selected"
OWN_PRICE_MISSING = "own_price_selected_missing"

_DECIMAL_PATTERN = r"\A *[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)? *\z"
_ISO_DATE_PATTERN = r"\A *(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} *\z"
# Escaping can triple a name's length, and file systems limit names to 255 bytes.
_MAX_NAME_LENGTH = 80


def parse_number(column: Column) -> Column:
    """Parse a decimal string as a double, returning null if invalid and infinity on overflow."""
    return F.when(column.rlike(_DECIMAL_PATTERN), column).try_cast("double")


def parse_date(column: Column) -> Column:
    """Parse a ``yyyy-MM-dd`` string, returning null if it is not a valid date."""
    return F.when(column.rlike(_ISO_DATE_PATTERN), column.try_cast("date"))


def to_column_token(identifier: Column | str) -> Column:
    """Normalise an id to lowercase letters, digits and underscores. Distinct ids may collide."""
    sanitized = F.btrim(F.regexp_replace(identifier, "[^A-Za-z0-9]+", "_"), F.lit("_"))
    # The string is now ASCII-only, so avoid lower(), which makes every executor load the Unicode case tables.
    token = F.translate(sanitized, ascii_uppercase, ascii_lowercase)
    return F.coalesce(F.nullif(token, F.lit("")), F.lit("unknown"))


def to_folder_name(id_col: str) -> Column:
    """Return a folder name for an id: the id itself if it is short ASCII, otherwise its token plus a hash."""
    byte_length = F.octet_length(id_col)
    is_short_ascii = byte_length.between(1, _MAX_NAME_LENGTH) & (
        byte_length == F.length(id_col)
    )
    prefix = F.substring(to_column_token(id_col), 1, _MAX_NAME_LENGTH)
    return F.when(is_short_ascii, F.col(id_col)).otherwise(
        F.concat_ws("-", prefix, F.sha2(id_col, 224))
    )


def add_affixes(prefix: str, column: Column | str, suffix: str = "") -> Column:
    """Add a literal prefix and suffix to the values of ``column``."""
    return F.concat(F.lit(prefix), column, F.lit(suffix))


def is_price_term(col_name: str) -> Column:
    """Check whether the model term or feature in ``col_name`` is a log price."""
    return (F.col(col_name) == LOG_OWN_PRICE) | F.col(col_name).startswith(
        LOG_COMP_PRICE_PREFIX
    )


def to_csv_line(columns: Sequence[tuple[str, str]]) -> Column:
    """Format ``(name, dtype)`` columns as a CSV line, writing nulls as empty fields and quoting as needed."""

    def format_field(name: str, dtype: str) -> Column:
        text = F.col(name).cast("string")
        if dtype == "string":
            quoted = add_affixes('"', F.replace(text, F.lit('"'), F.lit('""')), '"')
            text = F.when(text.rlike(r'[",\r\n]|\A\z'), quoted).otherwise(text)
        return F.coalesce(text, F.lit(""))

    return F.concat_ws(",", *(format_field(name, dtype) for name, dtype in columns))
