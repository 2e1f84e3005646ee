"""SQL expressions for parsing RFC 4180 CSV text stored in a column.

All regex quantifiers are possessive, so matching takes linear time and cannot overflow the stack.
"""

from __future__ import annotations

# An escaped quote ("") matches as two adjacent quoted runs. Unquoted commas and newlines delimit.
FIELD_PATTERN = r'(?:"[^"]*+")*+[^,\r\n]*+'
RECORD_PATTERN = rf"(?:\A\uFEFF)?+(?=[^\r\n])({FIELD_PATTERN}(?:,{FIELD_PATTERN})*+)"

# Only a leading quote opens a quoted field. Elsewhere, as in 5" tube, it is a literal character.
UNCLOSED_QUOTE_PATTERN = r'\A(?:(?:"[^"]*+")*+(?!")[^,]*+,)*+(?:"[^"]*+")*+"[^"]*+\z'
# Text after a closing quote is allowed in single-line fields. In a multiline field, it means that a
# later field's opening quote closed an unmatched quote, merging the records in between.
CLOSED_FIELD_PATTERN = r'(?>(?:"[^"]*+")++(?=,|\r?\z)|(?:"[^"\n]*+")*+(?!")[^,\n]*+)'
CLOSED_RECORD_PATTERN = rf"\A{CLOSED_FIELD_PATTERN}(?:,{CLOSED_FIELD_PATTERN})*+\r?\z"


def split_csv_records(text: str) -> str:
    """Return SQL that splits CSV text into records, skipping a leading BOM and empty lines."""
    return f"regexp_extract_all({text}, r'{RECORD_PATTERN}')"


def split_csv_fields(record: str) -> str:
    """Return SQL for a record's fields with quotes intact, using a plain split if it has none."""
    regex_split = f"regexp_extract_all(concat({record}, ','), r'({FIELD_PATTERN}),')"
    return f"""if(contains({record}, '"'), {regex_split}, split({record}, ','))"""


def unquote(field: str) -> str:
    """Return SQL that strips a field's enclosing quotes and unescapes doubled quotes."""
    inner = f"substring({field}, 2, length({field}) - 2)"
    return f"""if(startswith({field}, '"'), replace({inner}, '""', '"'), {field})"""


def parse_csv_header(text: str) -> str:
    """Return SQL for the array of column names in the first record; empty if there is no record."""
    header = f"regexp_extract({text}, r'{RECORD_PATTERN}')"
    return f"if({header} <> '', transform({split_csv_fields(header)}, f -> {unquote('f')}), array())"
