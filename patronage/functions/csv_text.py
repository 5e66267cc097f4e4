"""Parse CSV documents stored in a column.

`from_csv` parses a single record with a fixed column order. Input files have multiple records, quoted line
breaks and varying column orders, so they are split with regular expressions. The patterns never backtrack,
which keeps runtime linear and stack depth constant for fields of any length.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

_FIELD = r'(?:"(?:[^"]++|"")*+")?+(?:[^,\r\n]++|\r(?!\n))*+'
_NEXT_RECORD = rf"\G(?:\r?\n)*+(?!\z)({_FIELD}(?:,{_FIELD})*+)"


def split_records(document: Column) -> Column:
    """Split a document into records, including the header and skipping empty lines."""
    return F.regexp_extract_all(document, F.lit(_NEXT_RECORD), 1)


def split_raw_fields(record: Column) -> Column:
    """Split a record into fields, preserving their quotes."""
    quote_aware_split = F.regexp_extract_all(
        F.concat(F.lit(","), record), F.lit(f",({_FIELD})"), 1
    )
    return F.when(record.contains('"'), quote_aware_split).otherwise(
        F.split(record, ",")
    )


def unquote(field: Column) -> Column:
    """Strip a field's enclosing quotes and unescape the doubled quotes inside them."""
    inner = F.substring(field, 2, F.length(field) - 2)
    is_quoted = field.startswith('"') & field.endswith('"')
    return F.when(is_quoted, F.replace(inner, F.lit('""'), F.lit('"'))).otherwise(field)


def parse_header(document: Column) -> Column:
    """Return the column names in the first record, or an empty array for a null or empty document."""
    header = F.regexp_extract(document, _NEXT_RECORD, 1)
    return F.when(
        header != "", F.transform(split_raw_fields(header), unquote)
    ).otherwise(F.array())
