"""Strictly typed JSON extraction. Type mismatches return null instead of being coerced."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Anchored at the end of the previous match. Captures the text before the next unquoted number, then the number.
_NEXT_NUMBER_PATTERN = r'\G((?:[^"0-9-]++|"(?:[^"\\]++|\\.)*+")*+)([0-9-][0-9.eE+-]*+)'


def parse_json_object(text: Column) -> Column:
    """Parse the text to a variant, returning null unless the entire text is a single JSON object.

    Spark's parser stops after the first value and ignores trailing content. To detect it, the text is parsed
    as the first element of an array and must be followed immediately by a sentinel, the hash of the text.
    """
    sentinel = F.xxhash64(text)
    wrapped = F.concat(
        F.lit("["), text, F.lit(","), sentinel.cast("string"), F.lit("]")
    )
    parsed = F.when(text.rlike(r"\A[ \t\r\n]*\{"), F.try_parse_json(wrapped))

    def unwrap_if_valid(pair: Column) -> Column:
        return F.when(
            F.try_variant_get(pair, "$[1]", "long") == sentinel,
            F.try_variant_get(pair, "$[0]", "variant"),
        )

    return F.transform(F.array(parsed), unwrap_if_valid)[0]


def build_json_path(fields: Sequence[str]) -> str:
    """Build a JSON path from a sequence of nested field names."""
    if any('"' in field for field in fields):
        raise ValueError(f"field names may not hold a double quote: {list(fields)}")
    return "$" + "".join(f'["{field}"]' for field in fields)


def _extract_typed_field(
    document: Column, fields: Sequence[str], data_type: str
) -> Column:
    path = build_json_path(fields)
    actual_type = F.schema_of_variant(F.try_variant_get(document, path, "variant"))
    return F.when(
        actual_type == data_type, F.try_variant_get(document, path, data_type)
    )


def extract_string(document: Column, *fields: str) -> Column:
    """Extract the unescaped JSON string at the path given by ``fields``."""
    return _extract_typed_field(document, fields, "STRING")


def extract_integer(document: Column, *fields: str) -> Column:
    """Extract the 64-bit JSON integer at the path given by ``fields``."""
    return _extract_typed_field(document, fields, "BIGINT")


def extract_raw_json(text: Column, path: str) -> Column:
    """Extract the value at a path such as ``$.detail`` from valid JSON, as JSON text with numbers kept verbatim.

    Spark's parser rounds numbers that do not fit a decimal type. To avoid this, each number is temporarily quoted
    as a string, delimited by markers containing the hash of the text.
    """
    sentinel = F.hex(F.xxhash64(text))
    prefix = F.concat(F.lit('"'), sentinel, F.lit("<"))
    suffix = F.concat(F.lit(">"), sentinel, F.lit('"'))
    quoted = F.regexp_replace(
        text,
        F.lit(_NEXT_NUMBER_PATTERN),
        F.concat(F.lit("$1"), prefix, F.lit("$2"), suffix),
    )
    extracted = F.to_json(F.try_variant_get(F.try_parse_json(quoted), path, "variant"))
    return F.replace(F.replace(extracted, prefix), suffix)
