"""Serialize and parse the JSON payloads of submission messages."""

import re
from collections.abc import Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartilha.functions.json_members import (
    NUMBER_PATTERN,
    WHITESPACE_PATTERN,
    top_level_members,
)

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "broken",
}

# Spark reformats numbers such as 735.80 or 7.43e2 on read. This matches the ones it preserves.
_PLAIN_NUMBER_PATTERN = (
    r"(?:[0-9]++|(?!0\.000)[0-9]{1,7}+\.[0-9]{1,8}+(?<!0))(?![0-9.eE])"
)


def encode_json_object(members: Sequence[Column | str]) -> Column:
    """Serialize the given columns as a JSON object, including null fields."""
    return F.to_json(F.struct(*members), {"ignoreNullFields": "false"})


def with_parsed_json(
    df: DataFrame, json_col: str, members: Sequence[str], output_col: str
) -> DataFrame:
    """Add the top-level members as a struct of strings; null unless `json_col` is one JSON object.

    Spark parses the common case, a flat object without escapes. It reformats nested values and
    rejects very deep or long ones, so only the remaining payloads fall back to a Python UDF.
    """

    @F.arrow_udf("array<string>")
    def parse_members_udf(payloads: pa.Array) -> pa.Array:
        encoded = payloads.dictionary_encode()
        objects = map(top_level_members, encoded.dictionary.to_pylist())
        values = [
            None if obj is None else list(map(obj.get, members)) for obj in objects
        ]
        return pc.take(pa.array(values, pa.list_(pa.string())), encoded.indices)

    flat_struct = F.col(output_col)
    fallback_values = F.col("_other")
    parsed_df = _with_parsed_flat_json(df, json_col, members, output_col).withColumn(
        "_other",
        F.explode(
            F.array(parse_members_udf(F.when(flat_struct.isNull(), F.col(json_col))))
        ),
    )
    fallback_struct = F.struct(
        *(fallback_values[i].alias(member) for i, member in enumerate(members))
    )
    return parsed_df.withColumn(
        output_col,
        F.when(fallback_values.isNull(), flat_struct).otherwise(fallback_struct),
    ).drop("_other")


def _with_parsed_flat_json(
    df: DataFrame, json_col: str, members: Sequence[str], output_col: str
) -> DataFrame:
    """Parse payloads that have no nesting or escapes, returning null for all others.

    `from_json` stops after the first value, so it would accept an object with trailing content.
    Parsing the payload as the first element of an array, followed by its checksum, verifies
    that the entire input was consumed.
    """
    checksum = F.col("_checksum")
    payload = F.col(json_col)
    needs_fallback = (
        payload.contains("\\") | payload.contains("[") | (F.locate("{", payload, 2) > 0)
    )
    flat_payload = F.when(~needs_fallback, _quote_numbers(payload, members))
    fields_ddl = ", ".join(f"`{member}` string" for member in (*members, "_checksum"))
    envelope = F.from_json(
        F.concat(
            F.lit('{"items":['),
            flat_payload,
            F.lit(',{"_checksum":"'),
            checksum,
            F.lit('"}]}'),
        ),
        f"items array<struct<{fields_ddl}>>, broken string",
        _STRICT_JSON_OPTIONS,
    )
    checksum_df = df.withColumn("_checksum", F.xxhash64(json_col).cast("string"))
    # Use a generator to parse once; a plain column would be re-parsed for each downstream filter.
    parsed_df = checksum_df.withColumn(output_col, F.explode(F.array(envelope)))
    is_fully_parsed = F.isnull(f"{output_col}.broken") & (
        F.expr(f"get({output_col}.items, 1)._checksum") == checksum
    )
    parsed_struct = F.when(
        is_fully_parsed, F.expr(f"get({output_col}.items, 0)").dropFields("_checksum")
    )
    return parsed_df.withColumn(output_col, parsed_struct).drop("_checksum")


def _quote_numbers(payload: Column, members: Sequence[str]) -> Column:
    """Quote the members' numeric values if Spark might reformat any number in the payload."""
    key_pattern = "|".join(map(re.escape, members))
    quoted = F.regexp_replace(
        payload,
        rf'("(?:{key_pattern})"{WHITESPACE_PATTERN}:{WHITESPACE_PATTERN})({NUMBER_PATTERN})',
        '$1"$2"',
    )
    return F.when(
        payload.rlike(rf":{WHITESPACE_PATTERN}(?=[-0-9])(?!{_PLAIN_NUMBER_PATTERN})"),
        quoted,
    ).otherwise(payload)
