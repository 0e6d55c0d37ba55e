"""Decoding of raw response bodies: account documents, listing pages and match documents.

Bodies are parsed with ``from_json`` against declared schemas that list only the fields some job
reads; Catalyst prunes them further to what a given query uses. No reader options are passed,
since options switch that pruning off.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from matchlake.schemas import ACCOUNT_PAYLOAD_DDL, MATCH_PAYLOAD_DDL


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _is_one_value(body: Column) -> Column:
    """True when all of the body is one JSON value.

    Spark's JSON functions ignore text after a complete value. It shows when the body stands in an
    array and in an object, since no text can continue both.
    """
    in_array = F.json_array_length(F.concat(F.lit("["), body, F.lit("]"))) == 1
    in_object = F.json_object_keys(F.concat(F.lit('{"v":'), body, F.lit("}"))).isNotNull()
    return F.coalesce(in_array & in_object, F.lit(False))


def is_json_object(body: Column | str) -> Column:
    """True when all of the body parses as a JSON object (false for null, arrays, scalars,
    truncation, and for text after the object)."""
    return F.coalesce(_col(body).rlike(r"^\s*\{"), F.lit(False)) & _is_one_value(_col(body))


def is_json_array(body: Column | str) -> Column:
    """True when all of the body parses as a JSON array, whatever its elements are."""
    return F.coalesce(_col(body).rlike(r"^\s*\["), F.lit(False)) & _is_one_value(_col(body))


def is_string_array(body: Column | str) -> Column:
    """True when the body parses as a JSON array whose elements are all strings or null."""
    shape = F.schema_of_variant(F.try_parse_json(_col(body)))
    return F.coalesce(shape.isin("ARRAY<STRING>", "ARRAY<VOID>"), F.lit(False)) & _is_one_value(_col(body))


def json_array_length(body: Column | str) -> Column:
    """Length of a JSON array body, null when the body as a whole is not a JSON array."""
    return F.when(is_json_array(body), F.json_array_length(_col(body)))


def parse_id_page(body: Column | str) -> Column:
    """The match IDs of a listing page as ``ARRAY<STRING>``."""
    return F.from_json(_col(body), "ARRAY<STRING>")


def parse_account(body: Column | str) -> Column:
    """The account document as ``STRUCT<puuid, gameName, tagLine>``; null when one of the three
    is no string, since ``from_json`` would turn a number into text."""
    account = F.try_parse_json(_col(body))
    strings = F.lit(True)
    for field in ("puuid", "gameName", "tagLine"):
        kind = F.schema_of_variant(F.try_variant_get(account, f"$.{field}", "variant"))
        strings = strings & F.coalesce(kind == "STRING", F.lit(False))
    return F.when(strings & is_json_object(body), F.from_json(_col(body), ACCOUNT_PAYLOAD_DDL))


def parse_match(body: Column | str) -> Column:
    """The match document as ``STRUCT<metadata, info>`` with the declared fields."""
    return F.from_json(_col(body), MATCH_PAYLOAD_DDL)


def account_is_complete(account: Column) -> Column:
    """A decoded account with all three fields present."""
    return (account.isNotNull() & account["puuid"].isNotNull() & account["gameName"].isNotNull()
            & account["tagLine"].isNotNull())
