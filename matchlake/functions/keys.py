"""Column functions for identity keys, patch versions and request paths."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def player_key(game_name: Column | str, tag_line: Column | str) -> Column:
    """Case-insensitive identity of a player name: ``upper(gameName || '#' || tagLine)``.

    Upper-casing uses full Unicode case mapping (``ß`` becomes ``SS``). Nothing is trimmed or
    normalised, and the key is null when either part is null (``concat`` propagates nulls,
    unlike ``concat_ws``).
    """
    return F.upper(F.concat(F.col(game_name) if isinstance(game_name, str) else game_name,
                            F.lit("#"),
                            F.col(tag_line) if isinstance(tag_line, str) else tag_line))


def patch_version(version: Column | str) -> Column:
    """The text before the second dot: ``15.18.710.2811`` gives ``15.18``; shorter stays as is."""
    return F.substring_index(F.col(version) if isinstance(version, str) else version, ".", 2)


def path_segment(value: Column | str) -> Column:
    """Percent-encode a value for use inside a URL path.

    Bytes of the UTF-8 encoding other than ``A-Z a-z 0-9 - _ . ~`` become ``%XX`` in upper-case
    hex, so a space is ``%20``. ``url_encode`` is form encoding, which differs from this only in
    ``+`` for space, an encoded ``~`` and a bare ``*``; those three are corrected here.
    """
    encoded = F.url_encode(F.col(value) if isinstance(value, str) else value)
    encoded = F.replace(encoded, F.lit("+"), F.lit("%20"))
    encoded = F.replace(encoded, F.lit("%7E"), F.lit("~"))
    return F.replace(encoded, F.lit("*"), F.lit("%2A"))
