"""Column expressions for the delimited text fields of the exports.

All of these are built-in Spark expressions, so they stay in the JVM and
inside whole-stage code generation; none is a Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters a trim removes at either end: every code point up to U+0020,
# which covers spaces, tabs and other control characters.
_EDGE = r"[\x00-\x20]"


def trim_controls(col: Column) -> Column:
    """Trim every character up to U+0020 from both ends (Spark's trim keeps tabs)."""
    return F.regexp_replace(col, rf"^{_EDGE}+|{_EDGE}+\z", "")


def split_no_trailing(col: Column, delimiter: str) -> Column:
    """Split on a literal one-character delimiter, dropping trailing empty pieces.

    ``'a;b;'`` gives ``[a, b]``, ``';'`` and ``''`` give ``[]``, while leading
    and inner empty pieces stay (``';a;;b'`` gives ``['', a, '', b]``).
    """
    pattern = "\\" + delimiter if delimiter in ".$|()[]{}^?*+\\/" else delimiter
    stripped = F.regexp_replace(col, f"(?:{pattern})+\\z", "")
    return F.when(stripped == "", F.array().cast("array<string>")).otherwise(
        F.split(stripped, pattern, -1))


def url_pieces(url: Column) -> Column:
    """Pieces of a place URL; the empty piece before the leading '/' counts."""
    return split_no_trailing(url, "/")


def url_piece_name(piece: Column) -> Column:
    """A URL piece as a name: outer control characters trimmed, '+' made a space."""
    return F.translate(trim_controls(piece), "+", " ")


def locality_key_from_url(url: Column) -> Column:
    """'Locality, Region, Country' from '/Country/Region/Locality[/...]'.

    Only '+' is decoded; percent escapes and case stay as they are.
    """
    pieces = url_pieces(url)
    return trim_controls(F.concat_ws(
        ", ",
        url_piece_name(F.get(pieces, 3)),
        url_piece_name(F.get(pieces, 2)),
        url_piece_name(F.get(pieces, 1)),
    ))


def short_name(locality_key: Column) -> Column:
    """The locality's own name: the text of the key before its first comma."""
    return F.substring_index(locality_key, ",", 1)


def place_stop_words(place_name: Column) -> Column:
    """Words of a place's own name that must not count as tags of its photos.

    Each comma part of the name, trimmed and with inner spaces removed (empty
    parts dropped), followed by the lower-case initials of the last one left, the
    country ('United Velmora' gives 'uv').
    """
    parts = F.filter(F.transform(F.split(F.coalesce(place_name, F.lit("")), ",", -1), trim_controls), lambda p: p != "")
    squeezed = F.transform(parts, lambda p: F.replace(p, F.lit(" "), F.lit("")))
    country_words = F.filter(F.split(F.get(parts, F.size(parts) - 1), " ", -1), lambda w: w != "")
    initials = F.lower(F.array_join(F.transform(country_words, lambda w: F.substring(w, 1, 1)), ""))
    return F.when(F.size(parts) == 0, squeezed).otherwise(F.array_append(squeezed, initials))


def clean_tags(tags: Column, lower_stop_words: Column) -> Column:
    """Meaningful tags of a photo, in order, repeats and case kept.

    Tags are split on single spaces; a piece is dropped if it is empty, made
    only of ASCII digits, or equal to a stop word ignoring case.
    ``lower_stop_words`` must already be lower-cased.
    """
    pieces = F.split(F.coalesce(tags, F.lit("")), " ", -1)
    return F.filter(
        pieces,
        lambda t: (t != "")
        & ~t.rlike(r"^[0-9]+\z")
        & ~F.array_contains(lower_stop_words, F.lower(t)))


def count_pieces(tags: Column) -> Column:
    """Number of non-empty pieces of a space-separated field; 0 for null."""
    return F.size(F.filter(F.split(F.coalesce(tags, F.lit("")), " ", -1),
                           lambda t: t != "")).cast("int")


def integer_text(col: Column) -> Column:
    """True when a text field is an integer: optional sign, ASCII digits, outer spaces."""
    return F.coalesce(col.rlike(r"^ *[+-]?[0-9]+ *\z"), F.lit(False))


def parse_int(col: Column) -> Column:
    """The integer value of an integer text field, null for anything else."""
    return F.when(integer_text(col), F.trim(col).try_cast("int"))


def tag_item(tag: Column, n: Column) -> Column:
    """One report item: ' (tag:n)'."""
    return F.concat(F.lit(" ("), tag, F.lit(":"), n.cast("string"), F.lit(")"))


# Upper bounds (exclusive, by code point) of the first character for the
# alphabetic shards of a locality export: six shards cut at I, P, U, Y and Z,
# or three shards: before Q, Q to Z, after Z ('[' is the character after 'Z').
SIX_SHARDS = ("I", "P", "U", "Y", "Z")
THREE_SHARDS = ("Q", "[")


def shard_of(key: Column, bounds: tuple[str, ...] = SIX_SHARDS) -> Column:
    """Shard number of a key by its first character: the first bound it is below.

    An empty key goes to shard 0; characters at or above the last bound
    (lower case and non-ASCII letters) go to the last shard.
    """
    first = F.substring(key, 1, 1)
    shard = F.lit(len(bounds))
    for i in reversed(range(len(bounds))):
        shard = F.when(first < bounds[i], F.lit(i)).otherwise(shard)
    return shard.cast("int")
