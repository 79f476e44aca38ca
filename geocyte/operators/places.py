"""The place dimension: which places are valid and which locality each rolls up to.

A locality (type '7') has a URL '/Country/Region/Locality'; a neighbourhood
(type '22') has one more piece and rolls up to its parent locality.  The
locality key 'Locality, Region, Country' identifies a locality everywhere;
its short name alone is ambiguous (one town name occurs in several regions).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geocyte.functions import text

LOCALITY_TYPE = "7"
NEIGHBOURHOOD_TYPE = "22"
# Number of '/'-pieces of a valid URL per place type, counting the empty piece
# before the leading '/'.
URL_PIECES = {LOCALITY_TYPE: 4, NEIGHBOURHOOD_TYPE: 5}
# Copies of one rejected row that a task writes out together; more are spread over tasks.
COPIES_PER_BLOCK = 10_000


def _is_valid_row() -> F.Column:
    n = F.size(text.url_pieces(F.col("place_url")))
    return F.coalesce(
        ((F.col("place_type_id") == LOCALITY_TYPE) & (n == URL_PIECES[LOCALITY_TYPE]))
        | ((F.col("place_type_id") == NEIGHBOURHOOD_TYPE) & (n == URL_PIECES[NEIGHBOURHOOD_TYPE])),
        F.lit(False))


def valid_places(places: DataFrame) -> DataFrame:
    """One valid row per place id, with its locality key.

    A row is valid when its type is exactly '7' with a 4-piece URL or '22'
    with a 5-piece URL (trailing '/' ignored).  Of several valid rows of one
    id the greatest (place_url, place_name) wins, so the result does not depend
    on input order and a photo never joins to two places.
    """
    winners = (
        places.where(_is_valid_row())
        .groupBy("place_id")
        .agg(F.max(F.struct("place_url", "place_name", "place_type_id")).alias("w"))
    )
    return winners.select(
        "place_id",
        F.col("w.place_name").alias("place_name"),
        F.col("w.place_type_id").alias("place_type_id"),
        F.col("w.place_url").alias("place_url"),
        text.locality_key_from_url(F.col("w.place_url")).alias("locality_key"),
    )


def place_locality_key(dim: DataFrame) -> DataFrame:
    """Map each valid place id to its locality key and short name."""
    return dim.select(
        "place_id",
        "locality_key",
        text.short_name(F.col("locality_key")).alias("locality"),
        (F.col("place_type_id") == NEIGHBOURHOOD_TYPE).alias("is_neighbourhood"),
    )


def place_stop_words(dim: DataFrame) -> DataFrame:
    """Per valid place, the words of its own name that are not tags."""
    return dim.select("place_id", text.place_stop_words(F.col("place_name")).alias("stop_words"))


def place_locality_names(places: DataFrame) -> DataFrame:
    """The locality name of every locality or neighbourhood row, without a depth check.

    Type '7' takes the last URL piece, type '22' the one before it; '+' becomes
    a space and spaces are trimmed.  Repeated rows stay repeated.
    """
    pieces = text.url_pieces(F.col("place_url"))
    piece = (F.when(F.col("place_type_id") == LOCALITY_TYPE, F.try_element_at(pieces, F.lit(-1)))
             .otherwise(F.try_element_at(pieces, F.lit(-2))))
    return (
        places.where(F.col("place_url").isNotNull() & (F.col("place_url") != "")
                     & F.col("place_type_id").isin(LOCALITY_TYPE, NEIGHBOURHOOD_TYPE))
        .select("place_id", F.trim(F.translate(piece, "+", " ")).alias("locality"))
    )


def place_rejects(places: DataFrame, dim: DataFrame) -> DataFrame:
    """Every place row that is not in the dimension, with the reason it failed.

    'short' (no URL), 'type' (not exactly '7' or '22'), 'depth' (wrong piece
    count), or 'superseded' (valid, but another row of its id won, or it is an
    exact copy of the winner).  Kept and rejected rows add up to the input.
    """
    reason = (
        F.when(F.col("place_url").isNull() | (F.col("place_url") == ""), F.lit("short"))
        .when(~F.coalesce(F.col("place_type_id").isin(LOCALITY_TYPE, NEIGHBOURHOOD_TYPE), F.lit(False)),
              F.lit("type"))
        .when(~_is_valid_row(), F.lit("depth"))
    )
    tagged = places.withColumn("reason", reason)
    invalid = tagged.where(F.col("reason").isNotNull())
    valid = tagged.where(F.col("reason").isNull()).drop("reason")
    winners = dim.select(
        "place_id",
        F.col("place_url").alias("_w_url"),
        F.col("place_name").alias("_w_name"),
        F.col("place_type_id").alias("_w_type"),
    )
    matched = valid.join(winners, "place_id", "left")
    is_winner = (F.col("place_url").eqNullSafe(F.col("_w_url"))
                 & F.col("place_name").eqNullSafe(F.col("_w_name"))
                 & F.col("place_type_id").eqNullSafe(F.col("_w_type")))
    losers = matched.where(~is_winner).select(*places.columns)
    # Rows tied with the winner: one of them is the dimension row, every other
    # copy is superseded.  Copies are counted, not ranked, so an id repeated
    # millions of times is still spread over many tasks.
    extra = ("woeid", "latitude", "longitude")
    tied = matched.where(is_winner).groupBy(*places.columns).agg(F.count("*").alias("_cnt"))
    kept = tied.groupBy("place_id").agg(F.min(F.struct(*extra)).alias("_kept"))
    copies = (
        tied.join(kept, "place_id")
        .withColumn("_emit", F.col("_cnt") - F.when(
            F.struct(*extra).eqNullSafe(F.col("_kept")), 1).otherwise(0))
        .where(F.col("_emit") > 0)
        .withColumn("_from", F.explode(F.sequence(F.lit(0), F.col("_emit") - 1, F.lit(COPIES_PER_BLOCK))))
        .repartition("place_id", "_from")
        .withColumn("_copy", F.explode(F.sequence(
            F.lit(1), F.least(F.lit(COPIES_PER_BLOCK), F.col("_emit") - F.col("_from")))))
        .select(*places.columns)
    )
    superseded = losers.unionByName(copies).withColumn("reason", F.lit("superseded"))
    return invalid.unionByName(superseded)
