"""Photo operators: attach photos to localities, clean their tags, count and rank.

Photos are the large fact table; places are a dimension built once by
``places.valid_places``.  Everything derived per place (locality key, stop
words) is computed on the dimension before the join, never per photo.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from geocyte.functions import text
from geocyte.operators import ranking
from geocyte.operators.joins import fits_broadcast, join_dimension
from geocyte.session import state_root

TOP_LOCALITIES = 50
TOP_TAGS = 10

_TAG_ITEM = "struct<tag:string,n:bigint>"


def locality_dimension(dim: DataFrame) -> DataFrame:
    """The columns a photo needs from its place: key, name and lower-case stop words."""
    return dim.select(
        "place_id", "locality_key", "place_name",
        F.transform(text.place_stop_words(F.col("place_name")), F.lower).alias("stop_lc"),
    )


def photos_with_locality(photos: DataFrame, dim: DataFrame) -> DataFrame:
    """Photos whose place is valid, each with its locality key and place name.

    One row per photo row (repeats stay, rows with null accuracy stay); the
    dimension has one row per place id, so nothing fans out.
    """
    facts = photos.where(F.col("place_id").isNotNull()).select(
        "photo_id", "owner", "tags", "place_id", "accuracy")
    joined = join_dimension(facts, dim.select("place_id", "locality_key", "place_name"), "place_id")
    return joined.select("photo_id", "owner", "tags", "place_id", "accuracy",
                         "locality_key", "place_name")


def clean_photo_tags(photos: DataFrame, tag_dim: DataFrame, small: bool | None = None) -> DataFrame:
    """Each placed photo with its meaningful tags (``tag_dim`` from ``locality_dimension``)."""
    facts = photos.where(F.col("place_id").isNotNull()).select("photo_id", "tags", "place_id")
    joined = join_dimension(facts, tag_dim.select("place_id", "locality_key", "stop_lc"), "place_id",
                            small=small)
    return joined.select(
        "photo_id", "place_id", "locality_key",
        text.clean_tags(F.col("tags"), F.col("stop_lc")).alias("tag_list"))


def photos_per_locality_key(joined: DataFrame, complete_only: bool = True) -> DataFrame:
    """Photo rows per locality key; by default only complete (six-field) rows count."""
    rows = joined.where(F.col("accuracy").isNotNull()) if complete_only else joined
    return rows.groupBy("locality_key").agg(F.count(F.lit(1)).alias("n_photos"))


def photos_per_locality(joined: DataFrame) -> DataFrame:
    """Complete photo rows per locality key, with the locality's short name.

    Grouping is always by the full key: two towns of one name stay apart.
    """
    return photos_per_locality_key(joined).select(
        "locality_key", text.short_name(F.col("locality_key")).alias("locality"), "n_photos")


def locality_tag_counts(cleaned: DataFrame) -> DataFrame:
    """Occurrences of each cleaned tag per locality, case-sensitive, repeats counted."""
    return (
        cleaned.select("locality_key", F.explode("tag_list").alias("tag"))
        .groupBy("locality_key", "tag")
        .agg(F.count(F.lit(1)).alias("n"))
    )


def locality_moves(photos: DataFrame, dim: DataFrame) -> DataFrame:
    """Moves between localities: (from_key, to_key, n_moves, n_owners).

    An owner's placed photos are ordered by the time taken; rows without an
    owner or a real time are left out.  Each owner's days are ordered on their
    own and then linked by their first and last photo, so a busy owner is
    spread over many tasks.
    """
    text_taken = F.substring("date_taken", 1, 19)
    # Times of this one form have the same order as text and as timestamps, which are shorter.
    taken = text_taken.try_cast("timestamp_ntz")
    is_time = text_taken.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z") & taken.isNotNull()
    facts = photos.where(F.col("place_id").isNotNull() & F.col("owner").isNotNull() & is_time).select(
        "owner", "place_id", "photo_id", taken.alias("taken"))
    placed = join_dimension(facts, dim.select("place_id", "locality_key"), "place_id").select(
        "owner", F.to_date("taken").alias("day"), "taken", "photo_id", F.col("locality_key").alias("to_key"))

    # Both uses below need the same rows of a day in the same order, so the photos are shuffled once.
    in_day = Window.partitionBy("owner", "day").orderBy("taken", "photo_id", "to_key")
    ordered = placed.select(
        "owner", "day", F.lag("to_key").over(in_day).alias("from_key"), "to_key",
        F.first("to_key").over(in_day).alias("first_key"), F.lead("taken").over(in_day).isNull().alias("is_last"))
    within = ordered.select("owner", "from_key", "to_key")
    by_day = Window.partitionBy("owner").orderBy("day")
    between = ordered.where("is_last").select(
        "owner", F.lag("to_key").over(by_day).alias("from_key"), F.col("first_key").alias("to_key"))
    return (within.unionByName(between).where("from_key != to_key")
            .groupBy("from_key", "to_key", "owner").agg(F.count(F.lit(1)).alias("n"))
            .groupBy("from_key", "to_key").agg(F.sum("n").alias("n_moves"), F.count(F.lit(1)).alias("n_owners")))


def top_tags_per_locality(tag_counts: DataFrame, k: int = TOP_TAGS) -> DataFrame:
    """The k commonest tags of every locality, by count then tag, ranked from 1.

    Spark limits each locality to k rows inside every task before the
    shuffle, so a locality with a huge vocabulary never moves whole.
    """
    order = Window.partitionBy("locality_key").orderBy(F.desc("n"), F.asc("tag"))
    return (
        tag_counts.withColumn("rank", F.row_number().over(order).cast("int"))
        .where(F.col("rank") <= k)
        .select("locality_key", "rank", "tag", "n")
    )


def top_localities(counts: DataFrame, n: int = TOP_LOCALITIES) -> DataFrame:
    """The n localities with most photos, by count then key, ranked from 1."""
    ranked = ranking.top_n_ranked(counts, [F.desc("n_photos"), F.asc("locality_key")], n)
    return ranked.select(
        "rank", "locality_key", text.short_name(F.col("locality_key")).alias("locality"), "n_photos")


def tag_lists(top_tags: DataFrame) -> DataFrame:
    """Fold ranked tags into one ordered (tag, n) list per locality (at most k items)."""
    return top_tags.groupBy("locality_key").agg(
        F.transform(
            F.array_sort(F.collect_list(F.struct("rank", "tag", "n"))),
            lambda t: F.struct(t["tag"].alias("tag"), t["n"].alias("n")),
        ).alias("top_tags"))


def with_tag_lists(top: DataFrame, lists: DataFrame) -> DataFrame:
    """Attach tag lists to a top list; a locality without tags gets an empty list."""
    return (
        top.join(F.broadcast(lists), "locality_key", "left")
        .select("rank", "locality_key", "locality", "n_photos",
                F.coalesce(F.col("top_tags"), F.array().cast(f"array<{_TAG_ITEM}>")).alias("top_tags"))
    )


def _report_for_top(photos: DataFrame, tag_dim: DataFrame, top: DataFrame, small: bool, k: int) -> DataFrame:
    """Tag lists for the localities of ``top`` (n rows), attached to it.

    Tags are cleaned and counted only for photos of those localities: the top
    list filters the dimension before the photos are joined again.
    """
    # The n rows are used twice, so they are computed once and kept in the checkpoint folder.
    state_root(photos.sparkSession)
    top = top.checkpoint(eager=True)
    # A subset of the measured dimension: small whenever the dimension is.
    top_dim = tag_dim.join(F.broadcast(top.select("locality_key")), "locality_key", "left_semi")
    cleaned = clean_photo_tags(photos, top_dim, small=small)
    tags = top_tags_per_locality(locality_tag_counts(cleaned), k)
    return with_tag_lists(top, tag_lists(tags))


def top_localities_with_tags(photos: DataFrame, tag_dim: DataFrame,
                             n: int = TOP_LOCALITIES, k: int = TOP_TAGS) -> DataFrame:
    """The n localities with most placed photos, each with its k commonest tags.

    All placed photo rows count here, including tag-only rows.
    """
    placed = photos.where(F.col("place_id").isNotNull())
    small = fits_broadcast(tag_dim)
    keyed = join_dimension(placed.select("place_id"), tag_dim.select("place_id", "locality_key"), "place_id",
                           small=small)
    counts = keyed.groupBy("locality_key").agg(F.count(F.lit(1)).alias("n_photos"))
    return _report_for_top(placed, tag_dim, top_localities(counts, n), small, k)


@dataclass
class PhotoReports:
    """The three photo reports of one run, all from one place dimension."""

    counts: DataFrame   # locality_key, locality, n_photos (complete rows)
    top: DataFrame      # rank, locality_key, locality, n_photos (complete rows)
    report: DataFrame   # rank, locality_key, locality, n_photos, top_tags (all placed rows)


def photo_reports(photos: DataFrame, tag_dim: DataFrame,
                  n: int = TOP_LOCALITIES, k: int = TOP_TAGS) -> PhotoReports:
    """Locality counts, the top-n list and the tag report from one dimension.

    The counts and top list use complete rows only; the tag report counts
    tag-only rows too, so its counts and membership may differ from the list.
    Both counts come from one join and one aggregation of the photos.
    """
    placed = photos.where(F.col("place_id").isNotNull())
    small = fits_broadcast(tag_dim)
    keyed = join_dimension(placed.select("place_id", "accuracy"), tag_dim.select("place_id", "locality_key"),
                           "place_id", small=small)
    both = keyed.groupBy("locality_key").agg(
        F.count(F.lit(1)).alias("n_all"), F.count("accuracy").alias("n_complete"))
    state_root(photos.sparkSession)
    both = both.checkpoint(eager=True)  # one row per locality, read by all three reports
    counts = both.where(F.col("n_complete") > 0).select(
        "locality_key", text.short_name(F.col("locality_key")).alias("locality"),
        F.col("n_complete").alias("n_photos"))
    top = top_localities(counts, n)
    report_top = top_localities(both.select("locality_key", F.col("n_all").alias("n_photos")), n)
    return PhotoReports(counts=counts, top=top, report=_report_for_top(placed, tag_dim, report_top, small, k))


def photo_status(photos: DataFrame, dim: DataFrame) -> DataFrame:
    """Every photo row with why it is or is not counted.

    'short' (no place id), 'no_place' (place not valid), 'tags_only'
    (accuracy missing) or 'counted'.
    """
    ids = dim.select("place_id", F.lit(True).alias("_valid"))
    joined = join_dimension(photos, ids, "place_id", how="left")
    status = (
        F.when(F.col("place_id").isNull(), F.lit("short"))
        .when(F.col("_valid").isNull(), F.lit("no_place"))
        .when(F.col("accuracy").isNull(), F.lit("tags_only"))
        .otherwise(F.lit("counted"))
    )
    return joined.withColumn("status", status).drop("_valid")
