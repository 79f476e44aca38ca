"""Photo jobs over a folder of input tables: ``job(spark, folder) -> DataFrame``.

Each job reads ``places`` and ``photos`` from the folder, builds the place
dimension once, and returns its result lazily; writing it out is up to the
caller (see ``geocyte.plans.runs``).
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from geocyte.functions import text
from geocyte.operators import photos as ph
from geocyte.operators import places as pl
from geocyte.operators import ranking
from geocyte.operators.incremental import read_sums, write_batch
from geocyte.operators.joins import join_dimension
from geocyte.operators.sketches import distinct_count_estimate, frequent_keys
from geocyte.session import state_root
from geocyte.sources.tables import load


def _dimension(spark: SparkSession, folder: str) -> DataFrame:
    return pl.valid_places(load(spark, folder, "places"))


def _kept_dimension(spark: SparkSession, folder: str) -> DataFrame:
    """The place dimension, worked out once: joins first measure it, then read it."""
    state_root(spark)
    return _dimension(spark, folder).checkpoint(eager=True)


def _tag_dimension(spark: SparkSession, folder: str) -> DataFrame:
    return ph.locality_dimension(_kept_dimension(spark, folder))


def _joined(spark: SparkSession, folder: str) -> DataFrame:
    return ph.photos_with_locality(load(spark, folder, "photos"), _kept_dimension(spark, folder))


# --- place dimension -------------------------------------------------------

def valid_places(spark: SparkSession, folder: str) -> DataFrame:
    """The place dimension: one valid row per place id with its locality key."""
    return _dimension(spark, folder)


def place_locality_key(spark: SparkSession, folder: str) -> DataFrame:
    """Each valid place id with the locality it rolls up to."""
    return pl.place_locality_key(_dimension(spark, folder))


def place_stop_words(spark: SparkSession, folder: str) -> DataFrame:
    """Each valid place id with the words that are not tags of its photos."""
    return pl.place_stop_words(_dimension(spark, folder))


def place_locality_names(spark: SparkSession, folder: str) -> DataFrame:
    """Locality name of every locality or neighbourhood row, no depth check."""
    return pl.place_locality_names(load(spark, folder, "places"))


def place_names_text(spark: SparkSession, folder: str) -> DataFrame:
    """The locality names as 'place_id TAB locality' lines (written by ``runs.run_place_names``)."""
    return place_locality_names(spark, folder).select(
        F.concat("place_id", F.lit("\t"), F.coalesce("locality", F.lit(""))).alias("line"))


def clean_places(spark: SparkSession, folder: str) -> DataFrame:
    """The de-duplicated place dimension (rejects: ``place_rejects``)."""
    return _dimension(spark, folder)


def place_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Every place row left out of the dimension, with its reason."""
    places = load(spark, folder, "places")
    return pl.place_rejects(places, pl.valid_places(places))


# --- photos joined to places -----------------------------------------------

def photos_with_locality(spark: SparkSession, folder: str) -> DataFrame:
    """Photos of valid places with their locality key and place name."""
    return _joined(spark, folder)


def clean_photo_tags(spark: SparkSession, folder: str) -> DataFrame:
    """Each placed photo with its meaningful tags."""
    return ph.clean_photo_tags(load(spark, folder, "photos"), _tag_dimension(spark, folder))


def photos_per_locality_key(spark: SparkSession, folder: str) -> DataFrame:
    """Complete photo rows per full locality key."""
    return ph.photos_per_locality_key(_joined(spark, folder))


def photos_per_locality(spark: SparkSession, folder: str) -> DataFrame:
    """Complete photo rows per locality, with its short name."""
    return ph.photos_per_locality(_joined(spark, folder))


def top_localities(spark: SparkSession, folder: str, n: int = ph.TOP_LOCALITIES) -> DataFrame:
    """The n localities with most complete photo rows."""
    return ph.top_localities(ph.photos_per_locality(_joined(spark, folder)), n)


def locality_tag_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaned tag occurrences per locality."""
    return ph.locality_tag_counts(clean_photo_tags(spark, folder))


def top_tags_per_locality(spark: SparkSession, folder: str, k: int = ph.TOP_TAGS) -> DataFrame:
    """The k commonest cleaned tags of every locality."""
    return ph.top_tags_per_locality(locality_tag_counts(spark, folder), k)


def top_localities_with_tags(spark: SparkSession, folder: str, n: int = ph.TOP_LOCALITIES,
                             k: int = ph.TOP_TAGS) -> DataFrame:
    """The tag report: top n localities by placed photos with their k top tags."""
    return ph.top_localities_with_tags(load(spark, folder, "photos"), _tag_dimension(spark, folder), n, k)


def photo_reports(spark: SparkSession, folder: str, n: int = ph.TOP_LOCALITIES,
                  k: int = ph.TOP_TAGS) -> DataFrame:
    """Write all three photo reports to a new folder, from one dimension; returns the tag report."""
    return _written_reports(spark, folder, n, k).report


def photo_reports_counts(spark: SparkSession, folder: str, n: int = ph.TOP_LOCALITIES) -> DataFrame:
    """The locality counts and top list that the report run writes beside its tag report."""
    reports = _written_reports(spark, folder, n, ph.TOP_TAGS)
    columns = ["output", "rank", "locality_key", "locality", "n_photos"]
    counts = reports.counts.withColumn("output", F.lit("counts")).withColumn("rank", F.lit(None).cast("int"))
    return counts.select(*columns).unionByName(reports.top.withColumn("output", F.lit("top")).select(*columns))


def _written_reports(spark: SparkSession, folder: str, n: int, k: int) -> ph.PhotoReports:
    from geocyte.plans.runs import run_photo_reports
    out = f"{state_root(spark)}/photo_reports/{uuid.uuid4().hex}"
    return run_photo_reports(spark, load(spark, folder, "places"), load(spark, folder, "photos"), out, n, k)


def photo_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Photo rows per status: counted, tags only, short, or without a valid place."""
    status = ph.photo_status(load(spark, folder, "photos").select("place_id", "accuracy"),
                             _kept_dimension(spark, folder))
    return status.groupBy("status").agg(F.count(F.lit(1)).alias("n_rows"))


def photo_intake(spark: SparkSession, folder: str) -> DataFrame:
    """Typed photo rows with a place id; ``complete`` marks six-field rows."""
    photos = load(spark, folder, "photos")
    return photos.where(F.col("place_id").isNotNull()).select(
        *photos.columns,
        F.col("accuracy").isNotNull().alias("complete"),
        text.count_pieces(F.col("tags")).alias("tag_count"),
    )


# --- roll-ups beyond a locality ----------------------------------------------

def _with_country_region(dim: DataFrame) -> DataFrame:
    """Add the country and region URL pieces of each place, named as in keys."""
    pieces = text.url_pieces(F.col("place_url"))
    return dim.withColumn("country", text.url_piece_name(F.get(pieces, 1))).withColumn(
        "region", text.url_piece_name(F.get(pieces, 2)))


def _complete_by_locality(spark: SparkSession, folder: str) -> DataFrame:
    """Complete photo rows per (country, region, locality_key).

    Photos are first counted per place id (partial aggregation keeps a hot
    place cheap), then rolled up through the dimension.
    """
    dim = _with_country_region(_kept_dimension(spark, folder)).select(
        "place_id", "country", "region", "locality_key")
    photos = load(spark, folder, "photos").where(
        F.col("place_id").isNotNull() & F.col("accuracy").isNotNull()).select("place_id")
    per_place = photos.groupBy("place_id").agg(F.count(F.lit(1)).alias("n"))
    return (
        join_dimension(per_place, dim, "place_id")
        .groupBy("country", "region", "locality_key").agg(F.sum("n").cast("bigint").alias("n"))
    )


def photos_per_country(spark: SparkSession, folder: str) -> DataFrame:
    """Complete photo rows per (country, region), plus a total row per country."""
    per_locality = _complete_by_locality(spark, folder)
    regions = per_locality.groupBy("country", "region").agg(
        F.sum("n").cast("bigint").alias("n_photos"), F.count(F.lit(1)).alias("n_localities"))
    countries = per_locality.groupBy("country").agg(
        F.sum("n").cast("bigint").alias("n_photos"),
        F.count_distinct("locality_key").alias("n_localities"),
    ).select("country", F.lit(None).cast("string").alias("region"), "n_photos", "n_localities")
    return regions.unionByName(countries)


def top_localities_per_country(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """The k localities with most complete photo rows in each country."""
    counts = _complete_by_locality(spark, folder).groupBy("country", "locality_key").agg(
        F.sum("n").cast("bigint").alias("n_photos"))
    order = Window.partitionBy("country").orderBy(F.desc("n_photos"), F.asc("locality_key"))
    return (
        counts.withColumn("rank", F.row_number().over(order).cast("int"))
        .where(F.col("rank") <= k)
        .select("country", "rank", "locality_key", "n_photos")
    )


def top_tags_per_country(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """The k commonest cleaned tags in each country."""
    # Tags are cleaned by place; here the place stands for its country instead of its locality.
    dim = _with_country_region(_kept_dimension(spark, folder)).withColumn("locality_key", F.col("country"))
    cleaned = ph.clean_photo_tags(load(spark, folder, "photos"), ph.locality_dimension(dim))
    per_country = (
        cleaned.select(F.col("locality_key").alias("country"), F.explode("tag_list").alias("tag"))
        .groupBy("country", "tag").agg(F.count(F.lit(1)).alias("n"))
    )
    order = Window.partitionBy("country").orderBy(F.desc("n"), F.asc("tag"))
    return (
        per_country.withColumn("rank", F.row_number().over(order).cast("int"))
        .where(F.col("rank") <= k)
        .select("country", "rank", "tag", "n")
    )


def localities_sharing_name(spark: SparkSession, folder: str) -> DataFrame:
    """Short locality names used by several distinct locality keys."""
    counts = ph.photos_per_locality(_joined(spark, folder))
    return (
        counts.groupBy("locality")
        .agg(F.count(F.lit(1)).alias("n_keys"), F.sum("n_photos").cast("bigint").alias("n_photos"))
        .where(F.col("n_keys") >= 2)
    )


def distinctive_tags(spark: SparkSession, folder: str, k: int = ph.TOP_TAGS) -> DataFrame:
    """The k tags most typical of each locality: n * ln(n * all / (locality's tags * tag everywhere)), above 0."""
    state_root(spark)
    counts = ph.locality_tag_counts(clean_photo_tags(spark, folder)).checkpoint(eager=True)
    # The joins first measure both tables of totals, then read them.
    per_locality = counts.groupBy("locality_key").agg(F.sum("n").alias("l")).checkpoint(eager=True)
    per_tag = counts.groupBy("tag").agg(F.sum("n").alias("g")).checkpoint(eager=True)
    total = per_tag.agg(F.sum("g")).first()[0] or 0
    score = F.round(F.col("n") * F.log(F.col("n").cast("double") * total / (F.col("l").cast("double") * F.col("g"))), 6)
    # Joined by locality last: if that join has to shuffle, the ranking uses the same partitions.
    scored = (join_dimension(join_dimension(counts, per_tag, "tag"), per_locality, "locality_key")
              .select("tag", "locality_key", "n", score.alias("score")).where("score > 0"))
    order = Window.partitionBy("locality_key").orderBy(F.desc("score"), F.asc("tag"))
    return scored.withColumn("rank", F.row_number().over(order).cast("int")).where(F.col("rank") <= k).select(
        "locality_key", "rank", "tag", "n", "score")


def locality_moves(spark: SparkSession, folder: str) -> DataFrame:
    """How often photographers went from one locality to the next, by the time their photos were taken."""
    return ph.locality_moves(load(spark, folder, "photos"), _kept_dimension(spark, folder))


# --- text exports ----------------------------------------------------------------

def locality_counts_text(spark: SparkSession, folder: str) -> DataFrame:
    """Locality counts as 'locality TAB n' lines in key order, numbered from 1."""
    counts = ph.photos_per_locality(_joined(spark, folder))
    numbered = ranking.number_rows(counts, [F.asc("locality_key")], "seq")
    return numbered.select(
        "seq", F.concat_ws("\t", "locality", F.col("n_photos").cast("string")).alias("line"))


def tag_report_text(spark: SparkSession, folder: str) -> DataFrame:
    """The tag report as 'locality TAB n TAB  (tag:n)  (tag:n)' lines in rank order."""
    report = top_localities_with_tags(spark, folder)
    items = F.array_join(F.transform("top_tags", lambda t: text.tag_item(t["tag"], t["n"])), " ")
    return report.select(
        F.col("rank").cast("bigint").alias("seq"),
        F.concat_ws("\t", "locality", F.col("n_photos").cast("string"), items).alias("line"))


def locality_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Locality counts in six shards by the key's first character, sorted per shard."""
    counts = ph.photos_per_locality(_joined(spark, folder))
    sharded = counts.withColumn("shard", text.shard_of(F.col("locality_key"), text.SIX_SHARDS))
    numbered = ranking.number_rows(sharded, [F.asc("locality_key")], "pos", group_by=["shard"])
    return numbered.select("shard", "pos", "locality_key", "n_photos")


# --- bounded-memory estimates ------------------------------------------------------------

def approx_top_localities(spark: SparkSession, folder: str, n: int = ph.TOP_LOCALITIES,
                          eps: float = 0.001) -> DataFrame:
    """The n localities with most complete photo rows, from one bounded-memory pass.

    Counts are over-estimates by less than eps times the number of counted rows.
    """
    joined = _joined(spark, folder).where(F.col("accuracy").isNotNull()).select("locality_key")
    est = frequent_keys(joined, "locality_key", eps).withColumnRenamed("n_est", "n_photos_est")
    ranked = ranking.top_n_ranked(est, [F.desc("n_photos_est"), F.asc("locality_key")], n)
    return ranked.select("rank", "locality_key", "n_photos_est")


def approx_locality_tag_counts(spark: SparkSession, folder: str, eps: float = 0.0005) -> DataFrame:
    """Frequent (locality, cleaned tag) pairs with counts over-estimated by less than eps * total."""
    tags = clean_photo_tags(spark, folder).select("locality_key", F.explode("tag_list").alias("tag"))
    # The sketch takes single values: a pair travels as the key's length, the key and the tag.
    pair = F.concat(F.length("locality_key"), F.lit(":"), "locality_key", "tag")
    size = F.substring_index("pair", ":", 1)
    start = F.length(size) + 2
    return frequent_keys(tags.select(pair.alias("pair")), "pair", eps).select(
        F.substring(F.col("pair"), start, size.cast("int")).alias("locality_key"),
        F.substring(F.col("pair"), start + size.cast("int"), F.length("pair")).alias("tag"), "n_est")


def approx_distinct_tags_per_locality(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated number of distinct cleaned tags per locality."""
    tags = clean_photo_tags(spark, folder).select("locality_key", F.explode("tag_list").alias("tag"))
    return distinct_count_estimate(tags, "locality_key", F.col("tag"))


# --- incremental counts ---------------------------------------------------------------

def merge_photo_batch(spark: SparkSession, places: DataFrame, photo_batch: DataFrame,
                      table_path: str, batch_id: str) -> DataFrame:
    """Count a batch of photo rows per locality and add it to the saved table.

    Returns the table after the merge (locality_key, locality, n_photos).  A
    batch that comes again replaces itself.
    """
    joined = ph.photos_with_locality(photo_batch, pl.valid_places(places))
    write_batch(ph.photos_per_locality_key(joined), table_path, batch_id)
    counts = read_sums(spark, table_path, ["locality_key"], "n_photos", "locality_key string, n_photos bigint")
    return counts.select("locality_key", text.short_name(F.col("locality_key")).alias("locality"), "n_photos")


def top_localities_from_counts(counts: DataFrame, n: int = ph.TOP_LOCALITIES) -> DataFrame:
    """The top n of saved (locality, n_photos) lines, e.g. from ``text.read_locality_counts``.

    A saved line holds only the short name, so ties are broken by that name;
    lines that repeat a name stay separate rows.
    """
    ranked = ranking.top_n_ranked(counts, [F.desc("n_photos"), F.asc("locality")], n)
    return ranked.select("rank", "locality", "n_photos")
