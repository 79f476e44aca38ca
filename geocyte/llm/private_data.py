"""Personal data: fixed patterns with checks, and look-alikes chosen by boosted trees.

Generators of high recall propose further spans: addresses written with "(at)" and
"(dot)", plain addresses, and any run of numbers, which is tried as each kind that
its length allows.  Boosted trees score them by their format, in which a spelled-out
address is read like a plain one, and what stands around them.  The trees learn from all candidates but a held-out quarter:
those that the fixed patterns confirm are positive, the others unlabelled.  On the
held-out quarter, the threshold of each kind is set to the score that
nine of ten confirmed spans reach, and never below the score at which a candidate
is more likely personal than not.  Everything runs in Spark SQL functions and
Spark's own tree learner.
"""

from __future__ import annotations

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from geocyte.llm.spans import count_kind, find_spans, span_text, spans_per_document
from geocyte.session import state_root

KINDS = ["email", "ip", "card", "phone"]
LEAST_EXAMPLES = 50  # of either label, for the trees to be fitted at all
RECALL = 0.9

_LOCAL = "A-Za-z0-9._%+-"
EMAIL = rf"(?:\G|(?<![{_LOCAL}]))[{_LOCAL}]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
CARD = r"[0-9](?:[\x20-]?+[0-9])++"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
SPELLED_EMAIL = (rf"(?i)(?<![{_LOCAL}])[{_LOCAL}]{{2,64}}+\x20?[(\[{{<]?(?:@|at)[)\]}}>]?\x20?[A-Za-z0-9-]{{2,63}}+"
                 r"(?:\x20?[(\[{<](?:\.|dot)[)\]}>]\x20?[A-Za-z0-9-]{2,63}+)++")
NUMBERS = r"[+(]?[0-9](?:[\x20().:/_-]{0,2}+[0-9])*+"
_CONTEXT_WORDS = r"(?i)phone|tel|call|mobile|fax|mail|contact|card|visa|account|\bip\b|host|server|address"


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def passes_luhn(digits: Column) -> Column:
    """Whether a string of digits has a valid Luhn check digit."""
    from_right = F.reverse(digits)

    def add(total: Column, i: Column) -> Column:
        digit = F.substring(from_right, i, F.lit(1)).cast("int")
        doubled = digit * 2 - F.when(digit > 4, 9).otherwise(0)
        return total + F.when(i % 2 == 0, doubled).otherwise(digit)

    return F.aggregate(F.sequence(F.lit(1), F.length(digits)), F.lit(0), add) % 10 == 0


def _confirmed() -> Column:
    """Whether a match of a fixed pattern passes that kind's check."""
    value, digits = F.col("value"), _digits(F.col("value"))
    part = "0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{1,2})"
    return (F.when(F.col("kind") == "email", F.lit(True))
            .when(F.col("kind") == "ip", value.rlike(rf"^{part}(?:\.{part}){{3}}$"))
            .when(F.col("kind") == "card", F.when(F.length(digits).between(12, 19), passes_luhn(digits)).otherwise(False))
            .when(F.col("kind") == "phone", F.length(digits).between(9, 15)))


def _features() -> dict[str, Column]:
    """Format and context of a candidate.  The plus sign is left out, so that numbers without one can pass."""
    is_email = F.col("as_kind") == "email"
    plain = F.regexp_replace(F.regexp_replace("value", r"(?i)\x20?[(\[{<](?:\.|dot)[)\]}>]\x20?", "."),
                             r"(?i)\x20?[(\[{<](?:@|at)[)\]}>]\x20?|\x20at\x20", "@")
    value = F.when(is_email, plain).otherwise(F.col("value"))
    digits = _digits(value)
    size = F.length(F.ltrim(value, F.lit("+")))
    groups = F.size(F.split(F.regexp_replace(value, "^[^0-9]+|[^0-9]+$", ""), "[^0-9]+"))
    count = {
        "is_email": is_email, "is_card": F.col("as_kind") == "card",
        "digits": F.length(digits), "size": size, "groups": groups,
        "dots": F.length(value) - F.length(F.replace(value, F.lit("."), F.lit(""))),
        "letters": F.length(F.regexp_replace(value, "[^A-Za-z]", "")),
        "different": F.size(F.array_distinct(F.split(digits, ""))),
        "check_digit": F.when(F.length(digits).between(12, 19), passes_luhn(digits)).otherwise(True),
        "in_word": (F.col("before").rlike(r"[\p{L}0-9._@-]$") | F.col("after").rlike(r"^[\p{L}_@]")),
        "named": F.coalesce(F.col("before").rlike(_CONTEXT_WORDS), F.lit(False)),
    }
    return {name: F.coalesce(c.cast("double"), F.lit(0.0)) for name, c in count.items()}


def _candidate_kinds() -> Column:
    """What a candidate may be; numbers of 12 to 15 digits may be cards or phone numbers."""
    digits = F.length(_digits(F.col("value")))
    kinds = {name: F.array(*map(F.lit, name.split())) for name in ("email", "ip", "card phone", "card", "phone")}
    return (F.when(F.col("kind").isin("email", "spelled"), kinds["email"])
            .when(F.col("value").rlike(r"^[0-9]+(?:\.[0-9]+){3}$"), kinds["ip"])
            .when(digits.between(12, 15), kinds["card phone"]).when(digits > 15, kinds["card"]).otherwise(kinds["phone"]))


def _assemble(candidates: DataFrame) -> DataFrame:
    return VectorAssembler(inputCols=list(_features()), outputCol="features").transform(candidates)


def _fit(candidates: DataFrame) -> tuple[GBTClassificationModel, dict[str, float]] | None:
    """Trees and a threshold per kind, or None without enough examples."""
    names = list(_features())
    held_out = F.pmod(F.xxhash64("doc_id", "start", "text_key", "as_kind"), F.lit(4)) == 0
    # Candidates with equal features count as one example of their number's weight.
    examples = _assemble(candidates.groupBy("as_kind", F.col("confirmed").cast("double").alias("label"), held_out.alias("held_out"), *names)
                         .agg(F.count(F.lit(1)).alias("n"))
                         .sortWithinPartitions("as_kind", "label", "held_out", *names)).checkpoint(eager=True)
    fitted = examples.where("not held_out")
    labels = {r["label"]: r["n"] for r in fitted.groupBy("label").agg(F.sum("n").alias("n")).collect()}
    if min(labels.get(0.0, 0), labels.get(1.0, 0)) < LEAST_EXAMPLES:
        return None
    model = GBTClassifier(featuresCol="features", labelCol="label", weightCol="n", maxIter=10, maxDepth=3, seed=1).fit(fitted)
    scored = _score(model, examples.where("held_out and label = 1"))
    rows = scored.groupBy("as_kind").agg(F.percentile("score", F.lit(1 - RECALL), F.col("n")).alias("least")).collect()
    return model, {r["as_kind"]: max(0.5, r["least"]) for r in rows}


def _score(model: GBTClassificationModel, candidates: DataFrame) -> DataFrame:
    return model.transform(candidates).withColumn("score", vector_to_array("probability")[1])


def find_private_data(docs: DataFrame) -> DataFrame:
    """Personal data in every text.

    ``docs`` needs doc_id and text.  Returns one row per row of ``docs``: row,
    doc_id, text_key (a hash of the text), base and added (arrays of start, place,
    kind, end in code points), in text order.  Base spans are e-mail addresses, IPv4
    addresses, card numbers of 12 to 19 digits that pass the Luhn check, and phone
    numbers of 9 to 15 digits with a plus sign; added ones are look-alikes that the
    trees accept and that overlap no base span.  Without enough examples to learn
    from, nothing is added.  A null or empty text has none.
    """
    state_root(docs.sparkSession)
    text = F.col("text")
    has_digit = text.rlike("[0-9]")
    found = find_spans(docs, {
        "email": (EMAIL, text.contains("@")), "ip": (IP, has_digit & text.rlike(r"[0-9]\.[0-9]+\.[0-9]")),
        "card": (CARD, text.rlike(r"[0-9](?:[\x20-]?[0-9]){11}")), "phone": (PHONE, text.contains("+")),
        "spelled": (SPELLED_EMAIL, text.rlike(r"(?i)[(\[{<](?:\.|dot)[)\]}>]")), "numbers": (NUMBERS, has_digit),
    }).checkpoint(eager=True)
    is_base = F.col("kind").isin(KINDS)
    base = found.where(is_base & _confirmed())
    rest = found.where(F.col("kind").isin("email", "spelled", "numbers"))
    known = base.select("row", F.col("kind").alias("as_kind"), F.col("start").alias("_start"), F.lit(True).alias("_known"))
    exact = rest.withColumn("as_kind", F.explode(_candidate_kinds())).withColumn("_start", F.col("start"))
    candidates = (exact.join(known, ["row", "as_kind", "_start"], "left").withColumn("confirmed", F.coalesce("_known", F.lit(False)))
                  .withColumns(_features()))
    columns = ["row", "doc_id", "text_key", "kind", "start", "end", "added"]
    spans = (base.withColumn("added", F.lit(False)).select(*columns)
             .unionByName(found.where("kind is null").withColumn("added", F.lit(False)).select(*columns)))
    learned = _fit(candidates)
    if learned:
        model, thresholds = learned
        least = F.lit(None).cast("double")
        for kind, threshold in thresholds.items():
            least = F.when(F.col("as_kind") == kind, F.lit(threshold)).otherwise(least)
        accepted = _score(model, _assemble(candidates.where("not confirmed"))).where(F.col("score") >= least)
        # A number accepted as two kinds is of the kind with the higher score.
        likeliest = accepted.groupBy("row", "doc_id", "text_key", "start", "end").agg(F.max_by("as_kind", F.struct("score", "as_kind")).alias("kind"))
        spans = spans.unionByName(likeliest.withColumn("added", F.lit(True)).select(*columns))
    return spans_per_document(spans, KINDS)


def private_data_digests(docs: DataFrame) -> DataFrame:
    """Counts of base spans per kind, their digest, and all spans as text, per document."""
    return find_private_data(docs).select(
        "doc_id", *(count_kind(F.col("base"), kind).alias(f"n_{kind}") for kind in KINDS),
        F.sha2(span_text(F.col("base")).cast("binary"), 256).alias("base_sha256"),
        span_text(F.sort_array(F.concat("base", "added"))).alias("spans"))
