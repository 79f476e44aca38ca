"""Language identification by compression.

Each language has a raw-content zstandard dictionary of sample texts.  A text is
compressed in blocks with every dictionary, and the language whose dictionary
gives the fewest bytes wins.  If the runner-up needs hardly more, the answer is
marked as rejected.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import regex
import zstandard
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from geocyte.llm.arrow_groups import text_slices
from geocyte.operators.joins import join_dimension

# The bounded sample a dictionary is made of: documents per language, and characters of each, from so many places.
SAMPLE_DOCUMENTS, SAMPLE_CHARACTERS, SAMPLE_PLACES = 100, 1000, 5
BLOCK, LEVEL = 4096, 5
MIN_MARGIN = 0.01
UNKNOWN = "und"
_LETTER = regex.compile(r"\p{L}")


def learn_dictionaries(labelled: DataFrame, documents: int = SAMPLE_DOCUMENTS,
                       characters: int = SAMPLE_CHARACTERS) -> dict[str, bytes]:
    """A dictionary per language from ``(doc_id, text, lang)``; rows without text or lang are left out.

    At most ``documents`` texts per language, chosen by a hash of doc_id, and at
    most ``characters`` of each come to the driver.  Those are taken from hashed
    places all over the text, one in each of its equal parts.
    """
    usable = labelled.where("lang is not null and length(trim(text)) > 0").select(
        F.col("doc_id").cast("bigint"), F.col("lang").cast("string"), "text")
    order = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    chosen = usable.select("doc_id", "lang").withColumn("_n", F.row_number().over(order)).where(F.col("_n") <= documents)
    size, part = characters // SAMPLE_PLACES, F.length("text") / SAMPLE_PLACES
    places = [F.substring("text", (part * i + F.pmod(F.xxhash64("doc_id", F.lit(i)), F.greatest(F.lit(1), F.floor(part - size) + 1))
                                   ).cast("int") + 1, F.lit(size)) for i in range(SAMPLE_PLACES)]
    sample = F.when(F.length("text") <= characters, F.col("text")).otherwise(F.concat_ws("\n", *places))
    rows = join_dimension(usable, chosen.distinct(), ["doc_id", "lang"]).select("lang", "_n", sample.alias("text")).collect()
    texts: dict[str, list[str]] = {}
    for row in sorted(rows, key=lambda r: (r["lang"], r["_n"], r["text"])):
        texts.setdefault(row["lang"], []).append(row["text"])
    return {lang: "\n".join(found).lower().encode("utf-8") for lang, found in texts.items()}


class Classifier:
    """Compressors of all languages; ``classify`` gives (language, score)."""

    def __init__(self, dictionaries: dict[str, bytes]):
        self._compressors = {}
        for lang, sample in sorted(dictionaries.items()):
            words = zstandard.ZstdCompressionDict(sample, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            words.precompute_compress(level=LEVEL)
            self._compressors[lang] = zstandard.ZstdCompressor(dict_data=words, write_content_size=False)

    def classify(self, text: str) -> tuple[str, float]:
        """The score is the share of bytes saved against the runner-up, 1 without one."""
        if not self._compressors or not _LETTER.search(text):
            return UNKNOWN, 0.0
        raw = text.lower().encode("utf-8")
        blocks = [raw[at: at + BLOCK] for at in range(0, len(raw), BLOCK)]
        sizes = sorted((sum(len(c.compress(b)) for b in blocks), lang) for lang, c in self._compressors.items())
        return sizes[0][1], 1 - sizes[0][0] / sizes[1][0] if len(sizes) > 1 else 1.0


def identify_languages(docs: DataFrame, dictionaries: dict[str, bytes], min_margin: float = MIN_MARGIN) -> DataFrame:
    """Per row of ``docs``: doc_id, lang_pred, score (0 to 1) and rejected.

    Only ``text`` is looked at.  A null text, or one without letters, is ``und``
    and rejected, as is everything if no language was learned.  ``rejected`` also
    marks scores below ``min_margin``; their best guess is still given.
    """
    samples = docs.sparkSession.sparkContext.broadcast(dictionaries)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        classifier = Classifier(samples.value)
        for part, texts in text_slices(batches):
            langs, scores = zip(*(classifier.classify((t or b"").decode("utf-8")) for t in texts), strict=True)
            yield pa.RecordBatch.from_arrays([
                part.column("doc_id"), pa.array(langs), pa.array(scores),
                pa.array([lang == UNKNOWN or s < min_margin for lang, s in zip(langs, scores, strict=True)])],
                ["doc_id", "lang_pred", "score", "rejected"])

    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(
        run, "doc_id bigint, lang_pred string, score double, rejected boolean")


def identify_held_out(docs: DataFrame, folds: int = 5) -> DataFrame:
    """Learn from four fifths of the labelled documents, predict all, and mark the held-out fifth."""
    fold = F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(folds))
    found = identify_languages(docs, learn_dictionaries(docs.where(fold != 0)))
    return found.select("doc_id", (fold == 0).alias("held_out"), "lang_pred", "score", "rejected")
