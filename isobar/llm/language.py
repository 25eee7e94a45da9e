"""Language identification by compression.

Every language gets a Zstandard dictionary of raw text.  A text is compressed
once with each dictionary, in blocks short enough that the dictionary, not
the text's own repetition, decides how small they get; the language with the smallest
total wins.  Where the runner-up is almost as small, the text can be rejected.
"""

from collections.abc import Callable, Iterator

import pandas as pd
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from isobar.llm.frames import read_table

UNDETERMINED = "und"
SAMPLE_TEXTS = 400
SAMPLE_CHARS = 500
BLOCK_BYTES = 1500
LEVEL = 3

SCHEMA = "lang_pred string, score double, rejected boolean"


def language_samples(labelled: DataFrame, texts: int = SAMPLE_TEXTS, chars: int = SAMPLE_CHARS) -> dict[str, bytes]:
    """Raw dictionary content per language, from at most ``texts`` different texts of ``chars`` characters each.

    The texts are those with the smallest hashes, so the choice does not depend
    on partitioning.  Texts that begin alike count once, whatever their case, so
    that copies do not fill a dictionary.  Rows without a language or text are left out.
    """
    rows = labelled.where(F.col("lang").isNotNull() & (F.length("text") > 0)).select("lang", F.lower(F.substring("text", 1, chars)).alias("text")).distinct()
    order = Window.partitionBy("lang").orderBy(F.xxhash64("text"), "text")
    chosen = rows.withColumn("place", F.row_number().over(order)).where(F.col("place") <= texts)
    samples: dict[str, list[str]] = {}
    for row in chosen.orderBy("lang", "place").collect():
        samples.setdefault(row.lang, []).append(row.text)
    return {lang: "\n".join(found).lower().encode() for lang, found in samples.items()}


class CompressionClassifier:
    def __init__(self, samples: dict[str, bytes], min_margin: float):
        self.min_margin = min_margin
        self.compressors = {}
        for lang, content in sorted(samples.items()):
            dictionary = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            dictionary.precompute_compress(level=LEVEL)
            self.compressors[lang] = zstandard.ZstdCompressor(
                level=LEVEL, dict_data=dictionary, write_content_size=False, write_checksum=False, write_dict_id=False
            )

    def classify(self, text: str | None) -> tuple[str, float, bool]:
        if not text or not self.compressors or not any(map(str.isalpha, text)):
            return UNDETERMINED, 0.0, True
        data = text.lower().encode()
        blocks = [data[i : i + BLOCK_BYTES] for i in range(0, len(data), BLOCK_BYTES)]
        sizes = sorted((sum(len(c.compress(block)) for block in blocks), lang) for lang, c in self.compressors.items())
        best, lang = sizes[0]
        margin = 1 - best / sizes[1][0] if len(sizes) > 1 else 1.0
        rejected = margin < self.min_margin
        return (UNDETERMINED if rejected else lang), margin, rejected


def classifier(samples: dict[str, bytes], min_margin: float) -> Callable[[Iterator[pd.Series]], Iterator[pd.DataFrame]]:
    def classify(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        model = CompressionClassifier(samples, min_margin)
        for texts in batches:
            yield pd.DataFrame([model.classify(text) for text in texts], columns=["lang_pred", "score", "rejected"])

    return classify


def identify_language(text: Column | str, samples: dict[str, bytes], min_margin: float = 0.0) -> Column:
    """A struct of ``lang_pred``, ``score`` and ``rejected`` for the whole text.

    ``score`` is the share by which the best language compresses the text
    smaller than the runner-up.  Case makes no difference.  Below ``min_margin`` the text is rejected.
    Rejected, null and empty texts and texts without a letter are ``und``;
    ties go to the language first in the alphabet.
    """
    return F.pandas_udf(classifier(samples, min_margin), SCHEMA)(text)


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The predicted language of every stored document.

    Dictionaries come from four fifths of the documents, told apart by a
    checksum of the id; the others are marked ``held_out``.
    """
    documents = read_table(spark, sf_dir, "documents", "doc_id", "text", "lang")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    samples = language_samples(documents.where(~held_out))
    found = documents.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), identify_language("text", samples).alias("found"))
    return found.select("doc_id", "held_out", "found.lang_pred", "found.score")
