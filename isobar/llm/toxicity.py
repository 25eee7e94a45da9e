"""Toxicity by multiple-instance learning.

Labels say whether a document is toxic, not which sentence makes it so.  Every
sentence gets a probability from a logistic model over its words, and a
document's probability is their noisy-or: it is toxic unless every sentence is
harmless.  Sentences without any word that is known from toxic documents are
harmless for certain, so that length alone makes no document toxic.  Fitted on document labels alone, the model still tells which
sentences offend.

A word is described by itself and by its first and last letters, so that
inflected forms of an abusive word that training never met count as well.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from isobar.llm.frames import read_table
from isobar.llm.words import FOLDED_VALUES, Words, find_words, mix, prefix_sums, slice_hashes, text_slices, trimmed

THRESHOLD = 0.3
MAX_TEXTS = 2000
FIT_BYTES = 1 << 18
PREFIXES = range(3, 8)
SUFFIXES = range(4, 6)
MIN_TOXIC_TEXTS = 3
MIN_ASSOCIATION = 16.0
MAX_FEATURES = 20_000
STEPS = 400

_STOP = np.zeros(256, dtype=bool)
_STOP[[ord(c) for c in ".!?"]] = True

SCHEMA = "score double, sentences array<string>"


def word_features(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each word's features, and the word each belongs to; punctuation around words is left out."""
    start, end = trimmed(words)
    sums = prefix_sums(FOLDED_VALUES[words.data])
    hashes, owners = [], []
    for kind, sizes in enumerate(([0], PREFIXES, SUFFIXES)):
        for size in sizes:
            long = np.flatnonzero(end - start >= max(size, 1))
            a = end[long] - size if kind == 2 else start[long]
            b = start[long] + size if kind == 1 else end[long]
            hashes.append(mix(slice_hashes(sums, a, b) + np.uint64(kind)))
            owners.append(long)
    return np.concatenate(hashes), np.concatenate(owners)


def sentence_starts(words: Words) -> np.ndarray:
    """Places of the words that begin a sentence: after a full stop, mark or line end, and first in a text."""
    if not len(words.start):
        return np.zeros(0, np.int64)
    lines = np.cumsum(words.data == ord("\n"))[words.start]
    begins = np.ones(len(words.start), dtype=bool)
    begins[1:] = _STOP[words.data[words.end[:-1] - 1]] | (lines[1:] != lines[:-1])
    firsts = words.first[:-1]
    begins[firsts[firsts < len(begins)]] = True
    return np.flatnonzero(begins)


@dataclass
class SentenceModel:
    """Weights of the features that matter, by sorted hash, and the weight every sentence starts with."""

    features: np.ndarray
    weights: np.ndarray
    bias: float

    def __post_init__(self):
        self.hint = np.zeros(1 << 20, dtype=bool)
        self.hint[self.features & np.uint64((1 << 20) - 1)] = True

    def word_weights(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """A code for every word and the weight of each code; each distinct word is looked at once."""
        coded = pa.array(words.hashes).dictionary_encode()
        codes = coded.indices.to_numpy()
        example = np.zeros(len(coded.dictionary), dtype=np.int64)
        example[codes] = np.arange(len(codes))
        distinct = Words(words.hashes[example], words.first, words.start[example], words.end[example], words.data)
        hashes, owners = word_features(distinct)
        maybe = np.flatnonzero(self.hint[hashes & np.uint64((1 << 20) - 1)])
        hashes, owners = hashes[maybe], owners[maybe]
        if not len(self.features):
            return codes, np.zeros(len(example))
        place = np.minimum(np.searchsorted(self.features, hashes), len(self.features) - 1)
        known = self.features[place] == hashes
        return codes, np.bincount(owners[known], self.weights[place[known]], minlength=len(example))

    def score(self, texts: pa.Array) -> tuple[np.ndarray, list[list[str]]]:
        """Each text's probability and its sentences that are toxic by themselves, the worst first."""
        words = find_words(texts)
        starts = sentence_starts(words)
        if not len(starts):
            return np.zeros(len(texts)), [[] for _ in range(len(texts))]
        codes, weights = self.word_weights(words)
        weighty = np.flatnonzero(weights[codes])
        # a word counts once in a sentence, however often it is repeated there
        pairs = np.unique((np.searchsorted(starts, weighty, side="right") - 1) * len(weights) + codes[weighty])
        logits = self.bias + np.bincount(pairs // len(weights), weights[pairs % len(weights)], minlength=len(starts))
        text_of = np.searchsorted(words.first, starts, side="right") - 1
        logits[np.bincount(pairs // len(weights), minlength=len(starts)) == 0] = -np.inf
        harmless = np.bincount(text_of, np.logaddexp(0, logits), minlength=len(texts))
        ends = np.append(starts[1:], len(words.start))
        found: list[list[str]] = [[] for _ in range(len(texts))]
        toxic = np.flatnonzero(logits > np.log(THRESHOLD / (1 - THRESHOLD)))
        for i in toxic[np.argsort(-logits[toxic], kind="stable")]:
            found[text_of[i]].append(words.data[words.start[starts[i]] : words.end[ends[i] - 1]].tobytes().decode())
        return -np.expm1(-harmless), found


def once(groups: np.ndarray, features: np.ndarray) -> np.ndarray:
    """Places of one occurrence of each feature in each group."""
    return np.unique(mix(features + groups.astype(np.uint64) * np.uint64(0xD1342543DE82EF95)), return_index=True)[1]


def document_features(texts: pa.Array) -> np.ndarray:
    """The features of all texts, once for each text that has them."""
    held = [np.zeros(0, np.uint64)]
    for begin, end in text_slices(texts, FIT_BYTES):
        words = find_words(texts.slice(begin, end - begin))
        docs = np.repeat(np.arange(end - begin), np.diff(words.first))
        distinct = once(docs, words.hashes)
        docs = docs[distinct]
        features, owners = word_features(Words(words.hashes[distinct], words.first, words.start[distinct], words.end[distinct], words.data))
        held.append(features[once(docs[owners], features)])
    return np.concatenate(held)


def associated_features(toxic: pa.Array, clean: pa.Array) -> np.ndarray:
    """Features that toxic texts hold more often than chance explains, by the log-likelihood ratio."""
    names, bad = np.unique(document_features(toxic), return_counts=True)
    names, bad = names[bad >= MIN_TOXIC_TEXTS], bad[bad >= MIN_TOXIC_TEXTS]
    good = np.zeros(len(names))
    for begin in range(0, len(clean), 100):
        features = document_features(clean.slice(begin, 100))
        good += np.bincount(np.searchsorted(names, features[np.isin(features, names)]), minlength=len(names))
    share, total = len(toxic) / (len(toxic) + len(clean)), bad + good
    with np.errstate(divide="ignore", invalid="ignore"):
        ratio = 2 * (bad * np.log(bad / total / share) + np.nan_to_num(good * np.log(good / total / (1 - share))))
    kept = np.flatnonzero((bad > total * share) & (ratio >= MIN_ASSOCIATION))
    return np.sort(names[kept[np.argsort(-ratio[kept], kind="stable")[:MAX_FEATURES]]])


def fit(texts: list[str], labels: list[int]) -> SentenceModel:
    """Fit the sentence model to document labels by gradient descent on the noisy-or likelihood."""
    toxic = np.array(labels, dtype=float)
    if not len(toxic) or not 0 < toxic.mean() < 1:
        return SentenceModel(np.zeros(0, np.uint64), np.zeros(0), 0.0 if toxic.any() else -20.0)
    column = pa.array(texts, pa.string())
    names = associated_features(column.filter(pa.array(toxic > 0)), column.filter(pa.array(toxic == 0)))
    places, sentences, sentence_doc, count = [], [], [], 0
    for begin, end in text_slices(column, FIT_BYTES):
        words = find_words(column.slice(begin, end - begin))
        starts = sentence_starts(words)
        features, owners = word_features(words)
        known = np.flatnonzero(np.isin(features, names))
        sentence = np.searchsorted(starts, owners[known], side="right") - 1
        distinct = once(sentence, features[known])
        places.append(np.searchsorted(names, features[known][distinct]))
        sentences.append(sentence[distinct] + count)
        sentence_doc.append(np.searchsorted(words.first, starts, side="right") - 1 + begin)
        count += len(starts)
    suspects, sentences = np.unique(np.concatenate(sentences), return_inverse=True)
    return SentenceModel(names, *descend(np.concatenate(places), sentences, np.concatenate(sentence_doc)[suspects], toxic, len(names)))


def descend(place: np.ndarray, sentences: np.ndarray, sentence_doc: np.ndarray, toxic: np.ndarray, size: int) -> tuple[np.ndarray, float]:
    """Weights and bias that make the labels likely; Adam steps over all documents at once."""
    theta = np.append(np.full(size, 0.5), -3.0)
    mean, square = np.zeros(size + 1), np.zeros(size + 1)
    for step in range(1, STEPS + 1):
        logits = theta[-1] + np.bincount(sentences, theta[place], minlength=len(sentence_doc))
        harmless = np.bincount(sentence_doc, np.logaddexp(0, logits), minlength=len(toxic))
        pull = np.where(toxic > 0, -1 / np.expm1(np.maximum(harmless, 1e-9)), 1.0)
        slope = pull[sentence_doc] / (1 + np.exp(-logits))
        gradient = np.append(np.bincount(place, slope[sentences], minlength=size), slope.sum()) / len(toxic)
        gradient[:-1] += 1e-4 * theta[:-1]
        mean = 0.9 * mean + 0.1 * gradient
        square = 0.99 * square + 0.01 * gradient**2
        theta -= 0.1 * mean / (1 - 0.9**step) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    return theta[:-1], float(theta[-1])


def train(documents: DataFrame, labels: DataFrame, max_texts: int = MAX_TEXTS) -> SentenceModel:
    """Fit on at most ``max_texts`` labelled documents of each label, chosen by a hash of the id.

    ``documents`` has doc_id and text, ``labels`` doc_id and toxic (0 or 1).
    Rows with a null in any of these are left out.
    """
    chosen = None
    for label in (0, 1):
        ids = labels.where(F.col("toxic") == label).select("doc_id", "toxic").dropna().orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_texts)
        chosen = ids if chosen is None else chosen.unionAll(ids)
    # at most two times max_texts ids, so this side is always small enough to broadcast
    rows = documents.select("doc_id", "text").dropna().join(F.broadcast(chosen), "doc_id").select("text", "toxic").collect()
    rows.sort(key=lambda row: (row.toxic, row.text))
    return fit([row.text for row in rows], [row.toxic for row in rows])


def toxicity(text: Column | str, model: SentenceModel) -> Column:
    """A struct of ``score``, the text's probability of being toxic, and its toxic ``sentences``.

    The whole text counts, whatever its length.  Null texts and texts without
    words have no sentence that could offend and score 0.
    """

    def score(texts: pa.Array) -> pa.Array:
        scores, found = [np.zeros(0)], []
        for begin, end in text_slices(texts):
            part, sentences = model.score(texts.slice(begin, end - begin))
            scores.append(part)
            found += sentences
        return pa.StructArray.from_arrays([pa.array(np.concatenate(scores)), pa.array(found, pa.list_(pa.string()))], ["score", "sentences"])

    score.__annotations__ = {"texts": pa.Array, "return": pa.Array}
    return F.arrow_udf(score, SCHEMA)(text)


def held_out(doc_id: Column) -> Column:
    """Marks the quarter of the documents whose labels no model learns from."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 4 == 2, F.lit(False))


def trained_on(spark: SparkSession, sf_dir: str) -> SentenceModel:
    """The model fitted on the stored labels that are not held out."""
    labels = read_table(spark, sf_dir, "labels", "doc_id", "toxic").where(~held_out(F.col("doc_id")))
    return train(read_table(spark, sf_dir, "documents", "doc_id", "text"), labels)


def document_toxicity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The toxicity of every stored document, with the sentences that offend."""
    documents = read_table(spark, sf_dir, "documents", "doc_id", "text")
    scored = documents.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), toxicity("text", trained_on(spark, sf_dir)).alias("found"))
    return scored.select("doc_id", "held_out", "found.score", (F.col("found.score") >= THRESHOLD).cast("int").alias("predicted"), "found.sentences")
