"""Scoring documents by masked pseudo-likelihood.

A small network sees the words on both sides of a place and predicts the word
that stands there.  The sum of the logarithms of what it gives to every word of a
document, each predicted from its neighbours, tells how well the document fits
the corpus: shuffled or broken text scores lower than prose.

Every word of the corpus has a probability of its own.  The network has a token
for each frequent word, and their number grows with the corpus; rarer words share
classes told apart by a hash, and such a word gets its class's probability times
its share of the class's uses.  The counts behind the shares are joined in Spark,
since a corpus can have more words than one machine holds.  Tokens lie in groups:
the network predicts the group and then the token in it, so the work for a word
grows with the square root of the number of tokens.

Every round sends the network to all tasks; each improves its copy on its own
documents, and the copies are averaged, weighted by the words they saw.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from isobar.llm.frames import read_table, stored
from isobar.llm.words import Words, find_words, small_batches, text_slices

SIDE = 2
WIDTH = 16
ROUNDS = 1
RATE = 8.0
STEP = 8192
BLOCK = 16384
PART = 1024
TINY = 1e-37


def descend(layer: np.ndarray, hidden: np.ndarray, targets: np.ndarray, rate: float) -> np.ndarray:
    """Move a softmax layer towards ``targets``; returns the step for ``hidden``."""
    error = exponentials(layer, hidden)[0]
    error *= (-rate / np.maximum(error.sum(axis=1), TINY))[:, None]
    error[np.arange(len(targets)), targets] += rate
    inner = error @ layer.T
    layer += hidden.T @ error
    return inner


def exponentials(layer: np.ndarray, hidden: np.ndarray, targets: np.ndarray | int = 0) -> tuple[np.ndarray, np.ndarray]:
    """The exponentials of a layer's outputs, scaled so that the largest of all is 1, and the outputs of ``targets`` before that."""
    result = hidden @ layer
    result -= result.max()
    chosen = result[np.arange(len(result)), targets]
    return np.exp(result, out=result), chosen


def log_softmax(layer: np.ndarray, hidden: np.ndarray, targets: np.ndarray) -> np.ndarray:
    found, chosen = exponentials(layer, hidden, targets)
    return chosen - np.log(np.maximum(found.sum(axis=1), TINY))


def by_group(groups: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Each group that occurs, with its places."""
    order = np.argsort(groups.astype(np.min_scalar_type(groups.max(initial=0))), kind="stable")
    ends = np.cumsum(np.bincount(groups)).tolist()
    for group, (a, b) in enumerate(zip([0, *ends], ends)):
        if a < b:
            yield group, order[a:b]


@dataclass
class Network:
    """``vocabulary`` has the sorted hashes of frequent words and ``token_of`` their tokens; later tokens are classes of rare words.

    ``uses`` counts each token in the corpus.  Token ``t`` is member ``t % size``
    of group ``t // size``: ``groups`` predicts the group, and ``members`` has a
    layer for each group.  The last row of ``embedding`` stands for places outside
    the text.
    """

    vocabulary: np.ndarray
    token_of: np.ndarray
    uses: np.ndarray
    embedding: np.ndarray
    mixing: np.ndarray
    groups: np.ndarray
    members: np.ndarray

    @classmethod
    def fresh(cls, frequent: np.ndarray, uses: np.ndarray, side: int, width: int) -> "Network":
        """A network that gives each token its share in the corpus, whatever stands around it."""
        random = np.random.default_rng(7)
        size = math.isqrt(len(uses))
        shares = uses.reshape(size, size) + 1.0
        groups, members = np.zeros((width + 1, size), np.float32), np.zeros((size, width + 1, size), np.float32)
        groups[-1], members[:, -1] = np.log(shares.sum(axis=1)), np.log(shares)
        mixing = random.normal(0, (2 * side * width) ** -0.5, (2 * side * width, width)).astype(np.float32)
        order = np.argsort(frequent)
        return cls(frequent[order], order, uses, random.normal(0, 1, (len(uses) + 1, width)).astype(np.float32), mixing, groups, members)

    def weights(self) -> np.ndarray:
        """All that is learned, as rows of one matrix."""
        layers = [self.groups.T, self.members.transpose(0, 2, 1).reshape(len(self.uses), -1)]
        return np.concatenate([np.pad(self.embedding, ((0, 0), (0, 1))), np.pad(self.mixing, ((0, 0), (0, 1))), *layers])

    def with_weights(self, rows: np.ndarray) -> "Network":
        """A copy that has learned ``rows``, laid out as by :meth:`weights`."""
        size = len(self.members)
        embedding, mixing, groups, members = np.split(rows.astype(np.float32), np.cumsum([len(self.embedding), len(self.mixing), size]))
        members = members.reshape(size, size, -1).transpose(0, 2, 1)
        return replace(self, embedding=embedding[:, :-1].copy(), mixing=mixing[:, :-1].copy(), groups=groups.T.copy(), members=members.copy())

    def tokens(self, hashes: np.ndarray) -> np.ndarray:
        frequent = len(self.vocabulary)
        rare = frequent + ((hashes >> np.uint64(1)) % np.uint64(len(self.uses) - frequent)).astype(np.int64)
        if not frequent:
            return rare
        place = np.minimum(np.searchsorted(self.vocabulary, hashes), frequent - 1)
        return np.where(self.vocabulary[place] == hashes, self.token_of[place], rare)

    def windows(self, words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Each word's token, its neighbours' tokens and the text it stands in."""
        side = len(self.mixing) // self.embedding.shape[1] // 2
        tokens = self.tokens(words.hashes)
        text_of = np.repeat(np.arange(len(words.first) - 1), np.diff(words.first))
        around = np.full((len(tokens), 2 * side), len(self.uses), np.min_scalar_type(len(self.uses)))  # small integers sort fast
        for i, shift in enumerate([s for s in range(-side, side + 1) if s]):
            a, b = (slice(-shift, None), slice(None, shift)) if shift < 0 else (slice(None, -shift), slice(shift, None))
            same = text_of[a] == text_of[b]
            around[a, i] = np.where(same, tokens[b], around[a, i])
        return tokens, around, text_of

    def forward(self, around: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The neighbours' vectors, joined, and what the layers read: their mixture and a constant 1."""
        inputs = self.embedding[around].reshape(len(around), -1)
        hidden = np.ones((len(around), self.mixing.shape[1] + 1), np.float32)
        np.tanh(inputs @ self.mixing, out=hidden[:, :-1])
        return inputs, hidden

    def log_probabilities(self, tokens: np.ndarray, around: np.ndarray) -> np.ndarray:
        result = np.zeros(len(tokens))
        for i in range(0, len(tokens), BLOCK):
            hidden = self.forward(around[i : i + BLOCK])[1]
            groups, members = np.divmod(tokens[i : i + BLOCK], len(self.members))
            found = np.concatenate([log_softmax(self.groups, hidden[a : a + PART], groups[a : a + PART]) for a in range(0, len(hidden), PART)])
            for group, places in by_group(groups):
                found[places] += log_softmax(self.members[group], hidden[places], members[places])
            result[i : i + BLOCK] = found
        return result

    def learn(self, tokens: np.ndarray, around: np.ndarray, rate: float) -> None:
        """One descent step on the mean log-likelihood of ``tokens``."""
        inputs, hidden = self.forward(around)
        groups, members = np.divmod(tokens, len(self.members))
        rate /= len(tokens)
        # in parts that stay in the processor's cache
        inner = np.concatenate([descend(self.groups, hidden[a : a + PART], groups[a : a + PART], rate) for a in range(0, len(hidden), PART)])
        for group, places in by_group(groups):
            inner[places] += descend(self.members[group], hidden[places], members[places], rate)
        inner *= 1 - hidden**2
        inner = inner[:, :-1]
        outer = (inner @ self.mixing.T).reshape(-1, self.embedding.shape[1])
        self.mixing += inputs.T @ inner
        order = np.argsort(around, axis=None, kind="stable")
        names = around.ravel()[order]
        first = np.flatnonzero(np.append(True, names[1:] != names[:-1]))
        self.embedding[names[first]] += np.add.reduceat(outer[order], first, axis=0)


def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in small_batches(batches, "text"):
        hashes, counts = np.unique(find_words(batch.column("text"), fold_case=True).hashes, return_counts=True)
        yield pa.RecordBatch.from_arrays([pa.array(hashes.view(np.int64)), pa.array(counts)], ["word", "uses"])


def learn_batches(network: Network, rate: float):
    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = network.with_weights(network.weights())
        seen = 0
        for batch in small_batches(batches, "text"):
            tokens, around, _ = own.windows(find_words(batch.column("text"), fold_case=True))
            order = np.random.default_rng(len(tokens)).permutation(len(tokens))
            for i in range(0, len(tokens), STEP):
                chosen = order[i : i + STEP]
                own.learn(tokens[chosen], around[chosen], rate * len(chosen) / STEP)
            seen += len(tokens)
        if seen:
            weights = own.weights().astype(float) * seen
            columns = [np.arange(len(weights)), np.full(len(weights), seen), *weights.T]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["place", "seen", *(f"w{i}" for i in range(weights.shape[1]))])

    return learn


def word_counts(documents: DataFrame) -> DataFrame:
    """How often each word, given by its hash, stands in ``documents`` (text)."""
    texts = documents.select("text").where(F.length("text") > 0)
    return stored(texts.mapInArrow(count_words, "word long, uses long").groupBy("word").agg(F.sum("uses").alias("uses")), "word-counts")


def train(documents: DataFrame, counts: DataFrame | None = None, side: int = SIDE, width: int = WIDTH, rounds: int = ROUNDS) -> Network:
    """Train on every word of ``documents`` (text), ``rounds`` times over; ``counts`` are their :func:`word_counts`."""
    texts = documents.select("text").where(F.length("text") > 0)
    counts = word_counts(documents) if counts is None else counts
    size = max(2, math.ceil(2 * counts.count() ** 0.25))
    rows = counts.orderBy(F.desc("uses"), "word").limit(size * size // 2).collect()
    frequent = np.array([row.word for row in rows], dtype=np.int64).view(np.uint64)
    classes = size * size - len(frequent)
    uses = np.zeros(size * size)
    for row in counts.groupBy((F.shiftrightunsigned("word", 1) % classes).alias("class")).agg(F.sum("uses").alias("uses")).collect():
        uses[len(frequent) + row["class"]] = row.uses
    uses[: len(frequent)] = [row.uses for row in rows]
    np.subtract.at(uses, len(frequent) + ((frequent >> np.uint64(1)) % np.uint64(classes)).astype(np.int64), uses[: len(frequent)])
    network = Network.fresh(frequent, uses, side, width)
    names = [f"w{i}" for i in range(width + 1)]
    for step in range(rounds):
        sums = texts.mapInArrow(learn_batches(network, RATE / (step + 1)), ", ".join(["place long", "seen long", *(f"{name} double" for name in names)]))
        # one row for each row of weights, so the network's own size bounds what comes back
        rows = sums.groupBy("place").agg(*((F.sum(name) / F.sum("seen")).alias(name) for name in names)).orderBy("place").toPandas()
        if len(rows):
            network = network.with_weights(rows[names].to_numpy())
    return network


def pseudo_likelihood(text: Column | str, network: Network) -> Column:
    """A struct of ``n_words``, ``log_probability``, their summed conditional log-probabilities, and its ``mean``.

    The whole text counts, rare words as their classes; :func:`score_documents`
    tells them apart.  Null texts and texts without words have the sum 0 and no
    mean.
    """

    def score(texts: pa.Array) -> pa.Array:
        sums, sizes = [np.zeros(0)], [np.zeros(0, np.int64)]
        for begin, end in text_slices(texts):
            tokens, around, text_of = network.windows(find_words(texts.slice(begin, end - begin), fold_case=True))
            sums.append(np.bincount(text_of, network.log_probabilities(tokens, around), minlength=end - begin))
            sizes.append(np.bincount(text_of, minlength=end - begin))
        total, size = np.concatenate(sums), np.concatenate(sizes)
        mean = pa.array(total / np.maximum(size, 1), mask=size == 0)
        return pa.StructArray.from_arrays([pa.array(size), pa.array(total), mean], ["n_words", "log_probability", "mean"])

    score.__annotations__ = {"texts": pa.Array, "return": pa.Array}
    return F.arrow_udf(score, "n_words long, log_probability double, mean double")(text)


def score_batches(network: Network):
    """For each document a row with its size and the sum of what needs no counts, and a row for each rare word in it."""

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        frequent = len(network.vocabulary)
        for batch in small_batches(batches, "text"):
            words = find_words(batch.column("text"), fold_case=True)
            tokens, around, text_of = network.windows(words)
            found = network.log_probabilities(tokens, around)
            rare = np.flatnonzero(tokens >= frequent)
            found[rare] -= np.log(np.maximum(network.uses[tokens[rare]], 1))
            sums = np.bincount(text_of, found, minlength=len(batch))
            ids = batch.column("doc_id")
            none = pa.nulls(len(batch), pa.int64())
            yield pa.RecordBatch.from_arrays([ids, none, pa.array(np.diff(words.first)), pa.array(sums)], ["doc_id", "word", "n_words", "part"])
            hashes, none = pa.array(words.hashes[rare].view(np.int64)), pa.nulls(len(rare), pa.int64())
            yield pa.RecordBatch.from_arrays([ids.take(pa.array(text_of[rare])), hashes, none, none.cast(pa.float64())], ["doc_id", "word", "n_words", "part"])

    return score


def score_documents(documents: DataFrame, network: Network, counts: DataFrame) -> DataFrame:
    """``n_words``, ``log_probability`` and ``mean`` for each of ``documents`` (doc_id, text), every word by its own probability.

    ``counts`` are the :func:`word_counts` that the network was trained with; a
    word they lack counts as used once.  Null texts and texts without words have
    the sum 0 and no mean.
    """
    parts = documents.select("doc_id", "text").mapInArrow(score_batches(network), "doc_id long, word long, n_words long, part double")
    # rows without a word are spread by their document, so that they do not meet in one task
    parts = parts.withColumn("word", F.coalesce("word", F.xxhash64("doc_id")))
    repeated = counts.where("uses > 1").select("word", F.log("uses").alias("log_uses"))
    parts = parts.join(repeated, "word", "left").select("doc_id", "n_words", F.coalesce("part", "log_uses", F.lit(0.0)).alias("part"))
    sums = parts.groupBy("doc_id").agg(F.sum("n_words").alias("n_words"), F.sum("part").alias("log_probability"))
    return sums.withColumn("mean", F.when(F.col("n_words") > 0, F.col("log_probability") / F.col("n_words")))


def document_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How well every stored document fits the corpus that all of them make up."""
    documents = read_table(spark, sf_dir, "documents", "doc_id", "text")
    counts = word_counts(documents)
    return score_documents(documents, train(documents, counts), counts)
