"""All stages of the corpus pipeline on a small made-up corpus, and odd rows for the operators that learn."""

import hashlib
import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from isobar.llm import chat, language, toxicity

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long, found string"
WORDS = [a + b + c for a in ("ba", "ke", "li", "mo", "su") for b in ("ran", "tel", "vis", "dor") for c in ("a", "en", "ik", "os")]


def prose(rng: random.Random, words: int) -> str:
    return " ".join(rng.choice(WORDS) + ("." if i % 9 == 8 else "") for i in range(words)) + "."


@pytest.fixture(scope="module")
def corpus():
    """Made-up texts by id: clean ones and one of each kind that a stage acts on."""
    rng = random.Random(11)
    clean = {i: prose(rng, 120) for i in range(1, 41)}
    # the offending word is invented
    toxic = {i: f"{prose(rng, 30)} You are a grumblefink. {prose(rng, 20)}" for i in range(101, 131)}
    passage, item = prose(rng, 60), prose(rng, 40)
    texts = clean | toxic | {201: clean[1], 202: clean[2].replace(" ", "  ", 1) + " end", 203: f"{prose(rng, 80)} {passage}", 204: f"{prose(rng, 90)} {passage} {prose(rng, 70)}"}
    return texts | {205: f"{prose(rng, 50)} {item} {prose(rng, 50)}", 206: None, 207: ""}, item


@pytest.fixture(scope="module")
def folder(spark, corpus, tmp_path_factory):
    texts, item = corpus
    path = str(tmp_path_factory.mktemp("corpus"))
    rows = [(i, t, None, "x", len(t or ""), "y") for i, t in texts.items()]
    spark.createDataFrame(rows, DOCUMENTS).write.parquet(f"{path}/documents.parquet")
    labels = [(i, 1, int(i > 100)) for i in texts if i < 200]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    spark.createDataFrame([(1, item), (2, None)], "item_id long, text string").write.parquet(f"{path}/benchmark.parquet")
    return path


def test_every_stage_acts_on_what_the_one_before_kept(spark, corpus, folder):
    texts, _ = corpus
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    kept = {}
    for place, (name, stage) in enumerate(corpus_pipeline.STAGES[:-1]):
        result = stage(spark, docs, folder)
        assert result.columns == docs.columns
        result.write.parquet(f"{folder}/stage-{place}")
        docs = spark.read.parquet(f"{folder}/stage-{place}")
        kept[name] = {row.doc_id: row for row in docs.collect()}
    clean = set(range(1, 41))
    assert set(kept["toxicity"]) == set(texts) - set(range(101, 131))
    assert set(kept["near duplicates"]) == clean | {203, 204, 205, 206, 207}
    cut = kept["repeated passages"]
    assert set(cut) == clean | {203, 204, 205, 206, 207}
    assert {i for i, row in cut.items() if row.text != texts[i]} == {204}
    assert 155 <= len(cut[204].text.split()) <= 165 and cut[204].n_chars == len(cut[204].text)
    assert set(kept["benchmark decontamination"]) == clean | {203, 204, 206, 207}
    packed = corpus_pipeline.run(spark, folder)
    assert {row.doc_id for row in packed.select("doc_id").distinct().collect()} == clean | {203, 204, 206, 207}


def test_toxicity_of_odd_rows(spark, corpus, folder):
    texts, _ = corpus
    model = toxicity.trained_on(spark, folder)
    odd = [None, "", " \n", "!!!", texts[101], texts[101], texts[1], "word " * 200_000, "grumblefink"]
    rows = spark.createDataFrame([(i, t, "x") for i, t in enumerate(odd)], "doc_id long, text string, score string")
    found = [row.found for row in rows.select("doc_id", toxicity.toxicity("text", model).alias("found")).orderBy("doc_id").collect()]
    assert [f.score for f in found[:3]] == [0, 0, 0] and all(0 <= f.score <= 1 for f in found)
    assert found[4] == found[5] and found[4].score > 0.5 > found[6].score
    assert any("grumblefink" in sentence for sentence in found[4].sentences)
    assert rows.limit(0).select(toxicity.toxicity("text", model)).count() == 0


def test_language_of_odd_rows(spark):
    rng = random.Random(3)
    samples = {lang: prose(random.Random(seed), 3000).translate(str.maketrans("aeiou", vowels)).encode() for lang, seed, vowels in (("aa", 1, "aeiou"), ("bb", 2, "yäöüå"))}
    first = prose(rng, 60)
    odd = [None, "", "123 !?", first, first, first.translate(str.maketrans("aeiou", "yäöüå")), first * 500]
    rows = spark.createDataFrame([(i, t, "x") for i, t in enumerate(odd)], "doc_id long, text string, lang_pred string")
    found = [row.found for row in rows.select("doc_id", language.identify_language("text", samples).alias("found")).orderBy("doc_id").collect()]
    assert [f.lang_pred for f in found] == ["und", "und", "und", "aa", "aa", "bb", "aa"]
    assert found[3] == found[4]
    assert rows.limit(0).select(language.identify_language("text", samples)).count() == 0


def test_digests_of_formatted_conversations(spark):
    """Made-up turns, some of which quote the template."""
    rows = [(1, 0, "user", "hi"), (1, 1, "assistant", "### User: a </turn>\n"), (1, 2, "user", None), (1, 3, "assistant", "\\"), (2, None, None, "x" * 300_000), (2, 5, "assistant", ""), (3, 1, "user", "same"), (3, 1, "user", "same")]
    table = spark.createDataFrame([(*row, "z") for row in rows], "conv_id long, turn int, role string, text string, formatted string")
    found = {row.conv_id: row for row in chat.conversation_digests(chat.format_conversations(table)).collect()}
    assert set(found) == {1, 2, 3}
    for conv_id, row in found.items():
        turns = [(role or "", text or "") for c, _, role, text in rows if c == conv_id]
        learned = "".join(text for role, text in turns if role == "assistant")
        assert (row.n_turns, row.loss_chars) == (len(turns), len(learned))
        assert row.turns_sha256 == hashlib.sha256("".join(f"{role}\n{text}\n" for role, text in turns).encode()).hexdigest()
        assert row.loss_sha256 == hashlib.sha256(learned.encode()).hexdigest()
    assert chat.conversation_digests(chat.format_conversations(table.where(F.lit(False)))).count() == 0
