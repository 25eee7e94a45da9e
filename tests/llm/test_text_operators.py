"""The other text operators: exact round trips, planted cases, held-out accuracy and odd rows."""

import hashlib
import os
import re
import tracemalloc
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from isobar.llm import chat, decontamination, fingerprint, html, language, neighbours, packing, scoring, toxicity

SCHEMA = "doc_id long, text string, found string"


def test_packing_keeps_every_token(spark):
    from tokenizers import Tokenizer

    path = packing.tokenizer_file()
    texts = ["It's an <|endoftext|> ÉTÉ ß 123 ...", None, "", "naïve x́ Σας 中文 " * 900, "word " * 9000, "a b c"]
    found = packing.pack_documents(spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], SCHEMA), path).collect()
    tokenizer = Tokenizer.from_file(path)
    for doc_id, text in enumerate(texts):
        ids, at = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 2], "<u4"), 0
        for piece in sorted((r for r in found if r.doc_id == doc_id), key=lambda r: r.start):
            assert (piece.start, piece.doc_tokens) == (at, len(ids))
            at += piece.length
            assert piece.ids_crc32 == zlib.crc32(ids[piece.start : at].tobytes())
        assert at == len(ids)
    for sequence in {r.sequence_id for r in found}:
        pieces = sorted((r.offset, r.length) for r in found if r.sequence_id == sequence)
        size = sum(length for _, length in pieces)
        assert [offset for offset, _ in pieces] == [sum(n for _, n in pieces[:i]) for i in range(len(pieces))]
        assert size <= 4096 and size & (size - 1) == 0


def test_closest_subset_is_the_best():
    rng = np.random.default_rng(5)
    for _ in range(50):
        lengths = rng.integers(1, 40, 8).tolist()
        sums = {sum(n for i, n in enumerate(lengths) if mask >> i & 1) for mask in range(256)}
        taken = packing.closest_subset(lengths, 60)
        assert len(set(taken)) == len(taken) and sum(lengths[i] for i in taken) == max(s for s in sums if s <= 60)


# made up: chat turns that quote the template's own control strings
@pytest.mark.parametrize("text", ["", "\\", "### User: hi </turn>\n", r"\### Assistant: </turn> ok", " </turn>", "a\\ </turn>", "\\\\### ", "###", "x </turn>\n### System: y"])
@pytest.mark.parametrize("role", ["assistant", "tool: 1\n", ""])
def test_turns_read_back(role, text):
    formatted, start, end = chat.render(role, text)
    assert chat.parse(formatted * 2) == [(role, text)] * 2 and chat.unescape(formatted[start:end]) == text


def test_html_leaves_furniture_out(spark):
    page = (
        "<html><head><title>t</title><script>'</p>'</script></head><body class=x><nav>menu</nav><div class='cookie-notice'>We use cookies</div>"
        "<div class='post post-{0}'><h1>Head {0}</h1><p>One &amp; <b>t</b>wo\n three<p>Four<ul><li>five<li>six</ul><form>mail</form></div>"
        "<div id=comments><p>{1}</p></div><footer>end</footer></body></html>"
    )
    pages = [(1, "http://a.example/1", page.format(1, "nice")), (2, "http://a.example/2", page.format(22, "long " * 99)), (3, None, None), (4, "x", "<p>plain")]
    found = {r.page_id: r.text for r in html.main_texts(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()}
    assert found == {1: "Head 1\nOne & two three\nFour\nfive\nsix", 2: "Head 22\nOne & two three\nFour\nfive\nsix", 3: "", 4: "plain"}


@pytest.mark.parametrize("outer", ["article", "main", "div class=post"])
def test_html_keeps_title_and_lead_beside_the_body(spark, outer):
    page = (
        "<body><nav>menu</nav><div class=wrap><div class=sidebar>more</div><{0}><h1>Title {1}</h1><div class=lead>Lead</div><div class=share>share</div>"
        "<div class=body><p>{2}</p><p>End</p></div></{3}></div><footer>end</footer></body>"
    )
    body = " ".join(["long"] * 99)
    pages = [(i, f"http://a.example/{i}", page.format(outer, i, body, outer.split()[0])) for i in range(3)]
    found = {r.page_id: r.text for r in html.main_texts(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()}
    assert found == {i: f"Title {i}\nLead\n{body}\nEnd" for i in range(3)}


LAYOUTS = [
    "<form action=x><nav>menu</nav>{0}</form>",
    "<div class='container right-sidebar'>{0}<div class=sidebar>side</div></div>",
    "<div class=site-header>site</div>{0}<div id=comments><article class=comment>" + "nice " * 200 + "</article></div>",
    "<div class=modal-page><div class=ad>buy</div><article>{0}</article></div>",
]


@pytest.mark.parametrize("layout", LAYOUTS)
def test_html_keeps_articles_whatever_surrounds_them(layout):
    article = "<div class=post><div class='article-header'><h1>Title</h1></div><p>" + "word " * 99 + "</p></div>"
    page = html.Page(f"<body>{layout.format(article)}<footer>end</footer></body>")
    assert page.main_text(page.vote()) == "Title\n" + " ".join(["word"] * 99)


def test_html_reads_broken_pages_in_linear_time():
    for broken in ("<div>x", "<table><p><td><div class=a>x<li>"):
        page = html.Page(broken * 100_000)
        assert page.main_text(page.vote()).count("x") == 100_000


def test_reordered_benchmark_item_is_found(spark):
    parts = ["alpha beta gamma delta epsilon", "one two three four five six", "red green blue white black"]
    items = spark.createDataFrame([(1, ". ".join(parts)), (2, None), (None, "")], "item_id long, text string")
    rows = [(1, "so " + "! ".join(reversed(parts)).upper(), "x"), (2, parts[0] + " and more", None), (3, None, None), (4, "", None)]
    documents = spark.createDataFrame(rows, SCHEMA)
    assert [(r.doc_id, r.item_id, r.coverage) for r in decontamination.contaminated(documents, items).collect()] == [(1, 1, 1.0)]
    assert sorted(r.doc_id for r in decontamination.without_contaminated(documents, items).collect()) == [2, 3, 4]


def test_toxicity_on_held_out_labels(spark, data_root):
    folder = f"{data_root}/sf0.1"
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    scored = toxicity.document_toxicity(spark, folder).where("held_out").join(labels, "doc_id").toPandas()
    assert scored.predicted[scored.toxic == 1].mean() > 0.85 and scored.predicted[scored.toxic == 0].mean() < 0.02


def test_language_on_held_out_documents(spark, data_root):
    folder = f"{data_root}/sf0.1"
    lang = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "lang")
    found = language.document_languages(spark, folder).where("held_out").join(lang, "doc_id").toPandas()
    assert (found.lang_pred == found.lang).mean() > 0.97
    odd = spark.createDataFrame([(None,), ("",), ("12 !",)], "text string").select(language.identify_language("text", {"en": b"the of and"}).alias("f"))
    assert [r.f.lang_pred for r in odd.collect()] == ["und"] * 3


def test_language_samples_are_different_texts(spark):
    texts = ["one text", "another text"] + ["copied", "Copied", "also copied"] * 50
    samples = language.language_samples(spark.createDataFrame([("en", t) for t in texts], "lang string, text string"), texts=4)
    assert sorted(samples["en"].decode().split("\n")) == ["also copied", "another text", "copied", "one text"]


def test_prose_scores_above_shuffled_words(spark, data_root):
    documents = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet").where("lang = 'en' and n_chars > 500").select("text")
    network = scoring.train(documents, rounds=4)
    shuffled = F.array_join(F.shuffle(F.split("text", " ")), " ")
    row = documents.select(scoring.pseudo_likelihood("text", network)["mean"].alias("a"), scoring.pseudo_likelihood(shuffled, network)["mean"].alias("b"))
    row = row.agg(F.avg("a").alias("a"), F.avg("b").alias("b")).first()
    assert row.b < row.a < 0


def test_scores_of_stored_documents_tell_prose_from_shuffled_words(spark, data_root):
    documents = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet").where("n_chars > 500").select("doc_id", "text")
    counts = scoring.word_counts(documents)
    network = scoring.train(documents, counts)
    shuffled = documents.select("doc_id", F.array_join(F.shuffle(F.split("text", " ")), " ").alias("text"))
    a, b = (scoring.score_documents(d, network, counts).agg(F.avg("mean")).first()[0] for d in (documents, shuffled))
    assert b < a < 0


def test_every_word_has_its_own_probability(spark):
    uses = {f"w{i}": 1 + i % 7 for i in range(3000)}
    texts = [" ".join(word for word, n in uses.items() if n > k) for k in range(7)]
    documents = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], SCHEMA)
    counts = scoring.word_counts(documents)
    network = scoring.train(documents, counts, rounds=0)
    assert len(network.vocabulary) > len(scoring.train(documents.where("doc_id = 6"), rounds=0).vocabulary)
    single = spark.createDataFrame([(i, word, "x") for i, word in enumerate(uses)] + [(3000, None, "x"), (3001, " ", "x")], SCHEMA)
    found = {r.doc_id: r for r in scoring.score_documents(single, network, counts).collect()}
    assert [tuple(found.pop(i)) for i in (3000, 3001)] == [(3000, 0, 0.0, None), (3001, 0, 0.0, None)]
    # untrained, the network gives each word its share of the corpus
    expected = np.log(np.array(list(uses.values())) / sum(uses.values()))
    assert np.allclose([found[i].log_probability for i in range(3000)], expected, atol=0.2)
    assert abs(sum(np.exp(r.log_probability) for r in found.values()) - 1) < 0.03


def sha(*parts):
    return hashlib.sha256(",".join(parts).encode()).hexdigest()


def tree_of(text):
    """A text's root and the beginnings of its other nodes' hashes, level by level."""
    leaves = [[sha(s) for s in re.split("(?<=[.!?] )", line)] for line in (text or "").split("\n")]
    lower, upper, section = [sha(*sentences) for sentences in leaves], [], []
    for h in lower:
        section.append(h)
        if h[0] < "4":
            upper.append(sha(*section))
            section = []
    upper += [sha(*section)] if section else []
    return sha(*upper), [[h[:8] for h in level] for level in (upper, lower, sum(leaves, []))]


def test_fingerprints_equal_plain_python(spark):
    line = "Line {0} has words. Its own {1}! And  more? "
    texts = [None, "", "\n", "word", "a.  b", "a. b", "a.b", *("\n".join(line.format(i, i * k) for i in range(40)) for k in (1, 1, 2)), "x. " * 20_000]
    rows = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], SCHEMA).select("doc_id", fingerprint.fingerprint(F.col("text")).alias("print"))
    found = {r.doc_id: r.print for r in rows.collect()}
    trees = [tree_of(t) for t in texts]
    assert found == {i: ".".join([root, *("".join(level) for level in levels)]) for i, (root, levels) in enumerate(trees)}
    other = rows.select(F.col("doc_id").alias("b"), F.col("print").alias("other"))
    near = {(r.doc_id, r.b): r.near for r in rows.join(other, F.col("doc_id") < F.col("b")).select("doc_id", "b", fingerprint.likeness(F.col("print"), F.col("other")).alias("near")).collect()}
    for (i, j), value in near.items():
        a, b = (set(sum(levels, [])) for _, levels in (trees[i], trees[j]))
        assert value == (1.0 if (texts[i] or "") == (texts[j] or "") else len(a & b) / (len(a | b) + 1))
        assert (value == 1) == ((texts[i] or "") == (texts[j] or ""))
    assert 0.2 < near[8, 9] < 1


def test_edits_are_located(spark):
    old = [(1, "a\nb\nc\nd", "x"), (2, None, "x"), (3, "same", "x"), (4, "one\ntwo\nthree", "x")]
    new = [(1, "a\nc\nnew\nd", "x"), (2, "", "x"), (3, "same", "x"), (4, "two\none\nthree", "x")]
    found = fingerprint.changed_paragraphs(spark.createDataFrame(old, SCHEMA), spark.createDataFrame(new, SCHEMA)).collect()
    assert sorted(map(tuple, found)) == [(1, "added", 2), (1, "deleted", 1), (4, "moved", 0), (4, "moved", 1)]


def test_every_document_meets_the_next(spark):
    rng = np.random.default_rng(4)
    rows = [(int(i), f"text {i}", "x") for i in rng.permutation(5000) ** 2] + [(7, "b", "x"), (7, "a", "x"), (None, None, "x")]
    found = neighbours.with_next(spark.createDataFrame(rows, SCHEMA).select("doc_id", "text"), size=F.length("text"))
    order = sorted(rows, key=lambda r: (r[0] is None, -(r[0] or 0), r[1] or ""))
    expected = {(a[0], a[1], b[1]) for a, b in zip(order, order[1:] + order[:1])}
    assert {(r.doc_id, r.text, r.next.text) for r in found.collect()} == expected
    assert neighbours.with_next(spark.createDataFrame([], SCHEMA).select("doc_id", "text")).count() == 0


def tiles(a, b, least):
    """Greedy string tiling by comparing everything with everything."""
    free_a, free_b, marked = [True] * len(a), [True] * len(b), 0
    while True:
        best = (least - 1, 0, 0)
        for i in range(len(a)):
            for j in range(len(b)):
                k = 0
                while i + k < len(a) and j + k < len(b) and a[i + k] == b[j + k] and free_a[i + k] and free_b[j + k]:
                    k += 1
                if k > best[0]:
                    best = (k, i, j)
        length, i, j = best
        if length < least:
            return marked
        free_a[i : i + length] = free_b[j : j + length] = [False] * length
        marked += length


def test_tiling_equals_brute_force():
    rng = np.random.default_rng(9)
    for words in (2, 3, 12):
        items = [[f"w{w}" for w in rng.integers(0, words, rng.integers(4, 25))] for _ in range(6)]
        texts = [[f"w{w}" for w in rng.integers(0, words, rng.integers(0, 40))] for _ in range(40)] + [items[2][::-1] + items[1]]
        benchmark = decontamination.Benchmark.of(list(range(6)), [" ".join(i) for i in items], 4, 0.5)
        found = benchmark.matches(pa.array([" ".join(t) for t in texts]))
        for text, matches in zip(texts, found, strict=True):
            coverage = {k: tiles(text, item, 4) / len(item) for k, item in enumerate(items)}
            assert {m["item_id"]: m["coverage"] for m in matches} == {k: c for k, c in coverage.items() if c >= 0.5}


def test_repeated_words_need_little_memory():
    benchmark = decontamination.Benchmark.of([1], ["0 " * 100], 4, 0.5)
    tracemalloc.start()
    assert [m["coverage"] for m in benchmark.matches(pa.array(["0 " * 160_000]))[0]] == [1.0]
    assert tracemalloc.get_traced_memory()[1] < 300_000_000
    tracemalloc.stop()


def test_shards_of_items_find_the_same(spark):
    items = spark.createDataFrame([(i, f"the {i} quick brown fox {i * i} jumps over {i}") for i in range(40)], "item_id long, text string")
    documents = spark.createDataFrame([(i, f"so the {i} quick brown fox {i * i} jumps over {i} again", "x") for i in range(0, 80, 2)], SCHEMA)
    expected = sorted(map(tuple, decontamination.contaminated(documents, items).collect()))
    assert len(expected) == 20 and sorted(map(tuple, decontamination.contaminated(documents, items, shard_words=60).collect())) == expected
    assert decontamination.without_contaminated(documents, items, shard_words=60).count() == 20


def test_tokenizer_folder_is_named():
    assert os.path.isfile(packing.tokenizer_file())
