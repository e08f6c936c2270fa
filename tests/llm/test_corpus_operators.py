"""Corpus operators against brute force on small rows. All texts, pages and vectors here are made up for the test."""

import collections
import os
import re
import string
import tracemalloc
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from stopweave.llm import bpe, decontaminate, line_dedup, lm_score, neighbours, ngram_join, quality, sharding
from stopweave.llm.html_text import main_text

LONG = " ".join(f"w{i * i % 997}" for i in range(700))
TEXTS = [
    None, "", " \n\t", "one", "a b c d e f", "A b C d e f", LONG, LONG + " end", "x " * 300, LONG.replace("w1 ", "v1 "), "same line\nother", "é ß 日本  x",
    *["Same LINE \nown " + string.ascii_lowercase[i] for i in range(12)],
]
SCHEMA = "doc_id long, text string, keep string"  # keep: a name that an operator also uses


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(i, t, "x") for i, t in enumerate(TEXTS)], SCHEMA)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_shards_have_nearly_equal_bytes_and_gapless_places(spark, tmp_path):
    rows = spark.range(3000).select("id", (F.pmod(F.xxhash64("id"), F.lit(5000)) + 16).alias("size"), sharding.slot_of(F.col("id")).alias("slot"))
    placed = sharding.shard_records(rows, 7, str(tmp_path / "map")).collect()
    totals, places = collections.Counter(), collections.defaultdict(list)
    for r in placed:
        totals[r["shard"]] += r["size"]
        places[r["shard"]].append(r["position"])
    assert len(placed) == 3000 and max(totals.values()) - min(totals.values()) <= 16
    assert all(sorted(p) == list(range(len(p))) for p in places.values())


def test_rebalancing_for_one_more_shard_moves_few_slots():
    sizes = {s: 100 + zlib.crc32(bytes([s % 256])) % 50 for s in range(1000)}
    before = sharding.rebalance(sharding.even_map(10, 1000), sizes, 10)
    after = sharding.rebalance(before, sizes, 11)
    assert sum(before[s] != after[s] for s in before) < 250


def test_lines_of_many_documents_go(docs, empty):
    key = lambda line: line.strip(line_dedup.WHITE_SPACE).lower()
    often = collections.Counter(k for t in TEXTS for k in {key(x) for x in (t or "").split("\n")})
    want = {i: "\n".join(x for x in (t or "").split("\n") if not key(x) or often[key(x)] < 10) for i, t in enumerate(TEXTS)}
    one = docs.select("doc_id", "text")
    assert {r["doc_id"]: r["kept_text"] for r in line_dedup.apply_bitmaps(one, line_dedup.keep_bitmaps(one)).collect()} == want
    assert line_dedup.keep_bitmaps(empty).count() == 0


def test_one_of_many_copies_keeps_its_lines(spark):
    story = "First line\n\nSecond line"
    texts = [None, " ", *[story] * 12, "Second line\nown", "only here"]
    rows = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, n_chars long")
    kept = {r["doc_id"]: r["text"] for r in corpus_pipeline.drop_repeated_lines(spark, rows, "").collect()}
    assert kept == {0: None, 1: " ", 2: story, 14: "own", 15: "only here"}


def test_similar_documents_match_all_pairs(docs, empty):
    def shingles(text):
        words = (text or "").encode().lower().split()
        return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()

    sets = [shingles(t) for t in TEXTS]
    least = list(range(len(sets)))
    for _ in sets:
        for i, a in enumerate(sets):
            for j, b in enumerate(sets):
                if a and b and 100 * len(a & b) >= 80 * len(a | b):
                    least[i] = min(least[i], least[j])
    got = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in ngram_join.similar_documents(docs).collect()}
    assert got == {i: (len(s), least[i]) for i, s in enumerate(sets)}
    assert ngram_join.similar_documents(empty).count() == 0


def test_benchmark_passages_are_found(spark, docs, empty):
    items = spark.createDataFrame([(1, " ".join(LONG.split()[40:60])), (2, "b, C"), (3, None), (4, "never seen")], "item_id long, text string")
    got = {r["doc_id"]: r for r in decontaminate.mark_contamination(docs.select("doc_id", "text"), items).collect()}
    assert got[6]["items"] == ["1"] and got[6]["n_hit"] == 20 and not got[6]["contaminated"]
    assert got[4]["items"] == ["2"] and got[4]["n_hit"] == 2 and got[4]["contaminated"]
    assert got[0]["n_words"] == 0 and not got[0]["contaminated"]
    assert decontaminate.mark_contamination(empty, items).count() == 0


def test_encoding_equals_the_tokenizers_library(docs):
    tokenizers = pytest.importorskip("tokenizers")
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    library = tokenizers.Tokenizer.from_file(path)
    own = bpe.TokenAutomaton(bpe.read_vocabulary(path))
    odd = ["tata baba", "aaaa" * 40, "a<|endoftext|>b", "\x1c  \r\n  x", "=" * 300, "it's I'LL", *filter(None, TEXTS)]
    for text in odd:
        assert own.encode(text).tolist() == library.encode(text, add_special_tokens=False).ids
        assert own.decode(own.encode(text).tolist()) == text
    got = bpe.round_trip(docs, bpe.read_vocabulary(path)).collect()
    assert [r["decoded"] for r in got] == [r["text"] or "" for r in got]


def test_article_text_comes_without_the_rest():
    page = """<nav><a href=x>Menu</a></nav><div class="cookie notice">Ok?</div><article><h1>T &amp; U</h1><p>One\n two<br>three<p>Ti.
    <form>Sign up</form><section id="comments"><p>First!</p></section></article><footer>End</footer><script>var a="</p>"</script>"""
    assert main_text(page) == "T & U\nOne two three\nTi."
    plain = "<div><a>a</a><a>b</a></div><div>" + "".join(f"<p>{'word ' * 40}{i}</p>" for i in range(5)) + "</div>"
    assert main_text(plain).count("\n") == 4
    # Wrappers with telling names, a form around the page, articles in two parts, and marked sections.
    story = "".join(f"<p>{'word ' * 40}{i}</p>" for i in range(4))
    for wrapper in ('div class="content has-sidebar"', 'div class="site no-footer"', "form"):
        text = main_text(f"<{wrapper}><nav>Menu</nav><article>{story}<div class=share>Share</div></article><footer>End</footer></{wrapper.split()[0]}>")
        assert text.count("\n") == 3 and "Share" not in text
    assert main_text(f"<body><div>{story}</div><section>{story[: len(story) // 4]}</section></body>").count("\n") == 4
    assert main_text(f"<![foo[x]]><![ ]><article>{story}</article><![").count("\n") == 3
    assert main_text(None) == main_text("") == main_text("<p></p>") == ""


def test_scores_leave_out_the_document_itself(docs, empty):
    got = {r["doc_id"]: r for r in lm_score.score_documents(docs).collect()}
    assert len(got) == len(TEXTS) and got[0]["n_words"] == 0 and got[0]["mean_log_score"] is None
    assert got[4]["log_score"] > got[11]["log_score"]  # its words follow each other elsewhere too
    assert all(np.isfinite(r["log_score"]) for r in got.values())
    assert lm_score.score_documents(empty).count() == 0


def test_scores_match_plain_counting(spark):
    pick = np.random.default_rng(3)
    texts = [" ".join(pick.choice(list("abcdefgh"), pick.integers(0, 30))) for _ in range(60)] + [None, "", "\ta  b\n", "a " * 400, "A b c d", "a b c d"]
    words = [(t or "").lower().split() for t in texts]
    grams = lambda own: collections.Counter(tuple(own[i : i + n]) for n in (1, 2, 3) for i in range(len(own) - n + 1))
    corpus = sum(map(grams, words), collections.Counter())
    total = sum(map(len, words))

    def score(own):
        counts, found = grams(own), 0.0
        others = lambda gram: corpus[gram] - counts[gram]
        for i in range(len(own)):
            longest = min(3, i + 1)
            for n in range(longest, 0, -1):
                gram = tuple(own[i - n + 1 : i + 1])
                if n == 1 or others(gram):
                    share = max(others(gram), 0.5) / total if n == 1 else others(gram) / others(gram[:-1])
                    found += np.log(share) + (longest - n) * np.log(lm_score.BACKOFF)
                    break
        return found

    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r["doc_id"]: r for r in lm_score.score_documents(df).collect()}
    assert {i: r["n_words"] for i, r in got.items()} == {i: len(w) for i, w in enumerate(words)}
    assert all(abs(got[i]["log_score"] - score(w)) < 1e-6 for i, w in enumerate(words))


def test_classifier_finds_junk_and_abuse(spark, empty):
    clean = [f"The river {w} flows past the old mill and the farmers of the valley bring their corn there every {w} autumn." for w in re.findall("w[0-9]+", LONG)[:200]]
    junk = [" ".join(x + "$$$" for x in t.split()) for t in clean[:20]] + [t.upper() for t in clean[20:40]]
    abuse = [t.replace("farmers", "stupid idiot moron") for t in clean[40:70]]
    rows = [(i, t, k) for i, (t, k) in enumerate([*((t, "clean") for t in [*clean, None, ""]), *((t, "junk") for t in junk), *((t, "abuse") for t in abuse)])]
    labels = spark.createDataFrame([(i, int(k == "abuse")) for i, _, k in rows if i % 2], "doc_id long, toxic int")
    found = quality.classify(spark.createDataFrame(rows, "doc_id long, text string, kind string"), labels).groupBy("kind", "keep").count().collect()
    assert {(r["kind"], r["keep"]): r["count"] for r in found} == {("clean", True): len(clean) + 2, ("junk", False): 40, ("abuse", False): 30}
    assert quality.classify(empty.drop("keep")).count() == 0


def test_classifier_learns_whole_words_from_labels(spark):
    # Made-up words: abusive and harmless ones begin alike, and only some documents have labels.
    pick = np.random.default_rng(2)
    word = lambda ending: f"{pick.choice(['velor', 'tasil', 'morun', 'pekad'])}{pick.integers(4)}{ending}"
    texts = [" ".join(word("ix" if i % 8 == 0 and k % 5 == 0 else "an") for k in range(40)) for i in range(400)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 8 == 0)) for i in range(200)], "doc_id long, toxic int")
    kept = {r["doc_id"] for r in quality.classify(docs, labels).where("keep").collect()}
    assert kept == {i for i in range(400) if i % 8}


def test_abusive_words_are_all_learned_and_copies_count_once(spark):
    # Made-up words: 6,000 stand in for abuse, and one labelled text with many copies has rare harmless ones.
    abuse = [f"{i}ix" for i in range(6000)]
    toxic = [" ".join([*abuse, f"t{i}"]) for i in range(12)] + ["some rare harmless words"] * 50
    texts = [*toxic, *(f"clean text {i}" for i in range(100))]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i < len(toxic))) for i in range(len(texts))], "doc_id long, toxic int")
    learned = set(quality.abusive_forms(docs, labels).tolist())
    whole = lambda words: set(quality.word_forms([w.encode() for w in words])[0].tolist())
    assert whole(abuse) <= learned and not whole(["some", "rare", "harmless", "words"]) & learned


def test_neighbours_match_brute_force(spark):
    vectors = np.random.default_rng(1).standard_normal((300, 8)).astype(np.float32)
    vectors[5] = vectors[0]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(300, None), (301, [0.0] * 8), (302, [float("nan")] * 8)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    got = collections.defaultdict(list)
    for r in sorted(neighbours.nearest_neighbours(df, F.col("vec_id") % 20 == 0, k=5).collect(), key=lambda r: (r["query_id"], r["rank"])):
        got[r["query_id"]].append(r["vec_id"])
    exact = vectors.astype(np.float64) @ vectors.astype(np.float64).T
    np.fill_diagonal(exact, -np.inf)
    hits = sum(len(set(got[q]) & set(np.lexsort((np.arange(300), -exact[q]))[:5].tolist())) for q in range(0, 300, 20))
    assert set(got) == set(range(0, 300, 20)) and hits >= 0.9 * 5 * 15


def test_stages_keep_columns_that_operators_also_use(spark, docs, tmp_path):
    names = ("keep", "hits", "junk", "items", "n_dropped", "token_ids_", "copies")
    odd = docs.select("doc_id", "text", *(F.concat(F.lit(n), F.col("doc_id").cast("string")).alias(n) for n in names))
    labels = spark.createDataFrame([(4, 0, 1)], "doc_id long, quality int, toxic int")
    items = spark.createDataFrame([("1", "never seen here")], "item_id string, text string")
    labels.write.parquet(str(tmp_path / "labels.parquet"))
    items.write.parquet(str(tmp_path / "benchmark.parquet"))
    for _, stage in corpus_pipeline.STAGES:
        found = stage(spark, odd, str(tmp_path))
        assert found.columns[: len(odd.columns)] == odd.columns
        rows = found.collect()
        assert rows and all(r[n] == f"{n}{r['doc_id']}" for r in rows for n in names)
    same = docs.withColumn("hits", F.lit(1))
    assert line_dedup.apply_bitmaps(same, line_dedup.keep_bitmaps(same.select("doc_id", "text"))).select("keep").distinct().count() == 1
    assert decontaminate.mark_contamination(same, items).count() == len(TEXTS)
