"""A quality classifier learned from weak labels.

Several cheap labellers vote on every document, and they overlap. Expectation
maximisation over their vote patterns, counted in the whole corpus, estimates how
accurate each one is, and turns a document's votes into the probability that it
is bad. Those posteriors, and labels where there are any, train a linear scorer
on hashed words, which makes the decision. Two such models are fitted: one for junk and one for abuse.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import islice
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stopweave.llm.words import alphanumeric_words, hash_words
from stopweave.session import checkpoint_root

KINDS = ("junk", "abuse")
#: The abuse labellers and the scorer know words as a whole (None), and by beginnings of so many bytes.
FORMS = (None, 4, 5)
#: A form of a word marks abuse if so large a share of the labelled texts that have it are abusive, and more than chance explains.
FORM_PRECISION = 0.9
#: Counted once for every text; no word has this hash in practice.
ANY_FORM = 0
#: Labelled documents that abusive words are learned from at most; those with the smallest hashes of their ids.
LABELLED_DOCUMENTS = 20_000
#: Documents that the scorer is fitted on at most.
TRAINING_DOCUMENTS = 12_000
#: Training documents that the scorer's fit takes at a time.
BLOCK = 1_000
#: Cells of the scorer's hashed weights.
CELLS = 1 << 18
#: The first cells are for votes.
VOTE_CELLS = 64
BAD = 0.5
#: Weight, as a share of all documents, of the belief that labellers are mostly right.
BELIEF = 0.02

_SIGNALS = "struct<junk: string, abuse: string, features: binary>"


def word_forms(words: list[bytes]) -> list[np.ndarray]:
    """Hashes of the distinct words and of their beginnings: an array for each of ``FORMS``, which share no hash."""
    distinct = set(words)
    return [hash_words(list({w[:n] for w in distinct if len(w) >= (n or 0)})) + np.uint64(n or 0) for n in FORMS]


def junk_votes(text: str, words: list[bytes]) -> str:
    """One letter per labeller: b(ad), g(ood) or - for no opinion.

    Four look for one defect each: signs, capitals, table bars and repeated words.
    The fifth asks for plain prose, and so overlaps with them all.
    """
    if len(words) < 10:
        return "-----"
    letters = sum(map(len, words))
    solid = len(text.encode()) - sum(map(text.count, " \t\r\n.,"))
    upper = sum(map(text.count, "ABCDEFGHIJKLMNOPQRSTUVWXYZ"))
    signs = sum(map(text.count, "#$%&*!|{}<>=@~^"))
    again = sum(map(eq, words, islice(words, 1, None))) / len(words)
    vote = lambda value, bad, good: "b" if value >= bad else "g" if value <= good else "-"
    return "".join(
        (
            vote(signs / len(words), 0.5, 0.1),
            vote(upper / letters, 0.4, 0.15),
            vote(text.count(" | ") / len(words), 0.3, 0.02),
            vote(again, 0.3, 0.05),
            vote(1 - (letters - upper) / solid * (1 - again), 0.14, 0.1),
        )
    )


def abuse_votes(forms: list[np.ndarray], learned: np.ndarray) -> str:
    """One letter per labeller, each for a form of words, of which ``learned`` has the abusive ones in order.

    Without words, or when nothing was learned, none has an opinion.
    """
    if not len(forms[0]) or not len(learned):
        return "-" * len(FORMS)
    votes = ""
    for length, own in zip(FORMS, forms):
        place = np.minimum(np.searchsorted(learned, own), len(learned) - 1)
        # Abusive words can begin like harmless ones, so only the lack of whole ones is good.
        votes += "b" if (learned[place] == own).any() else "-" if length else "g"
    return votes


def _signals(text: Column, learned: np.ndarray, with_features: bool) -> Column:
    @F.arrow_udf(_SIGNALS)
    def signals(texts: pa.Array) -> pa.Array:
        out = []
        for value in texts.to_pylist():
            words = alphanumeric_words(value)
            forms = word_forms(words)
            junk, abuse = junk_votes(value or "", words), abuse_votes(forms, learned)
            out.append({"junk": junk, "abuse": abuse, "features": features(forms, junk, abuse).tobytes() if with_features else None})
        return pa.array(out, pa.struct([("junk", pa.string()), ("abuse", pa.string()), ("features", pa.binary())]))

    return signals(text)


def features(forms: list[np.ndarray], *votes: str) -> np.ndarray:
    """Cells of a document's votes, which come first, and of its words and their beginnings."""
    cast = [3 * i + "bg-".index(v) for i, v in enumerate("".join(votes))]
    cells = np.unique(np.concatenate(forms) % np.uint64(CELLS - VOTE_CELLS)).astype(np.int32) + VOTE_CELLS
    return np.concatenate([np.array(cast, np.int32), cells.astype(np.int32)])


def strengths(cells: np.ndarray) -> np.ndarray:
    """A vote counts in full; words and their beginnings share one weight, so that long texts don't drown the votes."""
    votes = cells < VOTE_CELLS
    return np.where(votes, 1.0, 1 / np.sqrt(max(1, len(cells) - votes.sum())))


def _toxic(labels: DataFrame, id_col: str) -> DataFrame:
    return labels.groupBy(id_col).agg(F.max("toxic").alias("__toxic")).where("__toxic is not null")


def _sampled(labels: DataFrame, id_col: str) -> DataFrame:
    """At most ``LABELLED_DOCUMENTS`` labels, chosen by a hash of the id."""
    toxic = _toxic(labels, id_col)
    hashed = F.xxhash64(id_col)
    # Twice the share that is needed, so that no task has to put all labels in order.
    share = min(1.0, 2 * LABELLED_DOCUMENTS / max(toxic.count(), 1))
    return toxic.where(F.pmod(hashed, F.lit(1_000_000)) < int(share * 1_000_000) + 1).orderBy(F.pmod(hashed, F.lit(1_000_000)), id_col).limit(LABELLED_DOCUMENTS)


def least_significant(sizes: dict[int, int], share: float) -> tuple[int, float]:
    """How many texts must have a form of a word, and how much evidence it needs, for chance to bring about one such form at most.

    ``sizes`` has the number of forms by how many texts have them, and ``share`` is
    the toxic share of all texts. Forms too rare to reach the evidence, even if all
    their texts are toxic, are not tested, so they don't raise it for the others.
    """
    n, tested = 1, sum(sizes.values())
    while tested and n * -np.log(share) < np.log(tested):
        tested -= sizes.get(n, 0)
        n += 1
    return n, float(np.log(max(tested, 1)))


def abusive_forms(docs: DataFrame, labels: DataFrame, text_col: str = "text", id_col: str = "doc_id") -> np.ndarray:
    """Hashes of all words and word beginnings found almost only in texts labelled toxic, in order.

    Copies of a text count once. The list takes eight bytes a form. The labels that
    it is learned from are few (``LABELLED_DOCUMENTS``) and broadcast, so only their texts are shuffled.
    """

    @F.arrow_udf("array<long>")
    def forms(texts: pa.Array) -> pa.Array:
        return pa.array([np.concatenate(word_forms(alphanumeric_words(t))).view(np.int64) for t in texts.to_pylist()], pa.list_(pa.int64()))

    checkpoint_root(docs.sparkSession)
    counts = (
        docs.select(id_col, text_col)
        .join(F.broadcast(_sampled(labels, id_col)), id_col)
        .groupBy(text_col)
        .agg((F.avg("__toxic") >= 0.5).cast("long").alias("__toxic"))
        .select("__toxic", F.explode(F.concat(F.array(F.lit(ANY_FORM).cast("long")), forms(F.col(text_col)))).alias("form"))
        .groupBy("form")
        .agg(F.sum("__toxic").alias("toxic"), F.count("*").alias("n"))
        .checkpoint()
    )
    texts = counts.where(F.col("form") == ANY_FORM).first()
    if texts is None or not 0 < texts["toxic"] < texts["n"]:
        return np.empty(0, np.uint64)
    share = texts["toxic"] / texts["n"]
    words = counts.where(F.col("form") != ANY_FORM)
    least, evidence = least_significant({r["n"]: r["count"] for r in words.groupBy("n").count().collect()}, share)
    clean = F.col("n") - F.col("toxic")
    # The bound on the chance of so many toxic texts among n, as a logarithm.
    surprise = F.col("toxic") * F.log(F.col("toxic") / (F.col("n") * share)) + F.when(clean > 0, clean * F.log(clean / (F.col("n") * (1 - share)))).otherwise(0)
    found = words.where((F.col("n") >= least) & (F.col("toxic") >= FORM_PRECISION * F.col("n")) & (F.col("toxic") > share * F.col("n")) & (surprise >= evidence))
    return np.sort(found.select("form").toArrow().column(0).to_numpy().view(np.uint64))


def expectation_maximisation(patterns: dict[str, int], rounds: int = 50) -> dict[str, float]:
    """The probability that a document is bad, for each pattern of votes.

    Labellers are taken as independent given the class, and no opinion says
    nothing. A pattern with a bad vote
    starts as probably bad; each round then estimates every labeller's votes per
    class from the posteriors, and the posteriors from those. A weak prior belief
    that labellers are right keeps the two classes from changing places.
    """
    names = sorted(patterns)
    n = np.array([patterns[p] for p in names], float)
    votes = np.array([["bg-".index(v) for v in p] for p in names])
    bad = np.array([0.9 if "b" in p else 0.01 for p in names])
    for _ in range(rounds):
        logs = []
        for weight, belief in ((n * bad, (0.7, 0.3, 0)), (n * (1 - bad), (0.01, 0.99, 0))):
            log = np.full(len(names), np.log((weight.sum() + 1) / (n.sum() + 2)))
            for own in votes.T:
                counts = np.bincount(own, weights=weight * (own < 2), minlength=3) + BELIEF * n.sum() * np.array(belief)
                log += np.where(own == 2, 0, np.log(np.maximum(counts, 1e-9) / counts.sum())[own])
            logs.append(log)
        bad = 1 / (1 + np.exp(np.clip(logs[1] - logs[0], -50, 50)))
    return dict(zip(names, bad.tolist()))


@dataclass
class Scorer:
    """Weights per hashed feature, one row per kind, and their intercepts."""

    weights: np.ndarray
    bias: np.ndarray

    def score(self, cells: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.weights[:, cells] @ strengths(cells) + self.bias, -50, 50)))


def fit_scorer(rows: list[np.ndarray], targets: np.ndarray, rounds: int = 60, rate: float = 0.3, decay: float = 1e-4) -> Scorer:
    """Logistic regression towards posteriors (one column per kind), with a step size per feature. Takes the rows out of their list."""
    scorer = Scorer(np.zeros((len(KINDS), CELLS)), np.full(len(KINDS), -1.0))
    if not rows:
        return scorer
    # Block by block, in small types, and without the rows: arrays as long as all texts of the sample would fill the driver's memory.
    n_rows, blocks = len(rows), []
    while rows:
        own = rows[-BLOCK:]
        del rows[-BLOCK:]
        owner = np.repeat(np.arange(len(own), dtype=np.int16), [len(r) for r in own])
        blocks.append((len(rows), len(own), np.concatenate(own), owner, np.concatenate([strengths(r).astype(np.float32) for r in own])))
    for k in range(len(KINDS)):
        weights, squares, bias = np.zeros(CELLS), np.full(CELLS, 1e-8), -1.0
        for _ in range(rounds):
            slope, total = decay * weights, 0.0
            for start, n, cells, owner, values in blocks:
                score = np.bincount(owner, weights=weights[cells] * values, minlength=n) + bias
                error = (1 / (1 + np.exp(-np.clip(score, -50, 50))) - targets[start : start + n, k]) / n_rows
                slope += np.bincount(cells, weights=error[owner] * values, minlength=CELLS)
                total += error.sum()
            squares += slope**2
            weights -= rate * slope / np.sqrt(squares)
            bias -= rate * total * 4
        scorer.weights[k], scorer.bias[k] = weights, bias
    return scorer


def classify(docs: DataFrame, labels: DataFrame | None = None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Add ``junk`` and ``abuse`` (probabilities) and ``keep`` (both under one half) to every document.

    ``labels`` (``doc_id``, ``toxic``) teaches the abuse labellers their words, and the
    scorer what its documents are; without it they have no opinion, and no document is
    taken for abuse. Votes are counted over all documents; the scorer is fitted on at most ``TRAINING_DOCUMENTS`` of them, chosen
    by a hash. Null and empty texts, and texts without words, get no votes and stay;
    those of under ten words get no votes on junk. Input columns with the names of results are replaced.
    """
    spark = docs.sparkSession
    learned = abusive_forms(docs, labels, text_col, id_col) if labels is not None else np.empty(0, np.uint64)
    voted = docs.select(_signals(F.col(text_col), learned, False).alias("s"))
    counted = voted.groupBy("s.junk", "s.abuse").count().collect()
    posteriors = []
    for kind in KINDS:
        patterns: dict[str, int] = {}
        for row in counted:
            patterns[row[kind]] = patterns.get(row[kind], 0) + row["count"]
        posteriors.append(expectation_maximisation(patterns))
    n = sum(row["count"] for row in counted)
    share = min(1.0, TRAINING_DOCUMENTS / max(n, 1))
    chosen = docs.where(F.pmod(F.xxhash64(id_col, text_col), F.lit(1_000_000)) < int(share * 1_000_000) + 1).limit(TRAINING_DOCUMENTS)
    signals = chosen.select(id_col, _signals(F.col(text_col), learned, True).alias("s"))
    known = signals.withColumn("__toxic", F.lit(None)) if labels is None else signals.join(_toxic(labels, id_col), id_col, "left")
    sample = known.select("s.*", "__toxic").collect()
    abusive = [posteriors[1][r["abuse"]] if r["__toxic"] is None else r["__toxic"] for r in sample]
    targets = np.array([[posteriors[0][r["junk"]], a] for r, a in zip(sample, abusive)], float).reshape(-1, len(KINDS))
    rows = [np.frombuffer(r["features"], np.int32) for r in sample]
    del sample
    model = spark.sparkContext.broadcast(fit_scorer(rows, targets))

    @F.arrow_udf("struct<junk: double, abuse: double>")
    def score(texts: pa.Array) -> pa.Array:
        out = []
        for value in texts.to_pylist():
            words = alphanumeric_words(value)
            forms = word_forms(words)
            own = model.value.score(features(forms, junk_votes(value or "", words), abuse_votes(forms, learned))) if words else (0.0, 0.0)
            out.append({"junk": float(own[0]), "abuse": float(own[1])})
        return pa.array(out, pa.struct([("junk", pa.float64()), ("abuse", pa.float64())]))

    others = [c for c in docs.columns if c not in (*KINDS, "keep")]
    return docs.select(*others, score(F.col(text_col)).alias("__score")).select(*others, "__score.*").withColumn("keep", (F.col("junk") < BAD) & (F.col("abuse") < BAD))
