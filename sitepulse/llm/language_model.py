"""A hidden Markov language model trained on a whole corpus.

Words are counted over all training texts. The most frequent ones have their
own emission chances; the others share a class, within which a word is as
likely as its count says. Baum-Welch sums expected counts per task, Spark adds
them up, and the chances are set anew from the sums. A text's likelihood is
exact: the forward recursion runs over all its words, scaled at every step.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .batches import SPACED, add_columns, encoded, hashed_words

#: Hash of the end of a text; no word holds a space.
END = xxhash.xxh3_64_intdigest(b" ")
#: Words handled together in scoring, and in training, where states are kept; there, longer texts are cut.
_SCORED, _TRAINED, _CUT = 2_000_000, 500_000, 1_000


def _tokens(texts: Iterable[bytes]) -> Iterator[np.ndarray]:
    return (np.append(words, np.uint64(END)) for words in hashed_words(texts, SPACED))


def count_words(texts: DataFrame) -> DataFrame:
    """``word`` (its hash) and ``n`` over all texts; the end of each text counts as a word."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                word, n = np.unique(np.concatenate(list(_tokens(encoded(batch)))), return_counts=True)
                yield pa.RecordBatch.from_pydict({"word": word.view(np.int64), "n": n.astype(np.int64)})

    return texts.select("text").mapInArrow(run, "word bigint, n bigint").groupBy("word").agg(F.sum("n").alias("n"))


@dataclass
class Sequences:
    """Texts as class ids, laid out by position: first words of all texts, then second words, ..."""

    ids: np.ndarray
    active: np.ndarray
    text: np.ndarray

    @classmethod
    def of(cls, texts: list[np.ndarray]) -> Sequences:
        """``texts`` must be ordered by falling length."""
        length = np.array([len(t) for t in texts])
        active = len(texts) - np.searchsorted(length[::-1], np.arange(length[0]), "right")
        first = np.cumsum(active) - active
        time = np.arange(length.sum()) - np.repeat(np.cumsum(length) - length, length)
        rank = np.repeat(np.arange(len(texts)), length)
        ids, text = np.empty(len(time), np.int32), np.empty(len(time), np.int32)
        at = first[time] + rank
        ids[at], text[at] = np.concatenate(texts), rank
        return cls(ids, active, text)


@dataclass
class Markov:
    """Chances of the first state, of moving between states, and of each class by state."""

    start: np.ndarray
    move: np.ndarray
    emit: np.ndarray

    def forward(self, texts: Sequences, keep: np.ndarray | None = None) -> np.ndarray:
        """The scale of every step; the logs of a text's scales add up to its log-likelihood."""
        scale, state, first = np.empty(len(texts.ids)), self.start[None, :], 0
        for count in texts.active:
            state = (state[:count] @ self.move if first else state) * self.emit[texts.ids[first : first + count]]
            total = state.sum(1)
            state /= total[:, None]
            scale[first : first + count] = total
            if keep is not None:
                keep[first : first + count] = state
            first += count
        return scale

    def expected(self, texts: Sequences, moves: np.ndarray, emits: np.ndarray, starts: np.ndarray) -> None:
        """Add the expected moves, emissions and first states of the texts."""
        states = np.empty((len(texts.ids), len(self.start)))
        scale = self.forward(texts, states)
        later, high = np.ones((0, len(self.start))), len(texts.ids)
        for count in texts.active[::-1]:
            low, following = high - count, len(later)
            weight = np.ones((count, len(self.start)))
            if following:
                later *= self.emit[texts.ids[high : high + following]] / scale[high : high + following, None]
                moves += states[low : low + following].T @ later * self.move
                weight[:following] = later @ self.move.T
            states[low:high] *= weight
            later, high = weight, low
        starts += states[: texts.active[0]].sum(0)
        for k in range(len(self.start)):
            emits[:, k] += np.bincount(texts.ids, states[:, k], len(emits))

    @classmethod
    def fitted(cls, moves: np.ndarray, emits: np.ndarray, starts: np.ndarray, usual: np.ndarray) -> Markov:
        """Chances from expected counts, drawn a little towards the usual class chances."""
        emit = (emits + 50 * usual[:, None]) / (emits.sum(0) + 50)
        return cls((starts + 0.1) / (starts + 0.1).sum(), (moves + 0.1) / (moves + 0.1).sum(1, keepdims=True), emit)


def _cut(texts: Iterator[np.ndarray]) -> list[np.ndarray]:
    return [t[i : i + _CUT] for t in texts for i in range(0, len(t), _CUT)]


def _groups(texts: list[np.ndarray], most: int) -> Iterator[tuple[list[int], Sequences]]:
    """Texts of like length together, ``most`` words at a time or one longer text."""
    order = sorted(range(len(texts)), key=lambda i: -len(texts[i]))
    held, size = [], 0
    for i in order:
        if held and size + len(texts[i]) > most:
            yield held, Sequences.of([texts[j] for j in held])
            held, size = [], 0
        held.append(i)
        size += len(texts[i])
    if held:
        yield held, Sequences.of([texts[j] for j in held])


class Vocabulary:
    """Counts of the frequent words, and the class of each: its own for the ``own`` most frequent."""

    def __init__(self, words: np.ndarray, counts: np.ndarray, total: int, distinct: int, own: int):
        order = np.argsort(words)
        self.words, self.counts, self.total, self.distinct = words[order], counts[order], total, distinct
        self.sorted = np.append(self.words, np.uint64(2**64 - 1))
        self.first = np.searchsorted(self.words, np.arange(2**20, dtype=np.uint64) << np.uint64(44))
        ranked = np.lexsort((self.words, -self.counts))
        ranked = ranked[self.words[ranked] != np.uint64(END)][:own]
        self.rest, self.end = len(ranked), len(ranked) + 1
        self.classes = np.full(len(words), self.rest, np.int32)
        self.classes[ranked] = np.arange(len(ranked))
        self.classes[self.words == np.uint64(END)] = self.end
        ends = int(self.counts[self.words == np.uint64(END)].sum())
        own_count = self.counts[ranked]
        #: Words of the shared class, each counted once more, and one place for unseen words.
        self.rest_size = total - ends - int(own_count.sum()) + (distinct - len(ranked) - (ends > 0)) + 1
        usual = np.concatenate([own_count, [self.rest_size, ends]]) + 0.5
        self.usual = usual / usual.sum()

    def look_up(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Class and count of each word; the count is -1 for a word outside the frequent ones."""
        classes, counts = np.full(len(hashes), self.rest, np.int32), np.full(len(hashes), -1, np.int64)
        # Hashes are evenly spread, so their leading bits lead next to their place in the sorted words.
        at = self.first[hashes >> np.uint64(44)]
        behind = np.flatnonzero(self.sorted[at] < hashes)
        while len(behind):
            at[behind] += 1
            behind = behind[self.sorted[at[behind]] < hashes[behind]]
        found = np.flatnonzero((self.sorted[at] == hashes) & (at < len(self.words)))
        classes[found], counts[found] = self.classes[at[found]], self.counts[at[found]]
        classes[-1] = self.end
        return classes, counts


@dataclass
class LanguageModel:
    counts: DataFrame
    vocabulary: Vocabulary
    chain: Markov


def fit_language_model(
    texts: DataFrame, states: int = 8, own: int = 16_384, frequent: int = 500_000, rounds: int = 2, seeds: int = 600
) -> LanguageModel:
    """Count the words of all ``texts`` and train on all of them for ``rounds`` rounds.

    ``frequent`` bounds the words whose counts every task holds. Training
    starts from a model of ``seeds`` short texts, picked by hash, which only
    sets apart the states. In training, texts are cut into sequences of 1,000
    words, none of which is left out.
    """
    counts = count_words(texts).checkpoint()
    size = counts.agg(F.sum("n").alias("total"), F.count("*").alias("distinct")).first()
    step = F.floor(F.log2("n") * 16)
    cutoff, held = 0, 0
    for row in counts.groupBy(step.alias("step")).count().orderBy(F.desc("step")).collect():
        held += row["count"]
        if held > frequent:
            cutoff = row.step + 1
            break
    end = int(np.uint64(END).astype(np.int64))
    table = counts.where((step >= cutoff) | (F.col("word") == end)).toArrow()
    vocabulary = Vocabulary(
        table["word"].to_numpy().astype(np.int64).view(np.uint64), table["n"].to_numpy(), size.total or 0, size.distinct, own
    )
    chain = _seeded(texts, vocabulary, states, seeds)
    for _ in range(rounds):
        chain = _trained(texts, vocabulary, chain)
    return LanguageModel(counts.where(step < cutoff), vocabulary, chain)


def _seeded(texts: DataFrame, vocabulary: Vocabulary, states: int, seeds: int) -> Markov:
    draw = np.random.default_rng(7)
    emit = vocabulary.usual[:, None] * np.exp(draw.normal(0, 1, (len(vocabulary.usual), states)))
    chain = Markov(np.full(states, 1 / states), np.full((states, states), 0.1 / states) + 0.9 * np.eye(states), emit / emit.sum(0))
    short = texts.select("text").where(F.octet_length("text").between(200, 8000))
    rows = short.orderBy(F.xxhash64("text"), "text").limit(seeds).collect()
    groups = list(_groups(_cut(vocabulary.look_up(t)[0] for t in _tokens(r.text.encode() for r in rows)), _TRAINED))
    for _ in range(20 if rows else 0):
        sums = np.zeros((states, states)), np.zeros_like(emit), np.zeros(states)
        for _, group in groups:
            chain.expected(group, *sums)
        chain = Markov.fitted(*sums, vocabulary.usual)
    return chain


def _trained(texts: DataFrame, vocabulary: Vocabulary, chain: Markov) -> Markov:
    states, classes = len(chain.start), len(chain.emit)
    shared = texts.sparkSession.sparkContext.broadcast((vocabulary, chain))
    names = [f"s{k}" for k in range(states)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, model = shared.value
        sums = np.zeros((states, states)), np.zeros((classes, states)), np.zeros(states)
        for batch in batches:
            for _, group in _groups(_cut(words.look_up(t)[0] for t in _tokens(encoded(batch))), _TRAINED):
                model.expected(group, *sums)
        table = np.vstack([sums[1], sums[0], sums[2]])
        used = np.flatnonzero(table.any(1))
        yield pa.RecordBatch.from_pydict({"row": used} | {n: table[used, k] for k, n in enumerate(names)})

    parts = texts.select("text").mapInArrow(run, "row bigint, " + ", ".join(f"{n} double" for n in names))
    summed = parts.groupBy("row").agg(*(F.sum(n).alias(n) for n in names)).toArrow()
    table = np.zeros((classes + states + 1, states))
    table[summed["row"].to_numpy()] = np.stack([summed[n].to_numpy() for n in names], 1)
    return Markov.fitted(table[classes:-1], table[:classes], table[-1], vocabulary.usual)


def score_texts(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """``documents`` without their text, with the likelihood of each whole text.

    Adds ``n_tokens`` (the end included), ``n_known`` (tokens met in training),
    ``base_score`` (log10 likelihood by smoothed counts alone) and ``score``
    (by the model). An empty text is its end alone. Words outside the frequent
    ones are looked up with a join on the word.
    """
    shared = documents.sparkSession.sparkContext.broadcast((model.vocabulary, model.chain))

    def start():
        words, chain = shared.value

        def compute(batch):
            size, known, base, rest, ids, open_ = [], [], [], [], [], []
            for tokens in _tokens(encoded(batch)):
                classes, counts = words.look_up(tokens)
                logs = np.log10(np.maximum(counts, 0) + 1.0)
                ids.append(classes)
                size.append(len(tokens))
                known.append(int((counts > 0).sum()))
                base.append(logs.sum())
                rest.append(logs[classes == words.rest].sum() - (classes == words.rest).sum() * np.log10(words.rest_size))
                open_.append(tokens[:-1][counts[:-1] < 0])
            score = np.array(rest)
            for held, group in _groups(ids, _SCORED):
                score[held] += np.bincount(group.text, np.log10(chain.forward(group)), len(held))
            offsets = np.concatenate([[0], np.cumsum([len(o) for o in open_])]).astype(np.int32)
            unknown = pa.ListArray.from_arrays(offsets, np.concatenate(open_).view(np.int64))
            return {"n_tokens": size, "_known": known, "_base": base, "_score": score, "_open": unknown}

        return compute

    scored = add_columns(
        documents, "n_tokens bigint, _known bigint, _base double, _score double, _open array<bigint>", start, drop=("text",)
    ).withColumn("_row", F.monotonically_increasing_id()).checkpoint()
    found = (
        scored.select("_row", F.explode("_open").alias("word")).join(model.counts, "word")
        .groupBy(F.col("_row").alias("_of")).agg(F.count("*").alias("_more"), F.sum(F.log10(F.col("n") + 1)).alias("_logs"))
    )
    size = model.vocabulary.total + model.vocabulary.distinct + 1
    more = F.coalesce("_logs", F.lit(0.0))
    return scored.join(found, F.col("_row") == F.col("_of"), "left").withColumns({
        "n_known": F.col("_known") + F.coalesce("_more", F.lit(0)),
        "base_score": F.col("_base") + more - F.col("n_tokens") * F.log10(F.lit(float(size))),
        "score": F.col("_score") + more,
    }).drop("_row", "_of", "_open", "_known", "_base", "_score", "_more", "_logs")
