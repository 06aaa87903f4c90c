"""A hidden Markov language model: trained by Baum-Welch over partitions, scored by forward recursion.

Latent states emit each frequent word by itself and the rare ones as classes; a class emits its words
in proportion to their counts in the corpus. So the model fits into every task, while the vocabulary
stays a table that grows with the corpus. A text's probability is exact: the forward recursion over
its words and classes, times each rare word's share of its class.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paylens.llm.sequences import Lockstep
from paylens.llm.texts import WordTable, bounded, utf8, write_once

#: Rare words fall into classes by the low bits of their hash. The end of a text is a class of its own,
#: and so is each frequent word; these follow the end.
CLASS_BITS = 12
END = 1 << CLASS_BITS
STATES, ROUNDS, SEED = 8, 5, 3
#: Long texts are learned from in pieces of this many tokens, side by side. It has no influence on the results.
PIECE = 1024
#: Words that make up more than this share of all are at most its inverse in number, so they fit
#: into every task; the rest are joined. A word seen once is always rare, as new words will be.
FREQUENT = 1 / 200_000


@dataclass
class Model:
    """Probabilities of the first state, of the next state, and of each class (rows) by state."""

    first: np.ndarray
    follow: np.ndarray
    emit: np.ndarray

    @staticmethod
    def start(class_counts: np.ndarray) -> Model:
        """States that mostly stay, with emissions scattered about the classes' frequencies."""
        rng = np.random.default_rng(SEED)
        emit = (class_counts[:, None] + 1.0) * rng.lognormal(0, 0.3, (len(class_counts), STATES))
        follow = np.full((STATES, STATES), 0.05 / (STATES - 1)) + np.eye(STATES) * (0.95 - 0.05 / (STATES - 1))
        return Model(np.full(STATES, 1 / STATES), follow, emit / emit.sum(axis=0))

    def forward(self, classes: np.ndarray, steps: Lockstep, first: np.ndarray | None = None, states: np.ndarray | None = None) -> np.ndarray:
        """Each token's probability given those before it.

        ``first`` has each sequence's own first states, in the order of ``steps``. ``states``, if given, is
        filled with the state probabilities after each token; otherwise only those of one step are kept.
        """
        scale = np.empty(len(classes), self.emit.dtype)
        before = self.first[None, :] if first is None else first
        for t, (a, b) in enumerate(steps.steps()):
            now = self.emit[classes[a:b]]
            now *= before[: b - a] @ self.follow if t else before
            scale[a:b] = now.sum(axis=1)
            now /= scale[a:b, None]
            if states is not None:
                states[a:b] = now
            before = now
        return scale

    def expected(self, classes: np.ndarray, lengths: np.ndarray, piece: int = PIECE) -> Model:
        """Expected counts of first states, transitions and emissions in texts of these ``lengths``, one after another.

        Long texts are cut into pieces that are worked on side by side. Each piece is told what the rest
        of its text says about its borders, so the counts are those of the whole text, whatever ``piece`` is.
        """
        n_pieces = -(-lengths // piece)
        last = np.cumsum(n_pieces) - 1
        sizes = np.full(n_pieces.sum(), piece)
        sizes[last] = lengths - (n_pieces - 1) * piece
        opens = np.zeros(len(sizes), bool)
        opens[last - n_pieces + 1] = True
        ends, rest = self._borders(classes, sizes, opens)
        steps = Lockstep(sizes)
        classes, rest, opens = steps.by_step(classes), rest[steps.order], opens[steps.order]
        carried = ends[steps.order[~opens] - 1]
        first = np.tile(self.first, (len(sizes), 1))
        first[~opens] = carried @ self.follow
        states = np.empty((len(classes), STATES), self.emit.dtype)
        scale = self.forward(classes, steps, first, states)
        follow = np.zeros((STATES, STATES))
        weighted = self.emit[classes]
        weighted /= scale[:, None]
        after, at = rest[:0], steps.steps()
        for t in range(len(at) - 1, -1, -1):
            a, b = at[t]
            after = np.concatenate([after, rest[len(after) : b - a]])
            weighted[a:b] *= after
            states[a:b] *= after
            if t:
                before = at[t - 1][0]
                follow += states[before : before + b - a].T @ weighted[a:b]
                after = weighted[a:b] @ self.follow.T
        begun = at[0][1]
        follow += carried.T @ weighted[:begun][~opens]
        emit = np.stack([np.bincount(classes, states[:, k], len(self.emit)) for k in range(STATES)], axis=1)
        return Model(states[:begun][opens].sum(axis=0), follow * self.follow, emit)

    def _borders(self, classes: np.ndarray, sizes: np.ndarray, opens: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For each piece, its last state given the text so far, and how well each last state fits the rest of the text.

        A piece acts on the states before it as a matrix. The matrices of all pieces are built side by side;
        then each text goes once through its own, forwards and backwards.
        """
        ends, rest = np.zeros((2, len(sizes), STATES), self.emit.dtype)
        rest += 1
        closes = np.append(opens[1:], True)
        cut = ~(opens & closes)
        if not cut.any():
            return ends, rest
        steps, which = Lockstep(sizes[cut]), np.flatnonzero(cut)
        emitted = steps.by_step(classes[np.repeat(cut, sizes)])
        moves = np.where(opens[which[steps.order], None, None], np.eye(STATES, dtype=self.emit.dtype), self.follow)
        for t, (a, b) in enumerate(steps.steps()):
            now = moves[: b - a]
            if t:
                now[:] = (now.reshape(-1, STATES) @ self.follow).reshape(now.shape)
            now *= self.emit[emitted[a:b], None, :]
            now /= now.sum(axis=(1, 2), keepdims=True)
        through = dict(zip(which[steps.order].tolist(), moves, strict=True))
        for p in which:
            ends[p] = (self.first if opens[p] else ends[p - 1]) @ through[p]
            ends[p] /= ends[p].sum()
        for p in which[::-1]:
            if not closes[p]:
                rest[p] = through[p + 1] @ rest[p + 1]
            rest[p] /= ends[p] @ rest[p]
        return ends, rest

    def single(self) -> Model:
        """The same in single precision, which is enough to learn from."""
        return Model(*(x.astype(np.float32) for x in (self.first, self.follow, self.emit)))

    def table(self) -> np.ndarray:
        """All in one, with a column for each state."""
        return np.vstack([self.first, self.follow, self.emit])

    @staticmethod
    def estimated(counts: np.ndarray, class_counts: np.ndarray) -> Model:
        """The most likely model for a table of expected counts, with a little weight on the classes' frequencies.

        Each class counts as seen once more in all states alike, so that a few occurrences don't rule out a state.
        """
        first, follow, emit = counts[0], counts[1 : STATES + 1], counts[STATES + 1 :]
        seen = emit.sum(axis=1, keepdims=True)
        emit = (emit + emit.sum(axis=0) / max(seen.sum(), 1)) * (seen / (seen + 1))
        prior = (class_counts + 1.0) / (class_counts + 1.0).sum()
        follow, emit = follow + 0.1, emit + 10 * prior[:, None]
        return Model((first + 1) / (first + 1).sum(), follow / follow.sum(axis=1, keepdims=True), emit / emit.sum(axis=0))


def with_ends(classes: np.ndarray, n_words: np.ndarray) -> np.ndarray:
    """Puts the end after each text's classes."""
    return np.insert(classes, np.cumsum(n_words), END)


def find(words: np.ndarray, known: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which words are among the sorted ``known`` ones, and the places of those."""
    at = np.searchsorted(known, words)
    hit = np.append(known, 0)[at] == words
    hit &= at < len(known)
    return hit, at[hit]


def classes_of(hashes: np.ndarray, hit: np.ndarray, at: np.ndarray) -> np.ndarray:
    """The class of each word, given what ``find`` says of the frequent ones."""
    classes = (hashes & np.uint64(END - 1)).astype(np.int32)
    classes[hit] = END + 1 + at
    return classes


def count_words(texts: DataFrame) -> DataFrame:
    """``(word, n)`` for ``texts (text)``: how often each word, by its hash, occurs."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in bounded(batches, "text", 16 << 20):
            word, n = np.unique(WordTable(batch.column("text").to_pylist()).hashes(), return_counts=True)
            yield pa.record_batch([pa.array(word.view(np.int64)), pa.array(n)], names=["word", "n"])

    return texts.select("text").mapInArrow(run, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))


def _train(texts: DataFrame, class_counts: np.ndarray, frequent: np.ndarray) -> Model:
    """Baum-Welch: each task adds up the expected counts of its texts, Spark adds up the tasks'."""

    def coded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in bounded(batches, "text"):
            table = WordTable(batch.column("text").to_pylist())
            hashes, n_words = table.hashes(), table.per_text
            classes = with_ends(classes_of(hashes, *find(hashes.view(np.int64), frequent)), n_words)
            ends = np.cumsum(n_words + 1)
            yield pa.record_batch([pa.array([classes[a:b].tobytes() for a, b in zip(ends - n_words - 1, ends, strict=True)])], names=["classes"])

    def expected(model: Model):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total = np.zeros(model.table().shape)
            for batch in bounded(batches, "classes", 2 << 20):
                rows = batch.column("classes").to_pylist()
                total += model.expected(np.frombuffer(b"".join(rows), np.int32), np.array([len(r) // 4 for r in rows])).table()
            used = np.flatnonzero(total.any(axis=1))
            yield pa.record_batch([pa.array(used), *map(pa.array, total[used].T.copy())], names=["slot", *states])
        return run

    states = [f"state{k}" for k in range(STATES)]
    schema = ", ".join(["slot long", *(f"{c} double" for c in states)])
    rows, model = write_once(texts.mapInArrow(coded, "classes binary"), "classes"), Model.start(class_counts)
    for _ in range(ROUNDS):
        sums = rows.mapInArrow(expected(model.single()), schema).groupBy("slot").agg(*(F.sum(c).alias(c) for c in states)).toPandas()
        counts = np.zeros_like(model.table())
        counts[sums["slot"]] = sums[states]
        model = Model.estimated(counts, class_counts)
    return model


def score(docs: DataFrame, train: Column, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Scores every row of ``docs`` by a model learned from the rows where ``train`` holds.

    Returns ``(id, n_tokens, n_known, train_tokens, base_score, score)``. Tokens are the words, with
    A-Z in lower case, and one end for each text. ``n_known`` of them occur in the training texts,
    which have ``train_tokens``. Scores are base-10 logarithms of the text's probability:
    ``base_score`` by word counts with one added, ``score`` by the hidden Markov model. Both treat
    words never seen as one kind, the model as one in each class, which gets the share that
    new words had in the class so far.

    Null and empty texts have only an end. Repeated rows count as often as they occur. Without
    training texts every token is new and the scores are finite.
    """
    rows = docs.select(F.col(id_col).alias("id"), utf8(text_col).alias("text"), F.coalesce(train, F.lit(False)).alias("train"))
    learned = rows.where("train").select("text")
    counts = write_once(count_words(learned), "words")
    ends = rows.where("train").count()
    size = counts.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("n"), F.count("*").alias("kinds")).first()
    total, vocabulary = size["n"] + ends, size["kinds"] + (ends > 0)
    frequent = F.col("n") > max(1, FREQUENT * total)
    known = counts.where(frequent).toPandas().sort_values("word")
    known_word, known_n = known["word"].to_numpy(np.int64), known["n"].to_numpy(np.int64)
    by_class = counts.where(~frequent).groupBy(F.col("word").bitwiseAND(F.lit(END - 1)).alias("k")).agg(
        F.sum("n").alias("n"), F.count("*").alias("kinds")).toPandas()
    class_counts, kinds = np.zeros(END + 1), np.zeros(END + 1)
    class_counts[by_class["k"]], kinds[by_class["k"]] = by_class["n"], by_class["kinds"]
    class_size = np.log10(np.maximum(class_counts + kinds, 1))
    class_counts[END] = ends
    model = _train(learned, np.concatenate([class_counts, known_n]), known_word)
    new_share = np.log10(np.maximum(kinds, 1))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        row = (TaskContext.get().partitionId() << 33) - 1
        for batch in bounded(batches, "text"):
            table = WordTable(batch.column("text").to_pylist())
            hashes, n_words = table.hashes(), table.per_text
            words = hashes.view(np.int64)
            hit, at = find(words, known_word)
            classes = classes_of(hashes, hit, at)
            steps = Lockstep(n_words + 1)
            scale = model.forward(steps.by_step(with_ends(classes, n_words)), steps)
            owner = np.repeat(np.arange(len(n_words)), n_words)
            per_text = np.bincount(np.repeat(np.arange(len(n_words)), n_words + 1), np.log10(steps.by_sequence(scale)), len(n_words))
            per_text -= np.bincount(owner[~hit], class_size[classes[~hit]], len(n_words))
            n = known_n[at]
            rare = words[~hit]
            offsets = np.concatenate([[0], np.cumsum(np.bincount(owner[~hit], minlength=len(n_words)))])
            rows_out = np.arange(row + 1, row + 1 + len(n_words))
            row += len(n_words)
            yield pa.record_batch({
                "row": pa.array(rows_out), "id": batch.column("id"), "n_tokens": pa.array(n_words + 1),
                "n_known": pa.array(np.bincount(owner[hit], minlength=len(n_words)) + (ends > 0)),
                "base": pa.array(np.bincount(owner[hit], np.log10(n + 1), len(n_words)) + np.log10(ends + 1)),
                "score": pa.array(per_text), "rare": pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(rare))})

    id_type = docs.schema[id_col].dataType.simpleString()
    scored = write_once(rows.select("id", "text").mapInArrow(
        run, f"row long, id {id_type}, n_tokens long, n_known long, base double, score double, rare array<long>"), "scores")
    shares = F.lit(new_share[:END].tolist())
    n = F.col("n")
    rest = (scored.select("row", F.explode("rare").alias("word")).join(counts.where(~frequent), "word", "left")
            .groupBy("row").agg(F.count("n").alias("rare_known"), F.sum(F.log10(F.coalesce(n, F.lit(0)) + 1)).alias("rare_base"),
                                F.sum(F.coalesce(F.log10("n"), F.get(shares, F.col("word").bitwiseAND(F.lit(END - 1)).cast("int")))).alias("rare_score")))
    each = float(np.log10(total + vocabulary + 1))
    plus = {c: F.coalesce(F.col(f"rare_{c}"), F.lit(0)) for c in ("known", "base", "score")}
    return scored.drop("rare").join(rest, "row", "left").select(
        F.col("id").alias(id_col), "n_tokens", (F.col("n_known") + plus["known"]).alias("n_known"), F.lit(total).cast("long").alias("train_tokens"),
        (F.col("base") + plus["base"] - each * F.col("n_tokens")).alias("base_score"), (F.col("score") + plus["score"]).alias("score"))
