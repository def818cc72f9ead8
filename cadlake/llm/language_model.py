"""Log-likelihood of whole documents under a gated recurrent language model.

The output softmax is factored: first the class of the next word, then the word
within its class. The most frequent words have small classes whose inner softmax
also depends on the state. The other known words are classed by the kind of
document they occur in, and all words outside the vocabulary form one class;
inside these, words follow their counts in the corpus. The probabilities of all
words, and of one that was never seen, add up to one.

Everything is learned from the whole training corpus. The network is small and
learns in numpy, by back-propagation through windows of fixed length: in each
round, every task reads its share of the documents, and the weights of all tasks
are averaged. Learning and scoring run through documents side by side and carry
the state from one window to the next, so no text is cut.
"""

from __future__ import annotations

import copy
import heapq
import math
from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cadlake.llm.common import END, in_part, python_ready, settled, text_of, tokens_of

#: Words sent to every worker, at most; rarer ones are looked up by a join.
VOCABULARY = 200_000
#: Frequent words, in classes of this size, with an inner softmax of their own.
FREQUENT, CLASS_WORDS = 1_024, 32
#: Kinds of documents that class the other words.
KINDS = 8
#: Frequent words whose shares tell these kinds apart.
PROFILE_WORDS = 200
#: The lanes are no power of two: rows of such a length compete for the same part of the processor's cache.
HIDDEN, LANES, WINDOW = 24, 500, 24
#: Parts of the corpus after each of which the weights of all tasks are averaged.
ROUNDS = 4
#: Updates that a network needs at least. Small corpora get narrow windows, and very small ones are read several times.
UPDATES, FEWEST_LANES = 400, 125
#: Tokens that a task should learn from at least.
TASK_TOKENS = UPDATES * LANES * WINDOW
#: Share of a batch's tokens below which its words don't count in the search for the most frequent ones.
RARE = 1 / 20_000


def _places(words: pa.Array, among: pa.Array) -> np.ndarray:
    """Where each word stands in another array; the length of that one for words it lacks."""
    return pc.fill_null(pc.index_in(words, value_set=among), len(among)).to_numpy(zero_copy_only=False)


def kept_for_tests(doc_id: Column) -> Column:
    """The seventh of all documents that no part of the model learns from."""
    return in_part(doc_id, 7, 2)


class Kinds:
    """Kinds of documents, by how often they use the most frequent words."""

    def __init__(self, words: list[bytes], centres: np.ndarray) -> None:
        self.words, self.centres = pa.array(words, pa.large_binary()), centres

    def profiles(self, words: pa.Array, sizes: np.ndarray) -> np.ndarray:
        """A row for each text, given the tokens of all texts and how many each has."""
        width = len(self.words) + 1
        cells = np.repeat(np.arange(len(sizes)) * width, sizes) + _places(words, self.words)
        found = np.bincount(cells, minlength=len(sizes) * width).reshape(-1, width)[:, :-1].astype(np.float32)
        return np.sqrt(found / np.maximum(found.sum(axis=1, keepdims=True), 1))

    def of(self, words: pa.Array, sizes: np.ndarray) -> np.ndarray:
        if not len(self.centres):
            return np.zeros(len(sizes), dtype=np.int64)
        return ((self.centres**2).sum(axis=1) - 2 * self.profiles(words, sizes) @ self.centres.T).argmin(axis=1)


def learn_kinds(texts: DataFrame) -> Kinds:
    """Kinds by k-means over all texts."""
    # Slow to import, and not needed where tasks import this module.
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.functions import array_to_vector

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words, _ = tokens_of(batch.column(0))
            found = words.value_counts()
            found = found.filter(pc.greater_equal(found.field(1), RARE * len(words)))
            yield pa.RecordBatch.from_arrays([found.field(0).cast(pa.binary()), found.field(1)], ["word", "count"])

    counts = texts.mapInArrow(count, "word binary, count long").groupBy("word").agg(F.sum("count").alias("count"))
    words = [bytes(r.word) for r in counts.orderBy(F.desc("count"), "word").limit(PROFILE_WORDS).collect()]
    kinds = Kinds(words, np.empty((0, 0)))
    if not words:
        return kinds

    def measure(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            profiles = kinds.profiles(*tokens_of(batch.column(0)))
            ends = np.arange(len(profiles) + 1, dtype=np.int32) * len(words)
            yield pa.RecordBatch.from_arrays([pa.ListArray.from_arrays(ends, profiles.ravel())], ["profile"])

    profiles = settled(texts.mapInArrow(measure, "profile array<float>")).select(array_to_vector("profile").alias("profile"))
    found = KMeans(k=KINDS, maxIter=10, seed=0, featuresCol="profile").fit(profiles)
    return Kinds(words, np.array(found.clusterCenters(), dtype=np.float32))


def word_counts(texts: DataFrame, kinds: Kinds) -> DataFrame:
    """(word, count, kind) over all tokens of the texts; the kind is that of the documents that use the word most."""

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words, sizes = tokens_of(batch.column(0))
            own = words.dictionary_encode()
            counts = np.bincount(own.indices.to_numpy() * KINDS + np.repeat(kinds.of(words, sizes), sizes))
            cells = np.flatnonzero(counts)
            columns = [own.dictionary.take(pa.array(cells // KINDS)).cast(pa.binary()), pa.array(counts[cells]), pa.array(cells % KINDS)]
            yield pa.RecordBatch.from_arrays(columns, ["word", "count", "kind"])

    counts = texts.mapInArrow(count, "word binary, count long, kind long")
    # Count and kind in one number: Spark can aggregate numbers by hashing, but must sort for structs.
    most = (F.max(F.col("count") * KINDS + F.col("kind")) % KINDS).alias("kind")
    return settled(counts.groupBy("word").agg(F.sum("count").alias("count"), most))


def _sigmoid(x: np.ndarray) -> np.ndarray:
    """In place."""
    x *= 0.5
    np.tanh(x, out=x)
    x += 1
    x *= 0.5
    return x


def _softmax(x: np.ndarray) -> np.ndarray:
    """Over the first axis, in place."""
    x -= x.max(axis=0)
    np.exp(x, out=x)
    x /= x.sum(axis=0)
    return x


class GatedNetwork:
    """A GRU that reads word classes and frequent words and foretells the next ones.

    Arrays have a row for each feature and a column for each token or lane, so
    that numpy works along long rows.
    """

    def __init__(self, inputs: int, classes: int, inner_classes: int, hidden: int = HIDDEN, seed: int = 0) -> None:
        random = np.random.default_rng(seed)
        normal = lambda *shape: (random.standard_normal(shape) * 0.1).astype(np.float32)
        self.hidden = hidden
        self.weights = {
            "read": normal(3 * hidden, inputs),  # what each input adds to the two gates and the candidate
            "gates": normal(2 * hidden, hidden),
            "candidate": normal(hidden, hidden),
            "classes": normal(classes, hidden),
            "classes_bias": np.zeros((classes, 1), np.float32),
            "words": normal(inner_classes, CLASS_WORDS, hidden),
            "words_bias": np.zeros((inner_classes, CLASS_WORDS, 1), np.float32),
        }
        self.squares = {k: np.zeros_like(v) for k, v in self.weights.items()}
        self.means = {k: np.zeros_like(v) for k, v in self.weights.items()}
        self.steps = 0

    def read(self, inputs: np.ndarray) -> np.ndarray:
        """What the inputs add to the gates and the candidate."""
        return self.weights["read"].take(inputs, axis=1, mode="clip")

    def step(self, read: np.ndarray, state: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The gates, the candidate and the new state after one token in every lane."""
        w, h = self.weights, self.hidden
        gates = _sigmoid(w["gates"] @ state + read[: 2 * h])
        candidate = w["candidate"] @ (gates[h:] * state)
        candidate += read[2 * h :]
        np.tanh(candidate, out=candidate)
        return gates, candidate, state + gates[:h] * (candidate - state)

    def _by_class(self, classes: np.ndarray, words: np.ndarray) -> tuple[np.ndarray, list[tuple[int, int, int]]]:
        """The tokens with an inner softmax, sorted by class, and (class, start, end) of each class among them."""
        rows = np.flatnonzero(words >= 0)
        order = rows[np.argsort(classes[rows].astype(np.int16), kind="stable")]
        ends = np.searchsorted(classes[order], np.arange(len(self.weights["words"]) + 1)).tolist()
        return order, [(c, a, b) for c, (a, b) in enumerate(pairwise(ends)) if b > a]

    def _inner(self, states: np.ndarray, runs: list[tuple[int, int, int]]) -> np.ndarray:
        """Scores of the words in each token's class, for tokens sorted by class."""
        out = np.empty((CLASS_WORDS, states.shape[1]), np.float32)
        for c, a, b in runs:
            np.add(self.weights["words"][c] @ states[:, a:b], self.weights["words_bias"][c], out=out[:, a:b])
        return out

    def gradient(
        self, inputs: np.ndarray, classes: np.ndarray, words: np.ndarray, fresh: np.ndarray, state: np.ndarray
    ) -> tuple[dict[str, np.ndarray], np.ndarray]:
        """How the loss of a window (steps x lanes), summed over its tokens, grows with each weight; and the state to carry on.

        ``words`` is the place within the class, or -1 where the inner softmax
        doesn't apply; ``fresh`` marks steps that begin a document. A class of
        -1 marks steps after the end of a lane.
        """
        w, h, (length, lanes) = self.weights, self.hidden, inputs.shape
        read, kept = self.read(inputs), (~fresh).astype(np.float32)
        before, states = np.empty((2, h, length, lanes), np.float32)
        gates, candidates = [], []
        for t in range(length):
            before[:, t] = state = state * kept[t]
            g, c, state = self.step(read[:, t], state)
            states[:, t] = state
            gates.append(g)
            candidates.append(c)
        flat, goal, word = states.reshape(h, -1), classes.ravel(), words.ravel()
        error = _softmax(w["classes"] @ flat + w["classes_bias"])
        there = np.flatnonzero(goal >= 0)
        error[goal[there], there] -= 1
        if len(there) < len(goal):
            error[:, goal < 0] = 0
        grad = {"classes": error @ flat.T, "classes_bias": error.sum(axis=1, keepdims=True)}
        back = w["classes"].T @ error

        order, runs = self._by_class(goal, word)
        own = flat.take(order, axis=1, mode="clip")
        inner = _softmax(self._inner(own, runs))
        inner[word[order], np.arange(len(order))] -= 1
        grad["words"], grad["words_bias"] = np.zeros_like(w["words"]), np.zeros_like(w["words_bias"])
        for c, a, b in runs:
            grad["words"][c], grad["words_bias"][c] = inner[:, a:b] @ own[:, a:b].T, inner[:, a:b].sum(axis=1, keepdims=True)
            own[:, a:b] = w["words"][c].T @ inner[:, a:b]
        for row, more in zip(back, own, strict=True):
            row[order] += more

        back = back.reshape(h, length, lanes)
        d_read, reset_states = read, np.empty_like(before)  # what was read is no longer needed
        later = np.zeros((h, lanes), np.float32)
        for t in reversed(range(length)):
            d = back[:, t] + later
            update, reset, candidate, old = gates[t][:h], gates[t][h:], candidates[t], before[:, t]
            d_candidate = d * update * (1 - candidate * candidate)
            through = w["candidate"].T @ d_candidate
            d_gates = gates[t] * (1 - gates[t])
            d_gates[:h] *= d * (candidate - old)
            d_gates[h:] *= through * old
            reset_states[:, t] = reset * old
            d_read[: 2 * h, t], d_read[2 * h :, t] = d_gates, d_candidate
            later = (d * (1 - update) + through * reset + w["gates"].T @ d_gates) * kept[t]
        d_read, before = d_read.reshape(3 * h, -1), before.reshape(h, -1)
        grad["gates"], grad["candidate"] = d_read[: 2 * h] @ before.T, d_read[2 * h :] @ reset_states.reshape(h, -1).T
        places = inputs.ravel().astype(np.intp)
        grad["read"] = np.stack([np.bincount(places, row, w["read"].shape[1]) for row in d_read]).astype(np.float32)
        return grad, state

    def learn(self, inputs: np.ndarray, classes: np.ndarray, words: np.ndarray, fresh: np.ndarray, state: np.ndarray, rate: float) -> np.ndarray:
        """One update from a window, given as for ``gradient``; returns the state to carry on."""
        grad, state = self.gradient(inputs, classes, words, fresh, state)
        self._update(grad, rate, np.count_nonzero(classes >= 0))
        return state

    def log_shares(self, states: np.ndarray, classes: np.ndarray, words: np.ndarray) -> np.ndarray:
        """Natural logarithm of the class's probability, times the word's where the inner softmax applies."""

        def logs(x: np.ndarray, chosen: np.ndarray) -> np.ndarray:
            x -= x.max(axis=0)
            own = x[chosen, np.arange(len(chosen))].astype(float)
            return own - np.log(np.exp(x, out=x).sum(axis=0))

        out = logs(self.weights["classes"] @ states + self.weights["classes_bias"], classes)
        order, runs = self._by_class(classes, words)
        out[order] += logs(self._inner(states.take(order, axis=1, mode="clip"), runs), words[order])
        return out

    def parts(self) -> list[np.ndarray]:
        """The weights and what the updates remember of them, to be read or changed in place."""
        return [x for kept in (self.weights, self.means, self.squares) for x in kept.values()]

    def forget_training(self) -> None:
        self.squares = self.means = {}

    def _update(self, grad: dict[str, np.ndarray], rate: float, rows: int) -> None:
        """Adam."""
        self.steps += 1
        for k, g in grad.items():
            g /= rows
            self.means[k] += 0.1 * (g - self.means[k])
            self.squares[k] += 0.001 * (g * g - self.squares[k])
            size = np.sqrt(self.squares[k] / (1 - 0.999**self.steps)) + 1e-7
            self.weights[k] -= rate / (1 - 0.9**self.steps) * self.means[k] / size


def passes_over(total: int) -> int:
    """How often the network reads a corpus of so many tokens."""
    return int(np.clip(UPDATES * FEWEST_LANES * WINDOW // max(total, 1), 1, 20))


def lanes_for(total: int) -> int:
    """How many texts the network reads side by side if it learns from so many tokens in all."""
    return int(np.clip(min(total // (50 * WINDOW), max(total // (UPDATES * WINDOW), FEWEST_LANES)), 8, LANES))


class LanguageModel:
    """The vocabulary with its classes and the trained network.

    Classes come in this order: frequent words in groups, other words by kind
    of document, and the words outside the vocabulary.
    """

    def __init__(self, words: list[tuple[bytes, int, int]], total: int, distinct: int, texts: list[list[bytes]]) -> None:
        """``words`` are the most frequent (word, count, kind), in this order; ``total`` and ``distinct`` count all tokens.

        The network learns from ``texts``, and from others by ``learn``.
        """
        size = len(words)
        self.known = pa.array([word for word, _, _ in words], pa.large_binary())
        frequent = min(FREQUENT, size)
        self.groups = -(-frequent // CLASS_WORDS)
        self.rest = self.groups + KINDS
        counts = np.array([n for _, n, _ in words] + [0], dtype=float)
        self.class_of = np.array([self.groups + kind for _, _, kind in words] + [self.rest])
        self.place = np.full(size + 1, -1)
        self.class_of[:frequent], self.place[:frequent] = np.divmod(np.arange(frequent), CLASS_WORDS)
        #: What the network reads for each word: itself if frequent, else its class.
        self.inputs = np.where(self.place >= 0, np.arange(size + 1), FREQUENT + self.class_of - self.groups)
        self.end = self.inputs[self.numbers(pa.array([END], pa.large_binary()))[0]]
        self.log_count = np.log10(counts + 1)
        mass = np.bincount(self.class_of, counts + 1, self.rest + 1)
        self.log_share = np.where(self.place >= 0, 0.0, self.log_count - np.log10(mass[self.class_of]))
        self.log_share[-1] = 0.0
        #: log10 of what the counts of words outside the vocabulary, each plus one, and one unseen word add up to.
        self.rest_mass = math.log10(total - counts.sum() + distinct - size + 1)
        self.network = GatedNetwork(FREQUENT + KINDS + 1, self.rest + 1, max(self.groups, 1))
        # Before it learns anything, the network gives every word its share of the corpus.
        start = self.network.weights
        mass[self.rest] = 10**self.rest_mass
        start["classes_bias"][:, 0] = np.log(np.maximum(mass, 0.5))
        start["words_bias"].ravel()[:frequent] = np.log(counts[:frequent] + 1)
        start["words_bias"].ravel()[frequent:] = -30
        total = sum(map(len, texts))
        self.learn([self.numbers(pa.array(t, pa.large_binary())) for t in texts], total, lanes_for(total), passes_over(total))

    def numbers(self, tokens: pa.Array) -> np.ndarray:
        """The tokens' places in the vocabulary; its length for words outside it."""
        return _places(tokens, self.known)

    def learn(
        self, texts: Iterable[np.ndarray], total: int, lanes: int, passes: int = 1, rates: tuple[float, float] = (0.0105, 0.0005)
    ) -> int:
        """Learns from whole texts, about ``total`` tokens, at a rate that falls from the first to the second; returns their number."""
        texts = list(texts) if passes > 1 else texts
        done = 0
        for _ in range(passes):
            state, most = np.zeros((self.network.hidden, lanes), np.float32), 1
            for own, (tokens, before, fresh) in self._windows(texts, lanes):
                classes, places, there = self.class_of[tokens], self.place[tokens], tokens >= 0
                size = np.count_nonzero(there)
                if size < there.size:
                    classes[~there] = places[~there] = -1
                most = max(most, size)
                rate = rates[0] + (rates[1] - rates[0]) * min(done / max(total * passes, 1), 1)
                # Where few lanes are left, an update rests on few words and weighs less.
                state[:, own] = self.network.learn(before, classes, places, fresh.astype(bool), state[:, own], float(rate * size / most))
                done += size
        return done // passes

    def _windows(self, texts: Iterable[np.ndarray], lanes: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """The lanes that go on, and their next tokens, what is read before each, and whether it begins a text (3 x steps x lanes).

        Each text goes whole to the lane with the least to do. Missing tokens are -1.
        """
        todo, left = [np.empty((3, 0), np.int32)] * lanes, np.zeros(lanes, dtype=np.int64)

        def window() -> tuple[np.ndarray, np.ndarray]:
            own = np.flatnonzero(left)
            # Where few lanes are left, windows are longer, as each update has a fixed cost.
            steps = int(min(WINDOW * min(lanes // len(own), 16), left.max()))
            block = np.zeros((3, steps, len(own)), np.int32)
            block[0] = -1
            for k, lane in enumerate(own.tolist()):
                part = todo[lane][:, :steps]
                block[:, : part.shape[1], k] = part
                todo[lane] = todo[lane][:, steps:]
            left[own] = np.maximum(left[own] - steps, 0)
            return own, block

        for tokens in texts:
            if len(tokens):
                part = np.zeros((3, len(tokens)), np.int32)
                part[0], part[1, 1:] = tokens, self.inputs[tokens[:-1]]
                part[1:, 0] = self.end, 1
                lane = int(left.argmin())
                todo[lane] = np.concatenate([todo[lane], part], axis=1)
                left[lane] += len(tokens)
                while left.min() >= WINDOW:
                    yield window()
        while left.any():
            yield window()

    def score(self, texts: list[np.ndarray]) -> np.ndarray:
        """log10 of each text's probability, short of the shares of words outside the vocabulary in their class.

        Every lane goes through one text after the other. The longest go first,
        each to the lane with the least to do, so all lanes end at about the
        same time. Tokens are then laid out step by step.
        """
        todo = [(0, lane) for lane in range(min(LANES, len(texts)))]
        lanes: list[list[int]] = [[] for _ in todo]
        for i in sorted(range(len(texts)), key=lambda i: -len(texts[i])):
            length, lane = todo[0]
            lanes[lane].append(i)
            heapq.heapreplace(todo, (length + len(texts[i]), lane))
        lengths = np.array([sum(len(texts[i]) for i in own) for own in lanes])
        order = np.argsort(-lengths, kind="stable")
        lengths, row = lengths[order], [i for lane in order for i in lanes[lane]]
        sizes = np.array([len(texts[i]) for i in row])
        words, owner = np.concatenate([texts[i] for i in row]), np.repeat(row, sizes)
        fresh = np.zeros(len(words), dtype=bool)
        fresh[np.cumsum(sizes) - sizes] = True
        before = np.where(fresh, self.end, self.inputs[np.roll(words, 1)])
        time = np.arange(len(words)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
        active = np.searchsorted(-lengths, -np.arange(lengths[0]), side="left")  # lanes that go on at each step
        starts = np.concatenate([[0], np.cumsum(active)])
        layout = np.empty(len(words), dtype=np.int64)
        layout[starts[time] + np.repeat(np.arange(len(lengths)), lengths)] = np.arange(len(words))
        words, owner, fresh, before = words[layout], owner[layout], fresh[layout], before[layout]

        out, state = np.zeros(len(texts)), np.zeros((self.network.hidden, len(lanes)), np.float32)
        kept = (~fresh).astype(np.float32)
        for t in range(0, len(active), 64):
            first, states = starts[t], []
            read = self.network.read(before[first : starts[min(t + 64, len(active))]])
            for a, b in pairwise(starts[t : t + 65].tolist()):
                state = self.network.step(read[:, a - first : b - first], state[:, : b - a] * kept[a:b])[2]
                states.append(state)
            part = slice(first, first + read.shape[1])
            logs = self.network.log_shares(np.concatenate(states, axis=1), self.class_of[words[part]], self.place[words[part]])
            out += np.bincount(owner[part], logs / math.log(10) + self.log_share[words[part]], len(out))
        return out


def _least_count(counts: DataFrame, most: int) -> int:
    """The smallest count that at most ``most`` words reach.

    Only the numbers of words by count are gathered, which grow far more slowly
    than the vocabulary: n different counts take n * n / 2 tokens at least.
    """
    words, least = 0, 1 << 62
    for r in counts.groupBy("count").agg(F.count("*").alias("words")).orderBy(F.desc("count")).toLocalIterator():
        words += r.words
        if words > most:
            break
        least = r["count"]
    return least


def _numbered(model: LanguageModel, batches: Iterable[pa.RecordBatch]) -> Iterator[np.ndarray]:
    """The numbers of each text's tokens."""
    for batch in batches:
        words, sizes = tokens_of(batch.column(0))
        yield from np.split(model.numbers(words), np.cumsum(sizes))[:-1]


def _train(model: LanguageModel, docs: DataFrame, total: int) -> None:
    """Teaches the network all of ``docs``, ``total`` tokens."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    tasks = max(1, total // TASK_TOKENS)
    rounds = ROUNDS if tasks > 1 else 1
    rows = docs.select(F.pmod(F.xxhash64("doc_id"), F.lit(rounds)).alias("round"), text_of(docs).alias("text"))
    network = model.network
    for turn in range(rounds):
        rates = tuple(0.0105 - 0.01 * (turn + k) / rounds for k in (0, 1))

        def learn(batches: Iterable[pa.RecordBatch], network: GatedNetwork = network, rates: tuple = rates) -> Iterator[pa.RecordBatch]:
            own = copy.copy(shared.value)
            own.network = copy.deepcopy(network)
            read = own.learn(_numbered(own, batches), total // rounds // tasks, lanes_for(total // tasks), passes_over(total), rates)
            if read:
                parts = np.concatenate([x.ravel() for x in own.network.parts()]).astype(np.float32)
                yield pa.RecordBatch.from_pydict({"tokens": [read], "steps": [own.network.steps], "parts": [parts.tobytes()]})

        part = rows.where(F.col("round") == turn).select("text").coalesce(tasks)
        learned = settled(part.mapInArrow(learn, "tokens long, steps long, parts binary"))
        read, mean = 0, np.zeros(sum(x.size for x in network.parts()))
        for r in learned.toLocalIterator():
            read += r.tokens
            mean += (np.frombuffer(r.parts, np.float32) - mean) * (r.tokens / read)
            network.steps = max(network.steps, r.steps)
        if read:
            ends = np.cumsum([x.size for x in network.parts()])
            for x, values in zip(network.parts(), np.split(mean, ends[:-1]), strict=True):
                x[...] = values.reshape(x.shape)
    network.forget_training()


def fit(docs: DataFrame) -> tuple[LanguageModel, DataFrame, int, int]:
    """The model, the counts of all words, and the number of all and of distinct tokens; every row of ``docs`` counts."""
    python_ready(docs.sparkSession)
    texts = docs.select(text_of(docs))
    counts = word_counts(texts, learn_kinds(texts))
    total, distinct = counts.agg(F.coalesce(F.sum("count"), F.lit(0)), F.count("*")).first()
    least = _least_count(counts, VOCABULARY)
    top = counts.where(F.col("count") >= least).toLocalIterator()
    words = sorted(((bytes(r.word), r["count"], r.kind) for r in top), key=lambda w: (-w[1], w[0]))
    model = LanguageModel(words, total, distinct, [])
    _train(model, docs, total)
    return model, counts, total, distinct


def _counted(words: pa.Array, owner: np.ndarray, rows: int) -> pa.ListArray:
    """For each of ``rows`` rows its distinct words and how often it has each; ``owner`` is the row of each word."""
    coded = words.dictionary_encode()
    size = max(len(coded.dictionary), 1)
    cells, n = np.unique(owner * size + coded.indices.to_numpy(), return_counts=True)
    ends = np.searchsorted(cells, np.arange(rows + 1) * size).astype(np.int32)
    found = coded.dictionary.take(pa.array(cells % size)).cast(pa.binary())
    return pa.ListArray.from_arrays(ends, pa.StructArray.from_arrays([found, pa.array(n, pa.int64())], ["word", "n"]))


def log_likelihoods(docs: DataFrame, learn_from: Column) -> DataFrame:
    """Every document's log10 probability under a model of the rows for which ``learn_from`` holds.

    Returns doc_id, n_tokens, n_known (tokens whose word occurs in training),
    train_tokens, base_score (each word by its count alone) and score. A missing
    text counts as empty and is scored by its end alone. Rows that repeat a
    doc_id are each returned. Other columns of ``docs`` are ignored.
    """
    model, counts, total, distinct = fit(docs.where(learn_from))
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for ids, texts in (batch.columns for batch in batches if batch.num_rows):
            words, sizes = tokens_of(texts)
            numbers, ends = model.numbers(words), np.cumsum(sizes)
            outside = numbers == len(model.known)
            owner = np.repeat(np.arange(len(sizes)), sizes)[outside]
            columns = [
                ids,
                pa.array(sizes, pa.int64()),
                pa.array(np.add.reduceat(model.log_count[numbers], ends - sizes)),
                pa.array(model.score(np.split(numbers, ends)[:-1])),
                pa.array(np.bincount(owner, minlength=len(sizes)), pa.int64()),
                _counted(words.filter(pa.array(outside)), owner, len(sizes)),
            ]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_tokens", "base", "score", "n_others", "others"])

    rows = docs.select(F.col("doc_id").cast("long"), text_of(docs).alias("text"))
    shape = "doc_id long, n_tokens long, base double, score double, n_others long, others array<struct<word: binary, n: long>>"
    scored = rows.mapInArrow(score, shape)
    scored = settled(scored.withColumn("row", F.monotonically_increasing_id()))
    # Words outside the vocabulary: those that training never saw add log10(0 + 1) and aren't known.
    others = scored.select("row", F.inline("others"))
    found = others.join(counts, "word").groupBy("row").agg(
        F.sum(F.col("n") * F.log10(F.col("count") + 1)).alias("more"), F.sum("n").alias("n_found")
    )
    n_others, more = F.col("n_others"), F.coalesce("more", F.lit(0.0))
    return scored.join(found, "row", "left").select(
        "doc_id",
        "n_tokens",
        (F.col("n_tokens") - n_others + F.coalesce("n_found", F.lit(0))).alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"),
        (F.col("base") + more - F.col("n_tokens") * math.log10(total + distinct + 1)).alias("base_score"),
        (F.col("score") + more - n_others * model.rest_mass).alias("score"),
    )
