"""Language identification by a bidirectional recurrent network over bytes.

Two gated recurrent layers read the UTF-8 bytes of a word forwards and
backwards; each byte gets a probability per language, and a document has the
mean over its bytes. The network is trained here, by backpropagation through
time. As its state starts anew with every word, equal words are labelled once
and looked up afterwards.
"""

from __future__ import annotations

import pickle
import re
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tempora.llm.worker import kept

UNDETERMINED = "und"
# Letters in a row; longer runs are read in stretches.
WORDS = re.compile(r"[^\W\d_]{1,24}")
DOCUMENTS_PER_LANGUAGE, WORDS_PER_DOCUMENT = 150, 100
CACHE_WORDS = 500_000


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * x)


def byte_matrix(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Words as rows of bytes, padded with 0, and which places are filled."""
    raw = [w.encode() for w in words]
    length = np.array([len(r) for r in raw])
    filled = np.arange(length.max()) < length[:, None]
    out = np.zeros(filled.shape, np.int64)
    out[filled] = np.frombuffer(b"".join(raw), np.uint8)
    return out, filled


class Layer:
    """One direction: gated recurrent units whose input is a byte."""

    def __init__(self, weights: dict[str, np.ndarray], name: str):
        self.w, self.name = weights, name

    def forward(self, x: np.ndarray, filled: np.ndarray, keep: bool = False) -> np.ndarray:
        given, state = self.w[f"{self.name}_in"], self.w[f"{self.name}_state"]
        size = state.shape[0]
        h = np.zeros((len(x), size), np.float32)
        out, self.steps = np.zeros((*x.shape, size), np.float32), []
        for t in range(x.shape[1]):
            a, b = given[x[:, t]], h @ state
            gates = _sigmoid(a[:, : 2 * size] + b[:, : 2 * size])
            update, reset = gates[:, :size], gates[:, size:]
            new = np.tanh(a[:, 2 * size :] + reset * b[:, 2 * size :])
            on = filled[:, t, None]
            if keep:
                self.steps.append((h, update, reset, new, b[:, 2 * size :], on))
            h = np.where(on, update * h + (1 - update) * new, h)
            out[:, t] = h
        return out

    def backward(self, x: np.ndarray, d_out: np.ndarray, grads: dict[str, np.ndarray]) -> None:
        state = self.w[f"{self.name}_state"]
        d_in, d_state = np.zeros_like(self.w[f"{self.name}_in"]), np.zeros_like(state)
        d_h = np.zeros_like(d_out[:, 0])
        for t in range(x.shape[1] - 1, -1, -1):
            h, update, reset, new, inner, on = self.steps[t]
            d = d_h + d_out[:, t]
            d_live = np.where(on, d, 0)
            d_new = d_live * (1 - update) * (1 - new**2)
            d_update = d_live * (h - new) * update * (1 - update)
            d_reset = d_new * inner * reset * (1 - reset)
            d_a = np.concatenate([d_update, d_reset, d_new], 1)
            d_b = np.concatenate([d_update, d_reset, d_new * reset], 1)
            np.add.at(d_in, x[:, t], d_a)
            d_state += h.T @ d_b
            d_h = np.where(on, d_live * update, d) + d_b @ state.T
        grads[f"{self.name}_in"], grads[f"{self.name}_state"] = d_in, d_state


class Network:
    """Labels every byte of a word with a probability per language."""

    def __init__(self, languages: list[str], size: int = 16, seed: int = 1):
        rng = np.random.default_rng(seed)
        self.languages = languages
        self.weights = {
            **{f"{side}_in": rng.normal(0, 0.3, (256, 3 * size)) for side in ("ahead", "back")},
            **{f"{side}_state": rng.normal(0, size**-0.5, (size, 3 * size)) for side in ("ahead", "back")},
            "out": rng.normal(0, 0.3, (2 * size, len(languages))), "bias": np.zeros(len(languages)),
        }
        self.weights = {k: v.astype(np.float32) for k, v in self.weights.items()}
        self.ahead, self.back = Layer(self.weights, "ahead"), Layer(self.weights, "back")

    def probabilities(self, x: np.ndarray, filled: np.ndarray, keep: bool = False) -> np.ndarray:
        """Shape (words, bytes, languages)."""
        behind = self.back.forward(x[:, ::-1], filled[:, ::-1], keep)[:, ::-1]
        self.hidden = np.concatenate([self.ahead.forward(x, filled, keep), behind], 2)
        scores = self.hidden @ self.weights["out"] + self.weights["bias"]
        scores = np.exp(scores - scores.max(2, keepdims=True))
        return scores / scores.sum(2, keepdims=True)

    def gradients(self, words: list[str], labels: np.ndarray) -> tuple[float, dict[str, np.ndarray]]:
        """Mean loss over all bytes and its gradient by backpropagation through time."""
        x, filled = byte_matrix(words)
        p = self.probabilities(x, filled, keep=True)
        truth = np.eye(len(self.languages), dtype=np.float32)[labels][:, None]
        loss = -float((np.log((p * truth).sum(2) + 1e-9) * filled).sum() / filled.sum())
        d = (p - truth) * (filled / filled.sum())[:, :, None].astype(np.float32)
        grads = {"out": np.einsum("bth,btc->hc", self.hidden, d), "bias": d.sum((0, 1))}
        d_hidden = d @ self.weights["out"].T
        size = d_hidden.shape[2] // 2
        self.ahead.backward(x, d_hidden[:, :, :size], grads)
        self.back.backward(x[:, ::-1], d_hidden[:, ::-1, size:], grads)
        return loss, grads

    def train(self, words: list[str], labels: np.ndarray, steps: int = 500, batch: int = 256, rate: float = 0.02, seed: int = 2) -> None:
        """Adam steps on random batches that hold each language equally often."""
        rng = np.random.default_rng(seed)
        by_label = [np.flatnonzero(labels == k) for k in range(len(self.languages))]
        moments = {k: (np.zeros_like(v), np.zeros_like(v)) for k, v in self.weights.items()}
        for step in range(1, steps + 1):
            chosen = [rng.choice(by_label[k]) for k in rng.integers(0, len(by_label), batch)]
            _, grads = self.gradients([words[k] for k in chosen], labels[chosen])
            now = rate * min(1.0, 2 * (1 - step / (steps + 1)))
            for name, (mean, square) in moments.items():
                mean += 0.1 * (grads[name] - mean)
                square += 0.01 * (grads[name] ** 2 - square)
                self.weights[name] -= now * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-6)

    def label_bytes(self, text: str) -> list[str]:
        """The most probable language of every byte; ``und`` outside words."""
        out, place, lowered = [], 0, text.lower()
        for word in WORDS.finditer(lowered):
            out += [UNDETERMINED] * len(lowered[place : word.start()].encode())
            best = self.probabilities(*byte_matrix([word[0]]))[0].argmax(1)
            out += [self.languages[k] for k in best]
            place = word.end()
        return out + [UNDETERMINED] * len(lowered[place:].encode())


class Predictor:
    """Pools byte probabilities of whole texts, with a bounded cache of words."""

    def __init__(self, network: Network):
        self.network = network
        self._clear()

    def _clear(self) -> None:
        self.place: dict[str, int] = {}
        self.sums = np.zeros((0, len(self.network.languages) + 1), np.float32)

    def _learn(self, words: list[str]) -> None:
        words.sort(key=len)
        sums = []
        for start in range(0, len(words), 2_000):
            x, filled = byte_matrix(words[start : start + 2_000])
            p = self.network.probabilities(x, filled) * filled[:, :, None]
            sums.append(np.concatenate([p.sum(1), filled.sum(1, keepdims=True)], 1, dtype=np.float32))
        self.place.update(zip(words, range(len(self.place), len(self.place) + len(words)), strict=True))
        self.sums = np.concatenate([self.sums, *sums])

    def _total(self, words: list[str]) -> np.ndarray:
        place = self.place
        return self.sums[[place[w] for w in words]].sum(0, dtype=np.float64)

    def __call__(self, texts: list[str]) -> list[tuple[str, float]]:
        total = np.zeros((len(texts), len(self.network.languages) + 1))
        waiting: list[tuple[int, list[str]]] = []

        def settle() -> None:
            new = list({w for _, words in waiting for w in words if w not in self.place})
            if len(self.place) + len(new) > CACHE_WORDS:
                self._clear()
                new = list({w for _, words in waiting for w in words})
            self._learn(new)
            for number, words in waiting:
                total[number] += self._total(words)
            waiting.clear()

        size = 0
        for number, text in enumerate(texts):
            for start in range(0, len(text), 1_000_000):
                waiting.append((number, WORDS.findall(text[start : start + 1_000_000].lower())))
                size += len(waiting[-1][1])
                if size > 200_000:
                    settle()
                    size = 0
        settle()
        out = []
        for text, (*sums, length) in zip(texts, total, strict=True):
            best = int(np.argmax(sums))
            # Signs such as fractions stand in words but are no letters.
            lettered = length and any(map(str.isalpha, text))
            out.append((self.network.languages[best], min(1.0, sums[best] / length)) if lettered else (UNDETERMINED, 0.0))
        return out


def _predictor(network: bytes) -> Predictor:
    return kept(("language", network), lambda: Predictor(pickle.loads(network)))


def train_network(labelled: DataFrame, key: str = "doc_id", text: str = "text", language: str = "lang") -> Network | None:
    """Train on about DOCUMENTS_PER_LANGUAGE documents of each language, chosen by hash of ``key``.

    Up to WORDS_PER_DOCUMENT different words of each come to the driver. Rows
    without text or language are left out; None if no word remains.
    """
    known = labelled.where(F.col(text).isNotNull() & F.col(language).isNotNull())
    counts = {r[0]: r[1] for r in known.groupBy(language).count().collect()}
    if not counts:
        return None
    share = F.create_map(*(F.lit(x) for pair in ((k, DOCUMENTS_PER_LANGUAGE / n) for k, n in counts.items()) for x in pair))
    chosen = known.where(F.pmod(F.xxhash64(key), F.lit(1 << 20)) / float(1 << 20) < share[F.col(language)])

    def words_of(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for whole, label in zip(batch["text"], batch["language"], strict=True):
                different = sorted(set(WORDS.findall(whole.lower())))
                count = min(len(different), WORDS_PER_DOCUMENT)
                if different:
                    # Evenly spaced, so that every part of the alphabet is taught.
                    yield pd.DataFrame({"word": [different[n * len(different) // count] for n in range(count)], "language": label})

    rows = chosen.select(F.col(text).alias("text"), F.col(language).alias("language"))
    sample = sorted((r.word, r.language) for r in rows.mapInPandas(words_of, "word string, language string").collect())
    if not sample:
        return None
    languages = sorted({label for _, label in sample})
    network = Network(languages)
    network.train([w for w, _ in sample], np.array([languages.index(label) for _, label in sample]))
    return network


def with_language(documents: DataFrame, network: Network | None, text: str = "text", result: str = "predicted") -> DataFrame:
    """``documents`` with a struct ``result`` (``language``, ``score``), from the text alone.

    The score is the mean probability over the bytes of all words. A text that
    is null or has no letter is ``und`` with score 0, as is every text if there
    is no network. Every row and column stays, but for one named as ``result``.
    """
    shared = documents.sparkSession.sparkContext.broadcast(network and pickle.dumps(network))

    @F.pandas_udf("language string, score double")
    def predict(texts: pd.Series) -> pd.DataFrame:
        if shared.value is None:
            return pd.DataFrame([(UNDETERMINED, 0.0)] * len(texts), columns=["language", "score"])
        return pd.DataFrame(_predictor(shared.value)(list(texts)), columns=["language", "score"])

    # Not evaluated a second time for a filter on its result.
    return documents.withColumn(result, predict.asNondeterministic()(F.coalesce(F.col(text), F.lit(""))))
