"""Language identification with a small convolutional network over bytes.

A text is cut into consecutive windows of 256 bytes.  Filters of two, three
and four bytes slide over each window; the strongest answer of every filter
goes through a softmax layer.  A text's language is the one with the highest
probability, averaged over all its windows by their length.

The network is trained in numpy on a bounded sample of labelled texts.  A
filter over embedded bytes equals a sum of table lookups, one per byte, which
is how it is evaluated.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.sources.given import read_table

WINDOW = 256
WIDTHS = (2, 3, 4)
FILTERS = 16
EMBEDDING = 8
UNDETERMINED = "und"


def byte_windows(data: bytes) -> np.ndarray:
    """All bytes in rows of WINDOW, the last one padded with zeros."""
    rows = max(1, -(-len(data) // WINDOW))
    return np.frombuffer(data.ljust(rows * WINDOW, b"\0"), np.uint8).reshape(rows, WINDOW)


@dataclass
class ByteNetwork:
    languages: list[str]
    embedding: np.ndarray  # (256, EMBEDDING)
    kernels: list[np.ndarray]  # one (width, EMBEDDING, FILTERS) for each width
    output: np.ndarray  # (filters of all widths + 1 for the bias, languages)
    pairs: list[list[np.ndarray]] = field(default_factory=list, repr=False)

    def __getstate__(self):
        return self.__dict__ | {"pairs": []}  # the lookup tables are rebuilt where they are used

    def _tables(self) -> list[list[np.ndarray]]:
        """For each width, what a filter answers to two neighbouring bytes (or a last single one)."""
        if not self.pairs:
            for kernel in self.kernels:
                single = [(self.embedding @ k).astype(np.float32) for k in kernel]
                both = [(a[:, None] + b[None]).reshape(-1, FILTERS) for a, b in zip(single[::2], single[1::2])]
                self.pairs.append(both + single[len(both) * 2 :])
        return self.pairs

    def features(self, windows: np.ndarray) -> np.ndarray:
        """Max-pooled, rectified filter answers and a constant 1."""
        out = np.ones((len(windows), len(self.kernels) * FILTERS + 1), np.float32)
        tables = self._tables()
        for at in range(0, len(windows), 64):  # small enough to stay in the processor's cache
            x = windows[at : at + 64].astype(np.intp)
            pair = x[:, :-1] * 256 + x[:, 1:]
            for i, (kernel, parts) in enumerate(zip(self.kernels, tables)):
                width, places = len(kernel), WINDOW - len(kernel) + 1
                answer = parts[0].take(pair[:, :places], 0)
                for j, table in enumerate(parts[1:], 1):
                    index = pair if 2 * j + 1 < width else x
                    answer += table.take(index[:, 2 * j : 2 * j + places], 0)
                out[at : at + 64, i * FILTERS : (i + 1) * FILTERS] = answer.max(1)
        return np.maximum(out, 0)

    def probabilities(self, windows: np.ndarray) -> np.ndarray:
        return softmax(self.features(windows) @ self.output)

    def predict(self, texts: list[str | None]) -> list[tuple[str, float]]:
        """Language and score of each whole text; ``und`` and 0 without a letter."""
        known = [i for i, t in enumerate(texts) if t and any(map(str.isalpha, t))]
        found: list[tuple[str, float]] = [(UNDETERMINED, 0.0)] * len(texts)
        if not self.languages:
            return found
        for i in known:
            data = texts[i].encode("utf-8", "replace")
            windows = byte_windows(data)
            weight = np.full(len(windows), WINDOW)
            weight[-1] = len(data) - WINDOW * (len(windows) - 1)
            mean = weight @ self.probabilities(windows) / weight.sum()
            found[i] = self.languages[int(mean.argmax())], min(1.0, float(mean.max()))
        return found


def softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(1, keepdims=True))
    return e / e.sum(1, keepdims=True)


def train(windows: np.ndarray, labels: list[str], passes: int = 6, batch: int = 64, rate: float = 0.01) -> ByteNetwork:
    """Fit the network by Adam on the cross-entropy of labelled windows."""
    languages = sorted(set(labels))
    random = np.random.default_rng(7)
    draw = lambda *shape: random.normal(0, 1 / np.sqrt(shape[0] * shape[-2]), shape)
    net = ByteNetwork(
        languages,
        random.normal(0, 1, (256, EMBEDDING)),
        [draw(w, EMBEDDING, FILTERS) for w in WIDTHS],
        random.normal(0, 0.1, (len(WIDTHS) * FILTERS + 1, len(languages))),
    )
    if len(languages) < 2:
        return net
    target = np.searchsorted(languages, labels)
    weights = [net.embedding, *net.kernels, net.output]
    moments = [(np.zeros_like(w), np.zeros_like(w)) for w in weights]
    step = 0
    for _ in range(passes):
        order = random.permutation(len(windows))
        for at in range(0, len(order), batch):
            rows = order[at : at + batch]
            x, n = windows[rows], len(rows)
            features, patches = np.ones((n, len(net.output))), []
            for i, kernel in enumerate(net.kernels):
                places = WINDOW - len(kernel) + 1
                answer = sum((net.embedding @ k).take(x[:, j : j + places], 0) for j, k in enumerate(kernel))
                best = answer.argmax(1)  # (rows, filters)
                features[:, i * FILTERS : (i + 1) * FILTERS] = np.take_along_axis(answer, best[:, None], 1)[:, 0]
                patches.append(x[np.arange(n)[:, None, None], best[..., None] + np.arange(len(kernel))])
            active = features > 0
            features *= active
            error = softmax(features @ net.output)
            error[np.arange(n), target[rows]] -= 1
            error /= n
            back = (error @ net.output.T) * active
            gradients = [np.zeros_like(w) for w in weights]
            gradients[-1] = features.T @ error
            for i, (kernel, patch) in enumerate(zip(net.kernels, patches)):
                part = back[:, i * FILTERS : (i + 1) * FILTERS]
                gradients[i + 1] = np.einsum("nf,nfwe->wef", part, net.embedding[patch], optimize=True)
                np.add.at(gradients[0], patch, np.einsum("nf,wef->nfwe", part, kernel, optimize=True))
            step += 1
            for w, g, (mean, square) in zip(weights, gradients, moments):
                mean += 0.1 * (g - mean)
                square += 0.01 * (g * g - square)
                w -= rate * mean / (1 - 0.9**step) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    return net


def fit(labelled: DataFrame, texts_per_language: int = 1500, windows_per_text: int = 2) -> ByteNetwork:
    """Train on a bounded sample of ``labelled`` (``doc_id, text, lang``).

    About ``texts_per_language`` texts of each language are drawn by a hash of
    ``doc_id``; ``windows_per_text`` windows at random places of each reach
    the driver.  Rows without text or language are left out; without any
    labelled row every prediction is ``und``.
    """
    labelled = labelled.where("lang IS NOT NULL AND length(text) > 0").select("doc_id", "text", "lang")
    counts = {r["lang"]: r["count"] for r in labelled.groupBy("lang").count().collect()}
    if not counts:
        return train(np.zeros((0, WINDOW), np.uint8), [])
    share = F.create_map(*(F.lit(v) for lang, n in counts.items() for v in (lang, texts_per_language / n)))
    draw = F.pmod(F.xxhash64(F.lit("sample"), "doc_id"), F.lit(1_000_003)) / 1_000_003
    place = lambda i: F.pmod(F.xxhash64(F.lit(i), "doc_id"), F.greatest(F.length("text") - WINDOW, F.lit(0)) + 1) + 1
    rows = (
        labelled.where(draw < share[F.col("lang")])
        .select("lang", *(F.substr("text", place(i).cast("int"), F.lit(WINDOW)).alias(f"w{i}") for i in range(windows_per_text)))
        .limit(2 * texts_per_language * len(counts))
        .collect()
    )
    pairs = sorted({(r["lang"], r[f"w{i}"]) for r in rows for i in range(windows_per_text)})
    if not pairs:
        return train(np.zeros((0, WINDOW), np.uint8), [])
    return train(np.concatenate([byte_windows(t.encode("utf-8", "replace"))[:1] for _, t in pairs]), [lang for lang, _ in pairs])


def predicted_language(network: ByteNetwork, text: Column | str) -> Column:
    """A struct ``lang_pred, score`` for a column of whole texts."""

    @F.pandas_udf("lang_pred string, score double")
    def predict(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame(network.predict(texts.tolist()), columns=["lang_pred", "score"])

    return predict(text)


def is_held_out(doc_id: Column | str = "doc_id") -> Column:
    """The quarter of documents that never takes part in training."""
    crc = F.crc32(F.coalesce(F.col(doc_id).cast("string"), F.lit("")).cast("binary"))
    return crc % 4 == 2


def keep_known_languages(documents: DataFrame, min_score: float = 0.3) -> DataFrame:
    """The documents with a letter whose language is predicted with ``min_score`` or more.

    Without labels to learn from, every document with a letter stays.
    """
    network = fit(documents.where(~is_held_out()))
    if not network.languages:
        return documents.where(F.col("text").rlike(r"\p{L}"))
    found = predicted_language(network, F.col("text"))
    return documents.where((found["lang_pred"] != UNDETERMINED) & (found["score"] >= min_score))


def document_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """``doc_id, held_out, lang_pred, score`` of every document, learned from those not held out."""
    documents = read_table(spark, base_dir, "documents")
    network = fit(documents.where(~is_held_out()))
    found = documents.select("doc_id", is_held_out().alias("held_out"), predicted_language(network, F.col("text")).alias("found"))
    return found.select("doc_id", "held_out", "found.lang_pred", "found.score")
