"""Language identification by a byte convolutional network.

The network embeds bytes, runs filters of several widths over them, keeps each filter's
maximum in a fixed-length window and ends in a softmax over languages. It is trained in numpy.
A text is cut into windows that together cover all its bytes; its language is the one with
the highest mean log-probability over them.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, DoubleType, StringType, StructField

from zonecache.llm.texts import fold, map_texts, read_documents

WINDOW = 192
WIDTHS = (2, 3, 4, 5)
EMBEDDING = 6
FILTERS = 12
#: Most labelled texts of each language that a network is trained on.
MAX_TEXTS_PER_LANGUAGE = 300
UNKNOWN = "und"


def windows_of(text: str, size: int = WINDOW) -> np.ndarray:
    """All bytes of a text as rows of ``size`` bytes, the last one padded with zeros."""
    data = np.frombuffer(text.encode("utf-8", "replace"), np.uint8)
    count = max(1, -(-len(data) // size))
    return np.pad(data, (0, count * size - len(data))).reshape(count, size)


@dataclass
class ByteNetwork:
    """Byte embedding, filters of all widths side by side (padded to the widest), and softmax."""

    languages: list[str]
    embedding: np.ndarray
    filters: np.ndarray
    weights: np.ndarray
    bias: np.ndarray

    @classmethod
    def start(cls, languages: list[str], seed: int = 11) -> ByteNetwork:
        draw = np.random.default_rng(seed)
        total = FILTERS * len(WIDTHS)
        filters = draw.normal(0, 0.3, (max(WIDTHS) * EMBEDDING, total))
        return cls(
            languages,
            draw.normal(0, 0.5, (256, EMBEDDING)).astype(np.float32),
            (filters * filter_mask()).astype(np.float32),
            draw.normal(0, 0.1, (total, len(languages))).astype(np.float32),
            np.zeros(len(languages), np.float32),
        )

    def unfold(self, windows: np.ndarray) -> np.ndarray:
        """One row of neighbouring byte embeddings for each position of each window."""
        widest = max(WIDTHS)
        vectors = np.pad(self.embedding[windows], ((0, 0), (0, widest - 1), (0, 0)))
        size = windows.shape[1]
        step = vectors.strides
        view = np.lib.stride_tricks.as_strided(
            vectors, (len(windows), size, widest * EMBEDDING), (step[0], step[1], step[2])
        )
        return view.reshape(-1, widest * EMBEDDING)

    def log_probabilities(self, windows: np.ndarray, batch: int = 64) -> np.ndarray:
        out = []
        for start in range(0, len(windows), batch):
            part = windows[start : start + batch]
            peaks = (self.unfold(part) @ self.filters).reshape(len(part), part.shape[1], -1).max(1)
            out.append(log_softmax(np.maximum(peaks, 0) @ self.weights + self.bias))
        return np.concatenate(out)


def filter_mask() -> np.ndarray:
    """Which inputs each filter may see: only the first bytes, up to its own width."""
    mask = np.zeros((max(WIDTHS) * EMBEDDING, FILTERS * len(WIDTHS)), np.float32)
    for i, width in enumerate(WIDTHS):
        mask[: width * EMBEDDING, i * FILTERS : (i + 1) * FILTERS] = 1
    return mask


def log_softmax(logits: np.ndarray) -> np.ndarray:
    shifted = logits - logits.max(1, keepdims=True)
    return shifted - np.log(np.exp(shifted).sum(1, keepdims=True))


def fit(windows: np.ndarray, languages: list[str], epochs: int = 6, batch: int = 64, seed: int = 5) -> ByteNetwork:
    """Train a network on byte windows and the language of each."""
    names = sorted(set(languages))
    target = np.array([names.index(x) for x in languages])
    net, mask, draw = ByteNetwork.start(names), filter_mask(), np.random.default_rng(seed)
    parts = ["embedding", "filters", "weights", "bias"]
    mean = {k: np.zeros_like(getattr(net, k)) for k in parts}
    spread = {k: np.zeros_like(getattr(net, k)) for k in parts}
    step = 0
    for _ in range(epochs):
        order = draw.permutation(len(target))
        for start in range(0, len(order), batch):
            rows = order[start : start + batch]
            part, n = windows[rows], len(rows)
            inputs = net.unfold(part)
            maps = (inputs @ net.filters).reshape(n, part.shape[1], -1)
            top = maps.argmax(1)
            peaks = np.maximum(np.take_along_axis(maps, top[:, None], 1)[:, 0], 0)
            error = np.exp(log_softmax(peaks @ net.weights + net.bias))
            error[np.arange(n), target[rows]] -= 1
            error /= n
            back = (error @ net.weights.T) * (peaks > 0)
            best = inputs.reshape(n, part.shape[1], -1)[np.arange(n)[:, None], top]
            slope = {
                "weights": peaks.T @ error,
                "bias": error.sum(0),
                "filters": np.einsum("nf,nfi->if", back, best) * mask,
                "embedding": np.zeros_like(net.embedding),
            }
            to_inputs = (back[:, :, None] * net.filters.T).reshape(n, -1, max(WIDTHS), EMBEDDING)
            for offset in range(max(WIDTHS)):
                at = top + offset
                inside = at < part.shape[1]
                seen = np.take_along_axis(part, np.minimum(at, part.shape[1] - 1), 1)
                np.add.at(slope["embedding"], seen[inside], to_inputs[:, :, offset][inside])
            step += 1
            for k in parts:
                mean[k] = 0.9 * mean[k] + 0.1 * slope[k]
                spread[k] = 0.99 * spread[k] + 0.01 * slope[k] ** 2
                move = (mean[k] / (1 - 0.9**step)) / (np.sqrt(spread[k] / (1 - 0.99**step)) + 1e-7)
                setattr(net, k, (getattr(net, k) - 0.01 * move).astype(np.float32))
    return net


def train(labelled: DataFrame, max_per_language: int = MAX_TEXTS_PER_LANGUAGE, seed: int = 7) -> ByteNetwork | None:
    """Train a network on rows of ``text`` and ``lang``; None if there is nothing to learn from.

    About ``max_per_language`` texts of each language are drawn at random, and the network sees every
    window of them. Null and letterless texts and null languages are left out; repeated rows count
    each time.
    """
    rows = labelled.select("text", "lang").where(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
    sizes = {row["lang"]: row["count"] for row in rows.groupBy("lang").count().collect()}
    if not sizes:
        return None
    sample = rows.sampleBy("lang", {k: min(1.0, max_per_language / v) for k, v in sizes.items()}, seed)

    def make():
        return lambda texts: [[[window.tobytes() for window in windows_of(text)] for text in texts]]

    cuts = map_texts(sample, "text", [StructField("windows", ArrayType(BinaryType()))], make)
    found = cuts.select("lang", F.explode("windows").alias("window")).toArrow()
    windows = np.frombuffer(b"".join(found["window"].to_pylist()), np.uint8).reshape(-1, WINDOW)
    return fit(windows, found["lang"].to_pylist())


def identify(texts: list[str | None], net: ByteNetwork | None) -> tuple[list[str], list[float]]:
    """Language and its probability for each text; ``und`` and 0.0 without letters or a network."""
    known = [i for i, text in enumerate(texts) if text and net and any(map(str.isalpha, text))]
    names, scores = [UNKNOWN] * len(texts), [0.0] * len(texts)
    if known:
        cuts = [windows_of(texts[i]) for i in known]
        logs = net.log_probabilities(np.concatenate(cuts))
        sizes = np.array([len(x) for x in cuts])
        means = np.add.reduceat(logs, np.cumsum(sizes) - sizes) / sizes[:, None]
        chances = np.exp(log_softmax(means))
        for i, best, chance in zip(known, chances.argmax(1), chances.max(1)):
            names[i], scores[i] = net.languages[best], min(1.0, float(chance))
    return names, scores


def identify_languages(df: DataFrame, net: ByteNetwork | None, column: str = "text") -> DataFrame:
    """Add ``lang_pred`` and ``lang_score``, judged on every byte of each text.

    Texts that are null or hold no letter get ``und`` and 0.0; numerals such as ``½`` are no letters.
    Of equally likely languages the first by name is given. Repeated rows get the same answer and an
    empty table gives no rows. Only ``column`` enters the prediction; existing columns of the two
    names are replaced.
    """
    shared = df.sparkSession.sparkContext.broadcast(net)
    fields = [StructField("lang_pred", StringType()), StructField("lang_score", DoubleType())]
    return map_texts(df, column, fields, lambda: lambda texts: list(identify(texts, shared.value)))


def document_languages_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document; ``held_out`` marks ids never learned from."""
    documents = read_documents(spark, data_dir)
    net = train(documents.where(fold("doc_id", 4) != 2))
    return identify_languages(documents.select("doc_id", "text"), net).select(
        "doc_id", (fold("doc_id", 4) == 2).alias("held_out"), "lang_pred", F.col("lang_score").alias("score")
    )
