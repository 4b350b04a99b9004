"""Language identification from averaged, hashed subword embeddings.

Every run of three or four bytes is a subword.  It is hashed to a row of an
embedding table, a text is the mean of its subwords' rows, and a linear softmax
turns that mean into language probabilities.  The model is trained by
stochastic gradient descent in numpy on a bounded sample; prediction covers
every byte of every text.  A held-back part of the sample sets the softmax's
temperature and the score below which a prediction is rejected.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.llm.text_arrays import text_bytes, text_slices

SUBWORD_BYTES = (3, 4)
BUCKETS = 1 << 15
DIMENSIONS = 16
DOCUMENTS_A_LANGUAGE = 500
"""About so many documents of each language are fetched for training."""
TRAINING_BYTES = 20_000
"""Longer documents aren't used for training."""
EPOCHS = 12
RATE = 20.0
RIGHT_SHARE = 0.995
"""Accepted predictions are right at least this often on the held-back sample."""
LOWEST_SHARE = 0.001
"""The least accepted score leaves about so few right predictions behind, however often the model is right."""
UNKNOWN = "und"

_CHUNK = 1 << 18
_LETTER = r"\p{L}"

_code = np.arange(256, dtype=np.uint8)
#: Bytes as they count: letters in lower case, other ASCII characters as a space.
FOLDED = np.where((_code >= 65) & (_code <= 90), _code + 32, np.where((_code < 97) | ((_code > 122) & (_code < 128)), 32, _code)).astype(np.uint32)


def _hashes(data: np.ndarray, size: int) -> np.ndarray:
    """The bucket of each run of ``size`` bytes."""
    runs = len(data) - size + 1
    if runs <= 0:
        return np.zeros(0, np.uint32)
    packed = np.full(runs, size, np.uint32)
    for i in range(size):
        packed = packed * np.uint32(257) + data[i : i + runs]
    return (packed * np.uint32(2654435761)) >> np.uint32(32 - BUCKETS.bit_length() + 1)


def subword_means(texts: pa.Array, table: np.ndarray) -> np.ndarray:
    """The mean of ``table``'s rows over each text's subwords; zeros for a text without any."""
    data, starts = text_bytes(texts)
    sums, counts = np.zeros((len(texts), table.shape[1])), np.zeros(len(texts))
    for size in SUBWORD_BYTES:
        last = np.maximum(starts[:-1], starts[1:] - size + 1)
        bounds = np.stack([starts[:-1], last], axis=1).ravel()
        found, total = np.zeros((len(bounds), table.shape[1])), np.zeros(table.shape[1])
        for at in range(0, len(data), _CHUNK):
            rows = table[_hashes(FOLDED[data[at : at + _CHUNK + size - 1]], size)]
            if not len(rows):
                break
            running = np.cumsum(rows, axis=0, dtype=np.float64)
            a, b = np.searchsorted(bounds, [at, at + len(rows)], side="right")
            found[a:b] = total + running[bounds[a:b] - at - 1]
            total += running[-1]
        sums += found[1::2] - found[::2]
        counts += last - starts[:-1]
    return sums / np.maximum(counts, 1)[:, None]


@dataclass(frozen=True)
class LanguageModel:
    """A trained model; ``table`` holds each subword's share of the languages' logits."""

    languages: tuple[str, ...]
    table: np.ndarray
    bias: np.ndarray
    least_score: float

    def predict(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Language and score of each text; ``und`` and 0 for a text that is null or has no letter."""
        if not len(texts):
            return np.zeros(0, object), np.zeros(0)
        written = pc.fill_null(pc.match_substring_regex(texts, _LETTER), False).to_numpy(zero_copy_only=False)
        if not self.languages:
            return np.full(len(texts), UNKNOWN, object), np.zeros(len(texts))
        logits = subword_means(texts, self.table) + self.bias
        shares = np.exp(logits - logits.max(axis=1, keepdims=True))
        shares /= shares.sum(axis=1, keepdims=True)
        best = shares.argmax(axis=1)
        names = np.array(self.languages, object)[best]
        return np.where(written, names, UNKNOWN), np.where(written, shares[np.arange(len(best)), best], 0.0)


def fit(texts: list[str], languages: list[str], seed: int = 7) -> LanguageModel:
    """Train on the given texts.  Without texts the model knows no language."""
    names = sorted(set(languages))
    if not names:
        return LanguageModel((), np.zeros((BUCKETS, 0), np.float32), np.zeros(0), 0.0)
    random = np.random.default_rng(seed)
    wanted = np.array([names.index(x) for x in languages])
    bags = []
    for text in texts:
        data = FOLDED[np.frombuffer(text.encode(), np.uint8)]
        rows, times = np.unique(np.concatenate([_hashes(data, size) for size in SUBWORD_BYTES]), return_counts=True)
        bags.append((rows, (times / max(1, times.sum())).astype(np.float32)[:, None]))
    order = random.permutation(len(texts))
    held, used = order[: len(order) // 5], order[len(order) // 5 :]
    embeddings = random.normal(0, 0.1, (BUCKETS, DIMENSIONS)).astype(np.float32)
    weights, bias = random.normal(0, 0.3, (DIMENSIONS, len(names))).astype(np.float32), np.zeros(len(names), np.float32)
    for epoch in range(EPOCHS):
        rate = RATE * (1 - epoch / EPOCHS)
        for i in random.permutation(used):
            rows, share = bags[i]
            mean = (embeddings[rows] * share).sum(axis=0)
            logits = mean @ weights + bias
            error = np.exp(logits - logits.max())
            error /= error.sum()
            error[wanted[i]] -= 1
            back = weights @ error
            weights -= 0.02 * rate * np.outer(mean, error)
            bias -= 0.001 * rate * error
            embeddings[rows] -= rate * share * back
    table = embeddings @ weights
    model = LanguageModel(tuple(names), table, bias.astype(np.float64), 0.0)
    return _calibrated(model, [texts[i] for i in held], wanted[held])


def _calibrated(model: LanguageModel, texts: list[str], wanted: np.ndarray) -> LanguageModel:
    """Scale the logits to the likeliest temperature and set the least score that is accepted."""
    if not texts:
        return model
    logits = subword_means(pa.array(texts), model.table) + model.bias

    def log_shares(scale: float) -> np.ndarray:
        scaled = logits * scale
        return scaled - np.logaddexp.reduce(scaled, axis=1, keepdims=True)

    rows = np.arange(len(texts))
    scale = max(np.geomspace(0.1, 10, 41), key=lambda x: log_shares(x)[rows, wanted].mean())
    shares = np.exp(log_shares(scale))
    scores, right = shares.max(axis=1), shares.argmax(axis=1) == wanted
    order = np.argsort(-scores)
    good = np.flatnonzero(np.cumsum(right[order]) >= RIGHT_SHARE * (rows + 1))
    least = float(scores[order][good[-1]]) if len(good) and good[-1] + 1 < len(rows) else 0.0
    if right.any():
        # Twice the doubt of the lowest right predictions is still accepted, so that texts like them stay.
        doubt = max(1e-6, 1 - float(np.quantile(scores[right], LOWEST_SHARE)))
        least = max(least, (1 - doubt) / (1 + doubt))
    return LanguageModel(model.languages, (model.table * scale).astype(np.float32), model.bias * scale, least)


def training_sample(docs: DataFrame, documents_a_language: int = DOCUMENTS_A_LANGUAGE) -> DataFrame:
    """About as many labelled documents of each language, chosen by a hash of their id.

    Rows without lang, doc_id or text and texts of over ``TRAINING_BYTES``
    bytes are left out.
    """
    rows = docs.where(F.col("lang").isNotNull() & (F.octet_length("text") <= TRAINING_BYTES))
    counts = {r["lang"]: r["count"] for r in rows.groupBy("lang").count().collect()}
    if not counts:
        return rows.select("lang", "text")
    draw = F.pmod(F.xxhash64("doc_id", F.lit("sample")), F.lit(1_000_000))
    shares = F.create_map(*[F.lit(x) for lang, n in counts.items() for x in (lang, int(1e6 * documents_a_language / n))])
    return rows.where(draw < shares[F.col("lang")]).select("doc_id", "lang", "text").orderBy("doc_id", "lang", "text").select("lang", "text")


def train(docs: DataFrame) -> LanguageModel:
    """A model from the labelled rows of ``docs`` (doc_id, text, lang)."""
    rows = training_sample(docs).collect()
    return fit([r["text"] for r in rows], [r["lang"] for r in rows])


def identify(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """doc_id, lang_pred, score and accepted for every row of ``docs`` (doc_id, text)."""

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b in text_slices(batch.column(1)):
                names, scores = model.predict(batch.column(1)[a:b])
                accepted = (names != UNKNOWN) & (scores >= model.least_score)
                columns = [batch.column(0)[a:b], pa.array(names, pa.string()), pa.array(scores), pa.array(accepted)]
                yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "lang_pred", "score", "accepted"])

    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(
        predict, "doc_id bigint, lang_pred string, score double, accepted boolean"
    )


def keep_identified(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """The rows of ``docs`` whose language the model accepts, all columns unchanged.

    A model that was trained without labels knows no language, so it can't
    reject any: then all rows stay.
    """
    if not model.languages:
        return docs

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(batch.schema.get_field_index("text"))
            for a, b in text_slices(texts):
                names, scores = model.predict(texts[a:b])
                yield batch.slice(a, b - a).filter(pa.array((names != UNKNOWN) & (scores >= model.least_score)))

    return docs.mapInArrow(keep, docs.schema)


def held_out():
    """Whether a document stays out of training: the checksum of its id leaves 0 over a division by 5."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, by a model that never saw the held-out fifth."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    found = identify(docs, train(docs.where(~held_out())))
    return found.select("doc_id", F.coalesce(held_out(), F.lit(False)).alias("held_out"), "lang_pred", "score", "accepted")
