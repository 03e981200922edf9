"""Toxic span tagging with a linear-chain conditional random field.

Every word of a text gets the tag *toxic* or *clean*.  The field scores a word
by itself and by its first letters, and a tag by the one before it.  The
forward-backward algorithm gives each word its probability of being toxic;
their sum and maximum, calibrated on the training texts, give the document's
score, and runs of likely words give the offending offsets.

Labels say only which texts are toxic, so the words' own labels are derived
first: a word of a toxic text is toxic if it, or a beginning of it, is far more
frequent in toxic texts than in clean ones.

Defined results: null and empty texts hold no words and get the score of a text
without toxic words.  A training set with one label gives every text that label as its
score, and an empty one gives 0.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickscope.llm.bytespans import ALPHANUMERIC, ByteSpans, chunks, mix

#: Labelled texts that the field is fitted on; further rows are not needed.
MAX_TRAINING_ROWS = 5_000
#: The predicted label is 1 from this score on.
THRESHOLD = 0.3
#: A word is part of an offending span from this probability on.
SPAN_PROBABILITY = 0.5

#: Lengths in bytes of the word beginnings that serve as features.
_BEGINNINGS = (4, 5, 6, 7, 8)
#: Words are handled in blocks of this length, side by side.
_BLOCK = 192
_MAX_TRANSITION = 1.5


def _word_features(spans: ByteSpans) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Feature hashes (words x features), and the words' starts, ends and texts."""
    starts, ends, texts = spans.words(ALPHANUMERIC)
    columns = [spans.hashes(starts, ends)]
    for size in _BEGINNINGS:
        part = spans.hashes(starts, np.minimum(starts + size, ends)) + np.uint64(size)
        part[ends - starts < size] = 0
        columns.append(part)
    return np.stack(columns, 1), starts, ends, texts


def _lookup(features: np.ndarray, known: np.ndarray) -> np.ndarray:
    """The index of each feature in ``known``, or its length for all others."""
    at = np.minimum(np.searchsorted(known, features), len(known) - 1)
    return np.where(known[at] == features, at, len(known))


def _chain(weight: np.ndarray, opens: np.ndarray, start: float, a: np.ndarray) -> np.ndarray:
    """Odds of *toxic* for every word, from those of the word before it.

    ``weight`` holds the words' own odds, ``a`` the transition weights, and ``opens`` marks
    the words that begin a text.  Blocks of words run side by side, so the loop is as long as
    a block and not as the text.  A block runs again if the one before it ended on other
    odds than it began with; as the chain forgets where it began, few do more than once.
    """
    n = len(weight)
    blocks = -(-n // _BLOCK)
    shape = lambda x, fill: np.append(x, np.full(blocks * _BLOCK - n, fill, x.dtype)).reshape(blocks, _BLOCK).T.copy()
    weight, opens = shape(weight, 1), shape(opens, False)
    before, out, todo = np.full(blocks, start), np.empty((_BLOCK, blocks)), np.arange(blocks)
    while len(todo):
        odds, own, first = before[todo], weight[:, todo], opens[:, todo]
        for k in range(_BLOCK):
            odds = own[k] * np.where(first[k], start, (a[0, 1] + a[1, 1] * odds) / (a[0, 0] + a[1, 0] * odds))
            out[k, todo] = odds
        ahead = todo[todo < blocks - 1] + 1
        ended = out[-1, ahead - 1]
        todo = ahead[np.abs(ended - before[ahead]) > 1e-12 * ended]
        before[todo] = out[-1, todo - 1]
    return out.T.ravel()[:n]


@dataclass
class SpanModel:
    """Fitted weights, a few thousand numbers."""

    known: np.ndarray  # sorted feature hashes
    weights: np.ndarray  # one for each feature, and the constant at the end
    transition: np.ndarray  # 2 x 2, in logarithms
    start: float
    calibration: np.ndarray

    def _odds(self, u: np.ndarray, opens: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Forward odds, and backward odds without the word's own weight."""
        a, weight = np.exp(self.transition), np.exp(u)
        forward = _chain(weight, opens, np.exp(self.start), a)
        # Backwards it is the same chain with the transitions turned round.
        closes = np.append(opens[1:], True)
        back = _chain(weight[::-1], closes[::-1], 1.0, a.T)[::-1]
        return forward, back / weight

    def marginals(self, index: np.ndarray, texts: np.ndarray) -> np.ndarray:
        """Each word's probability of being toxic."""
        if not len(texts):
            return np.empty(0)
        u = np.append(self.weights[:-1], 0.0)[index].sum(1) + self.weights[-1]
        opens = np.append(True, texts[1:] != texts[:-1])
        forward, back = self._odds(u, opens)
        odds = forward * back
        return odds / (1 + odds)

    @staticmethod
    def evidence(p: np.ndarray, texts: np.ndarray, n: int) -> np.ndarray:
        """What the document score rests on: the probabilities' sum and maximum."""
        total = np.bincount(texts, p, n)
        most = np.zeros(n)
        np.maximum.at(most, texts, p)
        length = np.bincount(texts, minlength=n)
        return np.stack([np.ones(n), np.log1p(total), most, np.minimum(total, 3), np.log1p(length) / 8], 1)

    def scores(self, p: np.ndarray, texts: np.ndarray, n: int) -> np.ndarray:
        return 1 / (1 + np.exp(-self.evidence(p, texts, n) @ self.calibration))


def _telling(column: np.ndarray, texts: np.ndarray, toxic: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Values of one feature that toxic texts hold far more often, and the log ratio."""
    there = column > 0
    text, flat = texts[there], column[there]
    _, once = np.unique(mix(flat + text.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)), return_index=True)
    known, at = np.unique(flat[once], return_inverse=True)
    n_bad, n_all = np.bincount(at, toxic[text[once]]), np.bincount(at)
    rate = (n_bad + 0.1) / toxic.sum() / ((n_all - n_bad + 0.5) / (~toxic).sum())
    by_chance = n_all * toxic.mean()
    telling = (n_bad >= 3) & (rate > 3) & (n_bad - by_chance > 4 * np.sqrt(by_chance))
    return known[telling], np.log(rate[telling])


def one_label(toxic: bool) -> SpanModel:
    """The model for texts that all have one label."""
    return SpanModel(np.zeros(1, np.uint64), np.array([0.0, -30.0]), np.zeros((2, 2)), -30.0, np.array([30.0 if toxic else -30.0, 0, 0, 0, 0]))


def fit_spans(texts: pa.Array, toxic: np.ndarray, steps: int = 20) -> SpanModel:
    """Fit the field to texts with one label each."""
    toxic = np.asarray(toxic, bool)
    if toxic.all() or not toxic.any():
        return one_label(bool(len(toxic) and toxic[0]))
    parts = []
    for row, spans in chunks(texts, fold_case=True):
        features, _, _, at = _word_features(spans)
        parts.append((features, at + row))
    features, at = np.concatenate([p[0] for p in parts]), np.concatenate([p[1] for p in parts])

    # One column at a time: all at once would take six times the memory.
    told = [_telling(column, at, toxic) for column in features.T]
    known, ratio = (np.concatenate([t[k] for t in told]) for k in (0, 1))
    if not len(known):
        known, ratio = np.zeros(1, np.uint64), np.zeros(1)
    order = np.argsort(known)
    known, ratio = known[order], ratio[order]
    index = np.stack([_lookup(column, known).astype(np.int32) for column in features.T], 1)
    del features, parts
    strength = np.max([np.append(ratio, -np.inf)[column] for column in index.T], axis=0)
    tag = (strength > np.log(6)) & toxic[at]

    # Words without a known feature differ only by their tag's neighbours.
    opens = np.append(True, at[1:] != at[:-1])
    model = SpanModel(known, np.append(np.zeros(len(known)), -3.0), np.zeros((2, 2)), -3.0, np.zeros(5))
    squares = [np.full(len(known) + 1, 1e-8), np.full((2, 2), 1e-8)]
    follows = np.flatnonzero(~opens)
    seen = np.zeros((2, 2))
    np.add.at(seen, (tag[follows - 1].astype(int), tag[follows].astype(int)), 1)
    rows = np.flatnonzero((index < len(known)).any(1))
    marked = index[rows]
    counts = np.bincount(marked.ravel(), minlength=len(known) + 1)[:-1] + 1.0
    for _ in range(steps):
        u = np.full(len(at), model.weights[-1])
        u[rows] += np.append(model.weights[:-1], 0.0)[marked].sum(1)
        forward, back = model._odds(u, opens)
        p = forward * back / (1 + forward * back)
        miss = tag - p
        each = np.repeat(miss[rows], index.shape[1])
        slope = np.bincount(marked.ravel(), each, len(known) + 1)[:-1] / counts
        slope = np.append(slope - 0.002 * model.weights[:-1], miss.mean() * 10)
        a = np.exp(model.transition)
        f, w = forward[follows - 1], np.exp(u[follows]) * back[follows]
        cells = np.array([[np.ones(len(f)) * a[0, 0], a[0, 1] * w], [a[1, 0] * f, a[1, 1] * f * w]])
        turn = (seen - (cells / cells.sum((0, 1))).sum(2)) / max(seen[1].sum() + seen[0, 1], 1)
        for value, by, square in ((model.weights, slope, squares[0]), (model.transition, turn, squares[1])):
            square += by**2
            value += 0.5 * by / np.sqrt(square)
        np.clip(model.transition, -_MAX_TRANSITION, _MAX_TRANSITION, out=model.transition)

    p = model.marginals(index, at)
    x = model.evidence(p, at, len(toxic))
    for _ in range(25):  # Newton's method for a logistic regression
        q = 1 / (1 + np.exp(-x @ model.calibration))
        curve = (x * (q * (1 - q))[:, None]).T @ x + 0.01 * np.eye(5)
        model.calibration += np.linalg.solve(curve, x.T @ (toxic - q) - 0.01 * model.calibration)
    return model


def _tag_batches(batches: Iterator[pa.RecordBatch], model: SpanModel) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row, spans in chunks(batch.column(1), fold_case=True):
            features, starts, ends, texts = _word_features(spans)
            n = len(spans.offsets) - 1
            p = model.marginals(_lookup(features, model.known), texts)
            hit = np.flatnonzero(p >= SPAN_PROBABILITY)
            # Neighbouring toxic words of one text form one span.
            joins = (np.diff(hit) == 1) & (np.diff(texts[hit]) == 0)
            first, last = hit[np.append(True, ~joins)[: len(hit)]], hit[np.append(~joins, True)[: len(hit)]]
            pieces = pa.StructArray.from_arrays(
                [
                    pa.array(spans.characters(starts[first], texts[first]).astype(np.int32)),
                    pa.array(spans.characters(ends[last], texts[last]).astype(np.int32)),
                ],
                names=["start", "end"],
            )
            offsets = np.searchsorted(texts[first], np.arange(n + 1)).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).slice(row, n), pa.array(model.scores(p, texts, n)), pa.ListArray.from_arrays(offsets, pieces)],
                names=["doc_id", "score", "spans"],
            )


def _fit_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows = pa.Table.from_batches(batches)
    if len(rows):
        model = fit_spans(rows["text"].combine_chunks(), rows["toxic"].to_numpy() == 1)
        yield pa.RecordBatch.from_pydict({"model": pa.array([pickle.dumps(model)], pa.binary())})


def fit_toxicity(docs: DataFrame, labels: DataFrame, max_rows: int = MAX_TRAINING_ROWS) -> SpanModel:
    """Fit to the ``docs`` (``doc_id``, ``text``) of at most ``max_rows`` ``labels``.

    The labels (``doc_id``, ``toxic``) are chosen by a hash, and so few that their ids
    are broadcast.  One task fits the texts and the driver gets the weights alone.
    """
    chosen = labels.where("toxic IS NOT NULL").select("doc_id", "toxic")
    chosen = F.broadcast(chosen.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows))
    rows = docs.select("doc_id", "text").join(chosen, "doc_id").dropDuplicates(["doc_id"])
    rows = rows.repartition(1).sortWithinPartitions("doc_id").select("text", "toxic")
    fitted = rows.mapInArrow(_fit_batches, "model binary").first()
    return pickle.loads(fitted["model"]) if fitted else one_label(False)


def score_toxicity(docs: DataFrame, model: SpanModel) -> DataFrame:
    """``doc_id``, ``score`` and the toxic ``spans`` (start and end in code points)."""
    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        lambda batches: _tag_batches(batches, model),
        f"doc_id {kind}, score double, spans array<struct<start: int, end: int>>",
    )
