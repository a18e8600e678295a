"""Language of whole texts by a bidirectional gated recurrent network over bytes.

Two recurrent layers read windows of a text's UTF-8 bytes, one forwards and one
backwards.  Their joined states give language probabilities for every byte, and the
mean over all bytes of a text is its prediction.  The network is trained in
numpy by backpropagation through time, on windows from a bounded sample of labelled
texts (``SAMPLE_ROWS``), with equally many of each language in a batch.

Windows start at fixed places of a text, so a text's score doesn't depend on the
rows around it.  Many windows advance together, one byte at a time.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbside.llm.quality_model import held_out
from kerbside.llm.textwords import slices

WINDOW = 128
TRAIN_WINDOW = 48
UNITS = 8
SAMPLE_ROWS = 8_000
# Stands for the bytes after the end of a window's text.
PAD = 256
UNDETERMINED = "und"


def _sigmoid(x: np.ndarray) -> np.ndarray:
    np.negative(x, out=x)
    np.exp(x, out=x)
    x += 1
    return np.reciprocal(x, out=x)


@dataclass
class GatedLayer:
    """Input weights for each byte (gates, bytes), recurrent weights (gates, units).

    The gates are update, reset and candidate, each of as many rows as there are units.
    """

    of_byte: np.ndarray
    recurrent: np.ndarray

    def run(self, bytes_in_order: np.ndarray, keep: bool = False):
        """States after each step, (steps, units, lanes); ``keep`` adds what training needs."""
        units, lanes = self.recurrent.shape[1], bytes_in_order.shape[1]
        states = np.zeros((len(bytes_in_order) + 1, units, lanes), np.float32)
        trace = []
        padded = bytes_in_order.max(initial=0) == PAD
        for t, now in enumerate(bytes_in_order):
            given = np.take(self.of_byte, now, axis=1)
            fed = self.recurrent @ states[t]
            gates = given[:2 * units]
            gates += fed[:2 * units]
            _sigmoid(gates)
            update, reset = gates[:units], gates[units:]
            inner = fed[2 * units:]
            candidate = reset * inner
            candidate += given[2 * units:]
            candidate *= 2
            _sigmoid(candidate)
            candidate *= 2
            candidate -= 1
            if keep:
                trace.append((update, reset, inner, candidate))
            new = states[t + 1]
            np.subtract(states[t], candidate, out=new)
            new *= update
            new += candidate
            if padded:
                new *= now != PAD
        return (states, trace) if keep else states

    def slopes(self, bytes_in_order, states, trace, outer):
        """Gradients of both weight arrays, given those of the states."""
        units = self.recurrent.shape[1]
        by_byte, by_state = np.zeros_like(self.of_byte), np.zeros_like(self.recurrent)
        back = np.zeros_like(states[0])
        for t in range(len(bytes_in_order) - 1, -1, -1):
            update, reset, inner, candidate = trace[t]
            back = (back + outer[t]) * (bytes_in_order[t] != PAD)
            to_candidate = back * (1 - update) * (1 - candidate ** 2)
            raw = np.concatenate([back * (states[t] - candidate) * update * (1 - update),
                                  to_candidate * inner * reset * (1 - reset), to_candidate])
            np.add.at(by_byte.T, bytes_in_order[t], raw.T)
            raw[2 * units:] *= reset
            by_state += raw @ states[t].T
            back = back * update + self.recurrent.T @ raw
        return by_byte, by_state


@dataclass
class LanguageModel:
    """Two layers and the output weights (languages, 2 * units + 1)."""

    languages: list[str]
    forwards: GatedLayer
    backwards: GatedLayer
    output: np.ndarray

    def probabilities(self, windows: np.ndarray) -> np.ndarray:
        """Language probabilities of every byte, (steps, languages, lanes)."""
        ahead = self.forwards.run(windows)[1:]
        behind = self.backwards.run(windows[::-1])[:0:-1]
        units = ahead.shape[1]
        raw = self.output[:, :units] @ ahead
        raw += self.output[:, units:2 * units] @ behind
        raw += self.output[:, 2 * units:]
        np.exp(raw, out=raw)
        raw /= raw.sum(1, keepdims=True)
        return raw


def fit(windows: np.ndarray, languages: np.ndarray, names: list[str], steps: int = 500,
        batch: int = 256, rate: float = 0.02, seed: int = 5) -> LanguageModel:
    """Cross-entropy over all bytes by Adam; ``windows`` are (rows, bytes), ``languages`` row labels."""
    rng = np.random.default_rng(seed)
    layers = [GatedLayer(rng.normal(0, 0.3, (3 * UNITS, PAD + 1)).astype(np.float32),
                         rng.normal(0, 0.3, (3 * UNITS, UNITS)).astype(np.float32)) for _ in range(2)]
    model = LanguageModel(names, *layers, np.zeros((max(1, len(names)), 2 * UNITS + 1), np.float32))
    parts = [layers[0].of_byte, layers[0].recurrent, layers[1].of_byte, layers[1].recurrent, model.output]
    moments = [(np.zeros_like(p), np.zeros_like(p)) for p in parts]
    groups = [np.flatnonzero(languages == k) for k in range(len(names))]
    for step in range(1, steps + 1 if len(names) > 1 else 0):
        chosen = np.concatenate([rng.choice(g, batch // len(names) + 1) for g in groups])
        now, truth = windows[chosen].T, languages[chosen]
        ahead, trace = layers[0].run(now, keep=True)
        behind, trace_back = layers[1].run(now[::-1], keep=True)
        joined = np.concatenate([ahead[1:], behind[:0:-1], np.ones((len(now), 1, len(chosen)), np.float32)], 1)
        raw = model.output @ joined
        raw = np.exp(raw - raw.max(1, keepdims=True))
        raw /= raw.sum(1, keepdims=True)
        raw[:, truth, np.arange(len(chosen))] -= 1
        raw *= (now != PAD)[:, None, :] / max(1, int((now != PAD).sum()))
        to_states = model.output[:, :2 * UNITS].T @ raw
        slopes = [*layers[0].slopes(now, ahead, trace, to_states[:, :UNITS]),
                  *layers[1].slopes(now[::-1], behind, trace_back, to_states[::-1, UNITS:]),
                  np.einsum("tlb,tub->lu", raw, joined)]
        speed = rate * (1 - step / (steps + 1)) * np.sqrt(1 - 0.999 ** step) / (1 - 0.9 ** step)
        for part, (m, v), g in zip(parts, moments, slopes, strict=True):
            m += 0.1 * (g - m)
            v += 0.001 * (g * g - v)
            part -= speed * m / (np.sqrt(v) + 1e-8)
    return model


def windows_of(data: np.ndarray, offsets: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """The texts cut into windows, (rows, width) padded at the end, and each window's text."""
    sizes = np.diff(offsets)
    counts = -(-sizes // width)
    row = np.repeat(np.arange(len(sizes)), counts)
    number = np.arange(len(row)) - np.repeat(np.cumsum(counts) - counts, counts)
    at = (offsets[:-1][row] + number * width)[:, None] + np.arange(width)
    inside = at < offsets[1:][row][:, None]
    return np.where(inside, data[np.minimum(at, max(len(data) - 1, 0))] if len(data) else PAD, PAD).astype(np.int16), row


def learn_languages(docs: DataFrame, sample_rows: int = SAMPLE_ROWS) -> LanguageModel:
    """A model of ``lang`` from the texts of ``docs``; rows without either teach nothing."""
    ids = (docs.where("lang is not null and text is not null").select("doc_id", "lang")
           .orderBy(F.xxhash64("doc_id"), "doc_id", "lang").limit(sample_rows))
    sample = docs.select("doc_id", "text").join(F.broadcast(ids), "doc_id").select("doc_id", "text", "lang")

    def cut(batches):
        for batch in batches:
            languages = batch.column(2).to_pylist()
            for row, data, offsets in slices(batch.column(1)):
                found, text = windows_of(data, offsets, TRAIN_WINDOW)
                if len(text) == 0:
                    continue
                # Three windows of each text, spread over its length.
                first, last = np.searchsorted(text, np.arange(len(offsets))), len(text)
                sizes = np.diff(np.append(first[:-1], last))
                full = np.flatnonzero(sizes)
                for part in range(3):
                    at = first[:-1][full] + (sizes[full] - 1) * part // 2
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([languages[row + k] for k in full], pa.string()),
                         pa.array([w.tobytes() for w in found[at]], pa.binary())], ["lang", "window"])

    table = sample.mapInArrow(cut, "lang string, window binary").distinct().toArrow()
    rows = sorted(zip(table.column(0).to_pylist(), table.column(1).to_pylist(), strict=True))
    names = sorted({r[0] for r in rows})
    windows = np.frombuffer(b"".join(r[1] for r in rows), np.int16).reshape(len(rows), TRAIN_WINDOW)
    return fit(windows, np.array([names.index(r[0]) for r in rows], int), names)


def predict_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """(doc_id, lang_pred, score) of every row.

    Texts that are null or hold no letter are ``und`` with score 0, as is
    everything if no language was learnt.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches):
        network = shared.value
        names = np.array([*network.languages, UNDETERMINED], dtype=object)
        for batch in batches:
            best, score = [np.empty(0, int)], [np.empty(0)]
            for _, data, offsets in slices(batch.column(1)):
                windows, text = windows_of(data, offsets, WINDOW)
                summed = np.zeros((len(offsets) - 1, len(network.output)))
                for at in range(0, len(windows) if network.languages else 0, 2048):
                    steps = np.ascontiguousarray(windows[at:at + 2048].T)
                    found = network.probabilities(steps)
                    if steps.max() == PAD:
                        found *= (steps != PAD)[:, None, :]
                    np.add.at(summed, text[at:at + 2048], found.sum(0).T)
                summed /= np.maximum(np.diff(offsets), 1)[:, None]
                empty = summed.sum(1) == 0
                best.append(np.where(empty, len(names) - 1, summed.argmax(1)))
                score.append(np.where(empty, 0, np.minimum(summed.max(1), 1)))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(names[np.concatenate(best)], pa.string()),
                 pa.array(np.concatenate(score), pa.float64())], ["doc_id", "lang_pred", "score"])

    lettered = F.when(F.col("text").rlike(r"\p{L}"), F.col("text"))
    return docs.select("doc_id", lettered.alias("text")).mapInArrow(run, "doc_id long, lang_pred string, score double")


def document_language_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Language of every document, learnt from three quarters of them."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    model = learn_languages(docs.where(~held_out("doc_id", 4, 2)))
    return predict_languages(docs, model).select(
        "doc_id", held_out("doc_id", 4, 2).alias("held_out"), "lang_pred", "score")
