"""Credentials in texts: fixed formats, and a small network for the rest.

Three formats are certain: assignments to a name like ``password``, cloud access
keys, and long hexadecimal strings. A convolutional network over characters,
in numpy, then looks at every other run of twelve or more characters that could
be a key, together with what stands around it. It learns to tell what the formats
settle from ordinary words and numbers; what looks like a key in no known format
may be one, so it is no example of either. It learns from
all of these findings but a third, in tasks side by side. On that third its outputs
are calibrated to probabilities, and its threshold is the highest that still recalls
the required share.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartcycle.llm.frames import slices, stored

KINDS = ("assign", "access", "hex")
MODEL = "model"
ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE)
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")
CANDIDATE = re.compile(r"[A-Za-z0-9+/_=-]{12,}")
ATOM = re.compile(r"[A-Z]?[a-z]+|[A-Z]+|[0-9]+")
SPANS = "array<struct<start: int, rank: int, end: int, kind: string>>"
_SPANS = pa.list_(pa.struct([("start", pa.int32()), ("rank", pa.int32()), ("end", pa.int32()), ("kind", pa.string())]))

#: Characters before, within and after a candidate that the network sees at once.
BEFORE, WITHIN, AFTER = 16, 24, 8
LENGTH = BEFORE + WITHIN + AFTER
FILTERS, REACH = 12, 5

#: Examples that one task learns from, the rounds after which tasks share what they learnt, and each one's least steps in all.
GROUP, ROUNDS, LEAST_STEPS = 50_000, 4, 600


def formats(text: str) -> list[tuple[int, int, int, str]]:
    """Spans in the certain formats: start, place of the kind, end, kind."""
    found = []
    if "=" in text or ":" in text:
        found += [(m.start(), 0, m.end(), "assign") for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    if "AKIA" in text:
        found += [(m.start(), 1, m.end(), "access") for m in ACCESS.finditer(text)]
    found += [(m.start(), 2, m.end(), "hex") for m in HEX.finditer(text)]
    return sorted(found)


def candidates(text: str, certain: list[tuple[int, int, int, str]]) -> Iterator[tuple[re.Match, bool]]:
    """Every run of characters that could be a key, and whether it overlaps one of the ``certain`` spans, sorted by start."""
    reach, k = 0, 0  # how far the spans go that start before the end of the run
    for m in CANDIDATE.finditer(text):
        while k < len(certain) and certain[k][0] < m.end():
            reach = max(reach, certain[k][2])
            k += 1
        yield m, reach > m.start()


def key_like(word: str) -> bool:
    """Whether small letters, capitals and digits take turns as in a random key, not as in words, names and dates."""
    atoms = ATOM.findall(word)
    return len(atoms) > 2 and sum(map(len, atoms)) < 3.5 * len(atoms)


def views(text: str, start: int, end: int) -> list[bytes]:
    """What the network sees of a candidate; long ones are seen part by part, to the end."""
    parts = []
    for first in range(start, end, WITHIN):
        before = text[max(0, first - BEFORE) : first].rjust(BEFORE)
        parts.append((before + text[first : min(first + WITHIN, end)].ljust(WITHIN) + text[end : end + AFTER].ljust(AFTER)).encode("latin-1", "replace"))
    return parts


def _kinds() -> np.ndarray:
    """Twelve properties of each character: its class, and five bits to tell characters of a class apart."""
    table = np.zeros((256, 12), dtype=np.float32)
    for c in range(256):
        ch = chr(c)
        table[c, :7] = [ch in "0123456789", "a" <= ch <= "f", "g" <= ch <= "z", "A" <= ch <= "Z", ch in "=:", ch in "\"'", ch.isspace()]
        table[c, 7:] = [c >> k & 1 for k in range(5)]
    return table


TABLE = _kinds()


@dataclass
class Network:
    """One convolution, the mean and the largest value of each filter, and a logistic layer."""

    filters: np.ndarray  # (REACH * properties, FILTERS)
    bias: np.ndarray
    out: np.ndarray  # (2 * FILTERS + 1)
    slope: float = 1.0
    shift: float = 0.0
    threshold: float = 1.0

    def hidden(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The unfolded characters, and each filter's value at each place."""
        chars = TABLE[x]
        unfolded = np.concatenate([chars[:, k : LENGTH - REACH + 1 + k] for k in range(REACH)], axis=2)
        return unfolded, np.maximum(unfolded @ self.filters + self.bias, 0)

    def logits(self, x: np.ndarray) -> np.ndarray:
        h = self.hidden(x)[1]
        return np.concatenate([h.mean(axis=1), h.max(axis=1)], axis=1) @ self.out[:-1] + self.out[-1]

    def probability(self, x: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.slope * self.logits(x) + self.shift, -30, 30)))


def among_words(x: np.ndarray, seen: np.ndarray, ordinary: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    """The views with surroundings of ordinary ones: a key is a key without its name and quotes, too."""
    around = x[rng.choice(ordinary, len(seen))]
    around[:, BEFORE:-AFTER] = seen[:, BEFORE:-AFTER]
    return around


@dataclass
class Training:
    """A network's weights with the two moments of their slopes, as one row of numbers each."""

    rows: np.ndarray  # (3, all weights)

    @classmethod
    def begin(cls, seed: int) -> Training:
        rng = np.random.default_rng(seed)
        drawn = rng.normal(0, 0.2, REACH * TABLE.shape[1] * FILTERS), np.zeros(FILTERS), rng.normal(0, 0.2, 2 * FILTERS), np.zeros(1)
        rows = np.zeros((3, sum(map(len, drawn))), np.float32)
        rows[0] = np.concatenate(drawn)
        return cls(rows)

    def network(self) -> Network:
        filters, bias, out = np.split(self.rows[0], [REACH * TABLE.shape[1] * FILTERS, REACH * TABLE.shape[1] * FILTERS + FILTERS])
        return Network(filters.reshape(-1, FILTERS), bias, out)

    def learn(self, x: np.ndarray, y: np.ndarray, part: int, seed: int) -> None:
        """Take one of ``ROUNDS`` parts of the steps over the examples; all parts together go over each of them."""
        rng = np.random.default_rng([seed, part])
        by_label = [np.random.default_rng(seed).permutation(np.flatnonzero(y == label)) for label in (0, 1)]
        steps = -(-max(LEAST_STEPS, *(-(-len(own) // 32) for own in by_label)) // ROUNDS)
        for step in range(part * steps, (part + 1) * steps):
            rows = np.concatenate([own.take(range(32 * step, 32 * step + 32), mode="wrap") for own in by_label])
            seen, label = x[rows], y[rows]
            bare = rng.random(len(rows)) < 0.6
            seen[bare] = among_words(x, seen[bare], by_label[0], rng)
            net = self.network()
            unfolded, h = net.hidden(seen)
            pooled = np.concatenate([h.mean(axis=1), h.max(axis=1), np.ones((len(h), 1), np.float32)], axis=1)
            off = ((1 / (1 + np.exp(-np.clip(pooled @ net.out, -30, 30))) - label) / len(rows)).astype(np.float32)
            back = off[:, None] * net.out[:-1]
            to_h = np.repeat(back[:, None, :FILTERS] / h.shape[1], h.shape[1], axis=1)
            np.put_along_axis(to_h, h.argmax(axis=1)[:, None], np.take_along_axis(to_h, h.argmax(axis=1)[:, None], 1) + back[:, None, FILTERS:], 1)
            to_h *= h > 0
            to_filters = unfolded.reshape(-1, unfolded.shape[2]).T @ to_h.reshape(-1, FILTERS)
            slope = np.concatenate([to_filters.ravel(), to_h.sum(axis=(0, 1)), off @ pooled])
            weights, m, v = self.rows
            m += 0.1 * (slope - m)
            v += 0.001 * (slope * slope - v)
            weights -= 0.01 * (m / (1 - 0.9 ** (step + 1))) / (np.sqrt(v / (1 - 0.999 ** (step + 1))) + 1e-8)


def _arrays(examples: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Views and labels of a group of examples, in an order that does not depend on how they came."""
    examples = examples.sort_by([("view", "ascending"), ("secret", "ascending")])
    x = np.frombuffer(b"".join(examples["view"].to_pylist()), dtype=np.uint8).reshape(-1, LENGTH)
    return x, examples["secret"].to_numpy().astype(np.float32)


def dealt(examples: DataFrame, sizes: dict[bool, int], least: int = 0) -> DataFrame:
    """Deal examples into groups of about ``GROUP``; a rare label's are repeated, so that each group has about ``least``."""
    groups = -(-sum(sizes.values()) // GROUP)
    repeats = {label: max(1, min(groups, -(-groups * least // n))) for label, n in sizes.items()}
    last = F.when(F.col("secret"), repeats[True] - 1).otherwise(repeats[False] - 1)
    first = F.xxhash64("view", F.lit("group"))
    return examples.select("view", "secret", F.explode(F.sequence(F.lit(0), last)).alias("k")).select("view", "secret", F.pmod(F.pmod(first, F.lit(groups)) + F.col("k"), F.lit(groups)).alias("group"))


def _lesson(begun: Training, part: int, seed: int):
    """What a task does in one round: learn from its group, starting from the shared weights."""

    def learn(group: tuple[pa.Scalar, ...], rows: pa.Table) -> pa.Table:
        x, y = _arrays(rows)
        own = Training(begun.rows.copy())
        if 0 < y.sum() < len(y):
            own.learn(x, y, part, seed)
        return pa.table({"group": [group[0].as_py()], "state": [own.rows.tobytes()]})

    return learn


def train(examples: DataFrame, apart: DataFrame, least_recall: float = 0.98, seed: int = 3) -> Network | None:
    """Fit on all ``examples`` and calibrate on all findings kept ``apart`` (view, secret). None if either label is rare.

    Groups of examples are learnt from side by side, each from the same weights,
    and their mean begins the next round.
    """
    sizes, sizes_apart = (dict(df.groupBy("secret").count().collect()) for df in (examples, apart))
    if len(sizes) < 2 or len(sizes_apart) < 2 or min(sizes_apart.values()) < 3:
        return None
    state, groups = Training.begin(seed), dealt(examples, sizes, least=100).groupBy("group")
    for part in range(ROUNDS):
        learnt = sorted(groups.applyInArrow(_lesson(state, part, seed), "group long, state binary").collect())
        state = Training(np.mean([np.frombuffer(r.state, np.float32).reshape(3, -1) for r in learnt], axis=0, dtype=np.float64).astype(np.float32))
    return calibrated(state.network(), apart, sizes_apart, least_recall, seed)


def calibrated(net: Network, apart: DataFrame, sizes: dict[bool, int], least_recall: float, seed: int) -> Network:
    """Turn the outputs into probabilities, and set the highest threshold that recalls the share of all findings ``apart``.

    What is left to the network has no telling name, so it is calibrated without.
    Findings are counted by their output, rounded down to hundredths.
    """

    def count(rows: pa.Table) -> pa.Table:
        x, y = _arrays(rows)
        ordinary = np.flatnonzero(y == 0)
        bare = among_words(x, x, ordinary, np.random.default_rng(seed)) if len(ordinary) else x
        logits = np.concatenate([net.logits(bare[k : k + 2048]) for k in range(0, len(bare), 2048)])
        found, n = np.unique(np.stack([np.floor(100 * np.clip(logits, -100, 100)), y]), axis=1, return_counts=True)
        return pa.table({"output": found[0].astype(np.int64), "secret": found[1] > 0, "n": n})

    counted = dealt(apart, sizes).groupBy("group").applyInArrow(count, "output long, secret boolean, n long")
    rows = counted.groupBy("output", "secret").agg(F.sum("n").alias("n")).orderBy("output", "secret").collect()
    logits, label, n = np.array([(r.output / 100, r.secret, r.n) for r in rows], dtype=np.float64).T
    a = np.stack([logits, np.ones_like(logits)], axis=1)
    n_even = n / np.where(label == 1, sizes[True], sizes[False]) * min(sizes.values())  # both labels weigh the same
    w = np.array([1.0, 0.0])
    for _ in range(25):  # logistic regression of the labels on the outputs, slightly damped
        p = 1 / (1 + np.exp(-np.clip(a @ w, -30, 30)))
        w -= np.linalg.solve((a * (n_even * p * (1 - p))[:, None]).T @ a + 0.1 * np.eye(2), a.T @ (n_even * (p - label)) + 0.1 * (w - [1.0, 0.0]))
    net.slope, net.shift = map(float, w)
    chance = 1 / (1 + np.exp(-np.clip(a[label == 1] @ w, -30, 30)))
    order = np.argsort(chance)
    missed = np.cumsum(n[label == 1][order])
    net.threshold = float(chance[order][np.searchsorted(missed, int((1 - least_recall) * missed[-1]), side="right")])
    return net


def labelled_findings(docs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Views of all labelled candidates of all texts (view, secret): two thirds to learn from, and a third kept apart.

    A candidate that overlaps a certain format is a secret. The others are not,
    save those that look like a key: their label is unknown, so they are left
    out. Equal ones count once.
    """

    def label(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            met = set()
            for text in batch.column(0).to_pylist():
                for m, secret in candidates(text or "", formats(text or "")):
                    if secret or not key_like(m[0]):
                        met.add((views(text, m.start(), m.end())[0], secret))
            if met:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*met)], names=["view", "secret"])

    found = stored(docs.select("text").mapInArrow(label, "view binary, secret boolean").distinct(), "secret_examples")
    kept = F.pmod(F.xxhash64("view"), F.lit(3)) == 0
    return found.where(~kept), found.where(kept)


def scan(texts: list[str | None], net: Network | None) -> list[list[tuple[int, int, int, str]]]:
    """The spans of each text, by start and then kind."""
    found = [formats(t or "") for t in texts]
    if net is None:
        return found
    seen, places = [], []
    for k, text in enumerate(texts):
        for m, certain in candidates(text or "", found[k]):
            if not certain:
                own = views(text, m.start(), m.end())
                seen += own
                places += [(k, m.start(), m.end())] * len(own)
    x = np.frombuffer(b"".join(seen), dtype=np.uint8).reshape(-1, LENGTH)
    for first in range(0, len(x), 2048):
        for at in np.flatnonzero(net.probability(x[first : first + 2048]) >= net.threshold):
            k, start, end = places[first + at]
            span = (start, len(KINDS), end, MODEL)
            if span not in found[k][-1:]:
                found[k].append(span)
    return [sorted(set(spans)) for spans in found]


def _network(docs: DataFrame):
    return docs.sparkSession.sparkContext.broadcast(train(*labelled_findings(docs)))


def scan_secrets(docs: DataFrame) -> DataFrame:
    """Find the credentials in ``docs`` (doc_id, text).

    Returns doc_id and spans: start and end in code points, and kind, ``model``
    for what the network adds. A null text has none. Rows are answered one by
    one, whatever their doc_id. Without enough findings to learn from, only the
    certain formats are reported.
    """
    net = _network(docs)

    def find(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            spans = [[dict(zip(("start", "rank", "end", "kind"), s)) for s in own] for own in scan(batch.column(1).to_pylist(), net.value)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(spans, _SPANS)], names=["doc_id", "spans"])

    return docs.select("doc_id", "text").mapInArrow(find, f"doc_id long, spans {SPANS}")


def redact_secrets(docs: DataFrame, mark: str = "[SECRET]") -> DataFrame:
    """``docs`` (text and any more) with ``mark`` in place of every credential.

    No row goes or comes; null and empty texts stay as they are, and so do all other columns.
    """
    net, at = _network(docs), docs.columns.index("text")

    def redacted(text: str | None, spans: list[tuple[int, int, int, str]]) -> str | None:
        done, after = [], 0
        for start, _, end, _ in spans:
            if start >= after:
                done += [text[after:start], mark]
            after = max(after, end)
        return "".join([*done, text[after:]]) if spans else text

    def redact(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            texts = batch.column(at).to_pylist()
            columns = list(batch.columns)
            columns[at] = pa.array(map(redacted, texts, scan(texts, net.value)), columns[at].type)
            yield pa.RecordBatch.from_arrays(columns, names=batch.schema.names)

    return docs.mapInArrow(redact, docs.schema)
