"""Naive reference implementations that share no code with the library."""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict
from functools import cached_property, lru_cache
from types import SimpleNamespace as Record

import numpy as np
import pyarrow.parquet as pq


def words(text):
    trimmed = re.sub(r"\A[\x00-\x20]+|[\x00-\x20]+\Z", "", text or "")
    return re.findall(r"[^ \t\n\x0b\f\r]+", trimmed)


def split_lines(content):
    text = (
        (content or b"")
        .decode("utf-8", "replace")
        .removeprefix("\N{ZERO WIDTH NO-BREAK SPACE}")
    )
    lines = re.split(r"\r\n|\r|\n", text)
    return lines if lines[-1] else lines[:-1]


def softmax(logits):
    weights = np.exp(logits - logits.max())
    return weights / weights.sum()


def mean(values):
    values = list(values)
    return math.fsum(values) / len(values) if values else None


def entropy(values):
    counts = Counter(values)
    return -sum(
        n / counts.total() * math.log(n / counts.total()) for n in counts.values()
    )


def group_by_key(items, key):
    groups = defaultdict(list)
    for item in items:
        groups[key(item)].append(item)
    return groups


class ReferenceModel:
    """Unbatched NumPy implementation of the forward pass."""

    def __init__(self, tensors):
        self.tensors = {
            name: np.asarray(tensor, float) for name, tensor in tensors.items()
        }
        self.vocab_size, self.size = self.tensors["embedding"].shape
        self.window = len(self.tensors["dense1"]) // self.size
        self.scores = lru_cache(4096)(self._scores)

    def attend(self, ids):
        x = np.array(
            [
                self.tensors["embedding"][i if 0 <= i < self.vocab_size else 0]
                for i in ids
            ]
        )
        for pos, dim in np.ndindex(x.shape):
            angle = pos / 10000 ** (2 * dim / self.size)
            x[pos, dim] += math.cos(angle) if dim % 2 else math.sin(angle)
        query, key, value = (
            x @ self.tensors.get(name, np.eye(self.size))
            for name in ("query", "key", "value")
        )
        attention = np.array(
            [softmax(key @ row / math.sqrt(self.size)) for row in query]
        )
        return attention, attention @ value

    def features(self, ids):
        padding = np.zeros((self.window - len(ids)) * self.size)
        return np.concatenate([padding, self.attend(ids)[1].ravel()])

    def _scores(self, ids):
        x = self.features(ids)
        for layer in "123":
            x = x @ self.tensors["dense" + layer] + self.tensors["bias" + layer][0]
            x = x if layer == "3" else np.maximum(x, 0)
        return x

    def probabilities(self, ids, temperature=1.0):
        logits = self.scores(tuple(ids[-self.window :]))
        with np.errstate(over="ignore"):
            return softmax((logits - logits.max()) / temperature)

    def score(self, samples):
        scored = []
        for sample in samples:
            probs = self.probabilities(sample.context)
            metrics = {
                "prediction": int(probs.argmax()),
                "right": int(probs.argmax()) == sample.target,
                "probability": probs.max(),
                "target_probability": probs[sample.target],
                "loss": -math.log(probs[sample.target]),
            }
            scored.append(Record(**vars(sample), **metrics))
        return scored


class InMemoryTables:
    """In-memory view of a folder of Parquet tables."""

    def __init__(self, folder):
        self.folder = folder
        self.model = lru_cache(self._model)
        self.scored_corpus = lru_cache(self._scored_corpus)

    def rows(self, name):
        return [
            Record(**row)
            for row in pq.read_table(f"{self.folder}/{name}.parquet").to_pylist()
        ]

    @cached_property
    def corpus(self):
        lines = {(row.file_id, row.line_no): row for row in self.rows("corpus_lines")}
        return [lines[key] for key in sorted(lines)]

    @cached_property
    def file_lines(self):
        return [
            Record(file_id=file.file_id, line_no=line_no, text=text)
            for file in sorted(self.rows("text_files"), key=lambda file: file.file_id)
            for line_no, text in enumerate(split_lines(file.content))
        ]

    @cached_property
    def prompts(self):
        return {row.prompt_id: row for row in self.rows("prompts")}

    @cached_property
    def id_of(self):
        return {row.word: row.token_id for row in self.rows("saved_vocab")}

    @cached_property
    def word_of(self):
        return defaultdict(
            str, {token_id: word for word, token_id in self.id_of.items()}
        )

    def text_of(self, ids):
        return re.sub(" +", " ", " ".join(self.word_of[token_id] for token_id in ids))

    def context_of(self, prompt, window):
        text = "Hello" if prompt.prompt is None else prompt.prompt
        return [self.id_of.get(word, 0) for word in words(text)][-window:] or [0]

    def samples(self, lines, window, word_to_id=None):
        word_to_id, samples = word_to_id or self.id_of, []
        for line in lines:
            tokens = words(line.text)
            ids = [word_to_id.get(word, 0) for word in tokens]
            for start in range(len(ids) - window):
                sample = {
                    "key": (line.file_id, line.line_no, start),
                    "context": ids[start : start + window],
                    "target": ids[start + window],
                    "unknown": tokens[start + window] not in word_to_id,
                }
                samples.append(Record(**vars(line), **sample))
        return samples

    def _model(self, name):
        rows = [row for row in self.rows("saved_weights") if row.model_name == name]
        by_tensor = group_by_key(
            sorted(rows, key=lambda row: row.row_no), lambda row: row.tensor
        )
        return ReferenceModel(
            {
                tensor: [row.weights for row in group]
                for tensor, group in by_tensor.items()
            }
        )

    def _scored_corpus(self, name):
        model = self.model(name)
        return model.score(self.samples(self.corpus, model.window))


def replay_sampling(tables, model_name, draws, temper_probabilities=False):
    """Return the expected generation output, given each prompt's random draws."""
    model, results = tables.model(model_name), []
    for prompt_id, prompt in tables.prompts.items():
        temperature = 0.7 if prompt.temperature is None else prompt.temperature
        if not 0 < temperature < math.inf:
            results.append((prompt_id, "rejected", *[None] * 5))
            continue
        context = tables.context_of(prompt, model.window)
        generated = []
        for step in range(50 if prompt.n_tokens is None else prompt.n_tokens):
            if temper_probabilities:
                probs = model.probabilities(context + generated)
                with np.errstate(over="ignore"):
                    probs = softmax((probs - probs.max()) / temperature)
            else:
                probs = model.probabilities(context + generated, temperature)
            generated.append(int(np.argmax(probs.cumsum() >= draws[prompt_id][step])))
        used_draws = draws[prompt_id][: len(generated)]
        text = tables.text_of(generated)
        results.append(
            (prompt_id, "ok", context, len(generated), used_draws, generated, text)
        )
    return results
