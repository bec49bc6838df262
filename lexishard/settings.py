"""Training settings and named configuration profiles."""

from __future__ import annotations

import math
from dataclasses import dataclass, replace

from lexishard.model.network import Architecture

# The shard count is a multiple of eight, to fill whole task waves, with up to 100,000 samples per
# shard. Only small corpora get fewer shards. Beyond MAX_SHARDS the shard size grows instead,
# because each shard adds a full model to an epoch's output. Tasks stream their shard's samples, so
# larger shards take more time but no extra memory.
SHARD_SAMPLES = 100_000
SHARDS_PER_WAVE = 8
MAX_SHARDS = 100_000


@dataclass(frozen=True)
class TrainingSettings:
    """The hyperparameters that, together with the corpus, determine a run's result.

    If ``shards`` is None, it is derived from the sample count, never from the cluster size, so a
    run produces the same model on any number of executors. The derived count is capped so that each
    shard has at least ``min_shard_samples``, but is never less than two. The batch size does not
    depend on the corpus size. ``keep_prob`` is the fraction of each ReLU layer's inputs that
    dropout keeps; 1 disables dropout.
    """

    vocab_size: int = 3000
    embedding_size: int = 32
    window_size: int = 1
    hidden_size: int = 128
    learned_attention: bool = False
    batch_size: int = 16
    shards: int | None = None
    min_shard_samples: int = 500
    epochs: int = 10
    learning_rate: float = 0.005
    decay_rate: float = 0.9
    keep_prob: float = 0.2
    validation_share: float = 0.2
    seed: int = 42

    def __post_init__(self) -> None:
        self.architecture()
        checks = {
            "batch_size must be positive": self.batch_size > 0,
            "min_shard_samples must be positive": self.min_shard_samples > 0,
            "shards is out of range": self.shards is None
            or 0 < self.shards <= MAX_SHARDS,
            "epochs must be positive": self.epochs > 0,
            "the rates must be positive": self.learning_rate > 0
            and self.decay_rate > 0,
            "keep_prob must be in (0, 1]": 0 < self.keep_prob <= 1,
            "validation_share must be in [0, 1)": 0 <= self.validation_share < 1,
            "seed must not be negative": self.seed >= 0,
        }
        errors = [message for message, is_valid in checks.items() if not is_valid]
        if errors:
            raise ValueError("; ".join(errors))

    def architecture(self) -> Architecture:
        """Return the architecture for a network trained from scratch."""
        return Architecture(
            self.vocab_size,
            self.embedding_size,
            self.window_size,
            self.hidden_size,
            self.learned_attention,
        )

    def rate_in(self, epoch: int) -> float:
        """Return the decayed learning rate for a 1-based epoch."""
        return self.learning_rate * self.decay_rate ** (epoch - 1)

    def sized_for(self, num_samples: int) -> TrainingSettings:
        """Return a copy with ``shards`` derived from the sample count, unless already set."""
        num_waves = math.ceil(num_samples / (SHARD_SAMPLES * SHARDS_PER_WAVE))
        shards = min(
            num_waves * SHARDS_PER_WAVE,
            num_samples // self.min_shard_samples,
            MAX_SHARDS,
        )
        return replace(self, shards=self.shards or max(shards, 2))


# Profiles for a single machine, a cluster, and quick test runs.
DEFAULT_PROFILE = "local"
PROFILES = {
    "local": TrainingSettings(),
    "emr": TrainingSettings(batch_size=32, epochs=20),
    "test": TrainingSettings(
        vocab_size=1000, embedding_size=16, batch_size=8, epochs=5
    ),
}
