"""A language model that pairs a network with its vocabulary."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame

from lexishard.cluster import checkpoint
from lexishard.model.network import Network
from lexishard.operators.encoding import Vocabulary
from lexishard.operators.scoring import colocate_contexts
from lexishard.operators.windows import sliding_windows


@dataclass(frozen=True)
class LanguageModel:
    """A network and the vocabulary that maps between its token ids and words."""

    network: Network
    vocabulary: Vocabulary

    @property
    def window_size(self) -> int:
        """The context window size, in words."""
        return self.network.architecture.window_size

    def samples(self, lines: DataFrame) -> DataFrame:
        """Encode the lines and build sliding-window samples for this model."""
        return sliding_windows(self.vocabulary.encode(lines), self.window_size)

    def gathered_samples(self, lines: DataFrame) -> DataFrame:
        """Return :meth:`samples` with identical contexts colocated, encoding the lines once."""
        encoded = checkpoint(self.vocabulary.encode(lines))
        return colocate_contexts(sliding_windows(encoded, self.window_size))
