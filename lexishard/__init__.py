"""Next-word models on Spark: corpus preparation, sharded training, evaluation and generation."""

import sys

from pyspark import cloudpickle

from lexishard.operators.encoding import Vocabulary
from lexishard.operators.language_model import LanguageModel
from lexishard.settings import PROFILES, TrainingSettings
from lexishard.sources.models import load_model, save_model

__all__ = [
    "PROFILES",
    "LanguageModel",
    "TrainingSettings",
    "Vocabulary",
    "load_model",
    "save_model",
]

# Pickle task functions by value, so executors need NumPy and PyArrow but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
