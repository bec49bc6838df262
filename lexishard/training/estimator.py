"""Training and scoring as stages of a ``pyspark.ml`` pipeline."""

from __future__ import annotations

from pyspark.ml import Estimator, Model
from pyspark.ml.param import Param, Params
from pyspark.sql import DataFrame

from lexishard.cluster import new_temp_path
from lexishard.operators.language_model import LanguageModel
from lexishard.operators.scoring import score_samples
from lexishard.settings import TrainingSettings
from lexishard.training.run import TrainingRun


class NextWordModel(Model):
    """Transforms lines into scored samples. ``language_model`` can be saved or generate text."""

    def __init__(self, language_model: LanguageModel):
        super().__init__()
        self.language_model = language_model

    def _transform(self, lines: DataFrame) -> DataFrame:
        return score_samples(
            self.language_model.samples(lines), self.language_model.network
        )


class NextWordEstimator(Estimator):
    """Fits a model to lines (``file_id``, ``line_no``, ``text``) in a temporary run directory."""

    settings = Param(Params._dummy(), "settings", "the TrainingSettings of the run")

    def __init__(self, settings: TrainingSettings | None = None):
        super().__init__()
        self._set(settings=settings or TrainingSettings())

    def _fit(self, lines: DataFrame) -> NextWordModel:
        spark = lines.sparkSession
        run = TrainingRun(
            spark, new_temp_path(spark, "run"), self.getOrDefault(self.settings)
        )
        run.train(lines)
        return NextWordModel(run.model())
