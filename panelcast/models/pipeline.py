"""The modelling run: build once, keep the model frame, split, standardise, fit, score."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcast.functions import naming
from panelcast.models import frame, mlp, ridge
from panelcast.session import network_shards

KEY_COLUMNS = ("stat_id", "player_id", "season", "week")


@dataclass
class ModellingRun:
    """Model frame and fitted models of one dataset.

    The dataset is checkpointed once (to the session's checkpoint folder), so every fit,
    score and projection reads it without recomputing the build, and lost executors
    recompute from durable data. The model frame is a filter and projection of it, cheap
    to re-derive in each job.
    """

    dataset: DataFrame
    label: str = naming.LABEL

    @cached_property
    def data(self) -> DataFrame:
        return self.dataset.checkpoint(eager=True)

    @cached_property
    def roles(self) -> frame.Roles:
        return frame.model_roles(self.dataset, self.label)

    @cached_property
    def frame(self) -> DataFrame:
        return frame.time_split(frame.model_frame(self.data, self.label))

    def split(self, name: str) -> DataFrame:
        return self.frame.filter(F.col("split") == name)

    @cached_property
    def scaler(self) -> frame.Standardizer:
        return frame.fit_standardizer(self.split("train"), self.roles.features)

    @cached_property
    def grid(self) -> ridge.GridResult:
        return ridge.alpha_grid(self.split("train"), self.split("validation"), self.scaler, self.label)

    @property
    def ridge(self) -> ridge.RidgeModel:
        return self.grid.best_model

    def ridge_predictions(self) -> DataFrame:
        return self.frame.select(*KEY_COLUMNS, "split", self.label,
                                 self.ridge.prediction().alias("prediction"))

    @cached_property
    def network(self) -> mlp.MLPModel:
        config = mlp.MLPConfig(shards=network_shards(self.dataset.sparkSession, mlp.MLPConfig.shards))
        return mlp.fit_mlp(self.split("train"), self.scaler, self.label, KEY_COLUMNS, config)
