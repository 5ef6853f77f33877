"""Model registry: save candidate models and explicitly promote one to serve forecasts."""

from __future__ import annotations

import json
import re
from dataclasses import asdict, dataclass, fields

from pyspark.ml import PipelineModel
from pyspark.sql import SparkSession

from stationcast.config import EXPERIMENT_NAME, SERVED_FEATURE_SET
from stationcast.errors import ConfigurationError, ModelNotFoundError
from stationcast.sources import files
from stationcast.sources.versions import VersionStore

_RUN_ID_PATTERN = re.compile(r"[A-Za-z0-9][A-Za-z0-9._-]*")


@dataclass(frozen=True)
class ModelCard:
    """Lineage metadata for a model. The defaults apply to models saved without a card."""

    run_id: str = ""
    run_name: str = ""
    experiment_name: str = EXPERIMENT_NAME
    feature_set_name: str = SERVED_FEATURE_SET
    model_name: str = ""


@dataclass(frozen=True)
class SavedModel:
    model: PipelineModel
    card: ModelCard


def validate_run_id(run_id: str) -> str:
    """Return `run_id` if it is safe to use as a directory name, or raise `ConfigurationError`."""
    if not _RUN_ID_PATTERN.fullmatch(run_id):
        raise ConfigurationError(
            f"A run id consists of letters, digits, '.', '_' and '-', unlike {run_id!r}."
        )
    return run_id


@dataclass(frozen=True)
class Registry:
    """A registry of the models stored under one root directory.

    A saved model and its card are immutable, and a promotion is a pointer to both. They therefore switch
    atomically, and saving a candidate, even under the promoted run id, does not affect the served model.
    """

    spark: SparkSession
    root: str

    def save_candidate(self, model: PipelineModel, card: ModelCard) -> None:
        """Save a model under its card's run id, superseding any candidate with that id."""
        with self._candidate(validate_run_id(card.run_id)).write() as folder:
            model.write().session(self.spark).save(f"{folder}/model")
            files.write_text(
                self.spark, f"{folder}/card.json", json.dumps(asdict(card), indent=2)
            )

    def load_candidate(self, run_id: str) -> SavedModel:
        return self._load(self._candidate(run_id).folder(self._saved_version(run_id)))

    def promote(self, run_id: str) -> None:
        """Make a candidate the served model. To roll back, promote an earlier candidate again."""
        pointer = {"run_id": run_id, "version": self._saved_version(run_id)}
        with self._promotions.write() as folder:
            files.write_text(
                self.spark, f"{folder}/candidate.json", json.dumps(pointer)
            )

    def load_promoted(self) -> SavedModel:
        return self._load(self._promoted_folder())

    def promoted_card(self) -> ModelCard:
        """Return the served model's card without loading the model."""
        return self._card(self._promoted_folder())

    @property
    def _promotions(self) -> VersionStore:
        return VersionStore(self.spark, f"{self.root}/promoted")

    def _candidate(self, run_id: str) -> VersionStore:
        return VersionStore(self.spark, f"{self.root}/candidates/{run_id}")

    def _saved_version(self, run_id: str) -> str:
        latest_version = (
            self._candidate(run_id).newest()
            if _RUN_ID_PATTERN.fullmatch(run_id)
            else None
        )
        if latest_version is None:
            raise ModelNotFoundError(
                f"No candidate with run id {run_id!r} is saved in {self.root}."
            )
        return latest_version.name

    def _promoted_folder(self) -> str:
        if (latest_promotion := self._promotions.newest()) is None:
            raise ModelNotFoundError(
                f"No model is promoted in {self.root}. Evaluate one, then promote it."
            )
        pointer = json.loads(
            files.read_text(
                self.spark,
                f"{self._promotions.folder(latest_promotion.name)}/candidate.json",
            )
        )
        return self._candidate(pointer["run_id"]).folder(pointer["version"])

    def _load(self, folder: str) -> SavedModel:
        return SavedModel(
            PipelineModel.read().session(self.spark).load(f"{folder}/model"),
            self._card(folder),
        )

    def _card(self, folder: str) -> ModelCard:
        path = f"{folder}/card.json"
        card_data = (
            json.loads(files.read_text(self.spark, path))
            if files.is_file(self.spark, path)
            else {}
        )
        return ModelCard(
            **{
                field.name: card_data[field.name]
                for field in fields(ModelCard)
                if field.name in card_data
            }
        )
