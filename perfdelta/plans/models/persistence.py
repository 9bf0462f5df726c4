"""Versioned model persistence. Each training run saves a new version, and scoring loads the latest."""

from pyspark.ml import PipelineModel

from perfdelta.sources.folders import Folder
from perfdelta.sources.store import Store

HOLDOUT_HASH_PATTERN = "^[0-3]"
"""Commits with a matching hash are excluded from training, giving a deterministic 25% holdout set."""


def save_model(store: Store, name: str, model: PipelineModel) -> None:
    """Save the model as the next version under ``models/NAME``."""
    model_folder = _get_model_folder(store, name)
    version = f"v{max((int(entry[1:]) for entry in model_folder.names('v*')), default=0) + 1:06}"
    model.save(model_folder / version)
    model_folder.mark(f"{version}/_SUCCESS")


def load_model(store: Store, name: str) -> PipelineModel:
    """Load the latest successfully saved version of the model."""
    model_folder = _get_model_folder(store, name)
    completed_versions = model_folder.finished("v*")
    if not completed_versions:
        raise FileNotFoundError(f"no model was saved under {model_folder.path}")
    return PipelineModel.load(model_folder / completed_versions[-1])


def _get_model_folder(store: Store, name: str) -> Folder:
    return Folder(store.spark, store.target / f"models/{name}")
