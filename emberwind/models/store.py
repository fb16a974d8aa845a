"""Save and load trained models in the warehouse, with one directory per version."""

from __future__ import annotations

from pyspark.ml import PipelineModel

from emberwind.storage.files import Folder
from emberwind.storage.warehouse import Warehouse


def save_model(model: PipelineModel, warehouse: Warehouse, name: str) -> None:
    """Save a model as the next version under `models/<name>`, keeping earlier versions."""
    root_dir = Folder(warehouse.spark, warehouse.root)
    versions = root_dir.names(f"models/{name}")
    version_path = f"models/{name}/{int(versions[-1]) + 1 if versions else 1:06d}"
    model.save(f"{warehouse.root}/{version_path}/model")
    root_dir.write_text(f"{version_path}/complete", "")


def load_model(warehouse: Warehouse, name: str) -> PipelineModel:
    """Load the latest version of a model that has a `complete` marker file."""
    root_dir = Folder(warehouse.spark, warehouse.root)
    for version in reversed(root_dir.names(f"models/{name}")):
        if root_dir.has(f"models/{name}/{version}/complete"):
            return PipelineModel.load(f"{warehouse.root}/models/{name}/{version}/model")
    raise FileNotFoundError(f"no model {name} has been stored in {warehouse.root}")
