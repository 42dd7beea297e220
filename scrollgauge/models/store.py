"""Model registry with numbered versions, signatures and version aliases."""

import json

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from scrollgauge.figures import log_metrics
from scrollgauge.models.scoring import feature_names, score
from scrollgauge.sources import files
from scrollgauge.sources.folders import (
    Version,
    VersionedFolder,
    read_folder,
    replace_folder,
)
from scrollgauge.sources.warehouse import Warehouse

PROD = "prod"


class ModelStore:
    """Stores models in MLlib's native format under one root folder. Nothing is overwritten.

    A ``version`` argument accepts a version number (int or string) or an alias.
    """

    def __init__(
        self, spark: SparkSession, root: str, written: list[Version] | None = None
    ):
        self.spark = spark
        self.root = root
        self._written = [] if written is None else written

    @classmethod
    def of(cls, warehouse: Warehouse) -> "ModelStore":
        """Return the model store under the warehouse root."""
        return cls(warehouse.spark, f"{warehouse.root}/models", warehouse.written)

    def names(self) -> list[str]:
        """Return the names of models with at least one published version."""
        folders = files.list_descending(self.spark, f"{self.root}/*")
        return sorted(
            name for name in map(files.name_of, folders) if self.versions(name)
        )

    def versions(self, name: str) -> list[int]:
        """Return a model's version numbers in ascending order."""
        return sorted(version.number for version in self._versions(name).finished())

    def publish(self, name: str, model: PipelineModel, df: DataFrame) -> int:
        """Save a model as a new version and return the version number.

        Also saves the input and output schemas, and one scored row of ``df`` as an example.
        """
        input_df = df.select(*feature_names(model))
        example_df = score(model, input_df.limit(1))
        signature = {
            "inputs": input_df.schema.jsonValue(),
            "outputs": example_df.drop(*input_df.columns).schema.jsonValue(),
        }
        with self._versions(name).new_version("model") as version:
            model.save(f"{version.path}/model")
            self._written.append(replace_folder(example_df, f"{version.path}/example"))
            files.write_text(
                self.spark, f"{version.path}/signature.json", json.dumps(signature)
            )
        log_metrics(f"publishing {name}", version=version.number)
        return version.number

    def set_alias(self, name: str, alias: str, version: int | str | None = None) -> int:
        """Point an alias at a version (the latest by default) and return the version number."""
        if not alias.isidentifier():
            raise ValueError(f"An alias is a plain name, not {alias!r}")
        latest = max(self.versions(name), default=0)
        number = self.resolve(name, latest if version is None else version)
        with self._alias(name, alias).new_version(tag=str(number)):
            log_metrics(f"publishing {name}", alias=alias, version=number)
        return number

    def aliased(self, name: str, alias: str) -> int | None:
        """Return the version number an alias points to, or None if it was never set."""
        pointer = self._alias(name, alias).current()
        return int(pointer.tag) if pointer else None

    def resolve(self, name: str, version: int | str) -> int:
        """Resolve ``version`` to a version number. Raises LookupError if it does not exist."""
        requested = str(version)
        number = (
            str(self.aliased(name, requested))
            if requested.isidentifier()
            else requested
        )
        if not number.isdecimal() or int(number) not in self.versions(name):
            raise LookupError(f"Model {name} has no version {version!r} in {self.root}")
        return int(number)

    def load(self, name: str, version: int | str = PROD) -> PipelineModel:
        """Load a published model."""
        return PipelineModel.load(f"{self._path(name, version)}/model")

    def signature(
        self, name: str, version: int | str = PROD
    ) -> tuple[StructType, StructType]:
        """Return a published model's input schema and the schema of the columns scoring adds."""
        text = files.read_text(
            self.spark, f"{self._path(name, version)}/signature.json"
        )
        schemas = json.loads(text)
        return StructType.fromJson(schemas["inputs"]), StructType.fromJson(
            schemas["outputs"]
        )

    def example(self, name: str, version: int | str = PROD) -> DataFrame:
        """Return a published model's example row, as scored at publish time."""
        return read_folder(self.spark, f"{self._path(name, version)}/example")

    def withdraw_examples(self) -> None:
        """Clear the example row of every version, since it contains a real user's features."""
        for folder in self._examples():
            if not (example_df := read_folder(self.spark, folder.path)).isEmpty():
                replace_folder(example_df.limit(0), folder.path)

    def superseded_folders(self) -> list[str]:
        """Return the superseded example folders, for a retention job to delete."""
        return [path for folder in self._examples() for path in folder.superseded()]

    def _examples(self) -> list[VersionedFolder]:
        versions = (
            version
            for name in self.names()
            for version in self._versions(name).finished()
        )
        return [
            VersionedFolder(self.spark, f"{version.path}/example")
            for version in versions
        ]

    def _path(self, name: str, version: int | str) -> str:
        number = self.resolve(name, version)
        return next(
            v.path for v in self._versions(name).finished() if v.number == number
        )

    def _versions(self, name: str) -> VersionedFolder:
        return VersionedFolder(self.spark, f"{self.root}/{name}/versions")

    def _alias(self, name: str, alias: str) -> VersionedFolder:
        """Return the alias history: empty versions, each tagged with its target model version."""
        return VersionedFolder(self.spark, f"{self.root}/{name}/aliases/{alias}")
