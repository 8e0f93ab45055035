"""Model registry: each model's trees and metadata are stored in a folder named by its save time."""

import json
import re
import uuid
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from datetime import UTC, datetime, timedelta
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from propensa.models.trees import Node, Tree, split_features
from propensa.runtime import collect_small, create_local_df, union_all
from propensa.sources.files import HadoopFileSystem
from propensa.sources.tables import SCHEMAS, read_table

FOLDER_TIME_FORMAT = "%Y-%m-%d_%H-%M-%S"

# Cap the model size, because the model is sent to every scoring task.
MAX_TREES = 5_000

_TREES_FILE = "trees.jsonl"
_METADATA_FILE = "metadata.json"


class ModelNotFoundError(FileNotFoundError):
    """Raised when no stored model matches, or the matching model is incomplete."""


@dataclass(frozen=True)
class Model:
    """A loaded model; ``metadata`` is empty if it is missing or unreadable."""

    folder_name: str
    trees: tuple[Tree, ...]
    metadata: Mapping

    @property
    def feature_columns(self) -> list[str]:
        """The features listed in the metadata, followed by any others that the trees split on."""
        return list(
            dict.fromkeys(
                [
                    *(parse_feature_list(self.metadata) or []),
                    *split_features(self.trees),
                ]
            )
        )


class ModelFolder(NamedTuple):
    """A listing entry for a model folder, without its trees loaded."""

    folder_name: str
    modified_at: datetime
    metadata_json: str | None
    is_archived: bool

    @property
    def metadata(self) -> dict | None:
        """The parsed metadata, or None if it is not a valid JSON object."""
        try:
            parsed = json.loads(self.metadata_json or "")
        except ValueError:
            return None
        return parsed if isinstance(parsed, dict) else None


def parse_save_time(folder_name: str) -> datetime | None:
    """Parse the entire folder name as a timestamp, returning None if it is invalid."""
    if not re.fullmatch(r"\d{4}-\d\d-\d\d_\d\d-\d\d-\d\d", folder_name, re.ASCII):
        return None
    try:
        return datetime.strptime(folder_name, FOLDER_TIME_FORMAT)
    except ValueError:
        return None


def sort_by_save_time(folders: Iterable[ModelFolder]) -> list[ModelFolder]:
    """Return the folders whose names are valid timestamps, oldest first."""
    return sorted(
        (f for f in folders if parse_save_time(f.folder_name)),
        key=lambda f: f.folder_name,
    )


def get_last_modified(folders: Iterable[ModelFolder]) -> ModelFolder | None:
    """Return the most recently modified folder, timestamped or not, breaking ties by greatest name."""
    return max(folders, key=lambda f: (f.modified_at, f.folder_name), default=None)


def parse_feature_list(metadata: Mapping | None) -> list[str] | None:
    """Return the feature list from model metadata, or None if it is missing or malformed."""
    features = (metadata or {}).get("feature_columns")
    return (
        features
        if isinstance(features, list)
        and all(isinstance(name, str) for name in features)
        else None
    )


@dataclass(frozen=True)
class ModelRegistry:
    """A model store backed by a writable ``directory`` and a read-only archive.

    ``archive_dir`` is a data folder with the tables ``model_folders`` and ``model_trees``.
    """

    spark: SparkSession
    directory: str | None = None
    archive_dir: str | None = None

    def folders(self) -> list[ModelFolder]:
        """List all model folders, including invalid or incomplete ones."""
        archived = (
            collect_small(self._archive("model_folders")) if self.archive_dir else []
        )
        return [
            *(ModelFolder(*row, is_archived=True) for row in archived),
            *self._saved_folders(),
        ]

    def latest(self) -> Model:
        """Load the model with the latest timestamp as its folder name, used for period scoring."""
        timestamped = sort_by_save_time(self.folders())
        if not timestamped:
            raise ModelNotFoundError("No model folder is named by a valid time")
        if timestamped[-1].metadata is None:
            raise ModelNotFoundError(
                f"Model {timestamped[-1].folder_name} has no readable metadata"
            )
        return self.load(timestamped[-1])

    def last_modified(self) -> Model:
        """Load the most recently modified model, used for batch requests. It may lack metadata."""
        folder = get_last_modified(self.folders())
        if folder is None:
            raise ModelNotFoundError("There is no model folder")
        return self.load(folder)

    def named(self, folder_name: str) -> Model:
        """Load a model by folder name."""
        for folder in self.folders():
            if folder.folder_name == folder_name:
                return self.load(folder)
        raise ModelNotFoundError(f"There is no model folder {folder_name}")

    def newest(self, limit: int) -> list[Model]:
        """Load up to ``limit`` models that have trees and a timestamp as their name, newest first."""
        models = []
        for folder in reversed(sort_by_save_time(self.folders())):
            if len(models) < limit and (trees := self._trees(folder)):
                models.append(Model(folder.folder_name, trees, folder.metadata or {}))
        return models

    def load(self, folder: ModelFolder) -> Model:
        """Load the model in ``folder``, raising ``ModelNotFoundError`` if it has no trees."""
        trees = self._trees(folder)
        if not trees:
            raise ModelNotFoundError(f"Model {folder.folder_name} has no trees")
        return Model(folder.folder_name, trees, folder.metadata or {})

    def save(self, trees: Sequence[Tree], metadata: Mapping) -> Model:
        """Save a model to a new folder as the latest version, keeping all older versions."""
        if self.directory is None:
            raise ValueError("This registry has no directory to save models in")
        _check_tree_count(len(trees))
        now = datetime.now(UTC).replace(tzinfo=None)
        min_save_times = (
            parse_save_time(f.folder_name) + timedelta(seconds=1)
            for f in sort_by_save_time(self.folders())
        )
        folder_name = max([now, *min_save_times]).strftime(FOLDER_TIME_FORMAT)
        metadata = {**metadata, "timestamp": now.isoformat(" ", "seconds")}
        records = (
            {
                "folder_name": folder_name,
                "tree_no": tree.tree_no,
                "nodes": [node._asdict() for node in tree.nodes],
            }
            for tree in trees
        )
        # Write to a staging directory and rename it last, so readers never load a partial model.
        fs = HadoopFileSystem(self.spark)
        staging_dir = f"{self.directory}/_saving-{uuid.uuid4().hex}"
        fs.create_text(
            f"{staging_dir}/{_TREES_FILE}", "\n".join(map(json.dumps, records))
        )
        fs.create_text(
            f"{staging_dir}/{_METADATA_FILE}", json.dumps(metadata, indent=2)
        )
        fs.rename(staging_dir, f"{self.directory}/{folder_name}")
        return Model(folder_name, tuple(trees), metadata)

    def tree_table(self) -> DataFrame:
        """Return the trees of all models, one row per tree."""
        fs = HadoopFileSystem(self.spark)
        schema = SCHEMAS["model_trees"]
        paths = (
            f"{self.directory}/{folder.folder_name}/{_TREES_FILE}"
            for folder in self._saved_folders()
        )
        dfs = [
            (
                self._archive("model_trees")
                if self.archive_dir
                else create_local_df(self.spark, [], schema)
            )
        ]
        if existing_paths := list(filter(fs.exists, paths)):
            dfs.append(self.spark.read.schema(schema).json(existing_paths))
        return union_all(dfs)

    def _archive(self, table: str) -> DataFrame:
        return read_table(self.spark, self.archive_dir, table)

    def _saved_folders(self) -> list[ModelFolder]:
        fs = HadoopFileSystem(self.spark)
        return [
            ModelFolder(
                entry.name,
                entry.modified_at,
                fs.read_text(f"{self.directory}/{entry.name}/{_METADATA_FILE}"),
                is_archived=False,
            )
            for entry in (fs.entries(self.directory) if self.directory else [])
            if entry.is_folder and not entry.name.startswith("_")
        ]

    def _trees(self, folder: ModelFolder) -> tuple[Tree, ...]:
        if folder.is_archived:
            trees_df = self._archive("model_trees").filter(
                col("folder_name") == folder.folder_name
            )
            records = trees_df.take(MAX_TREES + 1)
        else:
            text = HadoopFileSystem(self.spark).read_text(
                f"{self.directory}/{folder.folder_name}/{_TREES_FILE}"
            )
            records = [json.loads(line) for line in (text or "").splitlines()]
        _check_tree_count(len(records))
        nodes_by_tree = {
            record["tree_no"]: tuple(
                Node(*(node[name] for name in Node._fields)) for node in record["nodes"]
            )
            for record in records
        }
        return tuple(
            Tree(tree_no, nodes_by_tree[tree_no]) for tree_no in sorted(nodes_by_tree)
        )


def _check_tree_count(n_trees: int) -> None:
    if n_trees > MAX_TREES:
        raise ValueError(f"A model may have at most {MAX_TREES} trees")
