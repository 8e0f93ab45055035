"""Output directory layout and table paths for a deployment."""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import SparkSession

from propensa.runtime import new_scratch_path
from propensa.sources.files import validate_path_segment

DEFAULT_MODEL_NAME = "extrac"

# Downstream systems that each receive a replica of the contact list.
DESTINATIONS = ("s3", "athena", "onpremise")


@dataclass(frozen=True)
class Workspace:
    """A root directory on shared storage. Jobs write only to subdirectories they explicitly name.

    ``replica_dirs`` overrides the path of individual destinations, for example to use a separate bucket.
    """

    root: str
    model_name: str = DEFAULT_MODEL_NAME
    replica_dirs: Mapping[str, str] = field(default_factory=dict)

    def __post_init__(self):
        validate_path_segment(self.model_name)

    @classmethod
    def fresh(cls, spark: SparkSession) -> "Workspace":
        """Return an empty workspace under the session's shared scratch directory."""
        return cls(new_scratch_path(spark, "workspace"))

    def folder(self, name: str) -> str:
        """Return the path of a directory shared by all models."""
        return f"{self.root.rstrip('/')}/{name}"

    def table(self, name: str) -> str:
        """Return the path of this model's partition of a table."""
        return f"{self.folder(name)}/model={self.model_name}"

    @property
    def models(self) -> str:
        """The default directory for trained models."""
        return self.folder("models")

    @property
    def destinations(self) -> dict[str, str]:
        """The replica directory for each destination."""
        return {
            name: self.replica_dirs.get(name, self.folder(f"replica/{name}"))
            for name in DESTINATIONS
        }

    @property
    def tlv_folders(self) -> dict[str, str]:
        """The TLV export directories: ``main`` for the main pipeline, ``handover`` for external scores."""
        return {
            source: self.folder(f"tlv_files/{source}")
            for source in ("main", "handover")
        }
