"""Tests for selecting, saving and loading models in the model registry."""

from pathlib import Path

import pytest

from propensa.models.registry import ModelNotFoundError, ModelRegistry, parse_save_time
from propensa.models.trees import Node, Tree
from tests.support import awkward

STUMP = Tree(
    0,
    (Node("tea", 0.1 + 0.2, 1, 2, 1), Node(leaf_value=-1 / 3), Node(leaf_value=1e-300)),
)


@pytest.mark.parametrize(
    "name",
    ["2025-11-31_10-00-00", "2025-1-1_0-0-0", "2025-01-01_00-00-00 (copy)", "tmp"],
)
def test_parse_save_time_rejects_invalid_timestamps(name):
    assert parse_save_time(name) is None


def test_selects_scoring_model_by_name_and_prediction_model_by_mtime(
    spark, awkward_dir
):
    registry = ModelRegistry(spark, archive_dir=awkward_dir)
    assert registry.latest().folder_name == awkward.LATEST_MODEL
    assert registry.last_modified().folder_name == awkward.LAST_MODIFIED_MODEL
    assert [model.folder_name for model in registry.newest(2)] == [
        awkward.LATEST_MODEL,
        "2025-01-01_00-00-00",
    ]


def test_saved_model_becomes_latest_and_round_trips(spark, awkward_dir, tmp_path):
    registry = ModelRegistry(spark, str(tmp_path), awkward_dir)
    first = registry.save([STUMP], {"run": 1})
    second = registry.save([STUMP], {"run": 2})
    assert first.folder_name < second.folder_name
    assert (registry.latest(), registry.named(first.folder_name)) == (second, first)
    assert (
        registry.tree_table().filter(f"folder_name = '{second.folder_name}'").count()
        == 1
    )


def test_empty_registry_raises_model_not_found(spark, tmp_path):
    registry = ModelRegistry(spark, str(tmp_path / "absent"))
    for load_model in (registry.latest, registry.last_modified):
        with pytest.raises(ModelNotFoundError):
            load_model()


@pytest.mark.parametrize(
    ("metadata", "lacks"), [("{}", "trees"), ('{"cut', "metadata")]
)
def test_incomplete_latest_model_raises_instead_of_falling_back(
    spark, tmp_path, metadata, lacks
):
    registry = ModelRegistry(spark, str(tmp_path))
    registry.save([STUMP], {})
    latest_model_dir = Path(tmp_path, "2999-01-01_00-00-00")
    latest_model_dir.mkdir()
    (latest_model_dir / "metadata.json").write_text(metadata)
    with pytest.raises(ModelNotFoundError, match=lacks):
        registry.latest()


def test_tree_limit_applies_to_saved_and_archived_models(
    spark, awkward_dir, workspace, monkeypatch
):
    trees = [Tree(tree_no, (Node(leaf_value=0.0),)) for tree_no in range(3)]
    registry = ModelRegistry(spark, workspace.models)
    archive_registry = ModelRegistry(spark, archive_dir=awkward_dir)
    registry.save(trees, {})
    monkeypatch.setattr("propensa.models.registry.MAX_TREES", 2)
    for operation in (
        registry.latest,
        archive_registry.latest,
        lambda: registry.save(trees, {}),
    ):
        with pytest.raises(ValueError, match="at most 2 trees"):
            operation()
