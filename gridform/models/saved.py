"""Loading saved models for scoring."""

import posixpath

from gridform.models.inputs import InputLayout
from gridform.models.podium import PodiumModel
from gridform.models.tree_table import TreeTableModel
from gridform.sources.feeds import Feeds
from gridform.sources.store import Workspace

# Both model types expose an input `layout` and a `score` method.
Model = PodiumModel | TreeTableModel


def load_layout(feeds: Feeds) -> InputLayout:
    return InputLayout.read(feeds.read("model_inputs"))


def load_model(feeds: Feeds, model_dir: str | None = None) -> Model:
    """Load the trained model from ``model_dir`` if given, otherwise from the input tables."""
    if model_dir:
        output_dir, name = posixpath.split(model_dir.rstrip("/"))
        return PodiumModel.load(Workspace(feeds.spark, output_dir or ".").output(name))
    return TreeTableModel.read(feeds.read("model_trees"), load_layout(feeds))
