"""Atomic persistence of a model together with its encodings, global mean and metrics.

Each save writes to a new folder and becomes visible only once its manifest is committed. A partially
written bundle is therefore never loaded, and the previous one stays usable. A folder containing only
a standalone Spark ML model is loaded as a model without encodings or metrics.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import asdict
from datetime import date

from shelfcast.errors import ModelNotFoundError, ShelfcastError
from shelfcast.model.forecaster import Forecaster
from shelfcast.model.spark_model import load_trees
from shelfcast.operators.encoding import TargetEncodings
from shelfcast.settings import FeatureSpec, TreeSettings
from shelfcast.sources.files import Location, unique_name
from shelfcast.sources.store import CommitLog


class ModelStore:
    """Folder-based storage for one company's model."""

    def __init__(self, root: Location) -> None:
        self.root = root
        self._log = CommitLog(root)

    def save(self, model: Forecaster) -> None:
        """Save ``model`` as the current version, superseding any earlier one."""
        with self.saving(model):
            pass

    @contextmanager
    def saving(self, model: Forecaster) -> Iterator[None]:
        """Write the model's files on entry and commit them if the block succeeds."""
        version, _ = self._log.latest()
        bundle_name = unique_name("bundle")
        model.trees.save(str(self.root / bundle_name / "trees"))
        if model.encodings:
            model.encodings.write(self.root / bundle_name / "encodings")
        yield
        manifest = {
            "folder": bundle_name,
            "features": asdict(model.spec),
            "learner": asdict(model.learner),
            "company_id": model.company_id,
            "split_date": model.split_date and model.split_date.isoformat(),
            "train_rows": model.train_rows,
            "has_encodings": model.encodings is not None,
            "global_mean": model.encodings.global_mean if model.encodings else None,
            "last_metrics": model.metrics,
        }
        self._log.commit(version + 1, manifest)

    def note_metrics(self, metrics: dict[str, float | None]) -> None:
        """Replace the saved model's metrics without rewriting its files."""
        version, manifest = self._log.latest()
        self._log.commit(version + 1, manifest | {"last_metrics": metrics})

    def exists(self) -> bool:
        """Return whether a fully saved model exists."""
        return self._log.latest()[0] > 0 or self._holds_bare_trees()

    def find(self) -> Forecaster | None:
        """Load the saved model, or return ``None`` if no save has completed."""
        _, manifest = self._log.latest()
        if not manifest:
            return self._bare_model() if self._holds_bare_trees() else None
        folder = self.root / manifest["folder"]
        features = manifest["features"]
        spec = FeatureSpec(
            **{
                **features,
                "lags": tuple(features["lags"]),
                "windows": tuple(features["windows"]),
            }
        )
        encodings = None
        if manifest.get("has_encodings"):
            encodings = TargetEncodings.read(
                folder / "encodings",
                spec.category_columns,
                manifest["global_mean"],
                manifest["train_rows"],
            )
        return Forecaster(
            trees=load_trees(folder / "trees"),
            spec=spec,
            learner=TreeSettings(**manifest["learner"]),
            company_id=manifest["company_id"],
            split_date=manifest["split_date"]
            and date.fromisoformat(manifest["split_date"]),
            train_rows=manifest["train_rows"],
            encodings=encodings,
            metrics=manifest.get("last_metrics"),
        )

    def load(self) -> Forecaster:
        """Load the saved model, raising :class:`ModelNotFoundError` if there is none."""
        model = self.find()
        if model is None:
            raise ModelNotFoundError(
                f"no model is saved in {self.root}; train one first"
            )
        return model

    def _holds_bare_trees(self) -> bool:
        return (self.root / "metadata").exists() and (
            self.root / "data" / "_SUCCESS"
        ).exists()

    def _bare_model(self) -> Forecaster:
        """Load a standalone Spark ML model, assuming it uses the default features."""
        trees, spec = load_trees(self.root), FeatureSpec()
        if trees.numFeatures != len(spec.model_columns):
            raise ShelfcastError(
                f"the trees in {self.root} do not read the standard features"
            )
        tree_settings = TreeSettings(
            trees.getNumTrees,
            2 ** trees.getMaxDepth(),
            trees.getMinInstancesPerNode(),
            2 * trees.getStepSize(),
        )
        return Forecaster(
            trees,
            spec,
            tree_settings,
            company_id=None,
            split_date=None,
            train_rows=0,
            encodings=None,
        )
