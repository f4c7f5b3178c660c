"""Warm-start pairwise training that can resume from per-epoch checkpoints."""

from dataclasses import replace

from pyspark.sql import DataFrame

from reelsift.operators.interactions import get_liked_pairs
from reelsift.operators.retrieval.bpr import BprRetriever
from reelsift.operators.retrieval.vectors import FactorModel
from reelsift.storage.scratch import materialize, scratch_scope
from reelsift.storage.versions import VersionedFolder


class ContinuedTraining:
    """Fine-tunes the ``start`` model on new ratings, checkpointing to ``folder`` after every epoch.

    Only users and movies with an existing vector are trained. Triple sampling is deterministic per
    epoch number, so a resumed run produces the same model as an uninterrupted one.
    """

    def __init__(
        self,
        start: FactorModel,
        ratings: DataFrame,
        settings: BprRetriever,
        folder: str,
    ):
        self.spark = ratings.sparkSession
        self.start, self.settings = start, settings
        self.saved = VersionedFolder(self.spark, folder)
        self.liked = materialize(
            get_liked_pairs(ratings, settings.liked_rating)
            .join(start.users, "user_id", "left_semi")
            .join(start.movies, "movie_id", "left_semi")
        )
        digest = self.liked.selectExpr(
            "count(*)", "bit_xor(xxhash64(user_id, movie_id))"
        ).first()
        self.signature = f"{replace(settings, epochs=1)} on {tuple(digest)}"
        if self.saved.record().get("signature", self.signature) != self.signature:
            raise ValueError(
                f"{folder} holds a training run on other ratings or settings"
            )

    @property
    def epochs_done(self) -> int:
        return self.saved.record().get("epoch", 0)

    def model(self) -> FactorModel:
        """Load the latest checkpoint, or return the initial model if no epoch has completed."""
        return (
            FactorModel.load(self.spark, self.saved.latest())
            if self.epochs_done
            else self.start
        )

    def run(self, stop_after: int | None = None) -> None:
        """Train the remaining epochs, stopping after epoch ``stop_after`` if given."""
        epochs_done = self.epochs_done
        last_epoch = min(stop_after or self.settings.epochs, self.settings.epochs)
        if epochs_done >= last_epoch:
            return
        settings = replace(self.settings, epochs=last_epoch)
        with scratch_scope():
            for epoch in settings.train(
                settings.starting_from(self.model(), self.liked), epochs_done
            ):
                with self.saved.new_version(
                    {"epoch": epoch.number, "signature": self.signature}
                ) as checkpoint_dir:
                    epoch.model().save(self.spark, checkpoint_dir)
