"""Constants and validation shared by all rankers."""

from reelsift.schema import InvalidDataError

TRAINING_TABLE_DESCRIPTION = "the ranker's training table"
# Written last by ``save``, so it also serves as a success marker.
RANKER_FILE = "ranker.json"


def check_labels(row_count: int, negatives: int, positives: int) -> None:
    """Raise InvalidDataError unless both classes are present and every label is 0 or 1."""
    if not negatives or not positives or row_count != negatives + positives:
        raise InvalidDataError(
            "a ranker needs both labels, 0 and 1, and no other: "
            f"{row_count} rows hold {negatives} negatives and {positives} positives"
        )
