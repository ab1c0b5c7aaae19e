"""Learning curve tracking and early stopping for boosted models."""

from dataclasses import dataclass, field
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from riskframe.sources.tables import small_table

_SCHEMA = "round_no int, train_auc double, holdout_auc double, best_round_so_far int, is_best boolean"


class CurvePoint(NamedTuple):
    """Evaluation metrics for the model after a given boosting round."""

    round_no: int
    train_auc: float | None
    holdout_auc: float | None
    best_round_so_far: int


@dataclass
class LearningCurve:
    """AUC history. Stops ``patience`` rounds after the best holdout AUC, or at ``max_rounds``."""

    max_rounds: int
    patience: int
    points: list[CurvePoint] = field(default_factory=list)

    @property
    def best_round(self) -> int:
        """The earliest round with the highest holdout AUC, or 0 if none has been recorded."""
        return self.points[-1].best_round_so_far if self.points else 0

    @property
    def last_round(self) -> int:
        """The round at which training stops unless the holdout AUC improves."""
        return min(self.best_round + self.patience, self.max_rounds)

    @property
    def finished(self) -> bool:
        """Whether the last round has been recorded."""
        return len(self.points) >= self.last_round

    def record(self, train_auc: float | None, holdout_auc: float | None) -> CurvePoint:
        """Record the next round. A tie with the best AUC does not count as an improvement."""
        round_no = len(self.points) + 1
        best_auc = self.points[self.best_round - 1].holdout_auc if self.points else -1.0
        improved = (holdout_auc or 0.0) > (best_auc or 0.0)
        best_round = round_no if improved else self.best_round
        self.points.append(CurvePoint(round_no, train_auc, holdout_auc, best_round))
        return self.points[-1]

    def table(self, spark: SparkSession) -> DataFrame:
        """Return one row per round, with ``is_best`` flagging the selected round."""
        rows = [(*point, point.round_no == self.best_round) for point in self.points]
        return small_table(spark, rows, _SCHEMA)
