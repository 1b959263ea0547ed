"""Model training and evaluation results, and their persistence in the warehouse."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame

from epimart.schemas import columns
from epimart.storage.warehouse import Warehouse

log = logging.getLogger(__name__)

WEIGHTS_SCHEMA = columns(term="string", weight="double")

# Round weights for reproducibility: distributed floating-point sums vary slightly between runs.
WEIGHT_DECIMALS = 6


@dataclass(frozen=True)
class TrainedModel:
    """A linear model's weights table, holdout predictions and error metrics."""

    weights: DataFrame
    predictions: DataFrame
    errors: dict[str, float | None]

    def publish(self, warehouse: Warehouse, name: str) -> DataFrame:
        """Publish the weights table with error metrics as metadata, and return the predictions."""
        version = warehouse.write(name, self.weights)
        warehouse.publish({name: version}, {f"{name}.errors": self.errors})
        log.info("%s on held-out rows: %s", name, self.errors)
        return self.predictions
