"""Column roles of a sales panel and the model feature list.

Operators take a :class:`PanelSpec` so that they work on any panel whose
columns play these roles; the defaults name the delivery-history columns.
"""

from __future__ import annotations

from dataclasses import dataclass, field


@dataclass(frozen=True)
class PanelSpec:
    """Names of the columns that play each role in a sales panel."""

    period: str = "week"
    depot: str = "depot_id"
    channel: str = "channel_id"
    route: str = "route_id"
    client: str = "client_id"
    product: str = "product_id"
    target: str = "demand"
    row_id: str = "id"
    units: str = "units_sold"
    amount: str = "sales_amount"
    loaded_at: str = "loaded_at"
    extra_keys: tuple = field(default=())

    @property
    def pair(self) -> list[str]:
        """A series is a (product, client) pair."""
        return [self.product, self.client]

    @property
    def keys(self) -> list[str]:
        """The five delivery keys, coarse to fine."""
        return [self.depot, self.channel, self.route, self.client, self.product]


DEFAULT_SPEC = PanelSpec()

# The model features, in the order the models consume them.
FEATURES = [
    "client_count",
    "lag1",
    "lag2",
    "lag3",
    "lag4",
    "sum_of_lag_features",
    "sum_of_prior_demand",
    "mean_of_prior_demand",
    "product_client_pairs_freq",
    "price",
    "weight",
    "pieces",
    "weight_per_piece",
]

PRODUCT_ATTRIBUTES = ["price", "weight", "pieces", "weight_per_piece", "brand"]

# Training and scoring weeks of the weekly workload.
TRAINING_WEEKS = (7, 8, 9)
SCORING_WEEKS = (10, 11)
MAX_LAG = 4


def lag_columns(lag_start: int = 1, max_lag: int = MAX_LAG) -> list[str]:
    """Names of the lag columns produced for a given lag start."""
    return [f"lag{k}" for k in range(lag_start, max_lag + 1)]


def feature_columns(lag_start: int = 1) -> list[str]:
    """The feature list for a lag start; lags below it do not exist."""
    lags = set(lag_columns(1)) - set(lag_columns(lag_start))
    return [f for f in FEATURES if f not in lags]
