"""panelcast: weekly demand forecasting on sales panels with Spark.

The package turns a delivery history (one row per depot, channel, route,
client, product and week) plus product and depot dimension tables into
per-pair lag and history features, product and town attributes, and
forecasts: hierarchical means, segment-specific gradient-boosted trees and
an FTRL-Proximal regressor over hashed key crosses.

Layout:

* ``sources``   - declared schemas, readers, ingest jobs, sinks, the table store
* ``functions`` - column expressions (text parsing, prices, log transforms)
* ``operators`` - DataFrame-to-DataFrame building blocks (features, means,
  scaling, segmentation, boosting, hashing, FTRL, series profiles)
* ``plans``     - end-to-end jobs that read tables from a folder and run the
  operators
* ``streaming`` - Structured Streaming ingest and the streaming learner
"""

from panelcast.spec import FEATURES, PanelSpec

__all__ = ["FEATURES", "PanelSpec"]
