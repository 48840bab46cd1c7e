"""Loading the inputs of a run and the stored tables shared by several jobs."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.operators import attributes, history
from panelcast.sources import tables as src
from panelcast.sources.store import materialize_if_absent


@dataclass
class Inputs:
    """The four input tables of a data folder, read with their declared schemas."""

    spark: SparkSession
    data_dir: str
    history: DataFrame
    requests: DataFrame
    catalog: DataFrame
    depots: DataFrame
    known_until: int | None = None  # last week that prices and town counts may use

    def known_history(self) -> tuple[DataFrame, str]:
        """The history that prices and town counts are taken from, and a tag that names the cut."""
        if self.known_until is None:
            return self.history, ""
        return self.history.filter(F.col("week") <= self.known_until), f"until{self.known_until}"

    def paths(self, *names: str) -> list[str]:
        """What stored results of the named tables depend on: their paths and the last known week, if it is cut."""
        cut = [] if self.known_until is None else [f"known until {self.known_until}"]
        return src.input_paths(self.data_dir, *names) + cut


def load_inputs(spark: SparkSession, data_dir: str) -> Inputs:
    return Inputs(
        spark=spark,
        data_dir=data_dir,
        history=src.read_history(spark, data_dir),
        requests=src.read_requests(spark, data_dir),
        catalog=src.read_catalog(spark, data_dir),
        depots=src.read_depots(spark, data_dir),
    )


def stored_product_info(inp: Inputs) -> DataFrame:
    """Product info from the catalog and the history, reused when stored for the same inputs."""
    hist, tag = inp.known_history()
    return materialize_if_absent(
        inp.spark,
        "product_info",
        inp.paths("product_catalog", "demand_history"),
        {"tag": tag},
        lambda: attributes.product_info(inp.catalog, hist),
    )


def stored_town_counts(inp: Inputs) -> DataFrame:
    """Town counts fanned out to depots, reused when stored for the same inputs."""
    hist, tag = inp.known_history()
    return materialize_if_absent(
        inp.spark,
        "town_client_counts",
        inp.paths("depot_towns", "demand_history"),
        {"tag": tag},
        lambda: attributes.town_client_counts(hist, inp.depots),
    )


def stored_pair_weeks(inp: Inputs) -> DataFrame:
    """The pair-week aggregate of the history, which the features of all weeks start from; reused when stored."""
    return materialize_if_absent(
        inp.spark, "pair_weeks", inp.paths("demand_history"), {}, lambda: history.pair_week_aggregates(inp.history)
    )
