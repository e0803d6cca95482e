"""Graph jobs over the stored event table."""

from __future__ import annotations

from pyspark.sql import DataFrame

from panelflow.operators import graph
from panelflow.plans.common import reads, usable


def identity_components(spark, tables_dir) -> DataFrame:
    return graph.identity_components(usable(spark, tables_dir))


def title_transition_rank(spark, tables_dir) -> DataFrame:
    return graph.title_transition_rank(reads(spark, tables_dir))


def title_coreading_similarity(spark, tables_dir) -> DataFrame:
    return graph.title_coreading_similarity(reads(spark, tables_dir))
