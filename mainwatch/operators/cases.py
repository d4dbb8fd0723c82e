"""Build and rank evaluation cases: scored pipe-years with a known outcome.

The evaluation operators accept any DataFrame with a ``score`` in [0, 1] and a ``label`` of 0 or 1, and group it by
caller-specified columns, such as model and year. Ranking ties are broken by ``pipe_id``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mainwatch.columns import LABEL, PIPE_YEAR_KEY
from mainwatch.operators.features import filter_labelled
from mainwatch.operators.ordering import top_n_per_group, prefilter_top_n

NUM_SCORE_BUCKETS = 4_096


def filter_valid_scores(scores: DataFrame) -> DataFrame:
    """Rename ``leak_probability`` to ``score`` and keep the rows where it is in [0, 1]."""
    return scores.withColumnRenamed("leak_probability", "score").filter(
        F.col("score").between(0.0, 1.0)
    )


def join_outcomes(scores: DataFrame, model_rows: DataFrame) -> DataFrame:
    """Inner-join valid scores to labelled model rows, adding the ``label`` and features."""
    outcomes = filter_labelled(model_rows).withColumnRenamed(LABEL, "label")
    # Force a sort-merge join: both tables grow with the network, but compress so well that Spark would broadcast millions of rows.
    return filter_valid_scores(scores).join(outcomes.hint("merge"), list(PIPE_YEAR_KEY))


def filter_years(df: DataFrame, *years: int) -> DataFrame:
    return df.filter(F.col("analysis_year").isin(*years))


def descending_risk_order() -> list[Column]:
    return [F.desc("score"), F.asc("pipe_id")]


def top_k_by_risk(
    cases: DataFrame, k: int, rank_col: str, by: Sequence[str]
) -> DataFrame:
    """Return the ``k`` highest-risk cases per group, ranked in ``rank_col``. An exact prefilter avoids a full sort."""
    candidates = prefilter_top_n(
        cases, k, -F.floor(F.col("score") * NUM_SCORE_BUCKETS), by
    )
    return top_n_per_group(candidates, k, rank_col, descending_risk_order(), by)


def class_count_aggs() -> list[Column]:
    """Return aggregate expressions that count ``positives`` and ``negatives``."""
    return [
        F.count_if(F.col("label") == 1).alias("positives"),
        F.count_if(F.col("label") == 0).alias("negatives"),
    ]
