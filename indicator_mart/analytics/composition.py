"""Monthly means adjusted for changes in group composition.

Fits a two-way fixed effects model (group + month) by least squares. Group effects are eliminated
per series within each task, leaving one equation per month. The size of each linear system depends
only on the number of months, not the number of groups, so it is solved directly.
"""

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from indicator_mart.operators.matrices import MatrixBlock, map_blocks, pack_rows
from indicator_mart.operators.star_joins import (
    get_indicator_facts,
    with_natural_keys,
    drop_null_values,
)
from indicator_mart.schema import (
    GROUP_ID,
    MONTH,
    MONTH_ID,
    DIM_MONTH,
    SERVICE_ACRONYM,
    SERVICE_ID,
    DIM_SERVICE,
    VALUE,
)
from indicator_mart.settings import RESOLUTION_RATE
from indicator_mart.sources.tables import StarSchema

_TERMS = ("link", "n_values", "total", "excess")


def compute_adjusted_means(
    star: StarSchema, indicator: str = RESOLUTION_RATE
) -> DataFrame:
    """Compute raw and adjusted means per service and month, centered on the same overall mean."""
    facts = drop_null_values(get_indicator_facts(star, indicator))
    series = pack_rows(
        facts, SERVICE_ID, [GROUP_ID], MONTH_ID, col(VALUE).cast("double")
    )
    terms_schema = ", ".join(
        ["month long, other long", *(f"{term} double" for term in _TERMS)]
    )
    effects = (
        map_blocks(series, _build_normal_equations, terms_schema)
        .groupBy(SERVICE_ID, "month", "other")
        .agg(*(F.sum(term).alias(term) for term in _TERMS))
        .groupBy(SERVICE_ID)
        .applyInPandas(
            _solve_month_effects,
            f"{SERVICE_ID} long, {MONTH_ID} long, n_values long, "
            "plain_mean double, adjusted_mean double",
        )
    )
    return with_natural_keys(effects, star, DIM_SERVICE, DIM_MONTH).select(
        SERVICE_ACRONYM, MONTH, "n_values", "plain_mean", "adjusted_mean"
    )


def _build_normal_equations(block: MatrixBlock) -> Iterator[dict[str, np.ndarray]]:
    """Yield month-pair weights (``link``) and monthly deviations from group means (``excess``)."""
    series_lengths = block.present.sum(axis=1, keepdims=True)
    edge_weights = (block.present / series_lengths).T @ block.present
    demeaned = (
        block.values
        - block.present * block.values.sum(axis=1, keepdims=True) / series_lengths
    )
    month, other = np.nonzero(edge_weights)
    per_month = {"n_values": block.present, "total": block.values, "excess": demeaned}
    yield {
        "month": block.columns[month],
        "other": block.columns[other],
        "link": edge_weights[month, other],
        **{
            name: cells.sum(axis=0)[month] * (month == other)
            for name, cells in per_month.items()
        },
    }


def _solve_month_effects(terms: pd.DataFrame) -> pd.DataFrame:
    edge_weights = (
        terms.pivot(index="month", columns="other", values="link").fillna(0).to_numpy()
    )
    months = terms[terms["month"] == terms["other"]].sort_values("month")
    n, total, demeaned_sums = (
        months[name].to_numpy() for name in ("n_values", "total", "excess")
    )
    laplacian = np.diag(edge_weights.sum(axis=1)) - edge_weights
    effects = np.empty(len(months))
    for component in _find_connected_components(edge_weights > 0):
        weights = n[component]
        # Effects are identified only up to a constant, so constrain their weighted mean to zero.
        lhs = (
            laplacian[np.ix_(component, component)]
            + np.outer(weights, weights) / weights.sum()
        )
        component_mean = total[component].sum() / weights.sum()
        effects[component] = component_mean + np.linalg.solve(
            lhs, demeaned_sums[component]
        )
    return pd.DataFrame(
        {
            SERVICE_ID: months[SERVICE_ID],
            MONTH_ID: months["month"],
            "n_values": n.astype(np.int64),
            "plain_mean": total / n,
            "adjusted_mean": effects,
        }
    )


def _find_connected_components(adjacency: np.ndarray) -> Iterator[np.ndarray]:
    unvisited = np.ones(len(adjacency), dtype=bool)
    while unvisited.any():
        component = adjacency[unvisited.argmax()]
        while (reachable := adjacency[component].any(axis=0)).sum() > component.sum():
            component = reachable
        unvisited &= ~component
        yield component
