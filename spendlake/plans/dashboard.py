"""Dashboard refresh for one filter selection.

Builds the slice once (persisted, since seven datasets read it), then the
filter lists, the headline figures and the six filtered datasets.
"""

from __future__ import annotations

import functools

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendlake.operators import slices


def dashboard_refresh(
    t: DataFrame,
    titulares: list[str] | None = None,
    categorias: list[str] | None = None,
    ano_inicio: int | None = None,
    ano_fim: int | None = None,
    top_n: int = 10,
) -> dict[str, DataFrame]:
    """All datasets of one dashboard view, by name. The caller unpersists ``slice`` when done."""
    s = slices.slice_transactions(t, titulares, categorias, ano_inicio, ano_fim).persist(StorageLevel.MEMORY_AND_DISK)
    return {
        "slice": s,
        "filtros": slices.filter_domains(t),
        "kpis": slices.slice_kpis(s),
        "evolucao_mensal": slices.slice_monthly(s),
        "categorias": slices.slice_categories(s),
        "titulares": slices.slice_holders(s),
        "dia_semana": slices.slice_weekdays(s),
        "parcelamento": slices.slice_installments(s),
        "top_estabelecimentos": slices.slice_top_merchants(s, top_n),
    }


def as_one_table(views: dict[str, DataFrame]) -> DataFrame:
    """(conjunto, dados): every row of every dataset of a refresh, as JSON with the dataset's own columns."""
    parts = [
        df.select(F.lit(name).alias("conjunto"), F.to_json(F.struct(*df.columns), {"ignoreNullFields": "false"}).alias("dados"))
        for name, df in views.items() if name != "slice"
    ]
    return functools.reduce(DataFrame.unionByName, parts)
