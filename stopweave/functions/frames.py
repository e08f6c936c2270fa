"""DataFrame helpers that keep expensive parses from being evaluated twice."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def keep_rows(df: DataFrame, condition: Column) -> DataFrame:
    """Filter rows without letting the optimizer push the condition below the parse.

    A plain ``where`` on an extraction column is pushed through the projection
    that computes it, and the whole page parse is inlined into the filter and
    evaluated twice. Filtering on the output of an outer generator keeps the
    condition above the projection, so the parse runs once.
    """
    flagged = df.select("*", F.explode_outer(F.array(F.when(condition, F.lit(True)))).alias("__keep"))
    return flagged.where(F.col("__keep")).drop("__keep")


def explode_kept(df: DataFrame, array_col: str, alias: str, *keep: str, position: str | None = None) -> DataFrame:
    """Explode an array computed by an expensive projection, one row per element.

    ``explode`` makes the optimizer infer a ``size(array) > 0`` filter and push
    it below the projection, re-running the parse inside the filter; the outer
    form infers nothing, and empty arrays are dropped on the generated column.
    """
    if position:
        out = df.select(*keep, F.posexplode_outer(array_col).alias(position, alias))
    else:
        out = df.select(*keep, F.explode_outer(array_col).alias(alias))
    return out.where(F.col(alias).isNotNull())
