"""Exact nearest neighbours on two integer coordinates, without comparing all pairs.

The x axis is recursively bisected into segments. Within a segment, the path from a query point to a
candidate *via the segment's midpoint* splits into a term that depends only on the query and a term
that depends only on the candidate, so a running minimum along y finds the best candidate. That path
is never shorter than the Manhattan distance, and equals it in the segment whose midpoint separates
the two. The minimum over all segments is therefore exact, and costs one copy per point per bit of x.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sojourn.functions.logic import all_not_null
from sojourn.operators.grouping import Grouping
from sojourn.operators.scans import running_min
from sojourn.sources.scratch import checkpoint


def _replicate_per_level(points: DataFrame) -> DataFrame:
    """Replicate each point per bisection level, with its segment and distance to the midpoint."""
    min_x, max_x = points.agg(
        F.zeroifnull(F.min("_x")), F.zeroifnull(F.max("_x"))
    ).first()
    levels = F.sequence(F.lit(0), F.lit((max_x - min_x).bit_length()))
    return (
        points.withColumns(
            {"_level": F.explode(levels), "_offset": F.col("_x") - min_x}
        )
        .withColumn("_stretch", F.expr("shiftright(_offset, _level)"))
        .withColumn(
            "_middle", F.expr("shiftright(shiftleft(2 * _stretch + 1, _level), 1)")
        )
        .withColumn("_across", F.expr("abs(_offset - _middle)"))
    )


def join_nearest_neighbour(
    queries: DataFrame,
    candidates: DataFrame,
    blocking_keys: Sequence[str],
    x: str,
    y: str,
) -> DataFrame:
    """Join each query row to the nearest candidate in the same block, by Manhattan distance.

    A candidate may match several queries. Ties are broken by the candidate's other columns,
    ascending and in column order. Rows with a null blocking key or coordinate match nothing.

    Returns:
        ``queries`` with ``distance`` and the struct ``neighbour``, which holds the candidate's
        other columns. Both are null where the block has no candidate.
    """
    point_cols = [*blocking_keys, x, y]
    payload = F.struct(*(name for name in candidates.columns if name not in point_cols))
    points = checkpoint(
        candidates.select(*point_cols, payload.alias("_candidate"))
        .unionByName(queries.select(*point_cols), allowMissingColumns=True)
        .filter(all_not_null(*point_cols))
        .groupBy(*point_cols)
        .agg(
            F.min("_candidate").alias("_best"),
            F.expr("bool_or(_candidate IS NULL) AS _sought"),
        )
        .withColumns({"_x": F.col(x).cast("long"), "_y": F.col(y).cast("long")})
    )
    segments = Grouping.measure(points, *blocking_keys).and_by("_level", "_stretch")
    path_template = "IF(_best IS NULL, NULL, struct({} AS length, _best AS neighbour))"
    scanned = segments.scan(
        _replicate_per_level(points),
        ["_y", "_x"],
        _below=running_min(F.expr(path_template.format("_across - _y"))),
        _above=running_min(F.expr(path_template.format("_across + _y")), reverse=True),
    )
    shortest_path = F.expr("""least(
            IF(_below IS NULL, NULL,
               struct(_across + _below.length + _y AS distance, _below.neighbour)),
            IF(_above IS NULL, NULL,
               struct(_across + _above.length - _y AS distance, _above.neighbour)))""")
    nearest = (
        scanned.filter("_sought")
        .groupBy(*point_cols)
        .agg(F.min(shortest_path).alias("_way"))
    )
    matched = Grouping.measure(queries, *point_cols).attach(queries, nearest, "left")
    return matched.select(*queries.columns, "_way.*")
