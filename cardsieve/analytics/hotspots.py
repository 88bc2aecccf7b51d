"""Fraud rates within a radius of each postcode."""

from itertools import product

from pyspark.sql import DataFrame

from cardsieve.functions import exprs
from cardsieve.functions.geo import EARTH_RADIUS_KM, distance_km, unit_vector
from cardsieve.functions.numbers import double
from cardsieve.functions.rules import IS_FRAUD
from cardsieve.operators.places import filter_geocoded
from cardsieve.operators.relational import attach
from cardsieve.storage import scratch


def find_neighbours(points: DataFrame, radius_km: float) -> DataFrame:
    """Pair each ``centre`` with every ``point`` within ``radius_km``, including itself.

    The spatial self-join uses a 3D grid with cells as wide as the radius, so each point searches only 27 cells.
    """
    cells_per_unit = double(EARTH_RADIUS_KM / radius_km)
    axes = unit_vector("lat", "lon")
    indexed_points = points.selectExpr(
        "*",
        *(
            f"floor({value} * {cells_per_unit}) AS {axis}"
            for axis, value in axes.items()
        ),
    )
    offsets = ", ".join(
        f"struct({x} AS dx, {y} AS dy, {z} AS dz)"
        for x, y, z in product((-1, 0, 1), repeat=3)
    )
    centres = indexed_points.selectExpr("*", f"inline(array({offsets}))").selectExpr(
        "point AS centre",
        "lat AS centre_lat",
        "lon AS centre_lon",
        *(f"{axis} + d{axis} AS {axis}" for axis in axes),
    )
    is_within_radius = f"{distance_km('centre_lat', 'centre_lon', 'lat', 'lon')} <= {double(radius_km)}"
    return (
        attach(centres, indexed_points, *axes, how="inner")
        .where(is_within_radius)
        .select("centre", "point")
    )


def find_fraud_hotspots(
    ledger: DataFrame, postcodes: DataFrame, radius_km: float = 25
) -> DataFrame:
    """Count transactions, fraud transactions and defrauded cards within ``radius_km`` of each geocoded postcode.

    Postcodes are deduplicated by coordinates, and the ledger is pre-aggregated before the neighbour join fans out.
    """
    geocoded = filter_geocoded(postcodes)
    points = geocoded.groupBy("lat", "lon").agg(
        *exprs("min(postcode) AS point", "count(*) AS area_postcodes")
    )
    postcode_to_point = geocoded.join(points, ["lat", "lon"]).select(
        "postcode", "point"
    )
    neighbours = scratch.materialize(find_neighbours(points, radius_km))

    counts = ledger.groupBy(
        "postcode", *exprs(f"if({IS_FRAUD}, card_id, NULL) AS victim")
    )
    counts = counts.agg(*exprs("count(*) AS transactions"))
    counts = scratch.materialize(
        attach(counts, postcode_to_point, "postcode", how="inner")
    )
    count_cols = ("area_postcodes", "transactions", "fraud_transactions")
    sum_exprs = exprs(*(f"coalesce(sum({name}), 0) AS {name}" for name in count_cols))
    point_totals = (
        counts.selectExpr(
            "point",
            "transactions",
            "if(victim IS NULL, 0, transactions) AS fraud_transactions",
        )
        .unionByName(points.select("point", "area_postcodes"), allowMissingColumns=True)
        .groupBy("point")
        .agg(*sum_exprs)
    )
    area_totals = (
        neighbours.join(point_totals, "point").groupBy("centre").agg(*sum_exprs)
    )
    victims = attach(
        counts.where("victim IS NOT NULL"), neighbours, "point", how="inner"
    ).groupBy("centre")
    area_totals = area_totals.join(
        victims.agg(*exprs("count(DISTINCT victim) AS fraud_cards")), "centre", "left"
    )
    return attach(
        postcode_to_point, area_totals.withColumnRenamed("centre", "point"), "point"
    ).selectExpr(
        "postcode",
        *count_cols,
        "coalesce(fraud_cards, 0) AS fraud_cards",
        "try_divide(fraud_transactions, transactions) AS fraud_rate",
    )
