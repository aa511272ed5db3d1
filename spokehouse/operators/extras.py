"""Reports on the ``extra`` JSON column of stored and archived rows, which staging drops."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokehouse.functions import json_values as js
from spokehouse.functions.measures import percent
from spokehouse.functions.times import utc_date
from spokehouse.operators.rows import latest_per_key, with_columns_evaluated_once
from spokehouse.operators.staging import parse_timestamps
from spokehouse.schemas import READING_KEY, STATION_KEY


def _with_extra_fields(df: DataFrame, *field_names: str) -> DataFrame:
    """Add the named fields of ``extra`` as variants; null where it is missing or malformed."""
    parsed = df.withColumn("document", F.expr(js.parse_document("extra")))
    return parsed.selectExpr(
        "*", *(f"{js.at('document', name)} AS {name}" for name in field_names)
    )


def ebike_share(lake_rows: DataFrame) -> DataFrame:
    """Compute the e-bike share per city and day, from readings with ``0 <= ebikes <= free_bikes``."""
    readings = with_columns_evaluated_once(
        _with_extra_fields(parse_timestamps(lake_rows), "ebikes"),
        {"ebikes": js.to_integer("ebikes")},
    )
    return (
        readings.withColumn("reports", F.expr("ebikes BETWEEN 0 AND free_bikes"))
        .groupBy("city", utc_date("reported_at").alias("date"))
        .agg(
            F.expr("count(*) AS readings"),
            F.expr("count_if(reports) AS reporting"),
            F.expr("sum(IF(reports, ebikes, 0)) AS total_ebikes"),
            F.expr("sum(IF(reports, free_bikes, 0)) AS total_bikes"),
        )
        .withColumn("percent_ebikes", percent("total_ebikes", "total_bikes"))
    )


def payment_coverage(store_rows: DataFrame) -> DataFrame:
    """Count the stations per city that accept each payment method in their latest snapshot."""
    latest = latest_per_key(
        store_rows.select(*READING_KEY, "extra"), STATION_KEY, ["reported_at"]
    )
    normalized_method = f"lower(trim({js.cast_strict('item', 'string')}))"
    methods_expr = f"array_distinct(transform(try_cast(payment AS array<variant>), item -> {normalized_method}))"
    method_counts = (
        _with_extra_fields(latest, "payment", "payment_terminal")
        .selectExpr(
            "city",
            f"{js.cast_strict('payment_terminal', 'boolean')} AS terminal",
            f"explode({methods_expr}) AS method",
        )
        .filter("method != ''")
        .groupBy("city", "method")
        .agg(
            F.count("*").alias("stations"),
            F.count_if("terminal").alias("with_terminal"),
        )
    )
    city_totals = store_rows.groupBy("city").agg(
        F.count_distinct("station_id").alias("city_stations")
    )
    return (
        method_counts.join(city_totals, "city")
        .withColumn("percent_of_city", percent("stations", "city_stations"))
        .drop("city_stations")
    )
