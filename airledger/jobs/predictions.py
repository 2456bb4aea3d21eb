"""JSON writer for hourly predictions, in the form ``{"target": {station: {time: value}}}``."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    concat,
    format_string,
    isnull,
    lag,
    lead,
    lit,
    map_from_entries,
    sort_array,
    struct,
    when,
)

from airledger.distributed.frames import union_all
from airledger.functions.clock import month_start, time_key
from airledger.sources.documents import to_json_members, entry_prefix, write_document


def write_predictions(
    requests: DataFrame,
    predictions: DataFrame,
    value_col: str,
    output_dir: str,
    file_name: str,
) -> None:
    """Write the predictions for one request per station. Stations with none map to ``{}``.

    Each entry is serialised in monthly fragments, so a request can span any time range. The
    opening fragment comes from the request row and has a null month.
    """
    pair = struct(time_key("ts"), value_col).alias("pair")
    hourly_df = predictions.select(
        "station_code", month_start("ts").alias("month"), pair
    )
    hours_json = to_json_members(map_from_entries(sort_array(collect_list("pair"))))
    by_month = union_all([hourly_df, requests.select("station_code")]).groupBy(
        "station_code", "month"
    )
    by_month = by_month.agg(hours_json.alias("hours")).repartitionByRange(
        "station_code"
    )

    station_window = Window.partitionBy("station_code").orderBy("month")
    is_first_station = (
        col("station_code") == requests.select(F.min("station_code")).scalar()
    )
    prefix = concat(
        entry_prefix(is_first_station), format_string('"%d":{', "station_code")
    )
    text = (
        when(isnull("month"), prefix)
        .when(lag("month").over(station_window).isNull(), col("hours"))
        .otherwise(concat(lit(","), "hours"))
    )
    suffix = when(lead("month").over(station_window).isNull(), "}").otherwise("")
    fragments = by_month.withColumn("text", concat(text, suffix))
    fragments = fragments.sortWithinPartitions("station_code", "month")
    write_document(fragments.select("text"), output_dir, file_name)
