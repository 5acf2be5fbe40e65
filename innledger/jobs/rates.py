"""Apply price changes to the price lists only. Existing sales keep their original price."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, max_by

from innledger.jobs.desk import handles
from innledger.operators.mutations import update_from
from innledger.sources.hotel import Changes, Hotel, calls
from innledger.sources.scratch import written

PRICED_KINDS = ("room_type", "hall", "menu_item")


@handles("reprice")
def update_rates(hotel: Hotel, requests: DataFrame) -> Changes:
    """Update each room type, hall and menu item to the rate from its latest price change."""
    latest_changes = (
        calls(requests, "reprice", "entry_id", "amount")
        .dropna()
        .groupBy("entry_id")
        .agg(
            max_by("amount", "seq").alias("amount"),
            count("*").alias("changes"),
            F.max("seq").alias("last_seq"),
        )
    )
    rates = written(
        hotel["master_list"]
        .filter(col("kind").isin(*PRICED_KINDS))
        .join(latest_changes, "entry_id", "left")
        .selectExpr(
            "entry_id",
            "kind",
            "rate AS old_rate",
            "coalesce(amount, rate) AS rate",
            "coalesce(changes, 0) AS changes",
            "last_seq",
        )
    )
    repriced = update_from(
        hotel["master_list"], rates.filter("changes > 0"), "entry_id"
    )
    return Changes(outputs={"results": rates}, upserted={"master_list": repriced})
