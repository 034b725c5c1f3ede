"""Schema for ride API records."""

from __future__ import annotations

from pyspark.sql.types import ArrayType, StructType

PICKUP_KEY = "Trip_Pickup_DateTime"
DROPOFF_KEY = "Trip_Dropoff_DateTime"

# Field names exactly as the API returns them, with their storage types.
RIDE_SCHEMA = (
    StructType()
    .add("vendor_name", "string")
    .add(PICKUP_KEY, "timestamp_ntz")
    .add(DROPOFF_KEY, "timestamp_ntz")
    .add("Passenger_Count", "long")
    .add("Trip_Distance", "double")
    .add(
        "Payment",
        StructType()
        .add("Type", "string")
        .add("Fare_Amt", "double")
        .add("Tip_Amt", "double"),
    )
    .add("driverNote", "string")
    .add("Rate_Code", "string")
    .add(
        "Surcharges", ArrayType(StructType().add("Kind", "string").add("Amt", "double"))
    )
)
