"""Column names and types of the fuel log and its companion tables."""

from __future__ import annotations

from pyspark.sql import types as T

# The sixteen columns of a fuel log file, in the order a log file lists them.
LOG_COLUMNS = [
    "Date", "Vehicle_ID", "Vehicle_Type", "Driver_ID", "City", "State", "Fuel_Type",
    "Fuel_Quantity_Liters", "Fuel_Price_Per_Liter_INR", "Total_Fuel_Cost_INR",
    "Distance_KM", "Mileage_KMPL", "Maintenance_Cost_INR", "Department", "Route_Type",
    "Is_Fraud",
]

# Load bookkeeping added when a file is merged into the fuel log table.
LOAD_COLUMNS = ["upload_id", "loaded_at"]

ENTRY_COLUMNS = LOG_COLUMNS + LOAD_COLUMNS

DOUBLE_COLUMNS = [
    "Fuel_Quantity_Liters", "Fuel_Price_Per_Liter_INR", "Total_Fuel_Cost_INR",
    "Distance_KM", "Mileage_KMPL", "Maintenance_Cost_INR",
]

STRING_COLUMNS = [
    "Vehicle_ID", "Vehicle_Type", "Driver_ID", "City", "State", "Fuel_Type",
    "Department", "Route_Type",
]

# Categorical columns the fuel model encodes, in the order the encoder table lists them.
CATEGORY_COLUMNS = ["Vehicle_Type", "Fuel_Type", "City", "State", "Department", "Route_Type"]

# The six numeric measures the dashboard correlates.
MEASURE_COLUMNS = [
    "Fuel_Quantity_Liters", "Fuel_Price_Per_Liter_INR", "Total_Fuel_Cost_INR",
    "Distance_KM", "Mileage_KMPL", "Maintenance_Cost_INR",
]

LOG_SCHEMA = T.StructType(
    [T.StructField("Date", T.DateType())]
    + [
        T.StructField(c, T.DoubleType() if c in DOUBLE_COLUMNS else T.StringType())
        for c in LOG_COLUMNS[1:-1]
    ]
    + [T.StructField("Is_Fraud", T.IntegerType())]
)

ENTRY_SCHEMA = T.StructType(
    LOG_SCHEMA.fields
    + [T.StructField("upload_id", T.LongType()), T.StructField("loaded_at", T.TimestampType())]
)

UPLOAD_SCHEMA = T.StructType([
    T.StructField("upload_id", T.LongType()),
    T.StructField("uploaded_at", T.TimestampType()),
    T.StructField("file_name", T.StringType()),
    T.StructField("uploaded_by", T.StringType()),
    T.StructField("csv_text", T.StringType()),
])

ALERT_COLUMNS = [
    "Date", "Vehicle_ID", "City", "Fuel_Type", "Fuel_Quantity_Liters",
    "Total_Fuel_Cost_INR", "Distance_KM", "Mileage_KMPL", "Anomaly_Score",
]
