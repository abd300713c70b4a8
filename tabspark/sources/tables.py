"""Declared schemas of the analysed tables and a reader that enforces them.

Reading with the declared schema (rather than inferring it) keeps column
types stable across files and scales and lets Parquet push filters and
prune columns at the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_D = T.DoubleType()
_S = T.StringType()
_L = T.LongType()
_I = T.IntegerType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


WEATHER_MEASURES = [
    "MinTemp", "MaxTemp", "Rainfall", "Evaporation", "Sunshine", "WindGustSpeed",
    "WindSpeed9am", "WindSpeed3pm", "Humidity9am", "Humidity3pm", "Pressure9am",
    "Pressure3pm", "Cloud9am", "Cloud3pm", "Temp9am", "Temp3pm",
]

WEATHER_OBS = _schema(
    ("station_id", _L), ("Date", _S), ("Location", _S),
    ("MinTemp", _D), ("MaxTemp", _D), ("Rainfall", _D), ("Evaporation", _D), ("Sunshine", _D),
    ("WindGustDir", _S), ("WindGustSpeed", _D), ("WindDir9am", _S), ("WindDir3pm", _S),
    ("WindSpeed9am", _D), ("WindSpeed3pm", _D), ("Humidity9am", _D), ("Humidity3pm", _D),
    ("Pressure9am", _D), ("Pressure3pm", _D), ("Cloud9am", _D), ("Cloud3pm", _D),
    ("Temp9am", _D), ("Temp3pm", _D), ("RainToday", _S), ("RainTomorrow", _S),
    ("ingested_at", T.TimestampNTZType()),
)

BANK_CONTACTS = _schema(
    ("contact_id", _L), ("age", _L), ("job", _S), ("marital", _S), ("education", _S),
    ("credit_default", _S), ("housing", _S), ("loan", _S), ("contact", _S), ("month", _S),
    ("day_of_week", _S), ("duration", _L), ("campaign", _L), ("pdays", _L), ("previous", _L),
    ("poutcome", _S), ("emp_var_rate", _D), ("cons_price_idx", _D), ("cons_conf_idx", _D),
    ("euribor3m", _D), ("nr_employed", _D), ("y", _I),
)

PASSENGERS = _schema(
    ("PassengerId", _L), ("Survived", _I), ("Pclass", _I), ("Name", _S), ("Sex", _S),
    ("Age", _D), ("SibSp", _I), ("Parch", _I), ("Ticket", _S), ("Fare", _D),
    ("Cabin", _S), ("Embarked", _S),
)

SCHEMAS: dict[str, T.StructType] = {
    "weather_obs": WEATHER_OBS,
    "bank_contacts": BANK_CONTACTS,
    "passengers_train": PASSENGERS,
    "passengers_test": PASSENGERS,
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one table of ``data_dir`` with its declared schema (columns in declared order)."""
    schema = SCHEMAS.get(name)
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(data_dir, name))
