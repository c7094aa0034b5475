"""Helpers for temporarily overriding Spark session settings in tests."""

from contextlib import contextmanager

from coterie.session import HOT_KEY_ROWS_SETTING

# Force small tables through the large-scale code paths: broadcast joins are disabled and hubs are salted.
LARGE_SCALE_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    HOT_KEY_ROWS_SETTING: "1",
}


@contextmanager
def settings(spark, values):
    original_values = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_values.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)
