"""Message logs made up for the tests."""

import datetime as dt


def make_log(spark, values, start_ms=1709280000000, partition=0):
    """A message log of the given values at consecutive offsets, one second apart."""
    rows = [(None, v, "orders_raw", partition, i,
             dt.datetime.fromtimestamp((start_ms + 1000 * i) / 1000, dt.timezone.utc))
            for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "key string, value string, topic string, partition int, "
                                       "offset bigint, timestamp timestamp")
