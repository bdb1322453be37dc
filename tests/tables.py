"""Small input tables written out in a test."""

import datetime as dt

from plateflow.sources.tables import SCHEMAS


def table(spark, name, rows):
    """Rows of one of the library's tables; ISO texts become dates and times. Dealt over three partitions."""
    fields = SCHEMAS[name].fields

    def typed(value, field):
        kind = field.dataType.simpleString()
        if isinstance(value, str) and kind == "date":
            return dt.date.fromisoformat(value)
        if isinstance(value, str) and kind == "timestamp_ntz":
            return dt.datetime.fromisoformat(value)
        return value

    return spark.createDataFrame([tuple(map(typed, row, fields)) for row in rows], SCHEMAS[name]).repartition(3)


def rows(df, *order):
    """The rows of ``df`` as tuples, sorted by their text."""
    return sorted(map(tuple, df.select(*(order or df.columns)).collect()), key=repr)
