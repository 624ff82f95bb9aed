"""The next document of each one in the order of their ids, without sorting all of them in one place."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

#: Stands for a missing id: below all others.
NO_ID = -(1 << 63)


def with_next(docs: DataFrame, columns: Sequence[str]) -> DataFrame:
    """The rows of ``docs`` with ``next_<column>`` of the next document by descending doc_id; after the last comes the first.

    Rows without an id come last; rows with the same id follow each other in the order of ``columns``,
    which tell them apart as far as the result goes. A lone document is its own next one.

    Ranges of ids are ordered each for itself. The first document of a range also goes to the range
    before it, where it only serves as the next one.
    """
    docs = docs.withColumn("__id", F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)))
    ranges = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    top = docs.agg(F.max("__id")).first()[0]
    if top is None:
        return docs.drop("__id").withColumns({f"next_{c}": F.col(c) for c in columns})
    cuts = docs.where("doc_id IS NOT NULL").approxQuantile("__id", [(i + 1) / ranges for i in range(ranges)], 0.1 / ranges)
    heads = [top, *sorted({int(h) for h in cuts if h < top}, reverse=True)]
    place = F.size(F.filter(F.lit(heads), lambda h: h >= F.col("__id"))) - 1
    is_head = F.col("__id") == F.get(F.lit(heads), place)
    before = F.pmod(place - 1, F.lit(len(heads)))
    own, extra = F.struct(place.alias("__range"), F.lit(False).alias("__extra")), F.struct(before.alias("__range"), F.lit(True).alias("__extra"))
    rows = docs.select("*", F.inline(F.when(is_head, F.array(own, extra)).otherwise(F.array(own))))
    order = Window.partitionBy("__range").orderBy("__extra", F.desc("__id"), *columns)
    return rows.withColumns({f"next_{c}": F.lead(c).over(order) for c in columns}).where("NOT __extra").drop("__id", "__range", "__extra")
