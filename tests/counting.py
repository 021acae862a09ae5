"""Helper that shows how often a table is computed."""


def counted(spark, df):
    """The rows of ``df``, and an accumulator of how many of them were computed."""
    seen = spark.sparkContext.accumulator(0)

    def count(batches):
        for batch in batches:
            seen.add(batch.num_rows)
            yield batch

    return df.mapInArrow(count, df.schema), seen
