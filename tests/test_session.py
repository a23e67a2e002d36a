"""Session settings that bound what Python workers hold."""

import pyarrow as pa

from cohortflow.session import BATCH_SIZE, bound_python_batches


def test_long_texts_reach_python_in_small_batches(spark):
    def sizes(batches):
        for batch in batches:
            yield pa.RecordBatch.from_pydict({"id": [batch.nbytes]})

    own = spark.newSession()
    texts = own.range(0, 3000, 1, 1).selectExpr("id", "repeat('word ', 2000) as text")
    bound_python_batches(own, "2m")
    assert max(r["id"] for r in texts.mapInArrow(sizes, "id long").collect()) < 4e6
    bound_python_batches(own, "9m")  # a size that is set stays
    assert own.conf.get(BATCH_SIZE) == "2m"
