"""Patient identity linkage across source files."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortflow.functions.codes import code
from cohortflow.operators.graph import connected_groups
from cohortflow.sources.tables import KEY, Tables


def patient_identity_linkage(tb: Tables) -> DataFrame:
    """Persons as connected groups of records: same nid, or same facility, birth, sex and start.

    ``person_id`` is the least ``nid|accessfilepath`` of the group.
    """
    p = tb.t_paciente.withColumn("node", F.concat_ws("|", "nid", "accessfilepath"))
    by_nid = p.select("node", F.concat(F.lit("N:"), F.trim("nid")).alias("key"))
    attrs = [F.col("hdd"), F.col("datanasc").cast("string"), code("sexo"),
             F.col("datainiciotarv").cast("string")]
    complete = F.col("hdd").isNotNull() & F.col("datanasc").isNotNull() & \
        code("sexo").isNotNull() & F.col("datainiciotarv").isNotNull()
    by_attr = p.filter(complete).select("node", F.concat(F.lit("A:"), F.concat_ws("|", *attrs)).alias("key"))
    groups = connected_groups(by_nid.unionByName(by_attr))
    nodes = p.select(*KEY, "node").distinct()
    j = nodes.join(groups, "node", "inner")
    sizes = j.groupBy("group").agg(F.count(F.lit(1)).alias("group_size"))
    return j.join(sizes, "group").select(*KEY, F.col("group").alias("person_id"), "group_size")
