"""Read aggregated rows from a relational database over JDBC, in parallel partitions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Per-record maxima the retention base needs, computed inside the database so
# only one row per record crosses the connection.
RETENTION_BASE_QUERY = """
SELECT p.nid, p.accessfilepath, p.hdd, p.datainiciotarv,
       t.max_pickup, t.max_next_pickup, s.max_consultation, s.max_next_consultation
FROM t_paciente p
LEFT JOIN (SELECT nid, accessfilepath, MAX(datatarv) AS max_pickup, MAX(dataproxima) AS max_next_pickup
           FROM t_tarv GROUP BY nid, accessfilepath) t
  ON t.nid = p.nid AND t.accessfilepath = p.accessfilepath
LEFT JOIN (SELECT nid, accessfilepath, MAX(dataseguimento) AS max_consultation,
                  MAX(dataproximaconsulta) AS max_next_consultation
           FROM t_seguimento GROUP BY nid, accessfilepath) s
  ON s.nid = p.nid AND s.accessfilepath = p.accessfilepath
"""


def scan_jdbc(spark: SparkSession, url: str, query: str, partition_column: str,
              lower: int, upper: int, partitions: int, properties: dict | None = None) -> DataFrame:
    """Pull a projected or aggregated query, split into ``partitions`` ranges of a numeric column."""
    reader = (spark.read.format("jdbc").option("url", url)
              .option("dbtable", f"({query}) q")
              .option("partitionColumn", partition_column)
              .option("lowerBound", str(lower)).option("upperBound", str(upper))
              .option("numPartitions", str(partitions)))
    for k, v in (properties or {}).items():
        reader = reader.option(k, v)
    return reader.load()
