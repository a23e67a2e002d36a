"""The snapshot loader keeps values, rejects changed schemas and replaces a snapshot whole."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from cohortflow.sources import snapshot
from cohortflow.sources.tables import SCHEMAS


def test_values_schema_and_rerun(spark, data_dir, scratch):
    root, out = scratch / "in", str(scratch / "out")
    root.mkdir()
    for name in SCHEMAS:
        t = pq.read_table(data_dir / "sf0.001" / f"{name}.parquet").slice(0, 20)
        pq.write_table(t, root / f"{name}.parquet")
    adults = pq.read_table(root / "t_adulto.parquet")
    at = adults.schema.get_field_index("nid")
    nids = ["A ", " "] + [f"N{i}" for i in range(adults.num_rows - 2)]
    pq.write_table(adults.set_column(at, adults.schema.field(at), pa.array(nids, adults.schema.field(at).type)), root / "t_adulto.parquet")
    snapshot.load_snapshot(spark, str(root), out)
    got = {r["nid"] for r in snapshot.scan_snapshot(spark, out, "t_adulto", "2020-03-20").collect()}
    assert "A " in got and " " not in got
    bad = snapshot.scan_snapshot(spark, out, "_quarantine", "2020-03-20").filter("table_name = 't_adulto'")
    assert bad.count() == 1
    pq.write_table(adults.slice(2), root / "t_adulto.parquet")
    snapshot.load_snapshot(spark, str(root), out)
    assert snapshot.scan_snapshot(spark, out, "_quarantine", "2020-03-20").filter("table_name = 't_adulto'").count() == 0
    pq.write_table(adults.drop_columns(["nid"]), root / "t_adulto.parquet")
    with pytest.raises(snapshot.SchemaMismatch):
        snapshot.snapshot_counts(spark, str(root))
