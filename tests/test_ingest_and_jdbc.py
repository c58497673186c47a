import os
import uuid


from rulepipe.operators.reshape import pivot_max
from rulepipe.streaming.incremental import ingest_available, read_target

HEADER = (
    "facility_id,borrower_id,stress_test_model,version_key,as_of_date,book,sector_code,country_code,currency,"
    "exposure_amount,undrawn_amount,pd,lgd,rating,maturity_date,is_active,loaded_at,comments"
)


def test_pivot_null_value_gets_a_null_column(spark):
    cells = spark.createDataFrame([(1, "a", 1), (1, None, 7)], "g int, c string, v int")
    out = pivot_max(cells, ["g"], "c", "v")
    assert out.columns == ["g", "null", "a"] and out.first() == (1, 7, 1)


def test_streaming_ingest_takes_each_file_once_across_restarts(spark, scratch):
    schema = "k int, v string"
    landing, target, ckpt = (os.path.join(scratch, p) for p in ("landing", "target", "ckpt"))
    os.makedirs(landing)
    import pyarrow as pa
    import pyarrow.parquet as pq

    def land(i, rows):
        pq.write_table(pa.table({"k": pa.array([r[0] for r in rows], pa.int32()), "v": pa.array([r[1] for r in rows], pa.string())}),
                       os.path.join(landing, f"f{i}.parquet"))

    land(0, [(1, "a"), (1, "a")])
    ingest_available(spark, landing, target, ckpt, schema)
    land(1, [(2, None)])
    ingest_available(spark, landing, target, ckpt, schema)
    ingest_available(spark, landing, target, ckpt, schema)
    land(2, [(3, "c")])
    ingest_available(spark, landing, target, ckpt, schema)
    got = sorted(map(tuple, read_target(spark, target, schema).collect()), key=str)
    assert got == sorted([(1, "a"), (1, "a"), (2, None), (3, "c")], key=str)
