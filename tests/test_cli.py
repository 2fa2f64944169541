import os

from weighline.__main__ import main
from weighline.plans import landed


def test_cli_writes_a_report(spark, data_dir, scratch):
    folder = os.path.join(data_dir, "odd")
    main(["mode_share", "--folder", folder, "--out", f"{scratch}/out"])
    got = sorted((tuple(x) for x in spark.read.parquet(f"{scratch}/out").collect()), key=repr)
    assert got == sorted((tuple(x) for x in landed.mode_share(spark, folder).collect()), key=repr)


def test_rerun_of_full_landing_replaces_every_date_under_scale_settings(spark, scratch):
    from pyspark.sql import functions as F

    from tests.fixtures import weighings
    from weighline.session import apply_scale_settings
    from weighline.sources import landing

    apply_scale_settings(spark)
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    try:
        w = weighings(spark)
        landing.land_weighings(w, f"{scratch}/landed")
        out = landing.land_weighings(w.where(F.col("created_at") >= "2021-04-14"), f"{scratch}/landed")
        assert out.where(F.col("created_date") < "2021-04-14").count() == 0
    finally:
        spark.conf.set("spark.sql.sources.partitionOverwriteMode", "static")
        spark.conf.set("spark.sql.shuffle.partitions", "8")
