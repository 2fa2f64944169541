"""The list of carcasses missing from the export history, in several orders of arrival and over restarts."""

import pytest

from tests.test_streaming import bag, run, write_batches
from weighline.sources import slots
from weighline.streaming.sources import table_stream
from weighline.streaming.unexported import UNEXPORTED, carcass_changes, read_unexported, unexported_carcasses_stream


def expected(weighings, exports):
    exported = {x[0] for x in exports.select("element_id").collect()}
    last = {}
    for row in weighings.where("scale_id in (48, 49) and element_id <> 0").collect():
        if row.element_id not in exported and row.weighing_id > last.get(row.element_id, (0, -1))[1]:
            last[row.element_id] = (row.element_id, row.weighing_id, row.scale_id, row.net_weight, row.created_at)
    return set(last.values())


@pytest.mark.parametrize("order", ["exports first", "exports last", "mixed"])
def test_same_list_for_any_order_and_after_restarts(spark, scratch, odd, order):
    weighings, exports = odd
    weighings, exports = weighings.where("weighing_id % 4 = 0"), exports.where("element_id is null or element_id % 3 < 2")
    readings_in, exports_in = f"{scratch}/weighings", f"{scratch}/exports"
    steps = [("weighings", weighings.where("weighing_id % 8 = 0"), readings_in, 0), ("weighings", weighings.where("weighing_id % 8 > 0"), readings_in, 5)]
    records = [("carcass_exports", exports, exports_in, 0)]
    steps = {"exports first": records + steps, "exports last": steps + records, "mixed": steps[:1] + records + steps[1:]}[order]
    for folder, name in ((readings_in, "weighings"), (exports_in, "carcass_exports")):
        write_batches((weighings if name == "weighings" else exports).limit(0), name, folder, 1, start=99)
    for name, rows, folder, first in steps:
        write_batches(rows, name, folder, 2, start=first)
        streams = [table_stream(spark, f, n, max_files_per_trigger=1) for f, n in ((readings_in, "weighings"), (exports_in, "carcass_exports"))]
        run(unexported_carcasses_stream(*streams, f"{scratch}/list", f"{scratch}/ck"))
    found = [tuple(x) for x in read_unexported(spark, f"{scratch}/list").collect()]
    assert len(found) == len(set(found))
    assert set(found) == expected(weighings, exports)


def test_an_export_takes_its_carcass_off(spark, odd):
    weighings, exports = odd
    rows = carcass_changes(weighings, exports.limit(0), (48, 49)).where("not exported")
    assert rows.count() == weighings.where("scale_id in (48, 49) and element_id <> 0").select("element_id").distinct().count()
    assert carcass_changes(weighings, weighings.select("element_id"), (48, 49)).where("not exported").count() == 0


def test_a_stopped_write_leaves_the_earlier_version(spark, scratch):
    path = f"{scratch}/table"
    row = spark.createDataFrame([(1, 2, 48, None, None)], UNEXPORTED)
    assert slots.current(spark, path) is None
    slots.publish(spark, path, lambda folder: row.write.mode("overwrite").parquet(folder), "first")

    def stop(folder):
        row.limit(0).write.mode("overwrite").parquet(folder)
        raise InterruptedError

    for _ in range(2):
        with pytest.raises(InterruptedError):
            slots.publish(spark, path, stop)
        assert slots.current(spark, path)[::2] == (1, "first")
        assert bag(read_unexported(spark, path)) == bag(row)
    slots.publish(spark, path, lambda folder: row.union(row).write.mode("overwrite").parquet(folder))
    assert read_unexported(spark, path).count() == 2
