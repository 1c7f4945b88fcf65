"""A stop between landing rows and committing them leaves the table as it was."""

import os

import pytest
from floorledger.plans.load import load_pending, resume_loading, seed_raw
from floorledger.plans.warehouse import Warehouse
from floorledger.sources.tables import feed_files, feed_records, machine_days



def _ordered(rows):
    return sorted(rows, key=lambda r: tuple((x is None, str(x)) for x in r))


class Stop(RuntimeError):
    pass


def stop():
    raise Stop()


def test_interrupted_load_resumes_to_same_state(spark, small, scratch_dir):
    files, records = feed_files(spark, small), feed_records(spark, small)
    clean = Warehouse(spark, os.path.join(scratch_dir, "clean"))
    seed_raw(clean, machine_days(spark, small))
    load_pending(clean, files, records)

    wh = Warehouse(spark, os.path.join(scratch_dir, "stopped"))
    seed_raw(wh, machine_days(spark, small))
    before = wh.raw.versions()[-1]
    with pytest.raises(Stop):
        load_pending(wh, files, records, before_commit=stop)
    assert wh.raw.versions()[-1] == before
    assert len(wh.raw.unfinished_writes()) == 1
    info = resume_loading(wh, files, records)
    assert info["unfinished_writes"]
    assert _ordered(wh.raw.read().collect()) == _ordered(clean.raw.read().collect())
