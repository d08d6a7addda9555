"""A segmentation run that is killed in one process is finished by another."""

import json
import os
import subprocess
import sys
from pathlib import Path

from hinterland.plans.segmentation import site_segmentation_end_to_end

RUN = """
import json, os, signal, sys
from hinterland.plans.segmentation import Segmentation
from hinterland.session import build_session
from hinterland.sources.workspace import Workspace

warehouse, base, stop_at = sys.argv[1:]
spark = build_session(master="local[4]", conf={"spark.sql.warehouse.dir": warehouse})
commit = Workspace._commit

def stopping(ws, table, *args):
    if table == stop_at:
        os.kill(os.getpid(), signal.SIGKILL)  # the rows are written, the commit is not
    commit(ws, table, *args)

Workspace._commit = stopping
run = Segmentation(spark, base, Workspace(spark, "segmentation"))
print("FINISHED", json.dumps(sorted(run.finished())))
print("ROWS", json.dumps(sorted([r.StoreID, r.Cluster, r.K10Totalpop] for r in run.run().collect())))
"""


def run(tmp_path, base, stop_at):
    environment = os.environ | {"PYTHONPATH": str(Path(__file__).resolve().parents[1])}
    command = [sys.executable, "-c", RUN, str(tmp_path / "warehouse"), base, stop_at]
    done = subprocess.run(command, capture_output=True, text=True, env=environment, timeout=600)
    return dict(line.split(" ", 1) for line in done.stdout.splitlines() if line.startswith(("FINISHED", "ROWS")))


def test_another_process_finishes_the_run(spark, data_dir, tmp_path):
    base = str(data_dir / "sf0.001")
    first = run(tmp_path, base, "PVT_Conflated")
    assert json.loads(first["FINISHED"]) == [] and "ROWS" not in first
    second = run(tmp_path, base, "K10Raw")
    assert "pivot_census_topics" in json.loads(second["FINISHED"]) and "ROWS" not in second
    third = run(tmp_path, base, "none")
    assert "attach_area_geography" in json.loads(third["FINISHED"])
    whole = site_segmentation_end_to_end(spark, base)
    assert json.loads(third["ROWS"]) == sorted([r.StoreID, r.Cluster, r.K10Totalpop] for r in whole.collect())
