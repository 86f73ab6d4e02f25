"""The command-line runner writes a job's result as Parquet."""

import os
import subprocess
import sys
import tempfile

from stratum.__main__ import main
from stratum.jobs import JOBS
from stratum.plans import models as M
from stratum.plans.layers import raw_logs, run_load_ts
from stratum.schemas import ENTITIES
from stratum.sources.warehouse import Warehouse


def test_runner_writes_the_result(spark, data_root):
    out = tempfile.mkdtemp(prefix="stratum-cli-") + "/dim_date"
    assert main(["dim_date", f"{data_root}/sf0.001", out]) == 0
    assert spark.read.parquet(out).count() == JOBS["dim_date"](spark, f"{data_root}/sf0.001").count()


def test_another_process_continues_the_warehouse(spark, data_root):
    folder, root = f"{data_root}/sf0.001", tempfile.mkdtemp(prefix="stratum-cli-") + "/warehouse"
    first, second = run_load_ts(spark, folder, 4), run_load_ts(spark, folder, 6)
    path = os.pathsep.join([os.path.dirname(os.path.dirname(os.path.abspath(__file__))), os.environ.get("PYTHONPATH", "")])
    for until in (first, second):
        command = [sys.executable, "-m", "stratum", "refresh", folder, root, "--through", until.isoformat()]
        subprocess.run(command, check=True, env=os.environ | {"PYTHONPATH": path}, capture_output=True, timeout=300)
    wh, raw = Warehouse(spark, root), raw_logs(spark, folder)
    for e in ENTITIES:
        visible = raw[e.name].where(raw[e.name]["created_at"] <= second)
        bronze, silver = wh.read(f"bronze_{e.name}"), wh.read(f"silver_{e.name}")
        assert bronze.count() == visible.count() and bronze.exceptAll(visible).count() == 0
        assert silver.exceptAll(M.silver_from_log(visible, e)).count() == 0
        added = wh.read(f"bronze_{e.name}", newer_than=first)
        assert added.where(added["created_at"] <= first).count() == 0
    assert {r.run_id for r in wh.read("check_report").select("run_id").collect()} == set(range(1, 7))
