"""Session settings: submit-time settings win over the recommended cluster settings."""

import json
import os
import subprocess
import sys
from pathlib import Path

from finpulse.session import TARGET_PARTITION_BYTES, shuffle_partitions_for

REPO = Path(__file__).resolve().parents[1]

PROBE = """
import json
from finpulse.session import build_session
spark = build_session("settings-probe", input_bytes=10**15)
conf = spark.conf
print(json.dumps({
    "shuffle": conf.get("spark.sql.shuffle.partitions"),
    "advisory": conf.get("spark.sql.adaptive.advisoryPartitionSizeInBytes"),
}))
spark.stop()
"""


def test_submitted_settings_are_kept_and_unset_ones_are_filled():
    env = dict(os.environ)
    env["PYTHONPATH"] = os.pathsep.join(p for p in [str(REPO), env.get("PYTHONPATH", "")] if p)
    env["PYSPARK_SUBMIT_ARGS"] = (
        "--master local[2] --conf spark.ui.enabled=false --conf spark.sql.shuffle.partitions=17 pyspark-shell"
    )
    out = subprocess.run([sys.executable, "-c", PROBE], env=env, capture_output=True, text=True, timeout=300)
    assert out.returncode == 0, out.stderr[-2000:]
    got = json.loads(out.stdout.strip().splitlines()[-1])
    assert got["shuffle"] == "17"
    assert got["advisory"] == str(TARGET_PARTITION_BYTES)


def test_shuffle_partitions_grow_with_input():
    assert shuffle_partitions_for(0) == 200
    assert shuffle_partitions_for(100 * 1024**4) == 100 * 1024**4 // TARGET_PARTITION_BYTES
