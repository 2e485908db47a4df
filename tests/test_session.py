"""Checkpoint folder resolution on a local session that names none."""

from __future__ import annotations

import os
import subprocess
import sys
import tempfile

REPO = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))

# Runs in a fresh process: the shared test session already names a checkpoint folder,
# and spark.checkpoint.dir cannot be changed once a context has started.
SCRIPT = """
from variantlab.session import checkpoint_dir, local_session
spark = local_session(cores=2, shuffle_partitions=2)
assert spark.sparkContext.getConf().get("spark.checkpoint.dir", None) is None
first = checkpoint_dir(spark)
assert first == checkpoint_dir(spark), "the folder must stay the same within a session"
assert spark.range(10).checkpoint(eager=True).count() == 10
print("FOLDER", first)
spark.stop()
"""


def test_local_session_without_setting_gets_private_folder():
    conf_dir = tempfile.mkdtemp(prefix="variantlab-empty-conf-")
    env = {**os.environ, "SPARK_CONF_DIR": conf_dir, "PYTHONPATH": REPO}
    done = subprocess.run([sys.executable, "-c", SCRIPT], env=env, cwd=REPO, capture_output=True,
                          text=True, timeout=300)
    assert done.returncode == 0, done.stderr[-2000:]
    assert "variantlab-checkpoints-" in done.stdout
