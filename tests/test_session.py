import os
import subprocess
import sys

SCRIPT = """
import sys
from logweave.plans import words
from logweave.session import build_session, shared_dir
spark = build_session("local[2]")
assert spark.conf.get("spark.checkpoint.dir", None) is None
assert words.word_count_log(spark, sys.argv[1]).count() > 0
assert shared_dir(spark) == shared_dir(spark)
"""


def test_writing_jobs_run_where_no_checkpoint_folder_is_set(data_root, tmp_path):
    env = os.environ | {"SPARK_CONF_DIR": str(tmp_path), "PYTHONPATH": os.pathsep.join(sys.path)}
    env.pop("PYSPARK_SUBMIT_ARGS", None)
    run = [sys.executable, "-c", SCRIPT, os.path.join(data_root, "sf0.001")]
    done = subprocess.run(run, env=env, cwd=tmp_path, capture_output=True, text=True, timeout=300)
    assert done.returncode == 0, done.stderr[-2000:]
