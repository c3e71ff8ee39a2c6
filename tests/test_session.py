"""Session helpers: defaults of a built session and the shared folder rules."""

import os
import subprocess
import sys
import textwrap

from tessera.session import fresh_folder, shared_dir


def test_build_session_defaults_in_a_fresh_process(tmp_path):
    script = textwrap.dedent(
        f"""
        import sys
        sys.path.insert(0, {os.path.dirname(os.path.dirname(os.path.abspath(__file__)))!r})
        from tessera.session import build_session, shared_dir
        spark = build_session(master="local[2]", conf={{"spark.checkpoint.dir": {str(tmp_path / "ck")!r}}})
        assert spark.conf.get("spark.ui.enabled") == "false"
        assert spark.conf.get("spark.sql.adaptive.enabled") == "true"
        assert {str(tmp_path / "ck")!r} in shared_dir(spark)
        spark.stop()
        print("ok")
        """
    )
    out = subprocess.run([sys.executable, "-c", script], capture_output=True, text=True, timeout=300)
    assert out.stdout.strip().endswith("ok"), out.stderr[-2000:]


def test_fresh_folders_are_new_and_under_the_shared_dir(spark):
    base = shared_dir(spark)
    a, b = fresh_folder(spark, "x"), fresh_folder(spark, "x")
    assert a != b and a.startswith(base.rstrip("/")) and b.startswith(base.rstrip("/"))


def test_shared_dir_is_stable(spark):
    assert shared_dir(spark) == shared_dir(spark)
