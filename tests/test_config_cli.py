"""Output folders below the checkpoint root, and the command-line job list."""

from __future__ import annotations

from editscope import __main__ as cli
from editscope.config import RECOMMENDED_CONF, checkpoint_root, run_dir


def test_run_dirs_are_fresh_and_below_the_checkpoint_root(spark):
    root = checkpoint_root(spark)
    a, b = run_dir(spark, "job"), run_dir(spark, "job")
    assert a != b and a.startswith(root) and b.startswith(root)


def test_cli_runs_a_job(spark, data_root, capsys):
    keys = [k for k in RECOMMENDED_CONF if k.startswith("spark.sql.")]
    before = {k: spark.conf.get(k, None) for k in keys}
    try:
        cli.main(["top_articles", f"{data_root}/sf0.001", "--show", "3"])
    finally:
        for k, v in before.items():  # leave the shared test session as it was
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)
    out = capsys.readouterr().out
    assert "article_title" in out and "edit_count" in out
