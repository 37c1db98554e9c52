"""Scratch folders and names are fresh for every call."""

from quarry.session import ensure_checkpoint_dir, scratch_dir, unique_name


def test_scratch_dirs_are_unique_and_under_the_checkpoint_root(spark):
    root = ensure_checkpoint_dir(spark).rstrip("/")
    a, b = scratch_dir(spark, "job"), scratch_dir(spark, "job")
    assert a != b
    assert a.startswith(f"{root}/quarry/job-") and b.startswith(f"{root}/quarry/job-")


def test_unique_names_are_catalog_safe(spark):
    names = {unique_name("t") for _ in range(50)}
    assert len(names) == 50
    assert all(n.replace("_", "").isalnum() for n in names)


def test_command_line_runs_a_job(spark, small_dir):
    import pytest

    from quarry.__main__ import _job, main
    from quarry.plans.orders import country_revenue

    assert _job("orders.country_revenue") is country_revenue
    with pytest.raises(SystemExit):
        _job("orders")
    with pytest.raises(SystemExit):
        _job("orders.no_such_job")
    out = scratch_dir(spark, "cli-output")
    main(["orders.country_revenue", small_dir, "--output", out])
    assert spark.read.parquet(out).count() == country_revenue(spark, small_dir).count()
