"""Session helpers: the shared folder and recommended settings."""

from adfunnel.session import RECOMMENDED_CONF, configure, new_run_dir, shared_root


def test_shared_root_uses_checkpoint_dir(spark):
    root = shared_root(spark)
    assert root
    a, b = new_run_dir(spark, "job"), new_run_dir(spark, "job")
    assert a != b and a.startswith(root)


def test_configure_applies_settings(spark):
    before = {k: spark.conf.get(k, None) for k in RECOMMENDED_CONF}
    try:
        configure(spark)
        for k, v in RECOMMENDED_CONF.items():
            assert spark.conf.get(k) == v
    finally:
        for k, v in before.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)
