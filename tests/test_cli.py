"""Tests for the command-line interface."""

from datetime import date

from abasto.cli import build_parser, get_jobs, main
from abasto.sources.store import VersionedStore
from tests.rows import call, promotion
from tests.support import index_by_key


def test_every_job_is_listed_in_help_and_has_a_docstring():
    help_text = build_parser().format_help()
    assert all(name in help_text and job.__doc__ for name, job in get_jobs().items())


def test_options_are_passed_to_job(spark, shop, tmp_path):
    source = shop(
        promotions=[promotion("1")], tool_calls=[call(1, "extend_promo", promo_id="1")]
    )
    path_args = [f"--output={tmp_path}/out", f"--result={tmp_path}/audit"]
    main(["extend_promotions", source, "--new-end", "2027-03-01", *path_args])
    assert index_by_key(
        spark.read.parquet(f"{tmp_path}/audit"), "promo_id", "changed"
    ) == {"1": True}
    promotions = VersionedStore(spark, tmp_path / "out").latest().read("promotions")
    assert index_by_key(promotions, "promo_id", "end_date") == {"1": date(2027, 3, 1)}
